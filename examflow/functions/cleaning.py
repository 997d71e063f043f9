"""Cleaning rules of the raw export: numbers, flags and category texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from examflow.spec import CATEGORY, DOUBLE, FLAG, FLAG_FALSE, FLAG_TRUE, INT, FieldSpec

_WHITESPACE = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_or_none(c: Column | str) -> Column:
    """The value truncated toward zero as an int; null when null, NaN,
    infinite or outside the 32-bit range (numeric input), or not an integer
    text (string input)."""
    return _col(c).try_cast("int")


def int_or_default(c: Column | str, default: int = 0) -> Column:
    """``int_or_none`` with a default instead of null."""
    return F.coalesce(int_or_none(c), F.lit(default))


def double_or_default(c: Column | str, default: float = 0.0) -> Column:
    """The value as a double; null and NaN give the default, infinities stay."""
    d = _col(c).try_cast("double")
    return F.coalesce(F.nanvl(d, F.lit(float(default))), F.lit(float(default)))


def _flag_text(c: Column | str) -> Column:
    return F.lower(F.btrim(_col(c).cast("string"), F.lit(_WHITESPACE)))


def flag_to_int(c: Column | str) -> Column:
    """1 when the text, trimmed and case-folded, is ``true`` or ``1``; else 0."""
    return F.when(_flag_text(c).isin(*FLAG_TRUE), F.lit(1)).otherwise(F.lit(0))


def flag_is_known(c: Column | str) -> Column:
    """True when the flag text is one of the accepted true/false spellings."""
    return F.coalesce(_flag_text(c).isin(*(FLAG_TRUE + FLAG_FALSE)), F.lit(False))


def category_code(c: Column | str, codes: dict[str, int], default: int = -1) -> Column:
    """Exact (case-, space- and Unicode-sensitive) lookup; unknown or null
    gives the default. A CASE chain keeps it a codegen'd comparison."""
    c = _col(c)
    expr = None
    for text, code in codes.items():
        expr = (F.when(c == F.lit(text), F.lit(code)) if expr is None
                else expr.when(c == F.lit(text), F.lit(code)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def category_is_known(c: Column | str, codes: dict[str, int]) -> Column:
    """True when the text is one of the mapping's keys."""
    return F.coalesce(_col(c).isin(*codes.keys()), F.lit(False))


def is_finite(c: Column | str) -> Column:
    """Non-null, not NaN and not infinite (as a double)."""
    d = _col(c).cast("double")
    return (d.isNotNull() & ~F.isnan(d)
            & (d != F.lit(float("inf"))) & (d != F.lit(float("-inf"))))


def encode_field(spec: FieldSpec, c: Column | str | None = None) -> Column:
    """Apply one field's rule to its raw column; the result is never null."""
    src = _col(c if c is not None else spec.source)
    if spec.rule == INT:
        return int_or_default(src, int(spec.default))
    if spec.rule == DOUBLE:
        return double_or_default(src, float(spec.default))
    if spec.rule == FLAG:
        return flag_to_int(src)
    if spec.rule == CATEGORY:
        return category_code(src, spec.codes, int(spec.default))
    raise ValueError(f"unknown rule {spec.rule!r}")


def defaults_field(spec: FieldSpec, c: Column | str | None = None) -> Column:
    """True when the raw value is null or unusable, so that ``encode_field``
    falls back to the default (a raw value that is itself 0 is not counted)."""
    src = _col(c if c is not None else spec.source)
    if spec.rule == INT:
        return int_or_none(src).isNull()
    if spec.rule == DOUBLE:
        d = src.try_cast("double")
        return d.isNull() | F.isnan(d)
    if spec.rule == FLAG:
        return ~flag_is_known(src)
    if spec.rule == CATEGORY:
        return ~category_is_known(src, spec.codes)
    raise ValueError(f"unknown rule {spec.rule!r}")


def fails_field(spec: FieldSpec, c: Column | str | None = None) -> Column:
    """True when the raw value is non-null but must be replaced by the default."""
    src = _col(c if c is not None else spec.source)
    return src.isNotNull() & defaults_field(spec, src)
