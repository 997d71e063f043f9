"""Small builders for the reference SQL kept beside each job. The SQL is
written for DuckDB-compatible engines over the same tables and states what
each job returns, independently of the DataFrame code."""

from __future__ import annotations

from examflow.spec import CATEGORY, DOUBLE, FLAG, INT, FieldSpec

WS = "' ' || chr(9) || chr(13) || chr(10)"


def int_expr(src: str, default: int = 0) -> str:
    return f"COALESCE(TRY_CAST(trunc(CAST({src} AS DOUBLE)) AS INTEGER), {default})"


def double_expr(src: str, default: float = 0.0) -> str:
    return f"CASE WHEN {src} IS NULL OR isnan({src}) THEN {default} ELSE {src} END"


def flag_expr(src: str) -> str:
    return f"CASE WHEN lower(trim({src}, {WS})) IN ('true', '1') THEN 1 ELSE 0 END"


def flag_known(src: str) -> str:
    return f"COALESCE(lower(trim({src}, {WS})) IN ('true', '1', 'false', '0'), false)"


def category_expr(src: str, codes: dict[str, int], default: int = -1) -> str:
    whens = " ".join(f"WHEN '{k}' THEN {v}" for k, v in codes.items())
    return f"CASE {src} {whens} ELSE {default} END"


def category_known(src: str, codes: dict[str, int]) -> str:
    keys = ", ".join(f"'{k}'" for k in codes)
    return f"COALESCE({src} IN ({keys}), false)"


def encode_expr(f: FieldSpec) -> str:
    if f.rule == INT:
        return int_expr(f.source, int(f.default))
    if f.rule == DOUBLE:
        return double_expr(f.source, float(f.default))
    if f.rule == FLAG:
        return flag_expr(f.source)
    return category_expr(f.source, f.codes, int(f.default))


def defaulted_expr(f: FieldSpec) -> str:
    if f.rule == INT:
        return f"TRY_CAST(trunc(CAST({f.source} AS DOUBLE)) AS INTEGER) IS NULL"
    if f.rule == DOUBLE:
        return f"({f.source} IS NULL OR isnan({f.source}))"
    if f.rule == FLAG:
        return f"NOT {flag_known(f.source)}"
    if f.rule == CATEGORY:
        return f"NOT {category_known(f.source, f.codes)}"
    raise ValueError(f.rule)


def whole_class_expr(x: str) -> str:
    """A numeric prediction as its class when a whole number >= 0."""
    return (f"CASE WHEN {x} IS NOT NULL AND NOT isnan({x}) AND {x} >= 0 AND {x} = floor({x}) "
            f"AND {x} < 2147483648 THEN CAST({x} AS INTEGER) END")


def finite_expr(x: str) -> str:
    return f"({x} IS NOT NULL AND isfinite(CAST({x} AS DOUBLE)))"
