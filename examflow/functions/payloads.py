"""Message payloads: binary <-> text <-> typed record.

Parsing is lenient and explains itself: every field comes with whether its
key was present, so callers can tell an absent field from a mistyped one
without a second pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examflow.spec import EXAM_RECORD, RecordSpec

CORRUPT_FIELD = "_corrupt_record"
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
_KEYS_SCHEMA = T.MapType(T.StringType(), T.StringType())


def payload_text(value: Column) -> Column:
    """UTF-8 text of a binary payload; each invalid byte sequence becomes
    U+FFFD, null stays null and empty stays empty."""
    return F.make_valid_utf8(value.cast("string"))


def is_valid_utf8(value: Column) -> Column:
    """True when the payload bytes are valid UTF-8."""
    return F.is_valid_utf8(value.cast("string"))


def is_empty(value: Column) -> Column:
    """True when the payload is null or zero bytes."""
    return value.isNull() | (F.length(value) == 0)


def json_payload(record: list[Column | str] | None = None, spec: RecordSpec = EXAM_RECORD) -> Column:
    """One JSON object per row with the record's keys in field order; null
    fields are left out, NaN and infinities are written as ``NaN``,
    ``Infinity`` and ``-Infinity``."""
    cols = record if record is not None else spec.names
    text = F.to_json(F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols]))
    # to_json quotes non-finite doubles; every record field is numeric, so
    # a quoted NaN / Infinity can only be such a number: unquote it.
    return F.regexp_replace(text, r'":"(-?Infinity|NaN)"', '":$1')


def parse_payload(value: Column, spec: RecordSpec = EXAM_RECORD, with_label: bool = True) -> Column:
    """Parse a binary payload into a struct of

    - the record's typed fields (int fields accept only JSON integers within
      32 bits, double fields any number or NaN/Infinity; else null),
    - ``<field>__present``: the key is present with a non-null value,
    - ``is_empty``: the payload is null or zero bytes,
    - ``is_object``: the payload is valid UTF-8 holding one JSON object.

    One JVM-side typed read does the work. Only payloads it flags as
    corrupt (a few percent) get a second, untyped read of their keys, to
    tell a mistyped field from an absent one.
    """
    schema = spec.schema(with_label)
    read_schema = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])
    text = value.cast("string")
    usable = F.is_valid_utf8(text) & (F.length(value) > 0)
    # The reader stops after the first object. Only text with something behind a closing brace can
    # hold more than one object, so only such text is read again, as the one element of an array.
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(_KEYS_SCHEMA), JSON_OPTIONS)
    usable = usable & F.when(text.rlike(r"\}\s*\S"), F.coalesce(F.size(listed) == 1, F.lit(False))).otherwise(True)
    typed = F.from_json(F.when(usable, text), read_schema, {**JSON_OPTIONS, "columnNameOfCorruptRecord": CORRUPT_FIELD})
    clean = typed.isNotNull() & typed.getField(CORRUPT_FIELD).isNull()
    keys = F.when(usable & ~clean, F.from_json(text, _KEYS_SCHEMA, JSON_OPTIONS))
    parts: list[Column] = []
    for f in schema.fields:
        field = typed.getField(f.name)
        if isinstance(f.dataType, T.DoubleType):  # the reader also takes quoted text for these
            quoted = (F.isnan(field) | (F.abs(field) == float("inf"))) & text.rlike(f'"{f.name}"\\s*:\\s*"')
            field = F.when(~F.coalesce(quoted, F.lit(False)), field)
        parts.append(field.alias(f.name))
    for f in schema.fields:
        present = F.when(clean, typed.getField(f.name).isNotNull()).otherwise(keys.getItem(f.name).isNotNull())
        parts.append(F.coalesce(present, F.lit(False)).alias(f"{f.name}__present"))
    parts.append(is_empty(value).alias("is_empty"))
    parts.append(F.coalesce(usable & (clean | keys.isNotNull()), F.lit(False)).alias("is_object"))
    return F.struct(*parts)


def field_names(spec: RecordSpec = EXAM_RECORD, with_label: bool = True) -> list[str]:
    """The record's field names, with or without the label."""
    return [f.name for f in spec.schema(with_label).fields]


def field_invalid(parsed: Column, name: str) -> Column:
    """Key present with a value that is mistyped or out of range."""
    return parsed.getField("is_object") & parsed.getField(f"{name}__present") & parsed.getField(name).isNull()


def field_absent(parsed: Column, name: str) -> Column:
    """Key missing or null, or the payload is not a JSON object at all."""
    return ~parsed.getField("is_object") | ~parsed.getField(f"{name}__present")


def is_corrupt(parsed: Column, names: list[str]) -> Column:
    """Not clean JSON of the record's shape: not one object (unless empty),
    or any field mistyped."""
    any_invalid = F.lit(False)
    for n in names:
        any_invalid = any_invalid | field_invalid(parsed, n)
    return ~parsed.getField("is_empty") & (~parsed.getField("is_object") | any_invalid)


def quarantine_reason(parsed: Column, names: list[str], finite_fields: list[str]) -> Column:
    """First applicable reason a message is not a usable record, else null:
    ``empty``, ``not_json``, ``bad_field`` (mistyped, out of range, or a
    non-finite value in ``finite_fields``), ``missing_field``."""
    bad = F.lit(False)
    for n in names:
        bad = bad | field_invalid(parsed, n)
    for n in finite_fields:
        v = parsed.getField(n)
        bad = bad | (v.isNotNull() & (F.isnan(v) | (F.abs(v) == F.lit(float("inf")))))
    missing = F.lit(False)
    for n in names:
        missing = missing | parsed.getField(n).isNull()
    return (F.when(parsed.getField("is_empty"), F.lit("empty"))
            .when(~parsed.getField("is_object"), F.lit("not_json"))
            .when(bad, F.lit("bad_field"))
            .when(missing, F.lit("missing_field")))
