"""Encoding the raw export into the numeric record, and auditing it.

Every operator here is a narrow projection (no shuffle) except the two
audits that count values, which aggregate with map-side partial counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examflow.functions.cleaning import (
    defaults_field, double_or_default, encode_field, fails_field, flag_to_int,
    int_or_default,
)
from examflow.spec import CATEGORY, EXAM_RECORD, FLAG, INT, RecordSpec


def encode_records(raw: DataFrame, spec: RecordSpec = EXAM_RECORD,
                   keep: list[str] | None = None) -> DataFrame:
    """One encoded row per raw row: numbers cleaned, flags 0/1, categories
    coded, renamed to the record's names; no output value is null. ``keep``
    columns (e.g. an id) pass through in front."""
    keep = list(keep or [])
    return raw.select(*keep, *[encode_field(f).alias(f.name) for f in spec.fields])


def clean_integer_fields(raw: DataFrame, spec: RecordSpec = EXAM_RECORD,
                         keep: list[str] | None = None) -> DataFrame:
    """Integer fields only, truncated toward zero with default 0."""
    keep = list(keep or [])
    return raw.select(*keep, *[int_or_default(f.source, int(f.default)).alias(f.name)
                               for f in spec.fields if f.rule == INT])


def clean_double_fields(raw: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Raw numeric columns as doubles; null and NaN become 0.0, infinities stay."""
    keep = list(keep or [])
    return raw.select(*keep, *[double_or_default(c).alias(c) for c in columns])


def decode_flags(raw: DataFrame, spec: RecordSpec = EXAM_RECORD,
                 keep: list[str] | None = None) -> DataFrame:
    """Flag fields as 0/1 (``keep`` columns in front)."""
    keep = list(keep or [])
    return raw.select(*keep, *[flag_to_int(f.source).alias(f.name)
                               for f in spec.fields if f.rule == FLAG])


def map_category_codes(raw: DataFrame, spec: RecordSpec = EXAM_RECORD,
                       keep: list[str] | None = None) -> DataFrame:
    """Category fields as codes (``keep`` columns in front)."""
    keep = list(keep or [])
    return raw.select(*keep, *[encode_field(f).alias(f.name)
                               for f in spec.fields if f.rule == CATEGORY])


def rename_raw_columns(raw: DataFrame, spec: RecordSpec = EXAM_RECORD) -> DataFrame:
    """Raw columns under the record's names (e.g. thalch -> thalach), all
    values, types and column order unchanged."""
    return raw.withColumnsRenamed(spec.renames)


def select_record(df: DataFrame, spec: RecordSpec = EXAM_RECORD) -> DataFrame:
    """The record's fields only, in the record's order."""
    return df.select(*spec.names)


def unmapped_category_values(raw: DataFrame, spec: RecordSpec = EXAM_RECORD) -> DataFrame:
    """Per category column, each raw value outside its mapping (null
    included) with its row count. One stacked projection feeds one
    aggregate, so the table is scanned once for all columns."""
    cats = [f for f in spec.fields if f.rule == CATEGORY]
    pairs = F.array(*[
        F.struct(F.lit(f.source).alias("column"), F.col(f.source).alias("raw_value"),
                 fails_field(f).alias("unknown"), F.col(f.source).isNull().alias("missing"))
        for f in cats
    ])
    return (raw.select(F.inline(pairs))
            .where(F.col("unknown") | F.col("missing"))
            .groupBy("column", "raw_value").agg(F.count(F.lit(1)).alias("n")))


def validation_reasons(spec: RecordSpec = EXAM_RECORD,
                       label_classes: tuple[int, int] = (0, 4)) -> Column:
    """Sorted raw column names whose non-null value the encoder would have
    to replace by its default; the label also fails when null or not a
    whole class within ``label_classes``."""
    lo, hi = label_classes
    checks = []
    for f in spec.fields:
        if f.name == spec.label:
            v = F.col(f.source).try_cast("double")
            bad = (v.isNull() | F.isnan(v) | (v % F.lit(1.0) != 0) | (v < lo) | (v > hi))
        else:
            bad = fails_field(f)
        checks.append(F.when(F.coalesce(bad, F.lit(False)), F.lit(f.source)))
    return F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull()))


def validate_raw(raw: DataFrame, spec: RecordSpec = EXAM_RECORD, id_col: str = "exam_id") -> DataFrame:
    """Per raw row: id, ``valid`` and ``reasons`` (see validation_reasons)."""
    reasons = validation_reasons(spec)
    return raw.select(F.col(id_col), (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"))


def tag_valid(raw: DataFrame, spec: RecordSpec = EXAM_RECORD, id_col: str = "exam_id") -> DataFrame:
    """id, ``reasons``, ``valid``, the ``encoded`` record of a valid row and
    the ``raw`` columns of an invalid one (null for the others)."""
    valid = F.size("reasons") == 0
    return raw.withColumn("reasons", validation_reasons(spec)).select(
        id_col, "reasons", valid.alias("valid"),
        F.when(valid, F.struct(*[encode_field(f).alias(f.name) for f in spec.fields])).alias("encoded"),
        F.when(~valid, F.struct(*raw.columns)).alias("raw"))


def count_defaulted_fields(raw: DataFrame, spec: RecordSpec = EXAM_RECORD) -> DataFrame:
    """Per encoded field (record order): rows whose raw value falls back to
    the default, and their share of all rows. One aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("__total")]
    for f in spec.fields:
        aggs.append(F.sum(F.when(defaults_field(f), 1).otherwise(0)).alias(f.name))
    wide = raw.agg(*aggs)
    stacked = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("field"),
                 F.coalesce(F.col(f.name), F.lit(0)).cast("bigint").alias("defaulted"))
        for i, f in enumerate(spec.fields)
    ])
    return (wide.select(F.col("__total"), F.inline(stacked))
            .select("field", "defaulted",
                    F.coalesce(F.try_divide(F.col("defaulted").cast("double"), F.col("__total")),
                               F.lit(0.0)).alias("share"), "pos")
            .orderBy("pos").drop("pos"))


def encode_label(raw: DataFrame, spec: RecordSpec = EXAM_RECORD) -> DataFrame:
    """The label column encoded in place."""
    f = spec.get(spec.label)
    return raw.withColumn(spec.label, encode_field(f))


__all__ = [
    "encode_records", "clean_integer_fields", "clean_double_fields", "decode_flags",
    "map_category_codes", "rename_raw_columns", "select_record", "unmapped_category_values",
    "validate_raw", "validation_reasons", "tag_valid", "count_defaulted_fields", "encode_label",
]
