"""Jobs over the raw exam export: encode, clean, audit and profile it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.operators import encoding, summary
from examflow.plans import sqltext as S
from examflow.session import work_dir
from examflow.sinks.topic import publish, to_messages
from examflow.sources.files import read_raw_exam_csv
from examflow.sources.tables import read_table, table_path
from examflow.spec import CATEGORY, EXAM_RECORD, FLAG, INT, RAW_SCHEMA

log = logging.getLogger(__name__)
RAW = "exam_raw"
DOUBLE_COLUMNS = ["trestbps", "chol", "thalch", "oldpeak", "ca"]


def encode_exam_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw exams as the 14-field numeric record, exam_id passed through."""
    return encoding.encode_records(read_table(spark, tables_dir, RAW), keep=["exam_id"])


ENCODED_EXAMS_SQL = (
    "SELECT exam_id, "
    + ", ".join(f"{S.encode_expr(f)} AS {f.name}" for f in EXAM_RECORD.fields)
    + " FROM exam_raw"
)


def clean_integer_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integer fields of each raw exam, truncated toward zero; 0 for missing, non-finite or out-of-
    range values."""
    return encoding.clean_integer_fields(read_table(spark, tables_dir, RAW), keep=["exam_id"])


CLEAN_INTEGER_FIELDS_SQL = (
    "SELECT exam_id, "
    + ", ".join(f"{S.int_expr(f.source)} AS {f.name}" for f in EXAM_RECORD.fields if f.rule == INT)
    + " FROM exam_raw"
)


def clean_double_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decimal raw fields as doubles; null and NaN become 0.0, infinities stay."""
    return encoding.clean_double_fields(read_table(spark, tables_dir, RAW), DOUBLE_COLUMNS, keep=["exam_id"])


CLEAN_DOUBLE_FIELDS_SQL = (
    "SELECT exam_id, " + ", ".join(f"{S.double_expr(c)} AS {c}" for c in DOUBLE_COLUMNS) + " FROM exam_raw"
)


def decode_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fasting-sugar and exercise-angina flags as 0/1."""
    return encoding.decode_flags(read_table(spark, tables_dir, RAW), keep=["exam_id"])


DECODED_FLAGS_SQL = (
    "SELECT exam_id, "
    + ", ".join(f"{S.flag_expr(f.source)} AS {f.name}" for f in EXAM_RECORD.fields if f.rule == FLAG)
    + " FROM exam_raw"
)


def map_category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five category texts as codes by exact match; anything else is -1."""
    return encoding.map_category_codes(read_table(spark, tables_dir, RAW), keep=["exam_id"])


CATEGORY_CODES_SQL = (
    "SELECT exam_id, "
    + ", ".join(f"{S.encode_expr(f)} AS {f.name}" for f in EXAM_RECORD.fields if f.rule == CATEGORY)
    + " FROM exam_raw"
)


def unmapped_category_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw category values outside the code mappings, with their row counts: the spelling variants to
    map next."""
    return encoding.unmapped_category_values(read_table(spark, tables_dir, RAW))


UNMAPPED_CATEGORY_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{f.source}' AS \"column\", {f.source} AS raw_value, count(*) AS n FROM exam_raw "
    f"WHERE NOT {S.category_known(f.source, f.codes)} GROUP BY {f.source}"
    for f in EXAM_RECORD.fields if f.rule == CATEGORY
)


def validate_raw_exams(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Per raw row: valid and the sorted failing raw columns.

    One pass writes a Parquet table, partitioned by ``valid``, at
    ``output_path`` or under the shared folder: valid rows carry their
    ``encoded`` record, to pass on to publishing, and invalid ones the ``raw``
    row, kept in quarantine with its reasons."""
    out = output_path or work_dir(spark, "raw_validation")
    encoding.tag_valid(read_table(spark, tables_dir, RAW)).write.mode("overwrite").partitionBy("valid").parquet(out)
    log.info("encoded valid rows and quarantined raw rows written to %s", out)
    return spark.read.parquet(out).select("exam_id", F.col("valid").cast("boolean").alias("valid"), "reasons")


def _fails(f) -> str:
    if f.name == EXAM_RECORD.label:
        return f"({f.source} IS NULL OR {f.source} < 0 OR {f.source} > 4)"
    return f"({f.source} IS NOT NULL AND {S.defaulted_expr(f)})"


_REASON_LIST = "list_sort(list_filter([" + ", ".join(
    f"CASE WHEN {_fails(f)} THEN '{f.source}' END" for f in EXAM_RECORD.fields) + "], lambda x: x IS NOT NULL))"
VALIDATED_EXAMS_SQL = (
    f"SELECT exam_id, len({_REASON_LIST}) = 0 AS valid, {_REASON_LIST} AS reasons FROM exam_raw"
)


def count_defaulted_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per encoded field: raw rows that fall back to the default, and their share."""
    return encoding.count_defaulted_fields(read_table(spark, tables_dir, RAW))


DEFAULTED_FIELD_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS field, CAST(sum(CASE WHEN {S.defaulted_expr(f)} THEN 1 ELSE 0 END) AS BIGINT) "
    f"AS defaulted, sum(CASE WHEN {S.defaulted_expr(f)} THEN 1 ELSE 0 END) / count(*) AS share FROM exam_raw"
    for f in EXAM_RECORD.fields
)


def rename_raw_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export under the record's column names, values unchanged."""
    return encoding.rename_raw_columns(read_table(spark, tables_dir, RAW))


RENAMED_RAW_SQL = (
    "SELECT exam_id, site, age, sex, cp, trestbps, chol, fbs, restecg, thalch AS thalach, exang, "
    "oldpeak, slope, ca, thal, num AS target FROM exam_raw"
)


def target_distribution_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site (as stored) and encoded label: exams and share of the site.
    Counts combine map-side, so the hot site costs one partial count per
    input partition before the shuffle."""
    raw = encoding.encode_label(read_table(spark, tables_dir, RAW).select("site", "num"))
    return summary.class_distribution(raw, "target", "target", group_cols=["site"])


SITE_TARGET_DISTRIBUTION_SQL = (
    f"SELECT site, target, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY site) AS share "
    f"FROM (SELECT site, {S.int_expr('num')} AS target FROM exam_raw) GROUP BY site, target"
)


def publish_exam_messages(spark: SparkSession, tables_dir: str, topic: str = "exams.v1",
                          target: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Encode every raw exam (repeats included) and publish one unkeyed
    JSON message per row to ``topic``; returns exam_id, topic and the
    message text of every message sent."""
    raw = spark.read.schema(RAW_SCHEMA).parquet(table_path(tables_dir, RAW))
    publish_raw_exams(raw, target or work_dir(spark, "topic_log"), topic, fmt)
    return to_messages(encoding.encode_records(raw, keep=["exam_id"]), topic, keep=["exam_id"]).select(
        "exam_id", "topic", F.col("value").cast("string").alias("value_text"))


def publish_exam_csv(spark: SparkSession, csv_path: str, target: str, topic: str = "exams.v1",
                     fmt: str = "parquet") -> int:
    """Publishes a raw export in header CSV files; returns the messages sent."""
    return publish_raw_exams(read_raw_exam_csv(spark, csv_path), target, topic, fmt)


def publish_raw_exams(raw: DataFrame, target: str, topic: str, fmt: str) -> int:
    """Encodes and publishes raw exam rows; returns the messages this call sent."""
    sent = publish(to_messages(encoding.encode_records(raw), topic), target, topic, fmt)
    log.info("published %d messages to %s", sent, topic)
    return sent
