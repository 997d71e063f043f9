"""Jobs over prediction log lines: read, count and summarise predicted classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examflow.operators import summary
from examflow.sources.tables import read_table

LOG = "prediction_log"


def read_prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id and class of every line that holds a prediction."""
    return summary.log_predictions(read_table(spark, tables_dir, LOG), keep=["line_id"])


def count_prediction_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction log lines per class, ascending."""
    return summary.log_class_counts(read_table(spark, tables_dir, LOG))


def summarize_prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class: lines, share of all counted lines and the printable summary line."""
    return summary.log_summary(read_table(spark, tables_dir, LOG))


_CLEAN = "trim(text, ' ' || chr(9) || chr(13))"
LOG_PREDICTIONS_SQL = (
    f"SELECT line_id, CAST(regexp_extract({_CLEAN}, '^([0-9]+)', 1) AS INTEGER) AS prediction FROM prediction_log "
    f"WHERE regexp_full_match({_CLEAN}, '[0-9]+(\\.0*)?') AND lower({_CLEAN}) <> 'prediction'"
)
LOG_CLASS_COUNTS_SQL = f"SELECT prediction, count(*) AS n FROM ({LOG_PREDICTIONS_SQL}) GROUP BY prediction"
LOG_SUMMARY_SQL = (
    "SELECT prediction, n, n / sum(n) OVER () AS share, "
    "'Class ' || prediction || ': ' || n || ' (' || printf('%.2f', 100 * n / sum(n) OVER ()) || '%)' AS line "
    f"FROM ({LOG_CLASS_COUNTS_SQL})"
)
