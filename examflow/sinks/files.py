"""File sinks for predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.functions.prediction_text import whole_class
from examflow.operators.layout import keep_present


def prediction_lines(df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """One text line per row whose prediction is a whole number >= 0: the
    class as a plain integer (``1``, never ``1.0``)."""
    dtype = dict(df.dtypes)[prediction_col]
    c = F.col(prediction_col)
    cls = F.when(c >= 0, c) if dtype in ("int", "bigint", "smallint", "tinyint") else whole_class(c)
    return keep_present(df.select(cls.cast("string").alias("value")), ["value"])


def write_predictions(df: DataFrame, path: str, prediction_col: str = "prediction") -> None:
    """Replace ``path`` with headerless text parts, one class per line.
    Each task writes its own part; nothing passes through the Spark driver."""
    prediction_lines(df, prediction_col).write.mode("overwrite").text(path)
