"""Counts and shares of classes: the numbers behind every summary and chart.

Shares divide grouped counts by a per-group total computed in the same
aggregation pass (a window over the already-grouped rows, at most groups x K
of them), never by a second scan of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examflow.functions.formatting import class_share_line
from examflow.functions.prediction_text import is_header_line, line_class, whole_class


def class_counts(df: DataFrame, class_col: Column | str, group_cols: list[str] | None = None,
                 keep_null_class: bool = False) -> DataFrame:
    """Per group and class: n, plus ``__total``, the group's row count
    including rows whose class is null."""
    g = list(group_cols or [])
    cls = F.col(class_col) if isinstance(class_col, str) else class_col
    counted = (df.select(*g, cls.alias("__class"))
               .groupBy(*g, "__class").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy(*g) if g else Window.partitionBy()
    out = counted.withColumn("__total", F.sum("n").over(w))
    if not keep_null_class:
        out = out.where(F.col("__class").isNotNull())
    return out


def class_distribution(df: DataFrame, class_col, name: str, group_cols: list[str] | None = None,
                       keep_null_class: bool = False) -> DataFrame:
    """group..., <name>, n, share = n / all rows of the group (null classes
    stay in the total), ascending by group then class."""
    g = list(group_cols or [])
    c = class_counts(df, class_col, g, keep_null_class)
    return (c.select(*g, F.col("__class").alias(name), F.col("n").cast("bigint").alias("n"),
                     (F.col("n") / F.col("__total")).alias("share"))
            .orderBy(*[F.asc(x) for x in g], F.asc_nulls_first(name)))


def prediction_distribution(scored: DataFrame, group_cols: list[str] | None = None,
                            prediction_col: str = "prediction") -> DataFrame:
    """Per group: rows per whole-number predicted class and their share of the group."""
    return class_distribution(scored, whole_class(F.col(prediction_col)), "prediction", group_cols)


def share_lines(dist: DataFrame, group_cols: list[str] | None = None, digits: int = 2) -> DataFrame:
    """group..., prediction, line = ``Class k: n (p%)``."""
    g = list(group_cols or [])
    return dist.select(*g, "prediction",
                       class_share_line(F.col("prediction"), F.col("n"), F.col("share"), digits).alias("line"))


def log_predictions(lines: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Prediction log lines that hold a class: header and empty lines are
    skipped and junk is not a prediction."""
    keep = list(keep or [])
    return (lines.select(*keep, line_class(F.col(text_col)).alias("prediction"),
                         is_header_line(F.col(text_col)).alias("__header"))
            .where(F.col("prediction").isNotNull() & ~F.col("__header"))
            .drop("__header"))


def log_class_counts(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Prediction log lines per class, ascending."""
    return (log_predictions(lines, text_col).groupBy("prediction")
            .agg(F.count(F.lit(1)).alias("n")).orderBy("prediction"))


def log_summary(lines: DataFrame, text_col: str = "text", digits: int = 2) -> DataFrame:
    """prediction, n, share of all counted lines and the printable line."""
    counts = log_class_counts(lines, text_col)
    total = F.sum("n").over(Window.partitionBy())
    return (counts.withColumn("share", F.col("n") / total)
            .withColumn("line", class_share_line(F.col("prediction"), F.col("n"), F.col("share"), digits))
            .orderBy("prediction"))


def sampled_class_shares(df: DataFrame, class_col, fraction: float, seed: int = 42) -> DataFrame:
    """Estimated share per class from a Bernoulli sample of ``fraction``:
    class count in the sample / sample rows (null classes in the
    denominator). The sample is narrow (per partition), the counts are one
    small aggregate."""
    cls = F.col(class_col) if isinstance(class_col, str) else class_col
    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed) if fraction < 1.0 else df
    counts = class_counts(sample, cls)
    return (counts.select(F.col("__class").alias("prediction"), (F.col("n") / F.col("__total")).alias("share"))
            .where(F.col("share") > 0).orderBy("prediction"))


def duplicate_groups(df: DataFrame, columns: list[str]) -> DataFrame:
    """Groups of rows equal on ``columns`` (null equals null, doubles
    compared exactly) with two or more rows, and their size. The count
    combines map-side, so a hot group costs no more than a cold one."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))
