"""Running totals over a sorted column of any length.

The rows are cut into ranges of the column, each small enough for a task. A
range's own running totals start from the totals of all ranges before it, so no
task ever sorts or reads a whole column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examflow.session import work_dir


def running_totals(df: DataFrame, keys: list[str], order_by: str, sums: list[str]) -> DataFrame:
    """``df`` with ``<column>_upto`` for each of ``sums``: the column's total
    over all rows with equal ``keys`` up to this row's ``order_by``. Rows must
    be unique in ``keys`` and ``order_by``; neither may be null.

    The ranges are written once, since both passes must see the same ones."""
    path = work_dir(df.sparkSession, "running_totals")
    df.repartitionByRange(*keys, order_by).withColumn("__range", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    before = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*keys, "__range").agg(*[F.sum(c).alias(c) for c in sums]).select(
        *keys, "__range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"__{c}_before") for c in sums])
    inside = Window.partitionBy(*keys, "__range").orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.join(offsets, [*keys, "__range"]).select(*df.columns, *[
        (F.col(f"__{c}_before") + F.sum(c).over(inside)).alias(f"{c}_upto") for c in sums])
