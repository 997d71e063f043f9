"""Partition layout helpers."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, keys: list[str] | None = None, min_partitions: int | None = None) -> DataFrame:
    """Spread the rows over at least ``min_partitions`` tasks (default: the
    session's parallelism) when the input yields fewer, so CPU-heavy
    per-row work (JSON parsing, scoring) uses every core. With ``keys`` the
    rows are hash-partitioned on them (no pre-sort, and a later
    aggregation or de-duplication on the same keys reuses the layout);
    without, round-robin. Inputs that already have enough splits are
    returned unchanged, with no shuffle."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)


def keep_present(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``columns`` are all non-null.

    Written as a generator over an optional row instead of a filter: when
    the columns are computed by a large expression (a model's margins, say),
    a filter would be pushed below that projection with the expression
    copied into it, once per reference, and evaluated again outside the
    projection's shared sub-expressions. Here each value is computed once."""
    ok = F.lit(True)
    for c in columns:
        ok = ok & F.col(c).isNotNull()
    packed = F.when(ok, F.array(F.struct(*[F.col(c) for c in df.columns])))
    return df.select(F.explode(packed).alias("__row")).select("__row.*")


@contextmanager
def persisted(df: DataFrame):
    """Persist (memory and disk) for the duration of a block, for data read
    more than once inside it; a lost executor's blocks are recomputed."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()
