"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.llm.rows import stored


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``),
    where the component is its smallest node.

    Each round links every node's larger neighbours to its smallest one, then
    its smaller neighbours; the edges shrink towards stars around the smallest
    nodes. Minima combine before the shuffle, so a node with very many edges
    is no burden. Rounds are written to the shared folder. A repeated edge or
    an edge from a node to itself changes nothing; no edges give no rows."""
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 job)
    before = None
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        now = stored(small.select("e.a", "e.b").where("a <> b").distinct(), job)
        found = now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == before:
            break
        before = found
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
