"""Distributions compared value by value: feature drift and ranking quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.operators.models import LinearModel
from examflow.operators.ranges import running_totals
from examflow.operators.scoring import class_probabilities
from examflow.operators.training import filter_trainable
from examflow.spec import FEATURES, LABEL


def _values(df: DataFrame, features: list[str], side: str) -> DataFrame:
    """feature, value, and 1 in the column ``side``: a row for each value that is neither null nor NaN."""
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return df.select(F.inline(cells)).where(F.col("value").isNotNull() & ~F.isnan("value")).select(
        "feature", "value", F.lit(1).alias(side))


def feature_distances(landed: DataFrame, arriving: DataFrame, features: list[str] | None = None) -> DataFrame:
    """feature, ``n_landed``, ``n_arriving`` (values on each side) and
    ``distance``: the largest difference, over all numbers x, between the two
    sides' shares of values up to x (the Kolmogorov-Smirnov statistic).

    Nulls and NaN are left out, infinities are ordinary values. A feature
    without a value on one side has no distance. Equal values are counted before
    the shuffle, so a value that most rows share is one row there."""
    features = features or FEATURES
    sides = ["n_landed", "n_arriving"]
    counted = _values(landed, features, sides[0]).unionByName(
        _values(arriving, features, sides[1]), allowMissingColumns=True).groupBy("feature", "value").agg(
        *[F.count(side).alias(side) for side in sides])
    upto = running_totals(counted, ["feature"], "value", sides)
    totals = upto.groupBy("feature").agg(*[F.sum(side).alias(side) for side in sides])
    # The gap at a value is |a/A - b/B| = |aB - bA| / AB, so that equal shares are exactly 0 apart.
    gap = F.abs(F.col("n_landed_upto").cast("decimal(19,0)") * F.col("total_arriving").cast("decimal(19,0)")
                - F.col("n_arriving_upto").cast("decimal(19,0)") * F.col("total_landed").cast("decimal(19,0)"))
    gaps = upto.join(totals.select("feature", F.col("n_landed").alias("total_landed"),
                                   F.col("n_arriving").alias("total_arriving")), "feature").groupBy("feature").agg(
        F.max(gap).cast("double").alias("gap"), F.first("total_landed").alias("n_landed"),
        F.first("total_arriving").alias("n_arriving"))
    names = landed.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    product = F.col("n_landed").cast("double") * F.col("n_arriving")
    return names.join(gaps, "feature", "left").select(
        "feature", *[F.coalesce(side, F.lit(0)).cast("bigint").alias(side) for side in sides],
        F.when(product > 0, F.col("gap") / product).alias("distance"))


def ranking_quality(df: DataFrame, model: LinearModel, label: str = LABEL) -> DataFrame:
    """For each class of the model: ``positives`` and ``negatives`` among the
    trainable rows, and ``auc``: the share of pairs of one positive and one
    negative in which the model finds the class likelier for the positive, ties
    counting one half. Probabilities count as equal when they agree in nine
    decimals. ``auc`` is null without positives or negatives.

    No pair is made: each positive needs only how many negatives lie below its
    probability, a running total."""
    scored = class_probabilities(filter_trainable(df, list(model.features), label), model, id_col=label)
    hit = F.col(label) == F.col("class")
    counted = scored.groupBy("class", F.round("probability", 9).alias("probability")).agg(
        F.count(F.when(hit, 1)).alias("positives"), F.count(F.when(~hit, 1)).alias("negatives"))
    below = F.col("negatives_upto") - F.col("negatives") / 2
    found = running_totals(counted, ["class"], "probability", ["negatives"]).groupBy("class").agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives"),
        F.sum(F.col("positives") * below).alias("won"))
    classes = df.sparkSession.createDataFrame([(c,) for c in model.classes], "class int")
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return classes.join(found, "class", "left").select(
        "class", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("positives", "negatives")],
        F.when(pairs > 0, F.col("won") / pairs).alias("auc"))
