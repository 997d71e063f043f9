"""Scoring records with linear models, as narrow projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.functions import linear
from examflow.operators.layout import keep_present
from examflow.operators.models import LinearModel

_MARGINS = "__margins"
_FINITE = "__finite"


def score(df: DataFrame, model: LinearModel, prediction_col: str = "prediction") -> DataFrame:
    """All input columns plus the arg-max class (null for a null, NaN or
    infinite feature)."""
    return df.withColumn(prediction_col, linear.predict(model))


def with_margins(df: DataFrame, model: LinearModel) -> DataFrame:
    """Adds the feature-finite flag and the margin array of a model."""
    return df.select("*", linear.features_finite(model).alias(_FINITE),
                     F.array(*linear.margins(model)).alias(_MARGINS))


def score_with_probability(df: DataFrame, model: LinearModel, keep: list[str]) -> DataFrame:
    """``keep`` columns, prediction and the class probability array (both
    null for a null, NaN or infinite feature)."""
    m = F.col(_MARGINS)
    cols = [m.getItem(i) for i in range(len(model.classes))]
    return with_margins(df.select(*keep, *model.features), model).select(
        *keep,
        F.when(F.col(_FINITE), linear.argmax_class(model, cols)).alias("prediction"),
        F.when(F.col(_FINITE), linear.softmax(m)).alias("probability"))


def class_probabilities(df: DataFrame, model: LinearModel, id_col: str = "row_id") -> DataFrame:
    """Long form: one row per (scorable row, class) with its probability.
    Rows with a null, NaN or infinite feature give no rows."""
    classes = F.array(*[F.lit(int(c)) for c in model.classes])
    return (with_margins(df.select(id_col, *model.features), model)
            .where(F.col(_FINITE))
            .select(F.col(id_col), F.inline(F.arrays_zip(classes.alias("class"),
                                                         linear.softmax(F.col(_MARGINS)).alias("probability"))))
            .select(id_col, F.col("class").cast("int").alias("class"), "probability"))


def score_many(df: DataFrame, models: list[LinearModel], keep: list[str],
               model_col: str = "model_id", per_scan: int = 8) -> DataFrame:
    """One row per (input row, model). Up to ``per_scan`` models are scored
    side by side in one projection and stacked, so the input is scanned once
    per group of models; the groups keep each projection's generated code
    small enough to be compiled however many models there are."""
    feats = sorted({f for m in models for f in m.features})
    base = df.select(*keep, *feats)
    parts = []
    for i in range(0, len(models), per_scan):
        group = models[i:i + per_scan]
        preds = F.array(*[F.struct(F.lit(m.model_id).alias(model_col), linear.predict(m).alias("prediction"))
                          for m in group])
        parts.append(base.select(*keep, F.inline(preds)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_agreement(df: DataFrame, model_a: LinearModel, model_b: LinearModel) -> DataFrame:
    """Counts of (prediction_a, prediction_b) pairs over rows whose features
    are all finite."""
    pairs = df.select(linear.predict(model_a).alias("prediction_a"), linear.predict(model_b).alias("prediction_b"))
    return (keep_present(pairs, ["prediction_a", "prediction_b"])
            .groupBy("prediction_a", "prediction_b").agg(F.count(F.lit(1)).alias("n")))
