"""Preparing, splitting and fitting multinomial logistic models with Spark ML.

Fitting is distributed: L-BFGS runs on the driver over a 14 x K parameter
vector while every gradient is a ``treeAggregate`` over the executors, so
only coefficients ever cross to the driver. The training set is persisted
(memory and disk) for the duration of the fit, because L-BFGS re-reads it on
every iteration.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examflow.functions.cleaning import is_finite
from examflow.operators.layout import persisted
from examflow.operators.models import LinearModel
from examflow.spec import FEATURES, LABEL

TRAIN = "train"
TEST = "test"


def trainable_condition(features: list[str] | None = None, label: str = LABEL) -> Column:
    """Features and label non-null, features finite, label >= 0."""
    ok = F.col(label).isNotNull() & (F.col(label) >= 0)
    for f in features or FEATURES:
        ok = ok & is_finite(F.col(f))
    return ok


def filter_trainable(df: DataFrame, features: list[str] | None = None, label: str = LABEL) -> DataFrame:
    """Rows whose features are finite and whose label is non-null and >= 0."""
    return df.where(trainable_condition(features, label))


def count_left_out(df: DataFrame, features: list[str] | None = None, label: str = LABEL) -> dict:
    """Rows kept and left out by ``filter_trainable`` (one aggregate pass)."""
    cond = trainable_condition(features, label)
    r = df.agg(F.sum(F.when(cond, 1).otherwise(0)).alias("kept"),
               F.sum(F.when(cond, 0).otherwise(1)).alias("left_out")).first()
    return {"kept": int(r["kept"] or 0), "left_out": int(r["left_out"] or 0)}


def assemble_array(features: list[str] | None = None) -> Column:
    """The feature values as an array<double> in feature order; null when
    any is null (NaN and infinities copied as they are)."""
    feats = features or FEATURES
    any_null = F.lit(False)
    for f in feats:
        any_null = any_null | F.col(f).isNull()
    return F.when(~any_null, F.array(*[F.col(f).cast("double") for f in feats]))


def assemble_vectors(df: DataFrame, features: list[str] | None = None, output_col: str = "features",
                     handle_invalid: str = "error") -> DataFrame:
    """Spark ML's dense feature vector for fitting."""
    return VectorAssembler(inputCols=list(features or FEATURES), outputCol=output_col,
                           handleInvalid=handle_invalid).transform(df)


def split_uniform(key: Column, seed: int) -> Column:
    """A uniform number in [0, 1) from the MD5 of ``seed:key``: the same row
    lands in the same part however the data is partitioned or ordered."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def split_column(key: Column, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42) -> Column:
    """``train`` / ``test`` by a keyed hash; disjoint, complete, repeatable."""
    frac = weights[0] / (weights[0] + weights[1])
    return F.when(split_uniform(key, seed) < F.lit(frac), F.lit(TRAIN)).otherwise(F.lit(TEST))


def split_train_test(df: DataFrame, key_col: str | None = "row_id", weights=(0.8, 0.2),
                     seed: int = 42) -> DataFrame:
    """Adds ``split``. With a key column the split is a hash of the key
    (partition-independent); without one it falls back to ``randomSplit``."""
    if key_col:
        return df.withColumn("split", split_column(F.col(key_col), tuple(weights), seed))
    a, b = df.randomSplit(list(weights), seed)
    return a.withColumn("split", F.lit(TRAIN)).unionByName(b.withColumn("split", F.lit(TEST)))


def fit_logistic(train: DataFrame, label: str = LABEL, features: list[str] | None = None,
                 family: str = "multinomial", reg_param: float | Callable[[int], float] = 0.0,
                 standardization: bool = True, max_iter: int = 100, tol: float = 1e-6,
                 weight_col: str | None = None):
    """Spark ML logistic regression on the raw feature columns; returns the
    fitted ``LogisticRegressionModel``. ``reg_param`` may be a function of
    the row count n: the persisted training set is then counted first,
    which also fills the cache the fit reads, so n costs no extra scan."""
    feats = list(features or FEATURES)
    data = assemble_vectors(train.select(*feats, F.col(label).cast("double").alias("__label"),
                                         *([weight_col] if weight_col else [])), feats)
    lr = LogisticRegression(featuresCol="features", labelCol="__label", family=family,
                            regParam=0.0 if callable(reg_param) else reg_param, elasticNetParam=0.0,
                            standardization=standardization, maxIter=max_iter, tol=tol, fitIntercept=True)
    if weight_col:
        lr = lr.setWeightCol(weight_col)
    with persisted(data.select("features", "__label", *([weight_col] if weight_col else []))) as d:
        if callable(reg_param):
            n = d.count()
            if n == 0:
                raise ValueError("no trainable rows")
            lr = lr.setRegParam(reg_param(n))
        return lr.fit(d)


def fit_multinomial(train: DataFrame, model_id: str, label: str = LABEL, max_iter: int = 100,
                    tol: float = 1e-6, reg_param: float | Callable[[int], float] = 0.0,
                    standardization: bool = True) -> LinearModel:
    """Unpenalised (or L2 with ``reg_param``) multinomial fit as a LinearModel
    over classes 0..max label."""
    m = fit_logistic(train, label, family="multinomial", reg_param=reg_param,
                     standardization=standardization, max_iter=max_iter, tol=tol)
    return LinearModel.from_spark(m, model_id)


def fit_l2_multinomial(train: DataFrame, model_id: str, c: float = 1.0, max_iter: int = 1000,
                       tol: float = 1e-10, label: str = LABEL) -> LinearModel:
    """Minimises (1/n) sum -log softmax(b + W x)[y] + ||W||^2 / (2 C n) on raw,
    unscaled features (intercepts unpenalised): Spark's objective with
    regParam = 1 / (C n) and no standardisation of the penalty."""
    return fit_multinomial(train, model_id, label, max_iter=max_iter, tol=tol,
                           reg_param=lambda n: 1.0 / (c * n), standardization=False)


def fit_binary(train: DataFrame, model_id: str, label: str = LABEL, max_iter: int = 100,
               tol: float = 1e-10) -> LinearModel:
    """Two-class fit of ``label > 0``; class 0 all zero, class 1 the fit."""
    data = train.withColumn("__binary", (F.col(label) > 0).cast("int"))
    m = fit_logistic(data, "__binary", family="binomial", max_iter=max_iter, tol=tol)
    return LinearModel.from_spark(m, model_id)
