"""Linear classifiers as values: from and to the long weight table, from
Spark ML models, and saved to / loaded from storage.

A model's size is bounded by (classes x (features + 1)); loading checks that
bound before anything reaches the driver, so a bad table can never flood it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examflow.spec import FEATURES

INTERCEPT = "intercept"
MAX_CLASSES = 1000

WEIGHTS_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("class", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
])


@dataclass(frozen=True)
class LinearModel:
    """Per class an intercept and one weight per feature (in feature order)."""

    model_id: str
    classes: tuple[int, ...]
    intercepts: tuple[float, ...]
    weights: tuple[tuple[float, ...], ...]
    features: tuple[str, ...] = tuple(FEATURES)

    def __post_init__(self):
        if list(self.classes) != sorted(set(self.classes)):
            raise ValueError("classes must be distinct and ascending")
        if not (len(self.classes) == len(self.intercepts) == len(self.weights)):
            raise ValueError("one intercept and one weight row per class")
        if any(len(w) != len(self.features) for w in self.weights):
            raise ValueError("one weight per feature")

    # ---- long weight table -------------------------------------------------
    @classmethod
    def from_rows(cls, model_id: str, rows, features: list[str] | None = None) -> "LinearModel":
        """Build from (class, feature, weight) rows; a missing weight is 0."""
        feats = tuple(features or FEATURES)
        table: dict[int, dict[str, float]] = {}
        for r in rows:
            table.setdefault(int(r["class"]), {})[r["feature"]] = float(r["weight"])
        if not table:
            raise ValueError(f"model {model_id!r} has no weight rows")
        classes = tuple(sorted(table))
        return cls(
            model_id=model_id,
            classes=classes,
            intercepts=tuple(table[c].get(INTERCEPT, 0.0) for c in classes),
            weights=tuple(tuple(table[c].get(f, 0.0) for f in feats) for c in classes),
            features=feats,
        )

    @classmethod
    def from_weights(cls, weights: DataFrame, model_id: str,
                     features: list[str] | None = None) -> "LinearModel":
        """Load one model from a long weight table (model_id, class, feature,
        weight). The rows fetched are bounded by MAX_CLASSES x (features+1)."""
        feats = list(features or FEATURES)
        bound = MAX_CLASSES * (len(feats) + 1)
        rows = (weights.where(F.col("model_id") == F.lit(model_id))
                .where(F.col("feature").isin(INTERCEPT, *feats))
                .select("class", "feature", "weight")
                .limit(bound + 1).collect())
        if len(rows) > bound:
            raise ValueError(f"model {model_id!r} exceeds {MAX_CLASSES} classes")
        return cls.from_rows(model_id, rows, feats)

    def to_rows(self) -> list[tuple]:
        out = []
        for c, b, ws in zip(self.classes, self.intercepts, self.weights):
            out.append((self.model_id, int(c), INTERCEPT, 0, float(b)))
            for pos, (f, w) in enumerate(zip(self.features, ws), start=1):
                out.append((self.model_id, int(c), f, pos, float(w)))
        return out

    def to_weights(self, spark: SparkSession) -> DataFrame:
        """The long weight table: per class the intercept at position 0 and
        the features at positions 1..F."""
        return spark.createDataFrame(self.to_rows(), WEIGHTS_SCHEMA)

    # ---- Spark ML ----------------------------------------------------------
    @classmethod
    def from_spark(cls, model, model_id: str, features: list[str] | None = None) -> "LinearModel":
        """From a fitted ``LogisticRegressionModel``. A binomial model becomes
        two classes with class 0 all zero, so the arg-max rule predicts 1
        exactly when the class 1 margin is positive."""
        feats = tuple(features or FEATURES)
        if model.numClasses == 2 and not _is_multinomial(model):
            w = tuple(float(x) for x in model.coefficients.toArray())
            return cls(model_id, (0, 1), (0.0, float(model.intercept)),
                       (tuple(0.0 for _ in feats), w), feats)
        mat = model.coefficientMatrix.toArray()
        icpt = model.interceptVector.toArray()
        k = mat.shape[0]
        return cls(model_id, tuple(range(k)), tuple(float(x) for x in icpt),
                   tuple(tuple(float(x) for x in mat[i]) for i in range(k)), feats)

    @classmethod
    def load_spark(cls, path: str, model_id: str, features: list[str] | None = None) -> "LinearModel":
        """A ``LogisticRegressionModel`` saved with ``write().save(path)``,
        loaded in this job and turned into a LinearModel."""
        from pyspark.ml.classification import LogisticRegressionModel
        return cls.from_spark(LogisticRegressionModel.load(path), model_id, features)

    # ---- storage -----------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        """Persist as a one-file Parquet weight table, replacing what was there."""
        self.to_weights(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, model_id: str | None = None) -> "LinearModel":
        df = spark.read.schema(WEIGHTS_SCHEMA).parquet(path)
        if model_id is None:
            ids = [r[0] for r in df.select("model_id").distinct().limit(2).collect()]
            if len(ids) != 1:
                raise ValueError(f"{path} holds {len(ids)} models; name one")
            model_id = ids[0]
        return cls.from_weights(df, model_id)


def _is_multinomial(model) -> bool:
    try:
        return model.getFamily() == "multinomial" or model.coefficientMatrix.numRows > 1
    except Exception:
        return model.coefficientMatrix.numRows > 1


def model_ids(weights: DataFrame, limit: int = 10_000) -> list[str]:
    """The model ids of a weight table, sorted (bounded by ``limit``)."""
    ids = [r[0] for r in weights.select("model_id").distinct().limit(limit + 1).collect()]
    if len(ids) > limit:
        raise ValueError(f"more than {limit} models in the weight table")
    return sorted(ids)


def load_models(weights: DataFrame, ids: list[str] | None = None) -> list[LinearModel]:
    """Every model of a weight table, in one bounded collect."""
    ids = ids if ids is not None else model_ids(weights)
    bound = len(ids) * MAX_CLASSES * (len(FEATURES) + 1)
    rows = (weights.where(F.col("model_id").isin(*ids))
            .select("model_id", "class", "feature", "weight").limit(bound + 1).collect())
    if len(rows) > bound:
        raise ValueError("weight table exceeds the model size bound")
    by_model: dict[str, list] = {}
    for r in rows:
        by_model.setdefault(r["model_id"], []).append(r)
    return [LinearModel.from_rows(m, by_model.get(m, [])) for m in ids if m in by_model]
