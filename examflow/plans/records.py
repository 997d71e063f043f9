"""Jobs over landed records and stored models: prepare, fit, score, compare."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.functions import linear
from examflow.operators import encoding, metrics, scoring, summary, training
from examflow.operators.layout import spread
from examflow.operators.models import LinearModel, load_models, model_ids
from examflow.plans import sqltext as S
from examflow.session import checkpoint_root, work_dir
from examflow.sinks.files import write_predictions
from examflow.sources.tables import read_table
from examflow.spec import FEATURES, RECORD_FIELDS

log = logging.getLogger(__name__)
LANDED = "exam_landed"
WEIGHTS = "model_weights"
RAW = "exam_raw"


def _landed(spark, tables_dir):
    return read_table(spark, tables_dir, LANDED)


def _model(spark, tables_dir, model_id) -> LinearModel:
    return LinearModel.from_weights(read_table(spark, tables_dir, WEIGHTS), model_id)


# ---- preparation -----------------------------------------------------------

def select_feature_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13 features and the label of landed records, in feature order."""
    return encoding.select_record(_landed(spark, tables_dir))


SELECTED_FEATURES_SQL = f"SELECT {', '.join(RECORD_FIELDS)} FROM exam_landed"


def assemble_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed record's features as one array in feature order (null when a feature is null)."""
    return _landed(spark, tables_dir).select("row_id", training.assemble_array().alias("features"), "target")


FEATURE_VECTORS_SQL = (
    "SELECT row_id, CASE WHEN " + " OR ".join(f"{f} IS NULL" for f in FEATURES) + " THEN NULL ELSE ["
    + ", ".join(f"CAST({f} AS DOUBLE)" for f in FEATURES) + "] END AS features, target FROM exam_landed"
)


def filter_trainable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records a model can be trained on; the rows left out are counted in the log."""
    landed = _landed(spark, tables_dir)
    counts = training.count_left_out(landed)
    log.info("trainable rows: %(kept)d kept, %(left_out)d left out", counts)
    return training.filter_trainable(landed)


_TRAINABLE = " AND ".join([S.finite_expr(f) for f in FEATURES] + ["target IS NOT NULL", "target >= 0"])
TRAINABLE_ROWS_SQL = f"SELECT * FROM exam_landed WHERE {_TRAINABLE}"


def split_train_test(spark: SparkSession, tables_dir: str, weights=(0.8, 0.2), seed: int = 42) -> DataFrame:
    """A repeatable 80/20 train/test assignment of every landed row."""
    return training.split_train_test(_landed(spark, tables_dir), "row_id", weights, seed).select("row_id", "split")


TRAIN_TEST_SPLIT_SQL = (
    "SELECT row_id, CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT) "
    "/ 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split FROM exam_landed"
)


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records per target class, null included, to see class skew before training."""
    return summary.class_distribution(_landed(spark, tables_dir), "target", "target", keep_null_class=True)


LABEL_BALANCE_SQL = (
    "SELECT target, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM exam_landed GROUP BY target"
)


def duplicate_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of landed records with equal values (resent messages) and their sizes."""
    return summary.duplicate_groups(_landed(spark, tables_dir), RECORD_FIELDS)


DUPLICATE_RECORDS_SQL = (
    f"SELECT {', '.join(RECORD_FIELDS)}, count(*) AS copies FROM exam_landed "
    f"GROUP BY {', '.join(RECORD_FIELDS)} HAVING count(*) >= 2"
)


# ---- scoring with stored models --------------------------------------------

def score_with_coefficients(spark: SparkSession, tables_dir: str, model_id: str = "exam_lr_l2_v2") -> DataFrame:
    """Landed records with a stored model's predicted class, computed as a column expression."""
    return scoring.score(_landed(spark, tables_dir), _model(spark, tables_dir, model_id))


def score_sql(source: str, model_id: str, keep: str, features_sql: dict[str, str] | None = None) -> str:
    """Reference SQL: arg-max class of the model's margins, lowest class on
    ties, null for a null or non-finite feature."""
    fx = features_sql or {f: f for f in FEATURES}
    pivot = ", ".join(
        [f"COALESCE(max(CASE WHEN feature = 'intercept' THEN weight END), 0) AS w_intercept"]
        + [f"COALESCE(max(CASE WHEN feature = '{f}' THEN weight END), 0) AS w_{f}" for f in FEATURES])
    margin = "w_intercept + " + " + ".join(f"w_{f} * CAST({fx[f]} AS DOUBLE)" for f in FEATURES)
    finite = " AND ".join(S.finite_expr(fx[f]) for f in FEATURES)
    return (
        f"WITH w AS (SELECT class, {pivot} FROM model_weights WHERE model_id = '{model_id}' GROUP BY class), "
        f"x AS (SELECT *, row_number() OVER () AS __rk FROM {source}), "
        f"m AS (SELECT x.__rk, w.class, {margin} AS margin FROM x, w), "
        f"best AS (SELECT __rk, first(class ORDER BY margin DESC, class ASC) AS prediction FROM m GROUP BY __rk) "
        f"SELECT {keep}, CASE WHEN {finite} THEN best.prediction END AS prediction "
        f"FROM x JOIN best USING (__rk)"
    )


SCORED_WITH_COEFFICIENTS_SQL = score_sql("exam_landed", "exam_lr_l2_v2", "x.* EXCLUDE (__rk)")


def _weights_pivot(where: str = "") -> str:
    cols = ", ".join(
        [f"COALESCE(max(CASE WHEN feature = 'intercept' THEN weight END), 0) AS w_intercept"]
        + [f"COALESCE(max(CASE WHEN feature = '{f}' THEN weight END), 0) AS w_{f}" for f in FEATURES])
    return f"SELECT model_id, class, {cols} FROM model_weights {where} GROUP BY model_id, class"


_MARGIN = "w.w_intercept + " + " + ".join(f"w.w_{f} * CAST(x.{f} AS DOUBLE)" for f in FEATURES)
_FINITE = " AND ".join(S.finite_expr(f) for f in FEATURES)

HOLDOUT_ACCURACY_SQL = (
    f"WITH w AS ({_weights_pivot()}), "
    "k AS (SELECT model_id, min(class) = 0 AND max(class) = 1 AND count(*) = 2 AS is_binary FROM w GROUP BY model_id), "
    f"x AS (SELECT *, row_number() OVER () AS __rk FROM exam_landed WHERE target IS NOT NULL AND target >= 0 AND {_FINITE}), "
    f"m AS (SELECT x.__rk, w.model_id, w.class, {_MARGIN} AS margin FROM x, w), "
    "best AS (SELECT __rk, model_id, first(class ORDER BY margin DESC, class ASC) AS prediction FROM m GROUP BY __rk, model_id), "
    "j AS (SELECT best.model_id, best.prediction, CASE WHEN k.is_binary THEN CAST(x.target > 0 AS INTEGER) "
    "ELSE x.target END AS truth FROM best JOIN x USING (__rk) JOIN k USING (model_id)) "
    "SELECT k.model_id, count(j.prediction) AS n, "
    "CAST(COALESCE(sum(CASE WHEN j.prediction = j.truth THEN 1 ELSE 0 END), 0) AS BIGINT) AS correct, "
    "CASE WHEN count(j.prediction) = 0 THEN 0.0 ELSE sum(CASE WHEN j.prediction = j.truth THEN 1 ELSE 0 END) "
    "/ count(j.prediction) END AS accuracy FROM k LEFT JOIN j USING (model_id) GROUP BY k.model_id"
)

MODEL_AGREEMENT_SQL = (
    f"WITH w AS ({_weights_pivot()}), "
    f"x AS (SELECT *, row_number() OVER () AS __rk FROM exam_landed WHERE {_FINITE}), "
    f"m AS (SELECT x.__rk, w.model_id, w.class, {_MARGIN} AS margin FROM x, w "
    "WHERE w.model_id IN ('exam_lr_v1', 'exam_lr_l2_v2')), "
    "best AS (SELECT __rk, model_id, first(class ORDER BY margin DESC, class ASC) AS prediction FROM m GROUP BY __rk, model_id) "
    "SELECT a.prediction AS prediction_a, b.prediction AS prediction_b, count(*) AS n FROM best a JOIN best b "
    "ON a.__rk = b.__rk AND a.model_id = 'exam_lr_v1' AND b.model_id = 'exam_lr_l2_v2' GROUP BY 1, 2"
)

_V1_WEIGHTS = _weights_pivot("WHERE model_id = 'exam_lr_v1'")

SCORED_BATCH_SQL = (
    f"WITH w AS ({_V1_WEIGHTS}), "
    "x AS (SELECT *, row_number() OVER () AS __rk FROM exam_landed), "
    f"m AS (SELECT x.__rk, w.class, {_MARGIN} AS margin FROM x, w), "
    "e AS (SELECT *, exp(margin - max(margin) OVER (PARTITION BY __rk)) AS ex FROM m), "
    "p AS (SELECT __rk, first(class ORDER BY margin DESC, class ASC) AS prediction, "
    "list(ex ORDER BY class) AS exs, sum(ex) AS total FROM e GROUP BY __rk) "
    f"SELECT x.row_id, CASE WHEN {_FINITE} THEN p.prediction END AS prediction, "
    f"CASE WHEN {_FINITE} THEN list_transform(p.exs, lambda v: v / p.total) END AS probability "
    "FROM x JOIN p USING (__rk)"
)

EXPORTED_WEIGHTS_SQL = "SELECT model_id, class, feature, position, weight FROM model_weights"
CLASS_PROBABILITIES_SQL = (
    f"WITH w AS ({_V1_WEIGHTS}), "
    f"x AS (SELECT *, row_number() OVER () AS __rk FROM exam_landed WHERE {_FINITE}), "
    f"m AS (SELECT x.__rk, x.row_id, w.class, {_MARGIN} AS margin FROM x, w), "
    "e AS (SELECT *, exp(margin - max(margin) OVER (PARTITION BY __rk)) AS ex FROM m) "
    "SELECT row_id, class, ex / sum(ex) OVER (PARTITION BY __rk) AS probability FROM e"
)


def class_probabilities(spark: SparkSession, tables_dir: str, model_id: str = "exam_lr_v1") -> DataFrame:
    """Long form: each scorable landed record's probability of each class of a stored model."""
    return scoring.class_probabilities(_landed(spark, tables_dir), _model(spark, tables_dir, model_id))


def score_landed_batch(spark: SparkSession, tables_dir: str, model_id: str = "exam_lr_v1",
                       output_path: str | None = None) -> DataFrame:
    """row_id, prediction and class probabilities of every landed record;
    the predictions are also written as a headerless CSV folder (replacing
    earlier output) at ``output_path`` or under the shared folder."""
    model = _model(spark, tables_dir, model_id)
    scored = scoring.score_with_probability(_landed(spark, tables_dir), model, keep=["row_id"])
    target = output_path or work_dir(spark, "batch_predictions")
    write_predictions(scored, target)
    log.info("batch predictions written to %s", target)
    return scored


def score_raw_exams(spark: SparkSession, tables_dir: str, model_id: str = "exam_lr_v1") -> DataFrame:
    """Encode and score raw exams in one projection; exam_id kept."""
    model = _model(spark, tables_dir, model_id)
    encoded = encoding.encode_records(read_table(spark, tables_dir, RAW), keep=["exam_id"])
    return encoded.select("exam_id", linear.predict(model).alias("prediction"))


def _encoded_raw_sql() -> dict[str, str]:
    from examflow.spec import EXAM_RECORD
    return {f.name: f"({S.encode_expr(f)})" for f in EXAM_RECORD.fields if f.name in FEATURES}


SCORED_RAW_EXAMS_SQL = score_sql("exam_raw", "exam_lr_v1", "x.exam_id", _encoded_raw_sql())


def predicted_class_shares(spark: SparkSession, tables_dir: str, model_id: str = "exam_lr_v1") -> DataFrame:
    """Share of raw exams a stored model predicts in each class: encode, score, count, divide."""
    scored = score_raw_exams(spark, tables_dir, model_id)
    return summary.class_distribution(scored, "prediction", "prediction")


PREDICTED_CLASS_SHARES_SQL = (
    f"SELECT prediction, count(*) AS n, count(*) / (SELECT count(*) FROM exam_raw) AS share "
    f"FROM ({SCORED_RAW_EXAMS_SQL}) WHERE prediction IS NOT NULL GROUP BY prediction"
)


def holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of every stored model on the landed records it can score
    (non-null target >= 0, all features finite). Two-class models are
    judged against target > 0. The landed table is scanned once for all
    models; one small aggregate gives every model's counts."""
    weights = read_table(spark, tables_dir, WEIGHTS)
    models = load_models(weights, model_ids(weights))
    landed = spread(_landed(spark, tables_dir).where(F.col("target").isNotNull() & (F.col("target") >= 0)),
                    ["row_id"])
    parts = []
    for i in range(0, len(models), 8):  # as many models as one projection's generated code can hold
        group = models[i:i + 8]
        rows = landed.select("target", *[linear.predict(m).alias(f"__p{k}") for k, m in enumerate(group)])
        right = [F.col(f"__p{k}") == ((F.col("target") > 0).cast("int") if tuple(m.classes) == (0, 1)
                                      else F.col("target")) for k, m in enumerate(group)]
        counts = rows.agg(*[F.count(f"__p{k}").alias(f"n{k}") for k in range(len(group))],
                          *[F.count_if(r).alias(f"c{k}") for k, r in enumerate(right)])
        parts.append(counts.select(F.inline(F.array(*[F.struct(
            F.lit(m.model_id).alias("model_id"), F.col(f"n{k}").alias("n"), F.col(f"c{k}").alias("correct"))
            for k, m in enumerate(group)]))))
    return reduce(DataFrame.unionByName, parts).withColumn(
        "accuracy", F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("n")), F.lit(0.0)))


def model_agreement(spark: SparkSession, tables_dir: str, model_a: str = "exam_lr_v1",
                    model_b: str = "exam_lr_l2_v2") -> DataFrame:
    """How two stored models' predictions pair up on the same landed records."""
    return scoring.model_agreement(_landed(spark, tables_dir), _model(spark, tables_dir, model_a),
                                   _model(spark, tables_dir, model_b))


def report_training_metrics(spark: SparkSession, tables_dir: str, model_id: str = "exam_lr_l2_v2",
                            output_path: str | None = None) -> DataFrame:
    """Headline metrics of a stored model on the landed records with a
    target; the confusion matrix and per-class report are written beside
    them (Parquet) under ``output_path`` or the shared folder. The landed
    table is scanned once: everything derives from one small count table."""
    model = _model(spark, tables_dir, model_id)
    rows = (_landed(spark, tables_dir)
            .where(F.col("target").isNotNull() & (F.col("target") >= 0) & linear.features_finite(model)))
    scored = scoring.score(rows, model).select(F.lit(model_id).alias("model_id"), "target", "prediction")
    counts = _small_table(spark, metrics.confusion_counts(scored, ["model_id"]))
    target = output_path or work_dir(spark, "training_metrics")
    metrics.confusion_from_counts(counts, ["model_id"]).write.mode("overwrite").parquet(f"{target}/confusion_matrix")
    metrics.report_from_counts(counts, ["model_id"]).write.mode("overwrite").parquet(f"{target}/report")
    log.info("confusion matrix and report written to %s", target)
    return metrics.metrics_from_counts(counts, ["model_id"]).select(
        "model_id", "n", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1")


def _small_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise an aggregate once, in the shared checkpoint folder, so
    several outputs derive from it without rescanning the input and a lost
    executor does not send them back to the scan."""
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


# ---- model hand-off ----------------------------------------------------------

def export_model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored model rebuilt as a model object and exported back to
    the long weight table (a missing weight is exported as 0)."""
    weights = read_table(spark, tables_dir, WEIGHTS)
    rows = [r for m in load_models(weights) for r in m.to_rows()]
    return spark.createDataFrame(rows, "model_id string, class int, feature string, position int, weight double")


# ---- fitting -----------------------------------------------------------------

def _trainable(spark, tables_dir) -> DataFrame:
    return training.filter_trainable(_landed(spark, tables_dir))


def fit_multinomial_logistic(spark: SparkSession, tables_dir: str, model_id: str = "exam_lr_fit") -> DataFrame:
    """Unpenalised multinomial fit on all trainable rows, as a weight table."""
    model = training.fit_multinomial(_trainable(spark, tables_dir), model_id, max_iter=1000, tol=1e-10)
    return model.to_weights(spark)


def fit_binary_logistic(spark: SparkSession, tables_dir: str, model_id: str = "exam_bin_fit") -> DataFrame:
    """A two-class fit of target > 0 on the trainable rows, as a weight table (class 0 all zero)."""
    model = training.fit_binary(_trainable(spark, tables_dir), model_id, max_iter=1000, tol=1e-12)
    return model.to_weights(spark)


def train_full_model(spark: SparkSession, tables_dir: str, model_id: str = "exam_full_l2", c: float = 1.0,
                     max_iter: int = 1000, output_path: str | None = None) -> DataFrame:
    """L2-penalised multinomial fit on all trainable rows; the weights are
    stored as a table the scoring jobs read."""
    model = training.fit_l2_multinomial(_trainable(spark, tables_dir), model_id, c=c, max_iter=max_iter)
    target = output_path or work_dir(spark, "model_weights")
    model.save(spark, target)
    log.info("model %s stored at %s", model_id, target)
    return model.to_weights(spark)


def train_holdout_model(spark: SparkSession, tables_dir: str, seed: int = 42, model_path: str | None = None,
                        model_id: str = "exam_holdout") -> DataFrame:
    """80/20 keyed split of the trainable rows, an unpenalised multinomial
    fit on the 80%, the holdout accuracy on the 20% (logged), and the Spark
    ML model saved (replacing an earlier one). Returns every trainable row
    with its split and prediction."""
    scored = train_on_landed(_landed(spark, tables_dir), ["row_id"], model_path or work_dir(spark, "holdout_model"),
                             model_id, seed)
    return scored.where(F.col("split").isNotNull())


def train_on_landed(landed: DataFrame, keys: list[str], model_path: str, model_id: str = "exam_holdout",
                    seed: int = 42) -> DataFrame:
    """Trains on landed records that ``keys`` identify, such as ``row_id`` or
    ``partition`` and ``offset``. Saves the Spark ML model at ``model_path``,
    replacing an earlier one, and scores every record with the saved copy.
    Returns the keys, ``split`` (null for rows left out of training),
    ``target`` and ``prediction``; accuracy and counts go to the log."""
    split = training.split_column(F.concat_ws(":", *keys), (0.8, 0.2), seed)
    rows = landed.withColumn("split", F.when(training.trainable_condition(), split))
    training.fit_logistic(rows.where(F.col("split") == training.TRAIN), family="multinomial").write().overwrite().save(
        model_path)
    model = LinearModel.load_spark(model_path, model_id)
    out = rows.select(*keys, "split", "target", linear.predict(model).alias("prediction"))
    n = out.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.avg(
        (F.col("prediction") == F.col("target")).cast("double")).alias("accuracy")).collect()
    parts = {r["split"]: r for r in n}
    log.info("rows left out of training: %d; holdout accuracy %s; model saved to %s",
             parts[None]["n"] if None in parts else 0,
             parts[training.TEST]["accuracy"] if training.TEST in parts else None, model_path)
    return out


def encode_json_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """row_id and the JSON message text of each landed record (null fields
    left out, so an all-null record gives ``{}``)."""
    from examflow.functions.payloads import json_payload
    return _landed(spark, tables_dir).select("row_id", json_payload().alias("payload"))
