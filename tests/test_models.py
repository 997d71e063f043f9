"""Linear models: weight-table round trip, scoring against Spark ML,
probabilities, and fits checked against their optimality conditions."""

import numpy as np
from pyspark.sql import functions as F

from examflow.functions import linear
from examflow.operators import scoring, training
from examflow.operators.models import LinearModel, load_models
from examflow.spec import FEATURES


def weights(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/model_weights.parquet")


def test_export_round_trip(spark, tables_dir):
    w = weights(spark, tables_dir)
    rows = [r for m in load_models(w) for r in m.to_rows()]
    assert sorted(rows) == sorted(tuple(r) for r in w.select("model_id", "class", "feature", "position", "weight").collect())
    again = [r for m in load_models(spark.createDataFrame(rows, w.schema)) for r in m.to_rows()]
    assert sorted(again) == sorted(rows)


def test_missing_weight_is_zero():
    m = LinearModel.from_rows("m", [{"class": 0, "feature": "intercept", "weight": 1.0},
                                    {"class": 1, "feature": "age", "weight": 2.0}])
    assert m.intercepts == (1.0, 0.0) and m.weights[1][0] == 2.0 and m.weights[0][0] == 0.0


def test_binary_model_predicts_positive_margin(spark, tables_dir):
    m = LinearModel.from_weights(weights(spark, tables_dir), "exam_bin_v1")
    landed = spark.read.parquet(f"{tables_dir}/exam_landed.parquet").where(linear.features_finite(m))
    margin = linear.margins(m)[1]
    bad = scoring.score(landed, m).where((F.col("prediction") == 1) != (margin > 0)).count()
    assert bad == 0


def test_probabilities_sum_to_one_and_agree(spark, tables_dir):
    m = LinearModel.from_weights(weights(spark, tables_dir), "exam_lr_v1")
    landed = spark.read.parquet(f"{tables_dir}/exam_landed.parquet")
    wide = scoring.score_with_probability(landed, m, ["row_id"]).where(F.col("prediction").isNotNull())
    total = F.aggregate("probability", F.lit(0.0), lambda a, p: a + p)
    assert wide.agg(F.max(F.abs(total - 1))).first()[0] < 1e-9
    long_rows = scoring.class_probabilities(landed, m).count()
    assert long_rows == wide.count() * len(m.classes)
    disagree = wide.where(F.array_position("probability", F.array_max("probability")) - 1 != F.col("prediction")).count()
    assert disagree == 0


def test_expression_scoring_matches_spark_ml(spark, tables_dir):
    data = training.filter_trainable(spark.read.parquet(f"{tables_dir}/exam_landed.parquet"))
    spark_model = training.fit_logistic(data, max_iter=20)
    ours = LinearModel.from_spark(spark_model, "fit")
    vec = training.assemble_vectors(data.select("row_id", *FEATURES))
    theirs = spark_model.transform(vec).select("row_id", F.col("prediction").cast("int").alias("p"))
    mine = scoring.score(data, ours).select("row_id", F.col("prediction").alias("q"))
    joined = theirs.join(mine, "row_id")
    assert joined.count() > 0 and joined.where(F.col("p") != F.col("q")).count() == 0


def _nll_grad(X, y, B, W, reg=0.0):
    Z = X @ W.T + B
    Z -= Z.max(axis=1, keepdims=True)
    P = np.exp(Z)
    P /= P.sum(axis=1, keepdims=True)
    Y = np.eye(W.shape[0])[y]
    n = len(y)
    return (P - Y).T @ X / n + reg * W, (P - Y).sum(axis=0) / n


def test_l2_fit_is_stationary(spark, tables_dir):
    data = training.filter_trainable(spark.read.parquet(f"{tables_dir}/exam_landed.parquet"))
    m = training.fit_l2_multinomial(data, "l2", c=1.0, max_iter=1000)
    pdf = data.select(*FEATURES, "target").toPandas()
    X, y = pdf[FEATURES].to_numpy(float), pdf["target"].to_numpy(int)
    gW, gB = _nll_grad(X, y, np.array(m.intercepts), np.array(m.weights), reg=1.0 / len(y))
    assert np.abs(gW).max() < 1e-4 and np.abs(gB).max() < 1e-4


def test_holdout_split_is_keyed_and_balanced(spark, tables_dir):
    landed = spark.read.parquet(f"{tables_dir}/exam_landed.parquet")
    a = training.split_train_test(landed).select("row_id", "split")
    b = training.split_train_test(landed.repartition(7)).select("row_id", "split")
    assert sorted(a.collect()) == sorted(b.collect())
    n = a.count()
    share = a.where(F.col("split") == "train").count() / n
    assert abs(share - 0.8) <= 4 * (0.16 / n) ** 0.5


def _landed_arrays(spark, tables_dir):
    data = training.filter_trainable(spark.read.parquet(f"{tables_dir}/exam_landed.parquet"))
    pdf = data.select(*FEATURES, "target").toPandas()
    return data, pdf[FEATURES].to_numpy(float), pdf["target"].to_numpy(int)


def test_unpenalised_multinomial_fit_is_stationary(spark, tables_dir):
    data, X, y = _landed_arrays(spark, tables_dir)
    from examflow.plans.records import fit_multinomial_logistic
    w = fit_multinomial_logistic(spark, tables_dir).collect()
    m = LinearModel.from_rows("fit", w)
    gW, gB = _nll_grad(X, y, np.array(m.intercepts), np.array(m.weights))
    # Gradient scaled by feature spread: a stationary point of the mean NLL.
    assert np.abs(gW * X.std(axis=0)).max() < 1e-3 and np.abs(gB).max() < 1e-3


def test_binary_fit_is_stationary(spark, tables_dir):
    data, X, y = _landed_arrays(spark, tables_dir)
    from examflow.plans.records import fit_binary_logistic
    m = LinearModel.from_rows("bin", fit_binary_logistic(spark, tables_dir).collect())
    assert m.classes == (0, 1) and all(v == 0.0 for v in m.weights[0]) and m.intercepts[0] == 0.0
    z = X @ np.array(m.weights[1]) + m.intercepts[1]
    p = 1 / (1 + np.exp(-z))
    yb = (y > 0).astype(float)
    g = np.concatenate([[np.mean(p - yb)], (p - yb) @ X / len(yb)])
    assert np.abs(g[1:] * X.std(axis=0)).max() < 1e-4 and abs(g[0]) < 1e-4


def test_saved_spark_model_reloads(spark, tables_dir):
    import tempfile
    data = training.filter_trainable(spark.read.parquet(f"{tables_dir}/exam_landed.parquet"))
    fitted = training.fit_logistic(data, max_iter=10)
    path = tempfile.mkdtemp(prefix="run-") + "/model"
    fitted.write().overwrite().save(path)
    fitted.write().overwrite().save(path)
    again = LinearModel.load_spark(path, "m")
    assert again == LinearModel.from_spark(fitted, "m")


def test_holdout_predictions_match_exact_maximiser(spark, tables_dir):
    from examflow.plans.records import train_holdout_model
    out = train_holdout_model(spark, tables_dir).cache()
    landed = training.filter_trainable(spark.read.parquet(f"{tables_dir}/exam_landed.parquet"))
    train_ids = out.where(F.col("split") == "train").select("row_id")
    exact = LinearModel.from_spark(
        training.fit_logistic(landed.join(train_ids.distinct(), "row_id", "left_semi"), max_iter=5000, tol=1e-14), "e")
    test = out.where(F.col("split") == "test")
    mine = {r["row_id"]: r["prediction"] for r in test.collect()}
    theirs = {r["row_id"]: r["prediction"] for r in
              scoring.score(landed.join(test.select("row_id").distinct(), "row_id", "left_semi"), exact).collect()}
    agree = sum(1 for k in mine if mine[k] == theirs[k]) / len(mine)
    assert agree >= 0.99
    n = out.count()
    assert abs(train_ids.count() / n - 0.8) <= 4 * (0.16 / n) ** 0.5


def test_many_models_score_in_groups(spark, tables_dir):
    w = weights(spark, tables_dir)
    base = load_models(w)
    models = [LinearModel(f"{m.model_id}_{i}", m.classes, m.intercepts, m.weights) for i in range(4) for m in base]
    landed = spark.read.parquet(f"{tables_dir}/exam_landed.parquet")
    grouped = scoring.score_many(landed, models, ["row_id"], per_scan=5)
    assert grouped.count() == landed.count() * len(models)
    one = scoring.score(landed, base[0]).where(F.col("prediction").isNotNull()).count()
    assert grouped.where((F.col("model_id") == f"{base[0].model_id}_3") & F.col("prediction").isNotNull()).count() == one


def test_keyless_split_is_disjoint_and_complete(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    out = training.split_train_test(df, key_col=None).collect()
    assert len(out) == 2000 and len({r["k"] for r in out}) == 2000
    assert {r["split"] for r in out} == {"train", "test"}


def test_load_needs_a_model_id_when_several_are_saved(spark, tables_dir):
    import tempfile
    import pytest
    path = tempfile.mkdtemp(prefix="run-") + "/models"
    weights(spark, tables_dir).write.parquet(path)
    with pytest.raises(ValueError):
        LinearModel.load(spark, path)
    m = LinearModel.load(spark, path, "exam_bin_v1")
    assert m.classes == (0, 1)
