"""Exact logistic fits against plain NumPy on a small made-up table."""

import numpy as np
import pytest

from examflow.operators.newton import Fit, fit_exactly
from examflow.operators.training import fit_multinomial
from examflow.plans.fitting import coefficient_errors, cross_validate_penalty, labelled_records

NAMES = ["a", "b"]


def table(spark, times=1, shift=0.0):
    draw = np.random.default_rng(6)
    x = np.column_stack([draw.normal(300, 80, 600), draw.normal(0, 0.1, 600)])
    margins = np.column_stack([np.zeros(600), x[:, 0] / 90 - 3, x[:, 1] * 9 - 0.5])
    y = (margins + draw.gumbel(size=margins.shape)).argmax(1)
    rows = [(i, float(a) + shift, float(b), int(c)) for i, (a, b, c) in enumerate(zip(*x.T, y, strict=True))] * times
    return spark.createDataFrame(rows, "row_id long, a double, b double, target int"), x, y


def shares(x, w):
    e = np.exp(np.column_stack([np.ones(len(x)), x]) @ w.T)
    return e / e.sum(1, keepdims=True)


def gradient(x, y, w, penalty):
    wide = np.column_stack([np.ones(len(x)), x])
    own = (shares(x, w) - np.eye(3)[y]).T @ wide / len(x)
    return own + penalty * w * [0, 1, 1]


def test_folds_and_penalties_fitted_together_are_each_exact(spark):
    df, x, y = table(spark)
    fits = [Fit(penalty=p, fold=k) for p in (1e-4, 0.1) for k in (0, 1, 2)]
    fit_exactly(df.withColumn("part", df.row_id % 3), fits, NAMES, "target", 3, fold="part")
    for fit in fits:
        out = np.arange(600) % 3 == fit.fold
        assert np.abs(gradient(x[~out], y[~out], fit.weights, fit.penalty)).max() < 1e-6
        p = shares(x[out], fit.weights)
        assert fit.held == 200 and fit.held_loss == pytest.approx(-np.log(p[np.arange(200), y[out]]).sum(), rel=1e-6)
        assert fit.held_correct == (p.argmax(1) == y[out]).sum()


def test_errors_come_from_the_inverse_information(spark):
    df, x, y = table(spark)
    fit = fit_exactly(df, [Fit(reference=True)], NAMES, "target", 3)[0]
    assert not fit.weights[0].any() and np.abs(gradient(x, y, fit.weights, 0)).max() < 1e-6
    wide, p = np.column_stack([np.ones(600), x]), shares(x, fit.weights)[:, 1:]
    information = np.block([[(wide * (p[:, k] * ((k == m) - p[:, m]))[:, None]).T @ wide for m in (0, 1)] for k in (0, 1)])
    assert np.allclose(fit.covariance, np.linalg.inv(information), rtol=1e-4)
    twice = fit_exactly(table(spark, times=2)[0], [Fit(reference=True)], NAMES, "target", 3)[0]
    assert np.allclose(twice.weights, fit.weights, rtol=1e-6) and np.allclose(twice.covariance * 2, fit.covariance, rtol=1e-5)
    moved = fit_exactly(table(spark, shift=50.0)[0], [Fit(reference=True)], NAMES, "target", 3)[0]
    assert np.allclose(moved.weights[:, 1:], fit.weights[:, 1:], rtol=1e-6)


def test_no_rows_cannot_be_fitted(spark):
    with pytest.raises(ValueError):
        fit_exactly(table(spark)[0].limit(0), [Fit()], NAMES, "target", 3)


def test_jobs_over_the_landed_records(spark, tables_dir):
    found = cross_validate_penalty(spark, tables_dir, penalties=(0.01, 1.0)).collect()
    assert [r["best"] for r in found] == [True, False] and found[0]["log_loss"] < found[1]["log_loss"] < np.log(5)
    errors = {(r["class"], r["feature"]): r for r in coefficient_errors(spark, tables_dir).collect()}
    model = fit_multinomial(labelled_records(spark, tables_dir), "m", tol=1e-10)
    assert len(errors) == 56
    for (k, name), r in errors.items():  # Spark ML stops a little before the maximum
        w = [b if name == "intercept" else ws[model.features.index(name)] for b, ws in zip(model.intercepts, model.weights)]
        assert abs(w[k] - w[0] - r["weight"]) < 0.02 * r["std_error"]
