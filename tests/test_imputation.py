"""Filled gaps against known distributions and the likelihood itself. All numbers are drawn for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from examflow.operators.imputation import fill_gaps, fit_normal
from examflow.plans.fitting import MEASUREMENTS, impute_missing_measurements

MEAN = np.array([50.0, 0.2, -3.0])
COVARIANCE = np.array([[100.0, 0.8, 6.0], [0.8, 0.01, 0.03], [6.0, 0.03, 1.0]])


def gapped(n, seed=1):
    draw = np.random.default_rng(seed)
    x = draw.multivariate_normal(MEAN, COVARIANCE, n)
    seen = np.where(draw.random(x.shape) < [0.3, 0.5, 0.1], np.nan, x)
    return x, seen


def likelihood(seen, mean, covariance):
    total = 0.0
    for row in seen:
        here = ~np.isnan(row)
        if here.any():
            part, rest = covariance[np.ix_(here, here)], row[here] - mean[here]
            total -= np.linalg.slogdet(part)[1] + rest @ np.linalg.solve(part, rest)
    return total


def test_the_fit_is_a_maximum_of_the_likelihood():
    _, seen = gapped(400)
    seen = (seen - MEAN) / np.sqrt(np.diag(COVARIANCE))
    patterns = []
    for mask in np.unique(~np.isnan(seen), axis=0):
        rows = np.nan_to_num(seen[(~np.isnan(seen) == mask).all(1)])
        patterns.append((mask, len(rows), rows.sum(0), rows.T @ rows))
    mean, covariance = fit_normal(patterns)
    best, draw = likelihood(seen, mean, covariance), np.random.default_rng(2)
    for _ in range(60):
        change = draw.normal(size=(3, 3)) * 0.01
        assert likelihood(seen, mean + change[0], covariance + change @ change.T) < best
        assert likelihood(seen, mean, covariance + (change + change.T) / 9) < best


def test_filled_values_are_the_expected_ones(spark):
    x, seen = gapped(20_000)
    rows = [(i, *[None if np.isnan(v) else float(v) for v in row]) for i, row in enumerate(seen)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    got = fill_gaps(df, {c: F.col(c) for c in "abc"}, ["id"]).orderBy("id").collect()
    assert len(got) == len(rows)
    for row, given in zip(got[:500], seen, strict=False):
        here = ~np.isnan(given)
        assert row["imputed"] == [c for c, h in zip("abc", here, strict=True) if not h]
        expected = MEAN.copy()
        if here.any():
            expected = MEAN + COVARIANCE[:, here] @ np.linalg.solve(COVARIANCE[np.ix_(here, here)], given[here] - MEAN[here])
        assert (np.abs(np.array(row[1:4]) - expected) < 0.06 * np.sqrt(np.diag(COVARIANCE))).all()


def test_empty_tables_and_empty_columns(spark):
    none = spark.createDataFrame([], "id long, a double, b double")
    assert fill_gaps(none, {c: F.col(c) for c in "ab"}, ["id"]).count() == 0
    with pytest.raises(ValueError):
        fill_gaps(spark.createDataFrame([(1, 2.0, None)], none.schema), {c: F.col(c) for c in "ab"}, ["id"])


def test_job_over_the_raw_exams(spark, tables_dir):
    got = impute_missing_measurements(spark, tables_dir)
    raw = spark.read.parquet(f"{tables_dir}/exam_raw.parquet")
    assert got.count() == raw.count()
    assert got.where(" or ".join(f"{c} is null or isnan({c})" for c in MEASUREMENTS)).count() == 0
    assert got.where("array_contains(imputed, 'ca')").count() >= raw.where("ca is null").count()
