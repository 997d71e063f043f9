"""Drift and ranking quality against direct counts over small made-up tables."""

import itertools
import math
import random

import pytest

from examflow.operators.comparison import feature_distances, ranking_quality
from examflow.operators.models import LinearModel
from examflow.operators.ranges import running_totals
from examflow.operators.scoring import class_probabilities
from examflow.plans.monitoring import feature_drift, rank_quality_by_class

INF = math.inf


def largest_gap(a, b):
    if not a or not b:
        return None
    return max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})


def present(values):
    return [v for v in values if v is not None and not math.isnan(v)]


def test_running_totals_over_many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keep the ranges apart
    try:
        draw = random.Random(1)
        rows = [(k, float(v), draw.randrange(9)) for k in "ab" for v in draw.sample(range(1000), 300)]
        df = spark.createDataFrame(rows, "k string, v double, n long")
        got = {(r["k"], r["v"]): r["n_upto"] for r in running_totals(df, ["k"], "v", ["n"]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == {(k, v): sum(n for j, w, n in rows if j == k and w <= v) for k, v, _ in rows}


def test_distances_equal_direct_counts(spark):
    draw = random.Random(2)
    values = [None, math.nan, -INF, INF, 0.0, -0.0, -1.0, 2.5, 3.0, 7.0]
    landed = [(draw.choice(values), draw.choice(values[4:]), None) for _ in range(90)]
    arriving = [(draw.choice(values), draw.choice(values[:7]), 1.0) for _ in range(70)]
    names = ["a", "b", "c"]
    sides = [spark.createDataFrame(rows, "a double, b double, c double") for rows in (landed, arriving)]
    for one, two, rows, others in ((*sides, landed, arriving), (*sides[::-1], arriving, landed)):
        got = {r["feature"]: tuple(r)[1:] for r in feature_distances(one, two, names).collect()}
        for i, name in enumerate(names):
            a, b = present([r[i] for r in rows]), present([r[i] for r in others])
            assert got[name][:2] == (len(a), len(b))
            assert got[name][2] == pytest.approx(largest_gap(a, b), abs=1e-12)
    doubled = sides[0].union(sides[0])
    assert {r["distance"] for r in feature_distances(sides[0], doubled, ["a", "b"]).collect()} == {0.0}


def test_auc_equals_the_count_of_all_pairs(spark):
    model = LinearModel("m", (0, 1, 2), (0.0, 0.3, -0.2), ((0.0,), (0.5,), (-0.7,)), ("x",))
    draw = random.Random(3)
    rows = [(draw.choice([0.0, 1.0, 1.0, 2.0, -3.0]), draw.choice([0, 1, 1])) for _ in range(60)]
    df = spark.createDataFrame([*rows, (None, 1), (1.0, None), (INF, 0), (1.0, -1)], "x double, target int")
    got = {r["class"]: tuple(r)[1:] for r in ranking_quality(df, model).collect()}
    scored = class_probabilities(spark.createDataFrame([(float(x), x) for x in {r[0] for r in rows}], "x double, id double"),
                                 model, "id").collect()
    p = {(r["id"], r["class"]): round(r["probability"], 9) for r in scored}
    for k in (0, 1):
        yes, no = [p[x, k] for x, y in rows if y == k], [p[x, k] for x, y in rows if y != k]
        won = sum((a > b) + (a == b) / 2 for a, b in itertools.product(yes, no))
        assert got[k] == (len(yes), len(no), pytest.approx(won / (len(yes) * len(no))))
    assert got[2] == (0, 60, None)


def test_jobs_over_the_tables(spark, tables_dir):
    drift = {r["feature"]: r for r in feature_drift(spark, tables_dir).collect()}
    assert len(drift) == 13 and all(0 <= r["distance"] <= 1 for r in drift.values())
    ranks = rank_quality_by_class(spark, tables_dir).collect()
    assert [r["class"] for r in sorted(ranks, key=lambda r: r["class"])] == list(range(5))
    assert len({r["positives"] + r["negatives"] for r in ranks}) == 1
