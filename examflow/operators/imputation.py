"""Fills gaps in measurements with the values to expect from the others.

The measurements are taken as draws from one normal distribution. Its mean and
covariance come from expectation-maximisation, which needs of the rows only
their count, sums and products for each pattern of gaps. One pass gathers these,
so the steps that follow do not read the data again.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: There are two to the power of this many patterns of gaps at most.
MOST_COLUMNS = 12


def _given(mean: np.ndarray, covariance: np.ndarray, here: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and constants that give the expected missing values from the present ones."""
    weights = covariance[np.ix_(~here, here)] @ np.linalg.pinv(covariance[np.ix_(here, here)], hermitian=True)
    return weights, mean[~here] - weights @ mean[here]


def fit_normal(patterns: list[tuple[np.ndarray, float, np.ndarray, np.ndarray]], most_steps: int = 20_000,
               tolerance: float = 1e-9) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance under which the present values are likeliest. Each
    pattern has a mask of the columns that are present, its number of rows, and
    their sums and sums of products. Columns should be scaled to about 1."""
    width = len(patterns[0][0])
    total = sum(n for _, n, _, _ in patterns)
    counts = sum(here * n for here, n, _, _ in patterns)
    if not counts.all():
        raise ValueError("a column without any value cannot be filled")
    mean = sum(sums for _, _, sums, _ in patterns) / counts
    covariance = np.diag(np.maximum(sum(np.diag(products) for *_, products in patterns) / counts - mean**2, 1e-12))
    for _ in range(most_steps):
        first, second = np.zeros(width), np.zeros((width, width))
        for here, n, sums, products in patterns:
            weights, constant = _given(mean, covariance, here)
            # A full row is fill @ present values + shift; the unexplained part adds to the products.
            fill, shift = np.zeros((width, here.sum())), np.zeros(width)
            fill[here], fill[~here], shift[~here] = np.eye(here.sum()), weights, constant
            known = fill @ sums[here]
            first += known + n * shift
            second += (fill @ products[np.ix_(here, here)] @ fill.T + np.outer(known, shift) + np.outer(shift, known)
                       + n * np.outer(shift, shift))
            rest = covariance[np.ix_(~here, ~here)] - weights @ covariance[np.ix_(here, ~here)]
            second[np.ix_(~here, ~here)] += n * rest
        new_mean = first / total
        new_covariance = second / total - np.outer(new_mean, new_mean)
        moved = max(np.abs(new_mean - mean).max(), np.abs(new_covariance - covariance).max())
        mean, covariance = new_mean, new_covariance
        if moved < tolerance:
            break
    return mean, covariance


def fill_gaps(df: DataFrame, values: dict[str, Column], keep: list[str]) -> DataFrame:
    """``keep`` columns, the measurements ``values`` (null where missing) with
    each gap filled by its expected value given the row's other measurements,
    and ``imputed``, the sorted names of the filled ones.

    Rows count as often as they occur. An empty table gives no rows; a column
    without any value is an error."""
    names = list(values)
    if len(names) > MOST_COLUMNS:
        raise ValueError(f"more than {MOST_COLUMNS} columns")
    rows = df.select(*keep, *[v.cast("double").alias(c) for c, v in values.items()])
    spread = rows.agg(*[f(c) for c in names for f in (F.avg, F.stddev_pop)]).first()
    centre = np.array([x or 0.0 for x in spread[::2]])
    scale = np.array([x or 1.0 for x in spread[1::2]])
    pattern = sum((F.when(F.col(c).isNotNull(), 1 << i).otherwise(0) for i, c in enumerate(names)), F.lit(0))
    scaled = [F.coalesce((F.col(c) - float(m)) / float(s), F.lit(0.0)) for c, m, s in zip(names, centre, scale, strict=True)]
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    work = rows.select(*keep, *names, pattern.alias("__pattern"), *[x.alias(f"__{i}") for i, x in enumerate(scaled)])
    found = []
    for row in work.groupBy("__pattern").agg(F.count(F.lit(1)), *[F.sum(f"__{i}") for i in range(len(names))], *[
            F.sum(F.col(f"__{i}") * F.col(f"__{j}")) for i, j in pairs]).collect():  # one row per pattern
        products = np.zeros((len(names),) * 2)
        for (i, j), value in zip(pairs, row[2 + len(names) :], strict=True):
            products[i, j] = products[j, i] = value
        here = np.array([row[0] >> i & 1 for i in range(len(names))], bool)
        found.append((here, float(row[1]), np.array(row[2 : 2 + len(names)]), products))
    formulas = []
    if found:
        mean, covariance = fit_normal(found)
        for here, *_ in found:
            weights, constant = _given(mean, covariance, here)
            table = np.zeros((len(names), 1 + len(names)))  # per column: a constant, then weights of the present ones
            table[~here, 0] = constant
            table[np.ix_(~here, np.append(False, here))] = weights
            table = table * scale[:, None]
            table[:, 0] += centre
            formulas.append((int((here << np.arange(len(names))).sum()), table.tolist()))
    small = df.sparkSession.createDataFrame(formulas, "__pattern int, __formula array<array<double>>")
    filled = [F.coalesce(F.col(c), sum((F.col("__formula")[k][1 + i] * F.col(f"__{i}") for i in range(len(names))),
                                       F.col("__formula")[k][0])).alias(c) for k, c in enumerate(names)]
    gaps = F.array_sort(F.array_compact(F.array(*[F.when(F.col(c).isNull(), c) for c in names])))
    return work.join(F.broadcast(small), "__pattern").select(*keep, *filled, gaps.alias("imputed"))
