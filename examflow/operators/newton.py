"""Fits multinomial logistic models exactly, many at once, by Newton's method.

Each pass over the data yields, for every model still moving, the loss, its
gradient and its matrix of second derivatives, summed inside the tasks. Only
these sums, whose size depends on classes and features, reach the Spark driver,
which solves for the next weights. A handful of passes fits all penalties and
folds of a cross-validation together.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.operators.layout import persisted

FOLD = "fold"
#: Tasks whose sums the Spark driver adds up itself; more are added up in tasks first.
DIRECT_SUMS = 32


@dataclass
class Fit:
    """One model: minimises the mean loss of the rows outside ``fold`` plus
    ``penalty`` / 2 times the squared weights, intercepts left out. Weights are
    one row per class, the intercept first; with ``reference``, class 0 keeps
    zeros, which makes the others unique. ``held_loss`` and ``held_correct`` are
    sums over the ``held`` rows of the fold."""

    penalty: float = 0.0
    fold: int | None = None
    reference: bool = False
    weights: np.ndarray = field(default=None, repr=False)
    covariance: np.ndarray | None = field(default=None, repr=False)
    loss: float = np.nan
    rows: int = 0
    held: int = 0
    held_loss: float = 0.0
    held_correct: int = 0


def softmax_sums(x: np.ndarray, y: np.ndarray, used: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
    """Sums over rows ``x`` (a 1 first) of classes ``y``: loss, gradient and
    second derivatives by the weights for those ``used``, and loss and right
    predictions of the others."""
    margins = x @ weights.T
    margins -= margins.max(1, keepdims=True)
    shares = np.exp(margins)
    total = shares.sum(1, keepdims=True)
    loss = np.log(total[:, 0]) - margins[np.arange(len(y)), y]
    right = margins.argmax(1) == y
    shares = shares[used] / total[used]
    classes, width, inner = len(weights), x.shape[1], x[used]
    gradient = shares.T @ inner
    np.subtract.at(gradient, y[used], inner)
    second = np.zeros((classes, width, classes, width))
    for k in range(classes):
        for m in range(k, classes):
            factor = shares[:, k] * ((k == m) - shares[:, m])
            second[k, :, m, :] = second[m, :, k, :] = (inner * factor[:, None]).T @ inner
    return {"rows": np.float64(used.sum()), "loss": loss[used].sum(), "gradient": gradient, "second": second,
            "held": np.float64((~used).sum()), "held_loss": loss[~used].sum(), "held_correct": np.float64(right[~used].sum())}


def add_sums(a: list[dict] | None, b: list[dict]) -> list[dict]:
    return b if a is None else [{name: x[name] + y[name] for name in x} for x, y in zip(a, b, strict=True)]


def summed(df: DataFrame, columns: list[str], label: str, each: list[tuple[int | None, np.ndarray]]) -> list[dict] | None:
    """``softmax_sums`` of all rows for each pair of left-out fold and weights."""
    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                x = np.column_stack([np.ones(part.num_rows), *[part.column(c).to_numpy(zero_copy_only=False) for c in columns]])
                y, fold = (part.column(c).to_numpy(zero_copy_only=False) for c in (label, FOLD))
                found = add_sums(found, [softmax_sums(x, y, fold != (-1 if out is None else out), w) for out, w in each])
        if found:
            yield pa.RecordBatch.from_pydict({"sums": [pickle.dumps(found)]})

    def total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            for part in batch.column(0):
                found = add_sums(found, pickle.loads(part.as_py()))
        if found:
            yield pa.RecordBatch.from_pydict({"sums": [pickle.dumps(found)]})
    parts = df.select(*columns, label, FOLD).mapInArrow(partial, "sums binary")
    if df.rdd.getNumPartitions() > DIRECT_SUMS:
        parts = parts.repartition(DIRECT_SUMS).mapInArrow(total, "sums binary")
    found = None
    for row in parts.collect():  # at most DIRECT_SUMS rows
        found = add_sums(found, pickle.loads(row[0]))
    return found


def fit_exactly(df: DataFrame, fits: list[Fit], features: list[str], label: str, classes: int,
                fold: str | None = None, most_passes: int = 40, tolerance: float = 1e-13) -> list[Fit]:
    """Fills in the weights and figures of ``fits`` for ``df``, whose features
    are finite and whose label is 0 to ``classes`` - 1. ``fold`` names the
    column that folds go by. A model stops when its next step would lower the
    mean loss by less than ``tolerance``, and takes that step; its figures are
    those just before. A step that raises the loss is halved.

    ``covariance`` belongs to the maximum likelihood: the inverse of the total
    loss's second derivatives by the free weights, class by class."""
    data = df.select(*[F.col(c).cast("double").alias(c) for c in features], F.col(label).cast("int").alias(label),
                     (F.col(fold) if fold else F.lit(0)).cast("int").alias(FOLD))
    with persisted(data) as data:
        spread = data.agg(*[f(c) for c in features for f in (F.avg, F.stddev_pop)]).first()
        if spread[0] is None:
            raise ValueError("no rows to fit")
        centre, scale = np.array(spread[::2], float), np.array(spread[1::2], float)
        scale[scale == 0] = 1.0
        scaled = data.select(*[((F.col(c) - float(m)) / float(s)).alias(c) for c, m, s in zip(
            features, centre, scale, strict=True)], label, FOLD)
        width = len(features) + 1
        # Raw weights are back @ scaled ones: w / scale, and the intercept takes up the centre.
        back = np.diag(np.concatenate([[1.0], 1 / scale]))
        back[0, 1:] = -centre / scale
        now = [np.zeros((classes, width)) for _ in fits]
        best: list[tuple[float, np.ndarray, np.ndarray] | None] = [None] * len(fits)  # loss, weights, step from there
        moving = list(range(len(fits)))
        for _ in range(most_passes):
            found = summed(scaled, features, label, [(fits[i].fold, now[i]) for i in moving])
            left = []
            for i, sums in zip(moving, found, strict=True):
                fit, rows = fits[i], max(1.0, sums["rows"])
                ridge = np.tile(np.concatenate([[0.0], fit.penalty / scale**2]), classes)
                w = now[i].ravel()
                loss = sums["loss"] / rows + (ridge * w * w).sum() / 2
                if best[i] is not None and loss > best[i][0] + 1e-12 and np.abs(best[i][2]).max() > 1e-12:
                    best[i] = (best[i][0], best[i][1], best[i][2] / 2)
                    now[i] = best[i][1] + best[i][2]
                    left.append(i)
                    continue
                free = np.arange(width if fit.reference else 0, classes * width)
                second = (sums["second"].reshape(classes * width, -1) / rows + np.diag(ridge))[np.ix_(free, free)]
                gradient = (sums["gradient"].ravel() / rows + ridge * w)[free]
                # Adding one number to all intercepts changes nothing: least squares takes the shortest step.
                step = np.zeros(classes * width)
                step[free] = -np.linalg.lstsq(second, gradient, rcond=1e-13)[0]
                fit.loss, fit.rows, fit.held = float(loss), int(sums["rows"]), int(sums["held"])
                fit.held_loss, fit.held_correct = float(sums["held_loss"]), int(sums["held_correct"])
                fit.weights = (now[i] + step.reshape(classes, width)) @ back.T
                if -gradient @ step[free] / 2 < tolerance:
                    if fit.reference and not fit.penalty:
                        whole = np.kron(np.eye(classes - 1), back)
                        fit.covariance = whole @ np.linalg.pinv(second * rows, rcond=1e-13, hermitian=True) @ whole.T
                    continue
                best[i] = (loss, now[i], step.reshape(classes, width))
                now[i] = now[i] + best[i][2]
                left.append(i)
            moving = left
            if not moving:
                break
    return fits
