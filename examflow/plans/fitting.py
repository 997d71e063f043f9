"""Jobs around fitting the exam classifier: filling gaps in its data, choosing
its penalty, and errors of its weights."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.functions.cleaning import is_finite
from examflow.operators.imputation import fill_gaps
from examflow.operators.layout import spread
from examflow.operators.models import INTERCEPT
from examflow.operators.newton import Fit, fit_exactly
from examflow.operators.training import filter_trainable
from examflow.sources.tables import read_table
from examflow.spec import FEATURES, LABEL

#: Classes of the exam label: 0 to 4.
CLASSES = 5


#: Raw measurements, and whether a number at or below zero means that it was not taken.
MEASUREMENTS = {"age": True, "trestbps": True, "chol": True, "thalch": True, "oldpeak": False, "ca": False}


def impute_missing_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw exam's six measurements, gaps filled with the values to expect from the others."""
    def taken(name: str, positive: bool) -> Column:
        value = F.col(name).cast("double")
        usable = is_finite(value) & value.between(-(2.0**31), 2.0**31 - 1)
        return F.when(usable & (value > 0) if positive else usable, value)
    return fill_gaps(read_table(spark, tables_dir, "exam_raw"), {c: taken(c, p) for c, p in MEASUREMENTS.items()}, ["exam_id"])


def labelled_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records with finite features and a label of 0 to 4."""
    return spread(filter_trainable(read_table(spark, tables_dir, "exam_landed")).where(F.col(LABEL) < CLASSES))


def cross_validate_penalty(spark: SparkSession, tables_dir: str, penalties: tuple[float, ...] = (0.001, 0.01, 0.1, 1.0),
                           folds: int = 5) -> DataFrame:
    """Mean log loss and accuracy on records that each model has not seen, per
    penalty; the lowest loss is ``best``. A record's fold follows from its id."""
    fits = [Fit(penalty=float(p), fold=k) for p in penalties for k in range(folds)]
    rows = labelled_records(spark, tables_dir).withColumn("part", F.pmod("row_id", F.lit(folds)))
    fit_exactly(rows, fits, FEATURES, LABEL, CLASSES, fold="part")
    found = []
    for p in penalties:
        own = [f for f in fits if f.penalty == p]
        n = max(1, sum(f.held for f in own))
        found.append((float(p), sum(f.held_loss for f in own) / n, sum(f.held_correct for f in own) / n))
    best = min(found, key=lambda r: (r[1], r[0]))[0]
    return spark.createDataFrame([(*r, r[0] == best) for r in found],
                                 "penalty double, log_loss double, accuracy double, best boolean")


def coefficient_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each weight of the classifier fitted without a penalty (class 0 is the
    reference), its standard error, and how many errors it is from zero."""
    fit = fit_exactly(labelled_records(spark, tables_dir), [Fit(reference=True)], FEATURES, LABEL, CLASSES)[0]
    if fit.covariance is None:
        raise ValueError("the likelihood has no finite maximum")
    errors = np.sqrt(np.diag(fit.covariance)).reshape(CLASSES - 1, -1)
    rows = [(k, name, at, float(fit.weights[k, at]), float(errors[k - 1, at]), float(fit.weights[k, at] / errors[k - 1, at]))
            for k in range(1, CLASSES) for at, name in enumerate([INTERCEPT, *FEATURES])]
    return spark.createDataFrame(rows, "class int, feature string, position int, weight double, std_error double, z double")
