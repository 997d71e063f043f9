"""Linear multiclass scoring as plain column expressions.

A model's weights become literals, so margins, the arg-max class and the
softmax are evaluated inside whole-stage codegen with no Python worker and
no shuffle: scoring is a narrow projection over any number of rows. Each
margin expression is referenced once, so the generated code grows linearly
with classes x features.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import Column
from pyspark.sql import functions as F

from examflow.functions.cleaning import is_finite

if TYPE_CHECKING:
    from examflow.operators.models import LinearModel


def _xs(model: "LinearModel", features: list[Column] | None) -> list[Column]:
    return features if features is not None else [F.col(f) for f in model.features]


def margins(model: "LinearModel", features: list[Column] | None = None) -> list[Column]:
    """margin_k = b_k + w_k1*x_1 + ... + w_kF*x_F, summed left to right."""
    xs = [x.cast("double") for x in _xs(model, features)]
    out = []
    for b, ws in zip(model.intercepts, model.weights):
        m = F.lit(float(b))
        for w, x in zip(ws, xs):
            m = m + F.lit(float(w)) * x
        out.append(m)
    return out


def features_finite(model: "LinearModel", features: list[Column] | None = None) -> Column:
    """True when every feature is non-null and finite."""
    ok = F.lit(True)
    for x in _xs(model, features):
        ok = ok & is_finite(x)
    return ok


def argmax_class(model: "LinearModel", margin_cols: list[Column]) -> Column:
    """The class of the largest margin, the lowest class on ties: the max of
    (margin, -class) pairs, compared field by field."""
    pairs = [F.struct(m.alias("m"), F.lit(-int(c)).alias("c")) for m, c in zip(margin_cols, model.classes)]
    return -F.array_max(F.array(*pairs)).getField("c")


def predict(model: "LinearModel", features: list[Column] | None = None) -> Column:
    """The class of the largest margin (the lowest class on ties); null when
    any feature is null, NaN or infinite."""
    return F.when(features_finite(model, features), argmax_class(model, margins(model, features)))


def softmax(margin_array: Column) -> Column:
    """exp(m_k) / sum_j exp(m_j), shifted by the largest margin for
    stability. Expects a column reference (evaluated once upstream)."""
    top = F.array_max(margin_array)
    ex = F.transform(margin_array, lambda m: F.exp(m - top))
    return F.transform(ex, lambda e: e / F.aggregate(ex, F.lit(0.0), lambda a, v: a + v))
