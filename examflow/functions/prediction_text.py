"""Reading a predicted class back from one line of a prediction log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINE_TRIM = " \t\r"
# A whole, non-negative decimal number: digits with an optional all-zero fraction.
_WHOLE_NUMBER = r"^[0-9]+(\.0*)?$"


def clean_line(text: Column) -> Column:
    """The line trimmed of spaces, tabs and carriage returns."""
    return F.btrim(text, F.lit(_LINE_TRIM))


def is_header_line(text: Column) -> Column:
    """True for the header line ``prediction`` (any case)."""
    return F.lower(clean_line(text)) == F.lit("prediction")


def line_class(text: Column) -> Column:
    """The class a log line holds (``1``, ``1.0``, `` 1 ``, ``1\\r``), else null."""
    t = clean_line(text)
    whole = F.regexp_extract(t, r"^([0-9]+)", 1)
    return F.when(t.rlike(_WHOLE_NUMBER), whole.try_cast("int"))


def whole_class(prediction: Column) -> Column:
    """A stored numeric prediction as its class when it is a whole number >= 0."""
    d = prediction.cast("double")
    return F.when(
        d.isNotNull() & ~F.isnan(d) & (d >= 0) & (d == F.floor(d)) & (d < F.lit(2.0**31)),
        d.cast("int"),
    )
