"""Display text for shares and summary lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_20 = float(2 ** 20)
_TWO_62 = float(2 ** 62)


def round_scaled_half_even(d: Column, digits: int = 2) -> Column:
    """round(d * 10^digits) as a bigint, computed on the exact binary value
    of the double ``d`` (0 <= d < 2^20) with exact ties to even.

    Spark's ``bround`` rounds the shortest decimal text of a double, so
    2.675 (stored as 2.67499999...) would round up; here the double is
    split exactly into hi + lo, scaled to the integer d * 2^62 in decimal
    arithmetic, and divided with integer remainder."""
    d = d.cast("double")
    hi_int = F.floor(d * F.lit(_TWO_20))
    lo = d - hi_int.cast("double") / F.lit(_TWO_20)
    lo_int = F.floor(lo * F.lit(_TWO_62))
    scaled = (hi_int.cast("decimal(38,0)") * F.lit(2 ** 42).cast("decimal(38,0)")
              + lo_int.cast("decimal(38,0)"))
    num = scaled * F.lit(10 ** digits).cast("decimal(38,0)")
    den = F.lit(2 ** 62).cast("decimal(38,0)")
    q = F.floor(num / den)
    r = num - q.cast("decimal(38,0)") * den
    twice = r * F.lit(2).cast("decimal(38,0)")
    up = (twice > den) | ((twice == den) & (q % 2 == 1))
    exact = q + F.when(up, 1).otherwise(0)
    # Below 2^-10 the value times 10^digits is under 0.1 for digits <= 2.
    return F.when(d < F.lit(2.0 ** -10), F.lit(0).cast("bigint")).otherwise(exact.cast("bigint"))


def format_fixed(d: Column, digits: int = 2) -> Column:
    """A non-negative double as text with exactly ``digits`` decimals,
    rounded to nearest on its stored value, exact ties to even."""
    q = round_scaled_half_even(d, digits)
    scale = 10 ** digits
    whole = F.floor(q / F.lit(scale)).cast("bigint").cast("string")
    frac = F.lpad((q % F.lit(scale)).cast("string"), digits, "0")
    return F.concat(whole, F.lit("."), frac) if digits > 0 else whole


def format_percent(ratio: Column, digits: int = 2) -> Column:
    """``100 * ratio`` with exactly ``digits`` decimals and a ``%`` sign
    (1/32 -> ``3.12%``, 0.4 -> ``40.00%``)."""
    return F.concat(format_fixed(ratio.cast("double") * F.lit(100.0), digits), F.lit("%"))


def class_share_line(cls: Column, n: Column, share: Column, digits: int = 2) -> Column:
    """``Class k: n (p%)``: k and n as plain integers, p as in format_percent."""
    return F.concat(
        F.lit("Class "), cls.cast("bigint").cast("string"), F.lit(": "),
        n.cast("bigint").cast("string"), F.lit(" ("), format_percent(share, digits), F.lit(")"),
    )
