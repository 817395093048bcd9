"""Exact rounding of count ratios.

Shares and metrics of counts are ratios of integers, so they can be rounded
exactly in integer arithmetic instead of through a binary double, where a
value such as 0.81995 may sit just below or above the half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quotient(num: Column, den: Column) -> Column:
    """The whole part of num / den; a decimal division would round it first. Null when den is 0."""
    return F.call_function("div", num, F.nullif(den, F.lit(0)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ratio_half_up(num: Column, den: Column, places: int, scale: int = 1) -> Column:
    """round(scale * num / den, places), halves away from zero, 0 when den is 0.

    Counts are non-negative, so half up and half away from zero agree.
    """
    factor = scale * 10**places
    n = num.cast("decimal(38,0)") * F.lit(2 * factor)
    d = den.cast("decimal(38,0)")
    q = _quotient(n + d, d * F.lit(2))
    return F.when(d == 0, F.lit(0.0)).otherwise(q.cast("double") / F.lit(float(10**places)))


def ratio_half_even(num: Column, den: Column, places: int, scale: int = 1) -> Column:
    """round(scale * num / den, places), halves to even, 0 when den is 0."""
    factor = scale * 10**places
    n = num.cast("decimal(38,0)") * F.lit(factor)
    d = den.cast("decimal(38,0)")
    q = _quotient(n, d)
    r2 = (n - q * d) * F.lit(2)
    rounded = (
        F.when(r2 > d, q + 1)
        .when((r2 == d) & (F.pmod(q, F.lit(2)) == 1), q + 1)
        .otherwise(q)
    )
    return F.when(d == 0, F.lit(0.0)).otherwise(rounded.cast("double") / F.lit(float(10**places)))
