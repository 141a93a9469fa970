"""Exact sums and half-up rounding for money and energy.

Stored amounts are doubles with two decimals. Summing doubles drifts in the
last place and rounding a double ties differently across engines, so amounts
are summed as decimals and rounded half up in decimal before turning back
into doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,10)"


def exact(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(EXACT)


def exact_sum(col: Column | str) -> Column:
    """Sum of the non-null values as a decimal; 0 when there are none."""
    return F.coalesce(F.sum(exact(col)), F.lit(0).cast(EXACT))


def round_half_up(col: Column, places: int = 2) -> Column:
    """Round a decimal half up and return a double."""
    return F.round(col.cast(EXACT), places).cast("double")


def quotient_half_up(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """numerator / denominator rounded half up once, in whole numbers; null when the denominator is 0.

    The numerator may have up to 20 digits before the point and 10 after it.
    """
    top = F.abs(numerator.cast("decimal(30,10)")) * F.lit(2 * 10**places).cast("decimal(6,0)")
    bottom = F.nullif(denominator.cast("decimal(18,0)"), F.lit(0).cast("decimal(18,0)"))
    whole = F.call_function("div", top + bottom, bottom * F.lit(2).cast("decimal(1,0)"))
    return F.when(numerator < 0, -whole).otherwise(whole) / F.lit(10.0**places)


def ratio_pct(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """100 * numerator / denominator of two counts, rounded half up; 0 when the denominator is 0."""
    return F.coalesce(quotient_half_up(100 * numerator, denominator, places), F.lit(0.0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))
