"""Measures and roundings shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_true(flag) -> Column:
    """Rows whose flag is true; a null flag counts as false."""
    return F.count_if(F.coalesce(_col(flag), F.lit(False)))


def rate_half_up(part, whole, places: int = 4) -> Column:
    """part / whole rounded half up from the exact fraction; null when whole is 0 or null.

    Both counts are cast to decimals so the division is exact to 18 places
    before rounding, rather than rounding a binary double.
    """
    fraction = F.try_divide(_col(part).cast("decimal(20,0)"), _col(whole).cast("decimal(20,0)"))
    return F.round(fraction, places).cast("double")


def merged_mean(total: str, count: str) -> Column:
    """Mean over several groups from each group's sum and count; null without any value."""
    return F.try_divide(F.sum(total), F.sum(count))


def merged_sum(totals: DataFrame, total: str) -> Column:
    """Sum over several groups' sums, in the type that one sum over all rows has."""
    return F.sum(total).cast(totals.schema[total].dataType)


def round_half_even(x, places: int = 2) -> Column:
    """Display rounding: half to even on the double value."""
    return F.bround(_col(x), places)


def delta_from_previous(current, previous) -> Column:
    """current minus previous, reading a missing previous value as 0."""
    return _col(current) - F.coalesce(_col(previous), F.lit(0))


def exact_sum(money) -> Column:
    """Exact decimal sum (widened by Spark); null when every value is null."""
    return F.sum(_col(money))
