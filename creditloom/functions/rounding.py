"""Ratios of counts, rounded with integer arithmetic so that ties are detected exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_divide(numerator: Column, denominator: Column) -> tuple[Column, Column]:
    divisor = F.when(denominator > 0, denominator)
    remainder = F.pmod(numerator, divisor)
    return F.call_function("div", numerator - remainder, divisor), remainder


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Return the ratio rounded half to even to an integer, or null if the denominator is zero."""
    quotient, remainder = _floor_divide(numerator, denominator)
    return quotient + (2 * remainder + F.pmod(quotient, F.lit(2)) > denominator).cast(
        "bigint"
    )


def basis_points(count: Column, total: Column) -> Column:
    """Return ``count / total`` in integer basis points, rounded half to even."""
    return divide_half_even(count.cast("bigint") * 10_000, total)


def percent_half_even(count: Column, total: Column) -> Column:
    """Return the exact percentage rounded half to even to two decimal places."""
    return basis_points(count, total) / 100


def percent_half_up(count: Column, total: Column) -> Column:
    """Return the exact percentage rounded half up to two decimal places."""
    quotient, remainder = _floor_divide(count.cast("bigint") * 10_000, total)
    return (quotient + (2 * remainder >= total).cast("bigint")) / 100


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or 0 where it is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
