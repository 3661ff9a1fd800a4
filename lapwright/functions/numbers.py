"""Decimal-exact arithmetic on doubles.

Timing values have three decimal places, so their means often fall exactly on a rounding tie, where
the order in which partitions are summed would determine the last digit. Scaled to thousandths, the
values are integers, which doubles add exactly up to 2**53. Sums are therefore independent of
partitioning, mergeable, and eligible for hash aggregation. Beyond that limit they lose precision
gradually, whereas integer types would overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, rint, signum, sqrt, try_divide, when

# Larger than the floating-point error in a scaled timing value, but far smaller than any real difference.
_ROUNDING_EPSILON = 1e-9


def round_to_integer(value: Column) -> Column:
    """Round to the nearest integer as a double, with ties rounded away from zero."""
    return rint(value + signum(value) * _ROUNDING_EPSILON) + 0.0


def round_half_up(value: Column, decimal_places: int) -> Column:
    """Round to `decimal_places`, allowing for floating-point error, with ties rounded away from zero."""
    scale = 10.0**decimal_places
    return round_to_integer(value * scale) / scale


def to_thousandths(value: Column) -> Column:
    """Multiply `value` by 1,000 and remove floating-point error. Higher-precision input keeps a fractional part."""
    return rint(value * 1e9) / 1e6


def exact_sum(value: Column) -> Column:
    """Aggregate function: return the sum in thousandths."""
    return F.sum(to_thousandths(value))


def exact_square_sum(value: Column) -> Column:
    """Aggregate function: return the sum of squares of the values scaled to thousandths."""
    return F.sum(to_thousandths(value) * to_thousandths(value))


def mean_from_sum(total: Column, count: Column) -> Column:
    """Compute the mean from an `exact_sum` and a count, or null if there are no values."""
    return try_divide(total, count * 1e3)


def exact_mean(value: Column) -> Column:
    """Aggregate function: return a mean that is independent of row order."""
    return mean_from_sum(exact_sum(value), F.count(value))


def stddev_from_sums(total: Column, sum_of_squares: Column, count: Column) -> Column:
    """Compute the sample standard deviation from the two exact sums, or null for fewer than two values.

    The sum of squares is centred on the integer nearest the mean to avoid catastrophic cancellation.
    """
    rounded_mean = rint(try_divide(total, count))
    residual = total - rounded_mean * count
    squared_deviations = (
        sum_of_squares
        - rounded_mean * (total + residual)
        - try_divide(residual * residual, count)
    )
    return when(
        count > 1, sqrt(greatest(squared_deviations, lit(0.0)) / (count - 1)) / 1e3
    )
