"""Arithmetic on measures that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, least, lit, log1p, signum, when

# Absolute tolerance for comparing monetary amounts.
HALF_CENT = 0.005

# Relative tolerance for order-dependent floating-point error when summing billions of doubles.
_SUM_RELATIVE_TOLERANCE = 1e-11


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def amounts_match(
    left: Column, right: Column, tolerance: Column | float = HALF_CENT
) -> Column:
    """Check equality within ``tolerance``. NaN matches only NaN, and null matches only null."""
    return left.eqNullSafe(right) | coalesce(
        F.abs(left - right) <= tolerance, lit(False)
    )


def sums_match(left: Column, right: Column) -> Column:
    """Compare large sums with ``amounts_match``, allowing for error due to summation order."""
    rounding_tolerance = least(F.abs(left), F.abs(right)) * _SUM_RELATIVE_TOLERANCE
    return amounts_match(left, right, HALF_CENT + rounding_tolerance)


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count``, rounded half up to two decimal places.

    The total is cast to a decimal with scale 6 before dividing. This removes accumulated
    floating-point error, so ties round up regardless of summation order. NaN and sums that
    overflow the decimal type fall back to double division.
    """
    decimal_mean = F.round(total.try_cast("decimal(28, 6)") / count, 2)
    return coalesce(decimal_mean.cast("double"), F.round(total / count, 2))


def log_bucket(value: Column, bands_per_doubling: int) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing for finite values."""
    return floor(
        signum(value) * log1p(F.abs(value)) * (bands_per_doubling / math.log(2))
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Nulls are preserved, and NaN becomes ``high``."""
    return when(value < low, low).when(value > high, high).otherwise(value)
