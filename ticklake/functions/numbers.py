"""Numeric predicates and helpers. Spark sorts NaN above infinity, so ``> 0`` alone is true for both."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, get, log, log1p, shiftright, signum, when

INFINITY = float("inf")


def is_positive(number: Column | str) -> Column:
    """Check whether ``number`` is finite and positive; never true for null, NaN or infinity."""
    number = col(number) if isinstance(number, str) else number
    return (number > 0) & (number < INFINITY)


def safe_log(number: Column | str) -> Column:
    """Return the natural logarithm of a finite positive number, otherwise null."""
    return when(is_positive(number), log(number))


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array (the mean of the middle two for an even size), or null if empty."""
    size = F.size(values)
    lower = get(values, shiftright(size - 1, 1))
    upper = get(values, shiftright(size, 1))
    return lower / 2 + upper / 2


def magnitude_band(number: Column, bands_per_e: int = 64) -> Column:
    """Map a finite ``number`` to a monotonically non-decreasing integer band on a signed log scale.

    Doubles span fewer than 100,000 such bands, so the bands split any ordering by value into a
    bounded number of ranges without sampling the data.
    """
    return floor(signum(number) * log1p(F.abs(number)) * bands_per_e)


def clamp(number: Column, limit: float) -> Column:
    """Clamp ``number`` between ``-limit`` and ``limit``, preserving nulls."""
    return when(number > limit, limit).when(number < -limit, -limit).otherwise(number)
