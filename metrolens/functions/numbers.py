"""Floating-point arithmetic helpers. Published figures depend on the exact order of operations."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every double at or above this magnitude is an integer.
_INTEGRAL_DOUBLE_THRESHOLD = float(2**52)


def finite(x: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(x) < float("inf"), x)


def positive_or_null(x: Column) -> Column:
    """Return ``x`` if it is positive, otherwise null."""
    return F.when(x > 0, x)


def clamp(x: Column, low: float, high: float) -> Column:
    """Clamp ``x`` to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(x < low, low).when(x > high, high).otherwise(x)


def floor_double(x: Column) -> Column:
    """Return the floor as a double. Spark's ``floor`` returns a bigint, which overflows for large values."""
    return F.when(
        F.abs(x) < _INTEGRAL_DOUBLE_THRESHOLD, F.floor(x).cast("double")
    ).otherwise(x)


def round_half_even(x: Column, places: int = 2) -> Column:
    """Round half to even by scaling in binary floating point. Unlike with ``bround``, 1.015 becomes 1.01."""
    scale = float(10**places)
    return F.rint(x * scale) / scale


def floor_to_places(x: Column, places: int) -> Column:
    """Round toward negative infinity at ``places`` decimal places: 8.184 to one place becomes 8.1."""
    scale = float(10**places)
    return floor_double(x * scale) / scale


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places, or null if ``total`` is zero."""
    return round_half_even(F.try_divide(part, total) * 100)


def row_total(column_names: Iterable[str]) -> Column:
    """Sum the given columns row-wise, treating null as zero."""
    return reduce(operator.add, (F.coalesce(name, F.lit(0)) for name in column_names))


def array_median(values: Column) -> Column:
    """Return the median of a small sorted array, averaging the two middle values if its length is even."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2
