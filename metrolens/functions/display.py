"""Display formatting for reports. Apply these last, since they convert numbers to strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrolens.functions.numbers import (
    finite,
    floor_double,
    floor_to_places,
    round_half_even,
)

# One required decimal place plus enough optional ones to format any double without rounding.
_DECIMAL_FORMAT = "0.0" + "#" * 339
_GROUPED_INTEGER_FORMAT = "#,##0"


def _format_finite(x: Column, pattern: str) -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    return F.call_function("format_number", finite(x) + 0.0, F.lit(pattern))


def format_percent(x: Column, from_fraction: bool = False) -> Column:
    """Format ``x`` as a percentage with as few decimal places as needed, but at least one: ``55.0%``, ``-0.25%``.

    With ``from_fraction``, ``x`` is first multiplied by 100 and rounded to two decimal places.
    """
    percent = round_half_even(x * 100) if from_fraction else x
    return F.concat(_format_finite(percent, _DECIMAL_FORMAT), F.lit("%"))


def format_signed_change(fraction: Column) -> Column:
    """Format a fractional change as a percentage with up to two decimal places: -0.012345 becomes ``-1.23%``.

    Positive changes are floored. Negative changes are floored to three places, then truncated to two.
    """
    percent = fraction * 100
    negative_percent = -floor_double(-floor_double(percent * 1000) / 10) / 100
    return format_percent(
        F.when(fraction > 0, floor_to_places(percent, 2)).otherwise(negative_percent)
    )


def format_currency(x: Column) -> Column:
    """Format ``x`` as whole dollars with thousands separators, rounding half to even: ``$61,234``."""
    return F.concat(F.lit("$"), _format_finite(F.rint(x), _GROUPED_INTEGER_FORMAT))
