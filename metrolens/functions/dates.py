"""Parse and normalize the source feeds' date formats. A month is represented by the date of its first day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrolens.functions.text import matches, trimmed

MONTH_PATTERN = "0[1-9]|1[0-2]"

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = f"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}"
_SLASH_DATE_PATTERN = f"[0-9]{{1,2}}/[0-9]{{1,2}}/(?:{_YEAR_PATTERN}|[0-9]{{2}})"
# Two-digit years at or above this pivot map to the 1900s, as in POSIX.
_CENTURY_PIVOT = "69"


def starts_with_date(text: Column) -> Column:
    """Return whether ``text`` starts with a valid ``YYYY-MM-DD`` date."""
    date_prefix = F.substring(text, 1, 10)
    return (
        matches(date_prefix, _ISO_DATE_PATTERN)
        & date_prefix.try_cast("date").isNotNull()
    )


def month_from_iso(text: Column) -> Column:
    """Parse the month from a ``YYYY-MM`` prefix, ignoring any trailing characters."""
    year_month = F.substring(text, 1, 7)
    return F.when(
        matches(year_month, f"{_YEAR_PATTERN}-(?:{MONTH_PATTERN})"),
        year_month.try_cast("date"),
    )


def _normalize_date_string(text: Column) -> Column:
    year = F.substring_index(text, "/", -1)
    century = (
        F.when(F.length(year) == 4, "")
        .when(year >= _CENTURY_PIVOT, "19")
        .otherwise("20")
    )
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    normalized = F.concat(century, year, F.lit("-"), month_and_day)
    return F.when(matches(text, _SLASH_DATE_PATTERN), normalized).when(
        matches(text, _ISO_DATE_PATTERN), text
    )


def parse_period_date(text: Column) -> Column:
    """Parse an ``M/D/YYYY``, ``M/D/YY`` (1969 to 2068) or ``YYYY-MM-DD`` date, ignoring surrounding whitespace."""
    # Padding is rare and trimming is slow, so trim only as a fallback when the raw value does not match.
    return F.coalesce(
        _normalize_date_string(text), _normalize_date_string(trimmed(text))
    ).try_cast("date")


def _make_month_start(year: Column, month_str: Column) -> Column:
    return F.make_date(
        year,
        F.when(matches(month_str, MONTH_PATTERN), month_str.try_cast("int")),
        F.lit(1),
    )


def month_from_period(year: Column, period: Column) -> Column:
    """Parse a labor period code ``M01`` to ``M12`` as a month. Others, such as the annual ``M13``, yield null."""
    return F.when(
        period.startswith("M"), _make_month_start(year, F.substr(period, F.lit(2)))
    )


def month_from_survey(survey_date: Column, year: Column) -> Column:
    """Parse the month from a permit record's ``YYYYMM`` date, using the file's year instead of the record's."""
    return _make_month_start(year, F.substr(survey_date, F.lit(5)))


def year_start(year: Column) -> Column:
    """Return January 1 of ``year``."""
    return F.make_date(year, F.lit(1), F.lit(1))


def month_index(month: Column) -> Column:
    """Return a sequential calendar month index for computing ranges and differences."""
    return F.year(month) * 12 + F.month(month)
