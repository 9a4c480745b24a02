"""Parse counts, numbers, prices and names from raw feed strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRO_SUFFIX = " Metropolitan Statistical Area"

_WHITESPACE_CHARS = " \t\r\n"
_PADDING_PATTERN = r"[ \t\r\n]*"
_COUNT_PATTERN = "[0-9]{1,12}"
_UNSIGNED_DECIMAL_PATTERN = rf"{_COUNT_PATTERN}(?:\.[0-9]+)?"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks from ``text``."""
    # Plain trim is much cheaper per character, so use it first on the feeds' long runs of spaces.
    return F.btrim(F.trim(text), F.lit(_WHITESPACE_CHARS))


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def matches_padded(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches a regular expression, ignoring surrounding whitespace."""
    return matches(text, f"{_PADDING_PATTERN}(?:{pattern}){_PADDING_PATTERN}")


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or whitespace-only."""
    return text.isNull() | matches(text, _PADDING_PATTERN)


def parse_count(text: Column) -> Column:
    """Parse one to twelve digits as a bigint, ignoring surrounding whitespace."""
    return F.when(matches_padded(text, _COUNT_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse an optionally padded decimal such as ``-4.25`` as a double. Exponents and ``NaN`` yield null."""
    return F.when(
        matches_padded(text, f"-?{_UNSIGNED_DECIMAL_PATTERN}"), text.try_cast("double")
    )


def parse_money(text: Column) -> Column:
    """Parse a price such as ``$1,250K`` or ``$265.5K`` as whole dollars, truncating any cents."""
    cleaned = F.replace(F.replace(trimmed(text), F.lit("$")), F.lit(","))
    # Decimal arithmetic keeps the K scaling exact; digits past the third decimal place cannot affect whole dollars.
    amount = F.regexp_extract(
        cleaned, rf"\A(?={_UNSIGNED_DECIMAL_PATTERN}K?\z)[0-9]+(?:\.[0-9]{{1,3}})?", 0
    )
    dollars = (
        amount.try_cast("decimal(15,3)")
        * F.when(cleaned.endswith("K"), 1000).otherwise(1)
    ).cast("bigint")
    # Fast path: most prices are whole thousands and can skip the parsing above.
    thousands = F.substr(text, F.lit(2), F.length(text) - 2).try_cast("bigint")
    return F.when(matches(text, rf"\${_COUNT_PATTERN}K"), thousands * 1000).otherwise(
        dollars
    )


def strip_metro_suffix(name: Column) -> Column:
    """Remove ``METRO_SUFFIX`` from a metro name, leaving other suffixes intact."""
    return F.replace(name, F.lit(METRO_SUFFIX))
