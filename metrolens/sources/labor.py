"""Parse the labor feeds: tab-separated metro series and the national unemployment download."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.functions.dates import (
    month_from_iso,
    month_from_period,
    starts_with_date,
)
from metrolens.functions.numbers import round_half_even
from metrolens.functions.text import (
    is_blank,
    matches_padded,
    parse_number,
    strip_metro_suffix,
    trimmed,
)
from metrolens.operators.geography import (
    NATION_GEO_ID,
    remap_geo_ids,
    restrict_to_metros,
)
from metrolens.operators.panel import METRO_MONTH, filter_min_year
from metrolens.operators.rows import add_constant_columns, with_column_evaluated_once
from metrolens.runtime import broadcast_if_small
from metrolens.sources.lines import MAX_BROADCAST_FILES

# Series id codes: seasonal adjustment (third character) and measure (last two characters).
UNADJUSTED, ADJUSTED = "U", "S"
RATE, UNEMPLOYED, LABOR_FORCE = "03", "04", "06"

_FIELDS = ("series_id", "year", "period", "value", "footnotes")
HEADERS = (*_FIELDS[:-1], "footnote_codes")
_MISSING_FOOTNOTES_PLACEHOLDER = "n/a"
_YEAR_PATTERN = "(?:19|20)[0-9]{2}"


def _split_fields(lines: DataFrame) -> DataFrame:
    return with_column_evaluated_once(
        lines, "fields", F.split("line_text", "\t", len(_FIELDS))
    )


def _field(name: str) -> Column:
    return F.get("fields", _FIELDS.index(name))


def _is_record() -> Column:
    return (F.size("fields") >= len(_FIELDS) - 1) & matches_padded(
        _field("year"), _YEAR_PATTERN
    )


def header_positions(file_headers: Column) -> Column:
    """Return the zero-based index of each of ``HEADERS`` in ``file_headers``, or -1 where it is missing."""
    return F.array(
        *[F.array_position(file_headers, name).cast("int") - 1 for name in HEADERS]
    )


def to_canonical_line(fields: Column, positions: Column) -> Column:
    """Rebuild a line in canonical order from its file's ``header_positions``; null if a required field is missing."""
    *required_fields, footnotes = [
        F.get(fields, positions[index]) for index in range(len(HEADERS))
    ]
    # The last source field may contain extra tabs, which must not shift the other fields after reordering.
    line = F.concat_ws(
        "\t",
        *[F.replace(field, F.lit("\t"), F.lit(" ")) for field in required_fields],
        footnotes,
    )
    return F.when(reduce(and_, map(F.isnotnull, required_fields)), line)


def normalize_field_order(lines: DataFrame) -> DataFrame:
    """Rewrite lines in canonical order for files whose header has the required fields in nonstandard positions.

    In those files, lines with too few fields have their tabs replaced by spaces so they cannot be parsed as records.
    """
    header_line = F.replace(F.min_by("line_text", "line_no"), F.lit("\ufeff"))
    headers = F.transform(F.split(header_line, "\t"), trimmed).alias("headings")
    files = (
        lines.filter(~is_blank(F.col("line_text"))).groupBy("file_path").agg(headers)
    )
    required = F.lit(list(HEADERS[:-1]))
    nonstandard_files = files.filter(
        (F.size(F.array_except(required, "headings")) == 0)
        & (F.slice("headings", 1, 4) != required)
    )
    reordered = to_canonical_line(
        F.split("line_text", F.lit("\t"), F.size("headings")), F.col("places")
    )
    normalized_text = F.when(
        F.col("headings").isNotNull(),
        F.coalesce(reordered, F.translate("line_text", "\t", " ")),
    )
    layouts = nonstandard_files.withColumn(
        "places", header_positions(F.col("headings"))
    )
    joined = lines.join(
        broadcast_if_small(layouts, MAX_BROADCAST_FILES), "file_path", "left"
    )
    return joined.withColumn(
        "line_text", F.coalesce(normalized_text, "line_text")
    ).select(*lines.columns)


def is_record(line: Column) -> Column:
    """Check whether a line in canonical field order is a labor record, without splitting it."""
    return line.rlike(rf"\A[^\t]*+\t[ \r\n]*+{_YEAR_PATTERN}[ \r\n]*+\t[^\t]*+\t")


def value_field(record: Column) -> Column:
    """Extract the raw value field from a record in canonical field order."""
    return F.substring_index(
        F.substring_index(record, "\t", _FIELDS.index("value") + 1), "\t", -1
    )


def filter_lines_by_measure(lines: DataFrame, measure: str = RATE) -> DataFrame:
    """Filter raw lines to one measure before splitting them, which drops three in four lines."""
    return lines.filter(
        trimmed(F.substring_index("line_text", "\t", 1)).endswith(measure)
    )


def filter_short_lines(lines: DataFrame) -> DataFrame:
    """Filter raw lines to those with missing fields before splitting them, which drops nearly all lines."""
    return lines.filter(
        F.substring_index("line_text", "\t", len(_FIELDS) - 1) == F.col("line_text")
    )


def series_geo_id(series_id: Column) -> Column:
    """Extract the area code (characters 8 to 12) from a series id such as ``LAUMT482642000000003``."""
    return F.substring(series_id, 8, 5)


def repair_short_rows(split_lines: DataFrame) -> DataFrame:
    """Add ``footnotes`` to split lines. Rows missing this last field get a placeholder and are flagged ``repaired``."""
    return split_lines.withColumns(
        {
            "footnotes": F.coalesce(
                trimmed(_field("footnotes")), F.lit(_MISSING_FOOTNOTES_PLACEHOLDER)
            ),
            "repaired": F.size("fields") < len(_FIELDS),
        }
    )


def labor_records(lines: DataFrame) -> DataFrame:
    """Parse lines with at least four fields and a plausible year into typed rows. Supports streaming DataFrames."""
    records = repair_short_rows(_split_fields(lines).filter(_is_record())).withColumn(
        "year", _field("year").try_cast("int")
    )
    for name in ("series_id", "period"):
        records = with_column_evaluated_once(records, name, trimmed(_field(name)))
    return records.select(
        *[name for name in lines.columns if name != "line_text"],
        "series_id",
        F.substring("series_id", 3, 1).alias("seasonal_code"),
        F.substring("series_id", 6, 2).alias("state_code"),
        series_geo_id(F.col("series_id")).alias("area_code"),
        F.right("series_id", F.lit(2)).alias("measure_code"),
        "year",
        "period",
        month_from_period(F.col("year"), F.col("period")).alias("month"),
        parse_number(_field("value")).alias("amount"),
        "footnotes",
        "repaired",
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are not records, headers or blank."""
    is_header = trimmed(_field("series_id")) == "series_id"
    return (
        _split_fields(lines)
        .filter(~(_is_record() | is_header | is_blank(F.col("line_text"))))
        .drop("fields")
    )


def in_series(measure: str = RATE, seasonal: str = UNADJUSTED) -> Column:
    """Return a predicate matching records with the given measure and seasonal adjustment codes."""
    return (F.col("measure_code") == measure) & (F.col("seasonal_code") == seasonal)


def filter_labor_series(
    records: DataFrame, measure: str = RATE, seasonal: str = UNADJUSTED
) -> DataFrame:
    """Filter records to one series type, by default the unadjusted unemployment rate."""
    return records.filter(in_series(measure, seasonal))


def monthly_records(records: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Filter records to calendar months and add the canonical area code as ``geo_id``."""
    return remap_geo_ids(
        records.filter(F.col("month").isNotNull()),
        crosswalk,
        "labor",
        source="area_code",
    )


def latest_record(condition: Column, *columns: str) -> Column:
    """Return an aggregate expression for the latest record matching ``condition``, as a struct.

    Records are ordered by file path and line number, so the result is independent of arrival order.
    """
    return F.max(F.when(condition, F.struct("file_path", "line_no", *columns)))


def latest_amount(condition: Column) -> Column:
    """Return an aggregate expression for the amount of the latest record matching ``condition``, even if null."""
    return latest_record(condition, "amount")["amount"]


def current_rates(rates: DataFrame) -> DataFrame:
    """Deduplicate monthly rate records to the latest revision per metro-month, then drop null rates."""
    latest_rate = latest_amount(F.lit(True)).alias("unemployment_rate")
    return (
        rates.groupBy(*METRO_MONTH)
        .agg(latest_rate)
        .filter(F.col("unemployment_rate").isNotNull())
    )


def national_observations(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse the lines of the national download that start with a date, skipping any preamble or other text."""
    text = F.col("line_text")
    amount = parse_number(F.get(F.split(text, ","), 1)).alias("amount")
    return lines.filter(starts_with_date(text)).select(
        *passthrough_columns, "line_no", month_from_iso(text).alias("month"), amount
    )


def union_national(rates: DataFrame, observations: DataFrame) -> DataFrame:
    """Union metro and national rates, rounding the national rates to two decimal places."""
    national_rates = observations.select(
        "month", round_half_even(F.col("amount")).alias("unemployment_rate")
    )
    metro_rates = rates.select(*METRO_MONTH, F.col("amount").alias("unemployment_rate"))
    return metro_rates.unionByName(
        add_constant_columns(national_rates, geo_id=NATION_GEO_ID)
    )


def unemployment_panel(
    rates: DataFrame, observations: DataFrame, metros: DataFrame, min_year: int
) -> DataFrame:
    """Return all monthly rates for the listed ids, including revisions. ``min_year`` does not apply to national rates."""
    combined = union_national(filter_min_year(rates, min_year), observations)
    short_names = metros.withColumn("geo_name", strip_metro_suffix(F.col("geo_name")))
    named_rates = restrict_to_metros(combined, short_names, take_name=True)
    return named_rates.select(*METRO_MONTH, "geo_name", "unemployment_rate")
