"""Parse building permit files: comma-separated text with two header rows and no fixed column order."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.functions.dates import MONTH_PATTERN, month_from_survey, year_start
from metrolens.functions.text import is_blank, matches, parse_count, trimmed
from metrolens.operators.geography import remap_geo_ids
from metrolens.operators.rows import top_n_per_group, with_column_evaluated_once
from metrolens.operators.skew import prepare_skew_lookup
from metrolens.runtime import broadcast_if_small
from metrolens.schemas import PERMIT_COLUMNS
from metrolens.sources.lines import MAX_BROADCAST_FILES

MONTHLY, ANNUAL = "monthly", "annual"
ALL_YEARS, NO_YEARS = None, range(0)
# Partition columns of the ingested permit lines table.
PERIOD_PARTITION_COLUMNS = ("file_grain", "file_year")

# Maps each building size to its label in the first header row.
BUILDING_SIZES = {
    "1unit": "1-unit",
    "2unit": "2-units",
    "3to4unit": "3-4 units",
    "5plus": "5+ units",
}
# Maps each output column to its source header after the two header rows are merged.
_TEXT_HEADERS = {
    "survey_date": "Date Survey",
    "area_code": "Code CBSA",
    "area_name": "Name CBSA",
}
_REPORTED_HEADERS = {
    f"permit_{size}": f"Units {label} rep" for size, label in BUILDING_SIZES.items()
}
ESTIMATED_HEADERS = {
    f"estimated_{size}": f"Units {label}" for size, label in BUILDING_SIZES.items()
}
_COUNT_HEADERS = _REPORTED_HEADERS | ESTIMATED_HEADERS
_PADDING = " " * 5


def select_period_files(
    df: DataFrame, monthly: range | None = NO_YEARS, annual: range | None = NO_YEARS
) -> DataFrame:
    """Filter to rows from the monthly and annual files of the given years, based on ``file_path``.

    Monthly files are named like ``ma1401c.txt`` and annual files like ``ma2014a.txt``. If the table is partitioned
    by ``PERIOD_PARTITION_COLUMNS``, partition pruning skips all other periods.
    """

    def partition_filter(grain: str, years: range | None) -> Column:
        return (F.col("file_grain") == grain) & (
            years is ALL_YEARS or F.col("file_year").isin(list(years))
        )

    if set(PERIOD_PARTITION_COLUMNS) <= set(df.columns):
        df = df.filter(
            partition_filter(MONTHLY, monthly) | partition_filter(ANNUAL, annual)
        ).drop(*PERIOD_PARTITION_COLUMNS)
    return df.filter(is_period_file(monthly, annual))


def with_period_partitions(lines: DataFrame) -> DataFrame:
    """Add the ``PERIOD_PARTITION_COLUMNS``. Unrecognized file names get grain ``other`` and year 0."""
    is_known = is_period_file(ALL_YEARS, ALL_YEARS)
    partition_cols = F.when(is_known, F.col("grain")).otherwise("other"), F.when(
        is_known, F.col("year")
    ).otherwise(0)
    return (
        with_file_period(lines)
        .select(*lines.columns, *partition_cols)
        .toDF(*lines.columns, *PERIOD_PARTITION_COLUMNS)
    )


def is_period_file(monthly: range | None, annual: range | None) -> Column:
    """Return a predicate on ``file_path`` that matches monthly or annual permit files of the given years."""
    short_years = (
        ["[0-9]{2}"]
        if monthly is ALL_YEARS
        else [f"{y % 100:02}" for y in monthly if y // 100 == 20]
    )
    full_years = ["[0-9]{4}"] if annual is ALL_YEARS else [f"{y:04}" for y in annual]
    suffixes = {f"(?:{MONTH_PATTERN})c": short_years, "a": full_years}
    pattern = "|".join(
        f"(?:{'|'.join(years)}){suffix}" for suffix, years in suffixes.items() if years
    )
    return (
        matches(F.substring_index("file_path", "/", -1), rf"ma(?:{pattern})\.txt")
        if pattern
        else F.lit(False)
    )


def with_file_period(files: DataFrame) -> DataFrame:
    """Add ``grain``, ``year`` and ``month_number``, parsed from the names of the selected files."""
    file_name = F.col("_name")
    is_monthly = file_name.endswith("c.txt")

    def extract_int(start: int, length: int) -> Column:
        return F.substring(file_name, start, length).try_cast("int")

    period_cols = {
        "grain": F.when(is_monthly, MONTHLY).otherwise(ANNUAL),
        "year": F.when(is_monthly, extract_int(3, 2) + 2000).otherwise(
            extract_int(3, 4)
        ),
        "month_number": F.when(is_monthly, extract_int(5, 2)),
    }
    return (
        with_column_evaluated_once(
            files, "_name", F.substring_index("file_path", "/", -1)
        )
        .withColumns(period_cols)
        .drop("_name")
    )


def delivered_files(lines: DataFrame) -> DataFrame:
    """Return one row per file in ``lines``, with its period and earliest ``landed_at``."""
    return with_file_period(
        lines.groupBy("file_path").agg(F.min("landed_at").alias("landed_at"))
    )


def filter_contiguous_months(
    df: DataFrame, files: DataFrame, enabled: bool = True
) -> DataFrame:
    """Drop monthly rows that follow the first month of their year missing from ``files``.

    Annual rows are always kept. No-op unless ``enabled``. Two-digit years limit the broadcast to 1,200 months.
    """
    if not enabled:
        return df
    months = (
        files.filter(F.col("grain") == MONTHLY)
        .select("year", "month_number")
        .distinct()
    )
    month_rank = F.row_number().over(Window.partitionBy("year").orderBy("month_number"))
    after_gap = months.withColumn("place", month_rank).filter(
        F.col("place") != F.col("month_number")
    )
    return df.join(
        F.broadcast(after_gap), ["year", "month_number"], "left_anti"
    ).select(*df.columns)


def _split_fields(text: Column) -> Column:
    return F.split(F.replace(text, F.lit(_PADDING)), ",")


def infer_file_layouts(lines: DataFrame) -> DataFrame:
    """Infer each file's period, last header line number, field count and known column indexes.

    Files with only blank lines also get a row, so the result lists every delivered file.
    """
    flagged = lines.select(
        "file_path", "line_no", "line_text", is_blank(F.col("line_text")).alias("blank")
    )
    nonblank_line_no = F.when(~F.col("blank"), F.col("line_no"))
    headers = (
        top_n_per_group(flagged, ["file_path"], ["blank", "line_no"], 2)
        .groupBy("file_path")
        .agg(
            F.max(nonblank_line_no).alias("header_end"),
            _split_fields(F.min_by("line_text", nonblank_line_no)).alias("upper"),
            _split_fields(F.max_by("line_text", nonblank_line_no)).alias("lower"),
        )
    )

    def merge_header(lower: Column, index: Column) -> Column:
        upper = F.replace(trimmed(F.get("upper", index)), F.lit("/"))
        return trimmed(F.concat_ws(" ", trimmed(lower), upper))

    index_exprs = [
        f"int(array_position(headings, '{header}')) - 1 AS {name}_index"
        for name, header in (_TEXT_HEADERS | _COUNT_HEADERS).items()
    ]
    merged = headers.withColumn("headings", F.transform("lower", merge_header))
    return with_file_period(
        merged.selectExpr(
            "file_path", "header_end", "size(headings) AS width", *index_exprs
        )
    )


def materialize_layouts(lines: DataFrame) -> DataFrame:
    """Materialize the result of ``infer_file_layouts`` for reuse across joins, and broadcast it if small."""
    return broadcast_if_small(infer_file_layouts(lines), MAX_BROADCAST_FILES)


def prefilter_by_area_codes(
    lines: DataFrame, area_codes: Collection[str] | None
) -> DataFrame:
    """Drop raw lines that contain none of ``area_codes`` before parsing. ``None`` disables the filter."""
    if area_codes is None:
        return lines
    return lines.filter(F.col("line_text").rlike("|".join(map(re.escape, area_codes))))


def parse_permit_lines(lines: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Parse the data lines from ``select_period_files`` into typed columns, using each file's own headers.

    ``status`` is ``ok``, ``wrong_width`` or ``no_area``. Only ``ok`` rows have parsed values; the rest keep
    their ``line_text``. Only headers are grouped by file, so a large file is still parsed in parallel.
    Passing ``layouts`` from ``infer_file_layouts`` skips the header scan and limits the result to those files.
    """
    layouts = (
        prepare_skew_lookup(infer_file_layouts(lines), "file_path")
        if layouts is None
        else layouts
    )
    nonblank_lines = lines.filter(~is_blank(F.col("line_text")))
    data_lines = nonblank_lines.join(layouts, "file_path").filter(
        F.col("line_no") > F.col("header_end")
    )

    def get_field(name: str) -> Column:
        return F.get("fields", f"{name}_index")

    status = (
        F.when(F.size("fields") != F.col("width"), "wrong_width")
        .when(is_blank(get_field("area_code")), "no_area")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    split_lines = with_column_evaluated_once(
        data_lines, "fields", _split_fields(F.col("line_text"))
    )
    return with_column_evaluated_once(split_lines, "status", status).select(
        "file_path",
        "line_no",
        "grain",
        "year",
        "month_number",
        "status",
        F.when(~is_valid, F.col("line_text")).alias("line_text"),
        *[
            F.when(is_valid, trimmed(get_field(name))).alias(name)
            for name in _TEXT_HEADERS
        ],
        *[
            F.when(is_valid, parse_count(get_field(name))).alias(name)
            for name in _COUNT_HEADERS
        ],
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed rows."""
    return parsed.filter(F.col("status") == "ok")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their location, status and raw text for troubleshooting."""
    return parsed.filter(F.col("status") != "ok").select(
        "file_path", "line_no", "status", "line_text"
    )


def with_canonical_geo_id(records: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add each record's canonical area code as ``geo_id``."""
    return remap_geo_ids(records, crosswalk, "permits", source="area_code")


def keep_reported_units(records: DataFrame, *leading_cols: str | Column) -> DataFrame:
    """Select ``leading_cols`` and the four reported unit counts, excluding the estimates."""
    return records.select(*leading_cols, *PERMIT_COLUMNS)


def permit_sums() -> list[Column]:
    """Return a sum expression for each reported count. A sum is null only if all its inputs are null."""
    return [F.sum(name).alias(name) for name in PERMIT_COLUMNS]


def to_metro_month_records(
    records: DataFrame, crosswalk: DataFrame, *leading_cols: str
) -> DataFrame:
    """Map monthly records to a canonical ``geo_id`` and ``month``. The month is null if the date is unparseable."""
    return keep_reported_units(
        with_canonical_geo_id(records, crosswalk),
        *leading_cols,
        "geo_id",
        month_from_survey(F.col("survey_date"), F.col("year")).alias("month"),
        F.col("area_name").alias("geo_name"),
    )


def monthly_permits(
    parsed: DataFrame, files: DataFrame, crosswalk: DataFrame, stop_at_gap: bool = True
) -> DataFrame:
    """Return permits per metro-month from monthly files, by default stopping at each year's first missing month."""
    return to_metro_month_records(
        filter_contiguous_months(filter_valid_records(parsed), files, stop_at_gap),
        crosswalk,
    )


def sum_year_to_date(records: DataFrame) -> DataFrame:
    """Sum monthly records by area and year, taking the area name from the earliest record."""
    earliest_name = F.min_by(
        "area_name", F.struct("month_number", "file_path", "line_no")
    )
    return records.groupBy("area_code", "year").agg(
        earliest_name.alias("area_name"), *permit_sums()
    )


def union_history_ytd(annual: DataFrame, year_to_date: DataFrame) -> DataFrame:
    """Union historical annual records with year-to-date totals, without remapping the source area codes."""
    return keep_reported_units(
        annual.select(*year_to_date.columns).unionByName(year_to_date),
        F.col("area_code").alias("geo_id"),
        "year",
        year_start(F.col("year")).alias("year_start"),
        F.col("area_name").alias("geo_name"),
    )


def annual_permits(
    parsed: DataFrame, files: DataFrame, stop_at_gap: bool = True
) -> DataFrame:
    """Return permits per area and year: annual records as is, monthly ones summed (by default up to the first gap)."""
    records = filter_valid_records(parsed)
    monthly_records = filter_contiguous_months(
        records.filter(F.col("grain") == MONTHLY), files, stop_at_gap
    )
    return union_history_ytd(
        records.filter(F.col("grain") == ANNUAL), sum_year_to_date(monthly_records)
    )


def period_start() -> Column:
    """Return the first day of the month or year covered by a row's source file."""
    return F.make_date("year", F.coalesce("month_number", F.lit(1)), F.lit(1)).alias(
        "period_start"
    )


def delivery_calendar(
    files: DataFrame,
    monthly: range = NO_YEARS,
    annual: range = NO_YEARS,
    stop_at_gap: bool = True,
) -> DataFrame:
    """Return one row per expected period, with its ``file_count`` and ``status`` (used, missing or after_gap)."""
    spark = files.sparkSession
    months = spark.range(
        monthly.start * 12, monthly.stop * 12, numPartitions=1
    ).selectExpr(
        f"'{MONTHLY}' AS grain",
        "make_date(int(id DIV 12), int(id % 12) + 1, 1) AS period_start",
    )
    years = spark.range(annual.start, annual.stop, numPartitions=1).selectExpr(
        f"'{ANNUAL}' AS grain", "make_date(int(id), 1, 1) AS period_start"
    )
    file_counts = files.groupBy("grain", period_start()).agg(
        F.count("*").alias("file_count")
    )
    is_missing = F.col("file_count").isNull()
    ytd_window = Window.partitionBy("grain", F.year("period_start")).orderBy(
        "period_start"
    )
    is_after_gap = F.bool_or(is_missing).over(ytd_window) & F.lit(stop_at_gap)
    status = (
        F.when(is_missing, "missing").when(is_after_gap, "after_gap").otherwise("used")
    )
    expected_periods = months.unionByName(years).join(
        file_counts, ["grain", "period_start"], "left"
    )
    return expected_periods.withColumn("status", status).fillna(0, ["file_count"])
