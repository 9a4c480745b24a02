"""Parse the lines of each raw file type into its input tables.

Every data line becomes either a record or a rejected line, and every non-blank value that fails type conversion is
reported, so the output can be reconciled against the download.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metrolens.functions.text import is_blank, parse_money, parse_number, trimmed
from metrolens.operators.rows import union_batches, with_column_evaluated_once
from metrolens.periods import DEFAULT_PERIODS, Periods
from metrolens.runtime import broadcast_if_small, materialize
from metrolens.schemas import (
    HOUSING_TYPE_VARIABLES,
    INPUT_SCHEMAS,
    PERMIT_COLUMNS,
    attributes_schema,
)
from metrolens.sources import housing, labor, permits
from metrolens.sources.csv_records import (
    DOWNLOADED,
    CsvRecords,
    Dialect,
    strip_bom_and_cr,
)
from metrolens.sources.lines import (
    LINE_KEY,
    MAX_BROADCAST_FILES,
    file_name,
    with_line_number,
)
from metrolens.sources.sales import sales_month

HOUSING = "housing"
LABOR = "labor"
PERMITS = "permits"
NATIONAL = "national"
SALES = "sales"
OTHER = "other"
CROSSWALK = "geo_crosswalk"
ATTRIBUTES = "geo_attributes"
REJECTED_LINES = "rejected_download_lines"
BAD_VALUES = "bad_download_values"
PERMIT_RECORDS = "permit_records"

# The output tables for each file type; the last one holds the parsed records.
TYPE_TABLES = {
    HOUSING: (housing.PACKED_TABLE,),
    LABOR: ("labor_lines",),
    PERMITS: ("permit_lines", PERMIT_RECORDS),
    NATIONAL: ("national_rate_lines",),
    SALES: ("sales_export",),
    CROSSWALK: ("crosswalk_records",),
    **{
        name: (name,)
        for name in ("metro_list", "region_lookup", "rate_multipliers", ATTRIBUTES)
    },
}
# Column-to-header mappings for the manually maintained CSV files, each named after its table.
MANUAL_TABLE_HEADERS = {
    "metro_list": {"geo_id": "Geo_ID", "geo_name": "Geo_Name"},
    "region_lookup": {"region_id": "RegionID", "geo_id": "Geo_ID"},
    CROSSWALK: {"old_id": "Old_ID", "feed": "Feed", "new_id": "New_ID"},
}
_REGION_HEADERS = {
    "region_id": "RegionID",
    "region_name": "RegionName",
    "size_rank": "SizeRank",
    "region_type": "RegionType",
    "state_name": "StateName",
}
# The market report does not need these columns, so an export may omit them.
_OPTIONAL_SALES_COLUMNS = (
    "row_id",
    "loaded_at",
    "region_name",
    "parent_metro_code",
    "inventory",
)

_COUNT_COLUMNS_DDL = ", ".join(
    f"{name} bigint" for name in (*PERMIT_COLUMNS, *permits.ESTIMATED_HEADERS)
)
# Columns stored in addition to each table's declared schema and the source file and line number.
_EXTRA_COLUMNS_DDL = {
    housing.PACKED_TABLE: f"file_name string, metric string, {' string, '.join(_REGION_HEADERS)} string, "
    "month array<date>, amount array<double>",
    "labor_lines": "series_id string, seasonal_code string, state_code string, area_code string, measure_code string, "
    "year int, period string, month date, amount double, footnotes string, repaired boolean",
    PERMIT_RECORDS: "grain string, year int, month_number int, status string, survey_date string, area_code string, "
    f"area_name string, {_COUNT_COLUMNS_DDL}",
    "national_rate_lines": "month date, amount double",
    "sales_export": "month date, price bigint",
    "crosswalk_records": "old_id string, feed string, new_id string",
    REJECTED_LINES: "reason string, line_text string, file_type string",
    BAD_VALUES: "column_name string, raw_text string, file_type string",
}


def file_kind() -> Column:
    """Infer the type of a file in a dated pull from its name."""
    types_by_name = {"metro_series_update.txt": LABOR} | {
        f"{kind}.csv": kind for kind in MANUAL_TABLE_HEADERS
    }
    exact_matches = [
        F.when(file_name() == name, kind) for name, kind in types_by_name.items()
    ]
    return F.coalesce(
        F.when(file_name().contains(housing.METRO_FILE_MARKER), HOUSING),
        *exact_matches,
        F.lit(OTHER),
    )


def file_type() -> Column:
    """Infer the type of a file in a folder shared by all feeds from its name."""
    return (
        F.when(file_kind() != OTHER, file_kind())
        .when(
            file_name().startswith("metro_series") & file_name().endswith(".txt"), LABOR
        )
        .when(permits.is_period_file(permits.ALL_YEARS, permits.ALL_YEARS), PERMITS)
        .when(file_name() == "UNRATE.csv", NATIONAL)
        .when(file_name().startswith("sales_") & file_name().endswith(".csv"), SALES)
        .otherwise(OTHER)
    )


@dataclass(frozen=True)
class Readers:
    """Readers for all file types. Each returns DataFrames keyed by table, including rejected lines and bad values.

    By default, files are parsed as the feeds publish them: only sales fields may span lines, and missing columns are
    null. With any other ``dialect`` they are treated as user exports: a missing column is an error, any field may
    span lines unless ``multiline`` is disabled, and labor files do not need a header.
    """

    dialect: Dialect = DOWNLOADED
    multiline: bool = True
    periods: Periods = DEFAULT_PERIODS

    def read(
        self, kind: str, lines: DataFrame, last_row_id: int = 0
    ) -> dict[str, DataFrame]:
        """Parse files of one type. Sales rows without ids are assigned sequential ids after ``last_row_id``."""
        if kind == SALES:
            return self._sales(lines, last_row_id)
        readers = {
            HOUSING: self._housing,
            LABOR: self._labor,
            PERMITS: _read_permits,
            NATIONAL: _read_national_rates,
        }
        return readers[kind](lines) if kind in readers else self._table(kind, lines)

    def schema(self, table: str) -> StructType:
        """Return the schema that a table is stored with."""
        declared = self._declared(table) if table in INPUT_SCHEMAS else []
        extra_ddl = ", ".join(
            filter(
                None,
                ["file_path string, line_no bigint", _EXTRA_COLUMNS_DDL.get(table)],
            )
        )
        return StructType(
            list(
                {
                    field.name: field
                    for field in [*declared, *StructType.fromDDL(extra_ddl)]
                }.values()
            )
        )

    def _declared(self, table: str) -> StructType:
        return (
            attributes_schema(self.periods.population_years)
            if table == ATTRIBUTES
            else INPUT_SCHEMAS[table]
        )

    def _parse(
        self,
        kind: str,
        lines: DataFrame,
        columns: Mapping[str, Sequence[str]],
        optional: Collection[str] = (),
    ) -> CsvRecords:
        is_download = self.dialect is DOWNLOADED
        multiline = self.multiline and (kind == SALES or not is_download)
        required = set(columns) - set(optional)
        options = {
            "multiline": multiline,
            "months": kind == HOUSING,
            "required": () if is_download else required,
        }
        return CsvRecords(lines, columns, self.dialect, **options)

    def _typed(
        self, raw_df: DataFrame, schema: StructType
    ) -> tuple[DataFrame, DataFrame]:
        """Return the records cast to ``schema``, and a DataFrame with one row per value that failed to cast."""
        dtypes = {field.name: field.dataType.simpleString() for field in schema}
        casts = {
            name: self.dialect.typed(F.col(name), dtype)
            for name, dtype in dtypes.items()
            if dtype != "string"
        }
        cast_errors = [
            _bad_value_if_unparsed(F.lit(name), F.col(name), value)
            for name, value in casts.items()
        ]
        failures = F.array_compact(
            F.array(*cast_errors).cast(
                "array<struct<column_name: string, raw_text: string>>"
            )
        )
        return raw_df.withColumns(casts), raw_df.select("*", F.inline(failures))

    def _table(self, kind: str, lines: DataFrame) -> dict[str, DataFrame]:
        schema = self._declared(kind)
        columns = {
            name: [MANUAL_TABLE_HEADERS.get(kind, {}).get(name, name)]
            for name in schema.names
        }
        parsed = self._parse(kind, lines, columns, HOUSING_TYPE_VARIABLES)
        records_df, bad_values_df = self._typed(parsed.records(), schema)
        return {
            TYPE_TABLES[kind][0]: records_df,
            REJECTED_LINES: parsed.rejected(),
            BAD_VALUES: bad_values_df,
        }

    def _housing(self, lines: DataFrame) -> dict[str, DataFrame]:
        columns = {name: [header] for name, header in _REGION_HEADERS.items()}
        parsed = self._parse(HOUSING, lines, columns, optional=list(columns)[2:])

        def to_double(cell: Column) -> Column:
            return self.dialect.typed(cell, "double")

        cast_errors = F.zip_with(
            "month",
            "cells",
            lambda month, cell: _bad_value_if_unparsed(
                month.cast("string"), cell, to_double(cell)
            ),
        )
        file_cols = {
            "file_name": file_name(),
            "metric": housing.stored_metric_name(file_name()),
        }
        return {
            housing.PACKED_TABLE: parsed.records().withColumns(
                file_cols | {"amount": F.transform("cells", to_double)}
            ),
            REJECTED_LINES: parsed.rejected(),
            BAD_VALUES: parsed.records().select(
                *LINE_KEY, F.inline(F.array_compact(cast_errors))
            ),
        }

    def _sales(self, lines: DataFrame, last_row_id: int) -> dict[str, DataFrame]:
        schema = INPUT_SCHEMAS["sales_export"]
        snake_case_prefixes = (
            "parent_metro",
            "months_of_supply",
            "row_id",
            "loaded_at",
        )
        columns = {
            name: [
                (
                    name
                    if name.startswith(snake_case_prefixes)
                    else name.replace("_", " ").title()
                )
            ]
            for name in schema.names
        }
        columns["region_name"] = (
            ["Region"] if self.dialect is DOWNLOADED else ["Region Name", "Region"]
        )
        parsed = self._parse(SALES, lines, columns, _OPTIONAL_SALES_COLUMNS)
        raw_df = parsed.records()
        if not parsed.all_have("row_id"):
            numbered_df = with_line_number(
                raw_df, "row_id", file_order=["landed_at", "file_path"]
            )
            raw_df = numbered_df.withColumn(
                "row_id", (F.col("row_id") + last_row_id).cast("string")
            )
        records_df, bad_values_df = self._typed(raw_df, schema)
        derived_cols = {
            "month": sales_month(),
            "price": parse_money(F.col("median_sale_price")),
        }
        records_df = records_df.withColumns(
            derived_cols | {"loaded_at": F.coalesce("loaded_at", "landed_at")}
        )
        return {
            "sales_export": records_df,
            REJECTED_LINES: parsed.rejected(),
            BAD_VALUES: bad_values_df,
        }

    def _labor(self, lines: DataFrame) -> dict[str, DataFrame]:
        is_download = self.dialect is DOWNLOADED
        if is_download:
            normalized_df = materialize(_parse_labor_by_header(lines))
        else:
            normalized_df = materialize(
                labor.normalize_field_order(lines).selectExpr(
                    *LINE_KEY, "line_text", "line_text AS written"
                )
            )
        is_record = F.coalesce(labor.is_record(F.col("line_text")), F.lit(False))
        records_df = labor.labor_records(
            normalized_df.withColumn("usual", F.col("line_text"))
        )
        # Prefilter the few potentially invalid lines in one cheap pass, so all other lines are split only once.
        suspect_df = materialize(
            normalized_df.filter(
                ~is_record
                | parse_number(labor.value_field(F.col("line_text"))).isNull()
            )
        )
        non_records_df = suspect_df.filter(~is_record)
        rejected_df = (
            non_records_df
            if is_download
            else labor.find_malformed_lines(non_records_df)
        )
        suspect_records_df = labor.labor_records(
            suspect_df.withColumn("usual", F.col("line_text"))
        )
        raw_value = F.col("value") if is_download else labor.value_field(F.col("usual"))
        cast_errors = F.array_compact(
            F.array(_bad_value_if_unparsed(F.lit("value"), raw_value, F.col("amount")))
        )
        output_df = records_df.withColumnRenamed("usual", "line_text")
        return {
            "labor_lines": (
                output_df if is_download else union_batches([output_df, non_records_df])
            ),
            REJECTED_LINES: rejected_df.selectExpr(
                *LINE_KEY, "'no_labor_record' AS reason", "written AS line_text"
            ),
            BAD_VALUES: suspect_records_df.select(*LINE_KEY, F.inline(cast_errors)),
        }


def _parse_labor_by_header(lines: DataFrame) -> DataFrame:
    """Parse labor lines by their file's header into raw text (``written``), canonical field order and ``value``."""
    non_blank_df = strip_bom_and_cr(lines).filter(~is_blank(F.col("line_text")))
    header_names = F.transform(
        F.split(F.min_by("line_text", "line_no"), "\t"), trimmed
    ).alias("headings")
    headers_df = non_blank_df.groupBy("file_path").agg(
        F.min("line_no").alias("header_no"), header_names
    )
    layouts_df = headers_df.withColumn(
        "places", labor.header_positions(F.col("headings"))
    )
    body_df = non_blank_df.join(
        broadcast_if_small(layouts_df, MAX_BROADCAST_FILES), "file_path"
    ).filter("line_no > header_no")
    return with_column_evaluated_once(
        body_df, "fields", F.split("line_text", F.lit("\t"), F.size("headings"))
    ).select(
        *LINE_KEY,
        F.col("line_text").alias("written"),
        labor.to_canonical_line(F.col("fields"), F.col("places")).alias("line_text"),
        F.get("fields", F.array_position("headings", "value").cast("int") - 1).alias(
            "value"
        ),
    )


def _read_permits(lines: DataFrame) -> dict[str, DataFrame]:
    period_lines_df = permits.select_period_files(
        lines, permits.ALL_YEARS, permits.ALL_YEARS
    )
    parsed_df = materialize(
        permits.parse_permit_lines(
            period_lines_df, permits.materialize_layouts(period_lines_df)
        )
    )
    rejected_df = permits.rejected(parsed_df).withColumnRenamed("status", "reason")
    return {
        "permit_lines": lines,
        PERMIT_RECORDS: permits.filter_valid_records(parsed_df),
        REJECTED_LINES: rejected_df,
    }


def _read_national_rates(lines: DataFrame) -> dict[str, DataFrame]:
    return {
        "national_rate_lines": labor.national_observations(
            lines, "file_path", "line_text"
        )
    }


def _bad_value_if_unparsed(name: Column, text: Column, value: Column) -> Column:
    return F.when(
        value.isNull() & ~is_blank(text),
        F.struct(name.alias("column_name"), text.alias("raw_text")),
    )
