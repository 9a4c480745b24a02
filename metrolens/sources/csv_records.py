"""CSV parser that reads each record using its file's header, and either accepts it or rejects it with a reason.

A field must either be fully quoted, with embedded quotes doubled, or contain no quotes or commas. Records with
invalid quoting or more fields than their header are rejected, never repaired. Headers are not collected to the
driver, so the files may have any number of different schemas.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.functions.dates import MONTH_PATTERN
from metrolens.functions.text import (
    is_blank,
    matches,
    parse_count,
    parse_number,
    trimmed,
)
from metrolens.operators.rows import with_column_evaluated_once
from metrolens.runtime import MAX_BROADCAST_ROWS, materialize_with_metrics
from metrolens.schemas import require_columns
from metrolens.sources.entries import merge_multiline_records
from metrolens.sources.lines import LINE_KEY

BAD_HEADER = "bad_header"
BAD_QUOTING = "bad_quoting"
TOO_MANY_FIELDS = "too_many_fields"
_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^",]*+'
_PART_KEY = ["file_path", "part"]


class Dialect:
    """CSV dialect of feed downloads: exact header names, plain decimals, and empty fields (quoted or not) as null."""

    keeps_inner_returns = False
    month_heading = f"^((?:19|20)[0-9]{{2}})-({MONTH_PATTERN})"

    def comparable(self, header: Column) -> Column:
        """Normalize a header name for lookup."""
        return header

    def is_null(self, field: Column) -> Column:
        """Return whether a raw field represents null."""
        return field.isin("", '""')

    def typed(self, text: Column, data_type: str) -> Column:
        """Parse a field's text as ``data_type``, returning null on failure."""
        parser = {"double": parse_number, "bigint": parse_count}.get(data_type)
        return parser(text) if parser else text.try_cast(data_type)

    def text(self, field: Column) -> Column:
        """Unquote and unescape a raw field, or return null if it represents null."""
        unquoted = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(self.is_null(field), None)
            .when(field.startswith('"'), unquoted)
            .otherwise(field)
        )


class _ExportDialect(Dialect):
    """CSV dialect of table exports: headers in any case or spacing, any number notation, ``""`` as empty string."""

    keeps_inner_returns = True
    month_heading = f"^[mM]?((?!0000)[0-9]{{4}})[-_/. ]({MONTH_PATTERN})"

    def comparable(self, header: Column) -> Column:
        return F.lower(F.regexp_replace(header, r"[^\p{L}\p{N}]", ""))

    def is_null(self, field: Column) -> Column:
        return field == ""

    def typed(self, text: Column, data_type: str) -> Column:
        return text.try_cast(data_type)


DOWNLOADED, EXPORTED = Dialect(), _ExportDialect()


def strip_bom_and_cr(lines: DataFrame) -> DataFrame:
    """Strip a leading byte-order mark and a trailing carriage return from each line."""
    text = F.col("line_text")
    has_bom_or_cr = text.startswith("\ufeff") | text.endswith("\r")
    return with_column_evaluated_once(
        lines,
        "line_text",
        F.when(has_bom_or_cr, F.regexp_replace(text, "\\A\ufeff|\r\\z", "")).otherwise(
            text
        ),
    )


def split_csv_fields(record: Column) -> Column:
    """Split a record into raw fields, keeping their quotes. Return null if the quoting is invalid."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    is_well_formed = matches(record, f"(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+")
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        is_well_formed, raw_fields
    )


class CsvRecords:
    """The data records of the CSV files in ``lines``, parsed once. Blank records are skipped.

    ``columns`` maps each column to its header aliases in order of preference; if a file has duplicate headers, the
    first is used. A missing ``required`` column raises an error, and any other missing column is null. With
    ``months``, records also get a ``month`` array of their file's month headers and a ``cells`` array of the values.
    Without ``multiline``, each line is one record, so an unbalanced quote cannot corrupt other records. Each file
    part has its own header.
    """

    def __init__(
        self,
        lines: DataFrame,
        columns: Mapping[str, Sequence[str]],
        dialect: Dialect = DOWNLOADED,
        *,
        multiline: bool = False,
        months: bool = False,
        required: Collection[str] = (),
    ) -> None:
        self.dialect, self._columns = dialect, columns
        raw_df = self._entries(lines, multiline).filter(~is_blank(F.col("line_text")))
        body_df = raw_df.join(
            self._headers(raw_df, months, required), _PART_KEY
        ).filter("line_no > header_no")

        def extract_values(positions_col: str) -> Column:
            return F.transform(
                F.transform(positions_col, lambda pos: F.get("fields", pos)),
                lambda x: dialect.text(x),
            )

        reason = (
            F.when(F.col("width").isNull(), BAD_HEADER)
            .when(F.col("fields").isNull() | F.col("is_rest"), BAD_QUOTING)
            .when(F.size("fields") > F.col("width"), TOO_MANY_FIELDS)
        )
        validated_df = with_column_evaluated_once(
            body_df, "fields", split_csv_fields(F.col("line_text"))
        ).withColumn("reason", reason)
        rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text")).alias(
            "line_text"
        )
        value_cols = (
            extract_values("places").alias("values"),
            "month",
            extract_values("month_places").alias("cells"),
        )
        parsed_df = validated_df.select(
            *LINE_KEY, "landed_at", "reason", rejected_text, *value_cols
        )
        self._parsed, self.rejected_count = materialize_with_metrics(
            parsed_df, F.count("reason")
        )

    def records(self) -> DataFrame:
        """Return valid records with their file, line number and arrival time. Data columns are still strings."""
        value_exprs = [
            f"values[{pos}] AS {name}" for pos, name in enumerate(self._columns)
        ]
        return self._parsed.filter("reason IS NULL").selectExpr(
            *LINE_KEY, "landed_at", *value_exprs, "month", "cells"
        )

    def rejected(self) -> DataFrame:
        """Return rejected records with their file, line number, ``reason`` and full ``line_text``."""
        return self._parsed.filter("reason IS NOT NULL").select(
            *LINE_KEY, "reason", "line_text"
        )

    def all_have(self, column: str) -> bool:
        """Return whether every file with a parseable header has this column."""
        return column not in self._lacking

    def _entries(self, lines: DataFrame, multiline: bool) -> DataFrame:
        if not multiline:
            return strip_bom_and_cr(lines).withColumn("is_rest", F.lit(False))
        if self.dialect.keeps_inner_returns:
            return strip_bom_and_cr(merge_multiline_records(lines))
        return merge_multiline_records(strip_bom_and_cr(lines))

    def _headers(
        self, raw_df: DataFrame, months: bool, required: Collection[str]
    ) -> DataFrame:
        """Parse each part's header into its ``width`` (null on invalid quoting) and column and month positions."""
        dialect = self.dialect
        column_names = F.lit(list(self._columns))
        first_lines_df = raw_df.groupBy(*_PART_KEY).agg(
            F.min("line_no").alias("line_no"), F.min_by("line_text", "line_no")
        )
        header_names = F.transform(
            split_csv_fields(F.col("header")),
            lambda field: trimmed(dialect.text(field)),
        )
        parsed_df = with_column_evaluated_once(
            first_lines_df.toDF(*_PART_KEY, "header_no", "header"),
            "headings",
            header_names,
        )
        parsed_df = with_column_evaluated_once(
            parsed_df,
            "keys",
            F.transform("headings", lambda header: dialect.comparable(header)),
        )

        def find_column_position(aliases: Column) -> Column:
            alias_positions = F.transform(
                aliases,
                lambda alias: F.array_position("keys", dialect.comparable(alias)),
            )
            return F.get(F.array_remove(alias_positions, 0), 0).cast("int") - 1

        def get_month_position(header: Column, pos: Column) -> Column:
            is_first = F.array_position("headings", header) == pos + 1
            return F.when(
                F.lit(months) & header.rlike(dialect.month_heading) & is_first, pos
            )

        def parse_header_month(pos: Column) -> Column:
            year, month = (
                F.regexp_extract(F.col("headings")[pos], dialect.month_heading, group)
                for group in (1, 2)
            )
            return F.make_date(year.cast("int"), month.cast("int"), F.lit(1))

        positions = F.transform(
            F.lit([list(aliases) for aliases in self._columns.values()]),
            find_column_position,
        )
        indexed_df = with_column_evaluated_once(
            parsed_df,
            "month_places",
            F.array_compact(F.transform("headings", get_month_position)),
        )
        layout_cols = {
            "width": F.array_size("headings"),
            "places": positions,
            "month": F.transform("month_places", parse_header_month),
        }
        missing = F.filter(
            column_names,
            lambda _, pos: F.col("places")[pos].isNull() & F.col("width").isNotNull(),
        )
        missing_required = F.filter(missing, lambda name: name.isin(list(required)))
        headers_df, estimated_size, schema_error, *missing_counts = (
            materialize_with_metrics(
                indexed_df.withColumns(layout_cols).drop("header", "headings", "keys"),
                F.sum(
                    F.size("places")
                    + F.coalesce(F.array_size("month"), F.lit(0))
                    + F.length("file_path") / 8
                ),
                F.min(
                    F.when(
                        F.size(missing_required) > 0,
                        F.concat_ws(
                            "/", F.array_join(missing_required, ","), "file_path"
                        ),
                    )
                ),
                *[
                    F.expr(f"count_if(places[{pos}] IS NULL AND width > 0)")
                    for pos in range(len(self._columns))
                ],
            )
        )
        if schema_error:
            columns, _, path = schema_error.partition("/")
            require_columns([], columns.split(","), f"The file {path}")
        self._lacking = {
            name
            for name, count in zip(self._columns, missing_counts, strict=True)
            if count
        }
        return (
            F.broadcast(headers_df)
            if (estimated_size or 0) <= 4 * MAX_BROADCAST_ROWS
            else headers_df
        )
