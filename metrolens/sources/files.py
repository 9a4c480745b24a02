"""Recursively read a folder of one feed's files into the schema of its input table.

Reads are parallelized even within a single large file. CSV fields may contain line breaks unless ``multiline`` is
disabled. Malformed CSV records are excluded from the result and recorded, with their file, line and reason, as the
finding ``rejected_<type>_lines`` in ``output_dir``. A warning reports the location.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from metrolens.schemas import INPUT_SCHEMAS
from metrolens.sinks.outputs import Outputs
from metrolens.sources.csv_records import EXPORTED
from metrolens.sources.downloads import (
    HOUSING,
    REJECTED_LINES,
    SALES,
    TYPE_TABLES,
    Readers,
)
from metrolens.sources.labor import normalize_field_order
from metrolens.sources.landing import feed_folder
from metrolens.sources.lines import scan_lines


def normalize_column_name(header: str) -> str:
    """Convert a header to a column name: ``RegionID`` to ``region_id``, ``2014-01-31`` to ``m2014_01_31``."""
    words = re.findall(r"[^\W_]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", header))
    name = "_".join(words).lower()
    return f"m{name}" if name[:1].isdigit() else name


def read_csv_folder(
    folder: str, file_type: str, outputs: Outputs, multiline: bool = True
) -> dict[str, DataFrame]:
    """Read CSV files of one type into DataFrames keyed by table name, quarantining malformed records."""
    tables = Readers(EXPORTED, multiline).read(
        file_type, feed_folder(outputs.spark, folder, file_type).lines(file_type)
    )
    outputs.record_finding(f"rejected_{file_type}_lines", tables.pop(REJECTED_LINES))
    return tables


def scan_csv_table(
    spark: SparkSession,
    folder: str,
    file_type: str,
    multiline: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Read CSV files of one type with their input table's schema. Columns are matched by name and ids remain strings."""
    (table_name,) = TYPE_TABLES[file_type]
    df = read_csv_folder(folder, file_type, Outputs(spark, output_dir), multiline)[
        table_name
    ]
    return df.select(*INPUT_SCHEMAS.get(table_name, Readers().schema(table_name)).names)


def scan_wide_metrics(
    spark: SparkSession,
    folder: str,
    multiline: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Read the metro-level housing downloads as packed rows, each with a ``month`` array from its file's header."""
    return scan_csv_table(spark, folder, HOUSING, multiline, output_dir)


def scan_metro_dimension(
    spark: SparkSession,
    folder: str,
    multiline: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Read the list of metros in scope."""
    return scan_csv_table(spark, folder, "metro_list", multiline, output_dir)


def scan_sales_export(
    spark: SparkSession,
    folder: str,
    multiline: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Read the sales export. ``row_id`` and ``loaded_at`` follow arrival order unless the files provide them."""
    return scan_csv_table(spark, folder, SALES, multiline, output_dir)


def scan_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all text files, with ``file_path``, ``line_no`` and ``landed_at``."""
    return scan_lines(spark, folder).drop("part")


def scan_national_series(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines of the national unemployment CSV export."""
    return scan_text_lines(spark, folder).select("line_no", "line_text")


def scan_labor_series(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of the metro labor files, using each file's header to put the fields in canonical order."""
    return normalize_field_order(scan_text_lines(spark, folder).drop("landed_at"))


def scan_permit_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines of the building-permit files."""
    return scan_text_lines(spark, folder)
