"""Read raw files as numbered lines, in parallel even within a single large file.

A large download may also be multipart: a folder named after the file that contains ``part-*`` files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens import filesystem
from metrolens.operators.rows import create_local_df
from metrolens.runtime import (
    broadcast_if_small,
    listing_in_few_tasks,
    materialize,
    materialize_with_metrics,
)

LINE_KEY = ("file_path", "line_no")
MAX_BROADCAST_FILES = 100_000
LINES_PER_BLOCK = 65_536
_PART_FILE_PATTERN = "/part-[0-9]+[^/]*$"


def file_name() -> Column:
    """Extract the file name from ``file_path``."""
    return F.substring_index("file_path", "/", -1)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List all files under ``folder`` without reading them: ``file_path``, ``landed_at``, ``bytes`` and ``in_parts``."""
    with listing_in_few_tasks(spark):
        listing = spark.read.format("binaryFile").load(
            filesystem.escape_glob(folder), recursiveFileLookup=True
        )
    metadata = listing.select(
        _relative_part_path(spark, folder, "_metadata.file_path"),
        _modification_time(),
        F.col("length").alias("bytes"),
    )
    (parts, part_count), file_uris = (
        materialize_with_metrics(metadata, F.count("*")),
        listing.inputFiles(),
    )
    if part_count < len(file_uris):
        # Spark lists empty files but returns no rows for them.
        all_paths = create_local_df(spark, zip(file_uris), "address string").select(
            _relative_part_path(spark, folder, "address")
        )
        empty_paths = [
            path
            for (path,) in all_paths.join(parts, "part_path", "left_anti").collect()
        ]
        empty_file_rows = [
            (path, filesystem.get_modification_time(spark, f"{folder}/{path}"), 0)
            for path in empty_paths
        ]
        empty_files = create_local_df(
            spark, empty_file_rows, "part_path string, landed_at bigint, bytes bigint"
        )
        parts = parts.union(
            empty_files.withColumn(
                "landed_at", F.timestamp_millis("landed_at").cast("timestamp_ntz")
            )
        )
    return parts.groupBy(_file_path()).agg(
        F.max("landed_at").alias("landed_at"),
        F.sum("bytes").alias("bytes"),
        F.bool_or(F.col("part_path").rlike(_PART_FILE_PATTERN)).alias("in_parts"),
    )


def scan_lines(
    spark: SparkSession,
    folder: str,
    patterns: Sequence[str] = ("",),
    path_filter: Column | None = None,
) -> DataFrame:
    """Read one row per line with ``file_path``, ``line_no``, ``line_text``, ``landed_at`` and a numeric ``part`` id.

    Only files under ``folder`` that match one of ``patterns`` and whose ``file_path`` passes ``path_filter`` are
    opened, once each. Line numbering sorts and resolves paths for only one row per file block.
    """
    paths = [f"{filesystem.escape_glob(folder)}/{pattern}" for pattern in patterns]
    with listing_in_few_tasks(spark):
        # Split on line feeds only: a stray carriage return is padding and must not split a record.
        text_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    block_key = {
        "address": F.col("_metadata.file_path"),
        "file_block": F.col("_metadata.file_block_start"),
    }

    def with_paths(df: DataFrame) -> DataFrame:
        return df.select("*", _relative_part_path(spark, folder, "address")).select(
            "*", _file_path()
        )

    scanned = text_df.select(
        "value",
        *[column.alias(name) for name, column in block_key.items()],
        _modification_time(),
    )
    filtered = (
        scanned
        if path_filter is None
        else with_paths(scanned).filter(path_filter).select(*scanned.columns)
    )
    lines = materialize(filtered.withColumn("serial", F.monotonically_increasing_id()))

    blocks = with_paths(
        lines.groupBy(*block_key).agg(
            F.count("*").alias("rows"), F.max("serial").alias("last_serial")
        )
    )
    running_count = F.sum("rows").over(
        Window.partitionBy("file_path").orderBy("part_path", "file_block")
    )
    offset = (running_count - F.col("last_serial")).alias("shift")
    part_id = F.xxhash64("part_path").alias("part")
    block_offsets = broadcast_if_small(
        blocks.select(*block_key, "file_path", offset, part_id), MAX_BROADCAST_FILES
    )
    return lines.join(block_offsets, list(block_key)).selectExpr(
        "file_path",
        "serial + shift AS line_no",
        "value AS line_text",
        "landed_at",
        "part",
    )


def with_line_number(
    lines: DataFrame, output_column: str, file_order: Sequence[str] | None = None
) -> DataFrame:
    """Number materialized lines consecutively from 1, either per file or across all files sorted by ``file_order``.

    Each task sorts one block of a file at a time, regardless of file size.
    """
    block_key = ["file_path", "_block"]
    with_block = lines.withColumn("_block", F.expr(f"line_no DIV {LINES_PER_BLOCK}"))
    block_sizes = with_block.groupBy(*block_key).agg(
        F.count("*").alias("rows"),
        F.min(F.struct(*file_order or block_key)).alias("order"),
    )
    offset_window = Window.partitionBy(F.lit(0) if file_order else "file_path").orderBy(
        "order", *block_key
    )
    block_offsets = block_sizes.select(
        *block_key, (F.sum("rows").over(offset_window) - F.col("rows")).alias("_before")
    )
    numbered = with_block.withColumn(
        output_column,
        F.row_number().over(Window.partitionBy(*block_key).orderBy("line_no")),
    )
    joined = numbered.join(
        broadcast_if_small(block_offsets, MAX_BROADCAST_FILES), block_key
    )
    return joined.withColumn(
        output_column, F.col(output_column) + F.col("_before")
    ).drop("_block", "_before")


def _modification_time() -> Column:
    """Return the modification time of a row's source file or part file as ``landed_at``."""
    return (
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("landed_at")
    )


def _relative_part_path(spark: SparkSession, folder: str, uri_column: str) -> Column:
    return relative_path(spark, folder, uri_column).alias("part_path")


def relative_path(
    spark: SparkSession, folder: str, uri_column: str = "_metadata.file_path"
) -> Column:
    """Convert the file URI in ``uri_column`` to a decoded path relative to ``folder``."""
    prefix_pattern = rf"^\w+:(//[^/]*)?(/[^/]+){{{filesystem.depth(spark, folder)}}}/"
    return F.url_decode(
        F.replace(
            F.regexp_replace(uri_column, prefix_pattern, ""), F.lit("+"), F.lit("%2B")
        )
    )


def _file_path() -> Column:
    return F.regexp_replace("part_path", _PART_FILE_PATTERN, "").alias("file_path")
