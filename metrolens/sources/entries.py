"""Detect record boundaries in CSV files with multiline quoted fields, without reading any file sequentially.

A line break is inside quotes if an odd number of quotes precede it, so lines with an odd quote count (boundary lines)
alternately open and close records. Each block of lines only needs the number of boundary lines in earlier blocks and
the position of the last one. That is a prefix scan over one small row per block. Only the lines that need merging
are then shuffled, unless there are too many to broadcast their line numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolens.runtime import broadcast_if_small, materialize, materialize_with_metrics
from metrolens.sources.lines import LINE_KEY, LINES_PER_BLOCK, MAX_BROADCAST_FILES

MAX_ENTRY_LINES = 250_000
_PART_KEY = ["file_path", "part"]


def merge_multiline_records(
    lines: DataFrame,
    block_lines: int = LINES_PER_BLOCK,
    max_lines: int = MAX_ENTRY_LINES,
) -> DataFrame:
    """Return one row per CSV record, with its first ``line_no`` and its lines joined by line feeds as ``line_text``.

    A record ends at the first line break where its quote count is even, or at the end of its file or part. One
    unbalanced quote could pull a huge file into a single record, so records are split into rows of at most
    ``max_lines`` lines, with ``is_rest`` set on every row after the first.
    """
    quote_count = F.octet_length("line_text") - F.octet_length(
        F.replace("line_text", F.lit('"'))
    )
    flagged_lines = lines.select(
        *_PART_KEY,
        "line_no",
        F.when(quote_count % 2 == 1, F.col("line_no")).alias("mark"),
    )
    block_stats = flagged_lines.groupBy(
        *_PART_KEY, F.expr(f"line_no DIV {block_lines:d}").alias("block")
    ).agg(
        F.min("line_no").alias("first"),
        F.max("line_no").alias("last"),
        F.sort_array(F.collect_list("mark")).alias("marks"),
    )
    blocks, boundary_count = materialize_with_metrics(
        block_stats, F.sum(F.size("marks"))
    )
    unmerged_lines = lines.select(
        *_PART_KEY, "line_no", "line_text", "landed_at", F.lit(False).alias("is_rest")
    )
    if not boundary_count:
        return unmerged_lines

    multiline_keys = broadcast_if_small(
        _find_multiline_record_lines(blocks), MAX_BROADCAST_FILES
    )
    chunk_index = F.expr(f"(line_no - start) DIV {max_lines:d}").alias("stretch")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    merged = (
        lines.join(multiline_keys, list(LINE_KEY))
        .groupBy(*_PART_KEY, "start", chunk_index)
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines["line_text"], "\n").alias("line_text"),
            F.min("landed_at").alias("landed_at"),
        )
    )
    multiline_records = materialize(
        merged.withColumn("is_rest", F.col("stretch") > 0).select(
            *unmerged_lines.columns
        )
    )
    return unmerged_lines.join(multiline_keys, list(LINE_KEY), "left_anti").unionByName(
        multiline_records
    )


def _find_multiline_record_lines(blocks: DataFrame) -> DataFrame:
    """Return the key of every line in a multiline record, with the record's first line number as ``start``."""
    preceding_blocks = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_stats = blocks.select(
        *_PART_KEY,
        "block",
        F.size("marks").alias("marks"),
        F.array_max("marks").alias("last_mark"),
    )
    open_record_start = F.when(
        F.sum("marks").over(preceding_blocks) % 2 == 1,
        F.max("last_mark").over(preceding_blocks),
    )
    with_carryover = blocks.join(
        block_stats.select(*_PART_KEY, "block", open_record_start.alias("carried")),
        [*_PART_KEY, "block"],
    )

    with_boundaries = with_carryover.withColumn(
        "marks", F.array_compact(F.array_prepend("marks", F.col("carried")))
    )
    end_lines = F.concat(F.slice("marks", 2, F.size("marks")), F.array("last"))
    pairs = F.zip_with(
        "marks",
        end_lines,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    spans = F.filter(
        pairs, lambda pair, index: (index % 2 == 0) & pair["start"].isNotNull()
    )
    line_numbers = F.explode(F.sequence(F.greatest("start", "first"), "end")).alias(
        "line_no"
    )
    return with_boundaries.select("file_path", "first", F.inline(spans)).select(
        "file_path", "start", line_numbers
    )
