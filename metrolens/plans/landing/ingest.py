"""Ingestion of per-feed download folders into the input tables that all other jobs read."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metrolens import filesystem
from metrolens.operators.rows import union_labelled
from metrolens.periods import DEFAULT_PERIODS, Periods
from metrolens.plans.landing.sync import FolderSync
from metrolens.runtime import run_concurrently
from metrolens.sinks.outputs import Outputs
from metrolens.sources import downloads
from metrolens.sources.csv_records import EXPORTED
from metrolens.sources.downloads import TYPE_TABLES, Readers
from metrolens.sources.landing import FeedFolders

# Subfolders whose name differs from their file type.
_SUBFOLDERS = {
    downloads.NATIONAL: "national_rate",
    downloads.ATTRIBUTES: "demographics",
}
# These feeds arrive in incremental batches; the others are downloaded or edited as full snapshots.
_INCREMENTAL_FEEDS = {downloads.LABOR, downloads.PERMITS, downloads.SALES}


def ingest_landed_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    periods: Periods = DEFAULT_PERIODS,
    multiline: bool = True,
) -> DataFrame:
    """Sync the input tables in ``output_dir`` with the downloads in ``landing_dir``, and return their row counts.

    ``landing_dir`` has one subfolder per feed; feeds without one are left unchanged. Only new and changed files are
    read, and a changed file replaces its existing rows. Files in ``labor``, ``permits`` and ``sales`` may be removed
    once loaded. The tables for ``housing``, ``national_rate``, ``demographics``, ``metro_list``,
    ``region_lookup``, ``rate_multipliers`` and ``geo_crosswalk`` mirror the files currently present. If no crosswalk
    exists, it is seeded with the standard mappings. An empty subfolder produces an empty table.

    Malformed lines and values that cannot be cast are recorded as the findings ``rejected_lines`` and
    ``failed_casts``. Disable ``multiline`` if no CSV field contains a newline; an unbalanced quote then corrupts
    only one line.
    """
    type_by_subfolder = {
        _SUBFOLDERS.get(file_type, file_type): file_type for file_type in TYPE_TABLES
    }
    subfolders = [
        name
        for name in filesystem.child_names(spark, landing_dir)
        if name in type_by_subfolder
    ]
    folders = {
        type_by_subfolder[name]: f"{landing_dir.rstrip('/')}/{name}"
        for name in subfolders
    }
    if not folders:
        raise FileNotFoundError(f"No feed folders in {landing_dir}")
    readers = Readers(EXPORTED, multiline, periods)
    sync = FolderSync(
        spark,
        output_dir,
        "feed",
        folders,
        readers,
        mirrored=folders.keys() - _INCREMENTAL_FEEDS,
    )
    sync.run(FeedFolders(spark, folders))
    sync.supply_crosswalk()

    record_finding = Outputs(spark, output_dir).record_finding
    failed_casts = sync.stored(downloads.BAD_VALUES).selectExpr(
        "file_type AS feed", "file_path", "column_name", "raw_text"
    )
    findings = {
        "failed_casts": failed_casts,
        "rejected_lines": sync.stored(downloads.REJECTED_LINES),
    }
    run_concurrently(
        spark, *[partial(record_finding, name, rows) for name, rows in findings.items()]
    )
    table_names = [
        *[TYPE_TABLES[file_type][0] for file_type in folders],
        downloads.CROSSWALK,
    ]
    row_count = F.count("*").alias("row_count")
    return union_labelled(
        {
            name: sync.tables.read(name, StructType()).agg(row_count)
            for name in table_names
        },
        "table_name",
    )
