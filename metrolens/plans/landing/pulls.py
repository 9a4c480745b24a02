"""Jobs that process dated pulls of raw downloads, supplied as a folder of files or a table of their lines."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.operators.geography import (
    deduplicate_metro_list,
    restrict_to_metros,
    translate_region_ids,
)
from metrolens.operators.panel import METRO_MONTH
from metrolens.operators.rows import add_constant_columns
from metrolens.operators.skew import join_skewed
from metrolens.periods import DEFAULT_PERIODS, Periods
from metrolens.plans.landing.sync import FolderSync
from metrolens.runtime import materialize, run_concurrently
from metrolens.sinks.outputs import Outputs
from metrolens.sources import housing
from metrolens.sources.downloads import (
    MANUAL_TABLE_HEADERS,
    HOUSING,
    LABOR,
    TYPE_TABLES,
    Readers,
    file_kind,
)
from metrolens.sources.landing import Landing, LineArchive, RawFolder
from metrolens.sources.lines import file_name
from metrolens.sources.tables import InputTables

_ANCHOR_METRIC = "home_value"


def _open_pulls_folder(spark: SparkSession, data_dir: str) -> Landing:
    tables = InputTables(spark, data_dir)
    if tables.has("download_lines"):
        return LineArchive(
            add_constant_columns(tables.table("download_lines"), stamp=""), file_kind()
        )
    return RawFolder(spark, data_dir, file_kind())


def downloads_incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    earlier_runs: Sequence[dt.date] = (dt.date(2020, 8, 1), dt.date(2020, 9, 1)),
) -> DataFrame:
    """Append newly landed downloads to the input tables in ``output_dir``, and return a per-file audit summary.

    ``data_dir`` holds the raw files, or their lines as the table ``download_lines``. Records are appended to one table
    per file type; rejected lines and non-numeric values are stored with their source file and line. Each file is read
    only once, and runs are idempotent and restartable. ``earlier_runs`` are backfilled first unless already completed;
    each sees only the files that landed before its date. The summary has each file's type and load run, and its counts
    of stored records, cells, rejected lines and bad values.
    """
    sync = FolderSync(
        spark,
        Outputs(spark, output_dir).root,
        "download",
        [HOUSING, LABOR, *MANUAL_TABLE_HEADERS],
        reload=False,
    )
    landing = _open_pulls_folder(spark, data_dir)
    for run_id, cutoff_date in enumerate(earlier_runs, start=1):
        sync.run(landing, run_id, landed_before=cutoff_date)
    sync.run(landing)
    audit_columns = "records", "cells", "rejected AS rejected_lines", "bad_values"
    return sync.account().selectExpr(
        "file_path", "file_type AS kind", "first_run AS load_run", *audit_columns
    )


def housing_all_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Write the listed metros' monthly home values and all other downloaded metrics in long format.

    Metrics are inferred from file names, so a new download needs no code change. Each home-value cell produces its
    own row plus, for every other metric, one row per match on metro and month, or a null amount if there is no match.
    """
    landing = _open_pulls_folder(spark, data_dir)
    is_anchor = F.col("metric") == _ANCHOR_METRIC

    def read_records(file_type: str) -> DataFrame:
        return Readers().read(file_type, landing.lines(file_type))[
            TYPE_TABLES[file_type][0]
        ]

    read_tasks = [
        partial(read_records, file_type)
        for file_type in (HOUSING, "region_lookup", "metro_list")
    ]
    rows, lookup, metros = run_concurrently(spark, *read_tasks)
    metro_rows = materialize(
        translate_region_ids(
            rows.drop("cells"),
            restrict_to_metros(lookup, deduplicate_metro_list(metros)),
        )
    )
    cells = housing.unpivot_months(
        housing.pack_metro_series(metro_rows, periods.housing_from, "geo_id", "metric")
    )
    anchors = cells.filter(is_anchor).selectExpr(
        *METRO_MONTH, "region_name AS geo_name", "metric", "amount"
    )

    files = (
        landing.files()
        .filter(F.col("file_type") == HOUSING)
        .withColumn("metric", housing.stored_metric_name(file_name()))
    )
    metrics = F.lit(housing.metric_names(files.filter(~is_anchor))).cast(
        "array<string>"
    )
    metric_spine = anchors.drop("amount").withColumn("metric", F.explode(metrics))
    join_keys = [*METRO_MONTH, "metric"]
    other_metrics = join_skewed(
        metric_spine,
        cells.filter(~is_anchor).select(*join_keys, "amount"),
        join_keys,
        "left",
    )
    return Outputs(spark, output_dir).tables.overwrite_table(
        "housing_all_metrics", anchors.unionByName(other_metrics)
    )
