"""Jobs that process a single folder of all feeds, where files are re-downloaded under the same names.

``data_dir`` is either that folder or an archive of it containing the table ``fetch_lines``. For an archive, any
missed runs are backfilled first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metrolens.operators.panel import METRO_MONTH
from metrolens.operators.rows import (
    explode_variants,
    create_empty_df,
    add_constant_columns,
    union_batches,
    union_labelled,
)
from metrolens.operators.skew import prepare_skew_lookup
from metrolens.periods import DEFAULT_PERIODS, Periods
from metrolens.plans.landing.sync import FolderSync
from metrolens.runtime import materialize, run_concurrently
from metrolens.sinks.incremental import BatchedTable
from metrolens.sinks.outputs import Outputs
from metrolens.sources.csv_records import TOO_MANY_FIELDS
from metrolens.sources.downloads import (
    OTHER,
    REJECTED_LINES,
    SALES,
    TYPE_TABLES,
    Readers,
    file_type,
)
from metrolens.sources.feeds import Feeds
from metrolens.sources.housing import METRIC_TABLES
from metrolens.sources.landing import RawFolder, archived_folder
from metrolens.sources.lines import LINE_KEY
from metrolens.sources.tables import InputTables

_MEASURES_SCHEMA = "geo_id string, month date, measure string, amount double"
_SALES_MEASURES = (
    "median_sale_price",
    "median_dom",
    "months_of_supply",
    "new_listings",
    "price_drops",
)


class _SyncedStore:
    """Input tables kept in sync with the folder or archive in ``data_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        outputs: Outputs,
        keep_missing: bool = False,
    ) -> None:
        mirrored = () if keep_missing else (*TYPE_TABLES, OTHER)
        self.sync = FolderSync(
            spark, outputs.root, "fetched", TYPE_TABLES, mirrored=mirrored
        )
        self._tables = InputTables(spark, data_dir)
        self._is_archive = self._tables.has("fetch_lines")

    def make_up_runs(self, cutoff_dates: Sequence[dt.date]) -> None:
        """Backfill from an archive's initial snapshot, then its snapshot before each date. No-op for a raw folder."""
        for run_id, cutoff_date in enumerate(
            [dt.date.min, *cutoff_dates] if self._is_archive else [], start=1
        ):
            self.sync.run(archived_folder(self._tables, cutoff_date), run_id)

    def run(self) -> None:
        """Sync with the current state of the folder."""
        if self._is_archive:
            self.sync.run(archived_folder(self._tables))
        else:
            self.sync.run(
                RawFolder(self._tables.spark, self._tables.data_dir, file_type())
            )


def downloads_refetch_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    earlier_runs: Sequence[dt.date] = (dt.date(2020, 11, 1),),
    keep_missing: bool = False,
    standard_crosswalk: bool = False,
) -> DataFrame:
    """Sync the input tables in ``output_dir`` with a folder of all feeds, and return a per-file audit summary.

    The feed is inferred from the file name. A file is read only if it was fetched since the last run. If its content
    has changed, its records and quarantined lines replace those of the previous version. The tables therefore match a
    full load, except for ``row_id`` and arrival timestamps, and can be used as input to ``market_trends``.
    Rows from removed files are deleted unless ``keep_missing`` is set. ``standard_crosswalk`` seeds the built-in
    code mappings until the folder provides its own. Runs are idempotent and restartable. For an archive,
    ``earlier_runs`` lists the dates of the runs to backfill between the initial run and this one.

    The summary has each file's type, load count and last load run, its counts of stored records and rejected lines,
    and the sum of its amounts as a control total.
    """
    store = _SyncedStore(spark, data_dir, Outputs(spark, output_dir), keep_missing)
    store.make_up_runs(earlier_runs)
    store.run()
    if standard_crosswalk:
        store.sync.supply_crosswalk()
    audit_columns = "loads", "last_run", "records", "rejected", "amount_total"
    return store.sync.account().select("file_path", "file_type", *audit_columns)


def stack_trend_measures(feeds: Feeds) -> DataFrame:
    """Return each distinct ``amount`` in the trends table per metro, month and ``measure``.

    The feeds are unioned rather than joined, so duplicate rows do not fan out. Rows are shuffled once, by metro
    and month, and only then unpivoted.
    """
    rates = materialize(feeds.unemployment().drop("geo_name"))
    sources = [*map(feeds.listed_cells, METRIC_TABLES), rates, feeds.monthly_permits()]
    unioned = union_batches(df.drop("geo_name") for df in sources)
    tagged_keys = union_batches(
        add_constant_columns(df.select(*METRO_MONTH), rated=df is rates)
        for df in (sources[0], rates)
    )
    common_keys = (
        tagged_keys.groupBy(*METRO_MONTH)
        .agg((F.min("rated") != F.max("rated")).alias("both"))
        .filter("both")
    )
    matched = unioned.join(
        prepare_skew_lookup(common_keys.drop("both"), "geo_id"), METRO_MONTH
    )
    measures = unioned.drop(*METRO_MONTH).columns
    measure_exprs = [
        {"measure": F.lit(name), "amount": F.col(name).cast("double")}
        for name in measures
    ]
    return explode_variants(matched, METRO_MONTH, measure_exprs).dropna().distinct()


def diff_measures(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the measures whose sets of amounts differ, with the largest amount unique to each side."""
    keys = [*METRO_MONTH, "measure"]
    sides = {"old": old, "new": new}
    presence_flags = [F.bool_or(F.col("side") == side).alias(side) for side in sides]
    # Amounts are already distinct, so partial aggregation would not help. One shuffle serves both aggregations.
    amounts = (
        union_labelled(sides, "side")
        .repartition(*METRO_MONTH)
        .groupBy(*keys, "amount")
        .agg(*presence_flags)
    )
    change_type = (
        F.when(~F.bool_or("old"), "added")
        .when(~F.bool_or("new"), "removed")
        .otherwise("restated")
    )
    diff = amounts.groupBy(*keys).agg(
        change_type.alias("change"),
        F.max(F.when(~F.col("new"), F.col("amount"))).alias("old_amount"),
        F.max(F.when(~F.col("old"), F.col("amount"))).alias("new_amount"),
    )
    return diff.dropna(how="all", subset=["old_amount", "new_amount"])


def trends_change_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Sync the folder and write ``trend_changes``: the trend values that the sync added, restated or removed.

    A snapshot is saved after every run. The baseline is the last snapshot this job took before the folder last
    changed, so a rerun produces the same report. For an archive, the first baseline is its initial state.
    Name changes and duplicate rows are ignored.
    """
    outputs = Outputs(spark, output_dir)
    schema = StructType.fromDDL(_MEASURES_SCHEMA)
    store = _SyncedStore(spark, data_dir, outputs)
    snapshots = BatchedTable(
        spark, outputs.tables.path("trend_figures"), schema, "load_run"
    )

    def save_snapshot() -> None:
        if (run_id := store.sync.last_run) not in snapshots.complete_batches():
            snapshot = (
                stack_trend_measures(Feeds(spark, outputs.root, periods))
                if run_id
                else create_empty_df(spark, schema)
            )
            snapshots.write_batch(run_id, snapshot)

    store.make_up_runs([])
    save_snapshot()
    store.run()
    save_snapshot()
    run_ids = sorted(snapshots.complete_batches())[-2:]
    changes = diff_measures(
        snapshots.read_batch(run_ids[0]), snapshots.read_batch(run_ids[-1])
    )
    return outputs.write_report("trend_changes", changes)


def sales_download_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the folder's sales downloads into the typed table ``downloaded_sales``, and quarantine malformed records.

    Columns are resolved from each file's header, and quoted fields may span lines. A record with more fields than
    its header (e.g. from an unquoted ``$1,250K``) is never loaded with shifted columns. It is written to the finding
    ``quarantined_sales_entries``, as are records with invalid quoting. Returns every record with its ``status``:
    valid records have their parsed values (null where unparseable), and quarantined ones have their ``raw_text``.
    """
    tables = InputTables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    is_archive = tables.has("fetch_lines")
    landing = (
        archived_folder(tables, first_state=False)
        if is_archive
        else RawFolder(spark, data_dir, file_type())
    )
    parsed_tables = Readers().read(SALES, landing.lines(SALES))

    region_columns = (
        "table_id",
        "region_type",
        "region_name",
        "parent_metro_region",
        "parent_metro_code",
    )
    measure_columns = [
        measure + suffix
        for measure in _SALES_MEASURES
        for suffix in ("", "_mom", "_yoy")
    ]
    sales = parsed_tables["sales_export"].withColumn(
        "median_sale_price", F.col("price")
    )
    records = sales.select(
        *LINE_KEY, *region_columns, "month", *measure_columns, "inventory"
    )
    status = F.when(F.col("reason") == TOO_MANY_FIELDS, "surplus_fields").otherwise(
        "bad_quotes"
    )
    rejected = parsed_tables[REJECTED_LINES].select(
        *LINE_KEY, status.alias("status"), F.col("line_text").alias("raw_text")
    )
    stored, quarantined = run_concurrently(
        spark,
        lambda: outputs.tables.overwrite_table("downloaded_sales", records),
        lambda: outputs.record_finding("quarantined_sales_entries", rejected),
    )
    return union_batches([quarantined, add_constant_columns(stored, status="ok")])
