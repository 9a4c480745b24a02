"""Incremental load of monthly permit files as they land."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metrolens.operators.rows import keep_latest
from metrolens.operators.skew import prepare_skew_lookup
from metrolens.periods import DEFAULT_PERIODS, Periods
from metrolens.runtime import materialize
from metrolens.schemas import INPUT_SCHEMAS, WAREHOUSE_SCHEMAS
from metrolens.sinks.incremental import BatchedTable, partition_values
from metrolens.sinks.outputs import Outputs
from metrolens.sources import permits
from metrolens.sources.feeds import Feeds

_PERMITS_SCHEMA = WAREHOUSE_SCHEMAS["permits_monthly"]
_LINES_SCHEMA = INPUT_SCHEMAS["permit_lines"]
_CLAIMS_SCHEMA = StructType(
    [_LINES_SCHEMA["file_path"], _LINES_SCHEMA["landed_at"]]
).add("crosswalk_hash", "long")
_LOADED_ROWS_SCHEMA = StructType(
    [_LINES_SCHEMA["file_path"], _LINES_SCHEMA["line_no"], *_PERMITS_SCHEMA]
)


class PermitLoader:
    """Appends newly landed files to ``permits_loaded`` and tracks them in ``permit_files_loaded``.

    A run records a claim for each file in the tracking table before loading it. The next run completes
    any claims left unloaded by an interruption, so no file is lost or loaded twice.

    A file is claimed again if it is redelivered or the permit crosswalk has changed since it was loaded. Its
    existing rows are deleted before the new ones are loaded. A claim with a null ``landed_at`` is a tombstone that
    only deletes rows: the file was removed, or an earlier month of its year is now missing.
    """

    def __init__(self, feeds: Feeds, outputs: Outputs) -> None:
        self.feeds = feeds
        self.files = materialize(feeds.permit_files(feeds.periods.monthly_permit_years))
        self.crosswalk_hash = _permit_codes_hash(feeds.crosswalk())
        self.claims = BatchedTable(
            feeds.spark,
            outputs.tables.path("permit_files_loaded"),
            _CLAIMS_SCHEMA,
            "load_run",
        )
        self.rows = BatchedTable(
            feeds.spark,
            outputs.tables.path("permits_loaded"),
            _LOADED_ROWS_SCHEMA,
            "load_run",
        )

    def run(
        self, run_id: int | None = None, landed_before: dt.date | None = None
    ) -> None:
        """Load the new or revised files that are ready. ``run_id`` defaults to the next in sequence."""
        claimed_runs = self.claims.complete_batches()
        run_id = max(claimed_runs, default=0) + 1 if run_id is None else run_id
        if run_id not in claimed_runs:
            self.claims.write_batch(run_id, self._changed_files(landed_before))
        for pending_run_id in sorted(
            (claimed_runs | {run_id}) - self.rows.complete_batches()
        ):
            self._withdraw_replaced(pending_run_id)
            self._load(pending_run_id)

    def read(self) -> DataFrame:
        """Return the loaded rows with their source file, line number and load run."""
        return self.rows.read().select(
            "file_path", "line_no", "load_run", *_PERMITS_SCHEMA.fieldNames()
        )

    def _ready_files(self, landed_before: dt.date | None) -> DataFrame:
        """Return the landed files for which every earlier month of the same year has also landed."""
        landed = (
            self.files.filter(F.col("landed_at") < F.lit(landed_before))
            if landed_before
            else self.files
        )
        ready = permits.filter_contiguous_months(
            landed, landed, self.feeds.periods.stop_at_missing_month
        )
        return ready.select(
            "file_path",
            "landed_at",
            F.lit(self.crosswalk_hash).cast("long").alias("crosswalk_hash"),
        )

    def _latest_claims(self, before: float = math.inf) -> DataFrame:
        """Return the latest claim per file among runs with an ID less than ``before``."""
        run_ids = [
            run_id for run_id in self.claims.complete_batches() if run_id < before
        ]
        return keep_latest(
            self.claims.read().filter(F.col("load_run").isin(run_ids)),
            ["file_path"],
            ["load_run"],
        )

    def _changed_files(self, landed_before: dt.date | None) -> DataFrame:
        """Return the files to claim. With ``landed_before`` the listing is partial, so deletions cannot be detected."""
        version = F.when(
            F.col("landed_at").isNotNull(), F.struct("landed_at", "crosswalk_hash")
        )
        known_versions = self._latest_claims().select(
            "file_path", version.alias("known_version")
        )
        files = self._ready_files(landed_before).join(
            known_versions, "file_path", "left" if landed_before else "full"
        )
        return files.filter(~version.eqNullSafe(F.col("known_version"))).drop(
            "known_version"
        )

    def _withdraw_replaced(self, run_id: int) -> None:
        """Delete previously loaded rows of the files claimed by this run. Only affected batches are modified."""
        prior_claims = self._latest_claims(before=run_id).filter(
            F.col("landed_at").isNotNull()
        )
        superseded = prior_claims.join(
            self.claims.read_batch(run_id), "file_path", "left_semi"
        )
        for prior_run_id in partition_values(superseded, "load_run"):
            self.rows.withdraw(
                prior_run_id,
                prepare_skew_lookup(superseded.select("file_path"), "file_path"),
            )

    def _load(self, run_id: int) -> None:
        claimed = self._latest_claims().filter(
            (F.col("load_run") == run_id) & F.col("landed_at").isNotNull()
        )
        # The scan can skip everything that landed before the oldest claimed file.
        (min_landed_date,) = claimed.agg(F.min("landed_at").cast("date")).first()
        lines = self.feeds.permit_lines(monthly=permits.ALL_YEARS).filter(
            F.col("landed_at") >= F.lit(min_landed_date)
        )
        layouts = prepare_skew_lookup(
            permits.infer_file_layouts(lines).join(claimed, "file_path", "left_semi"),
            "file_path",
        )
        records = permits.filter_valid_records(
            permits.parse_permit_lines(lines, layouts)
        )
        rows = permits.to_metro_month_records(
            records, self.feeds.crosswalk(), "file_path", "line_no"
        )
        self.rows.write_batch(run_id, rows)


def _permit_codes_hash(crosswalk: DataFrame) -> int:
    """Hash the permit feed's crosswalk mappings, ignoring row order, duplicates and other feeds."""
    mappings = (
        crosswalk.filter(F.col("feed") == "permits")
        .select("old_id", "new_id")
        .distinct()
    )
    return mappings.agg(F.bit_xor(F.xxhash64("old_id", "new_id"))).first()[0] or 0


def permits_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    periods: Periods = DEFAULT_PERIODS,
    earlier_runs: Sequence[dt.date] = (dt.date(2019, 1, 1), dt.date(2020, 1, 1)),
) -> DataFrame:
    """Append the monthly permit files that are not loaded yet, and return the stored table.

    A month is deferred until every earlier month of its year has landed.
    ``earlier_runs`` are backfilled first unless already completed; each sees only the files that
    landed before its date. ``load_run`` identifies the run that appended a row. A revised file replaces its
    existing rows, and a removed file's rows are deleted. When the permit crosswalk changes, all files
    are reloaded, so the table always matches a full load.
    """
    loader = PermitLoader(Feeds(spark, data_dir, periods), Outputs(spark, output_dir))
    for run_id, cutoff_date in enumerate(earlier_runs, start=1):
        loader.run(run_id, landed_before=cutoff_date)
    loader.run()
    return loader.read()
