"""The output directory of a job run."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from metrolens.runtime import new_scratch_folder, run_concurrently
from metrolens.sinks.layout import Layout
from metrolens.sinks.stores import ParquetStore

log = logging.getLogger(__name__)


class Outputs:
    """A directory containing ``tables/``, ``reports/``, ``findings/`` and streaming checkpoints in ``progress/``.

    ``root`` defaults to a new directory in the shared scratch space. Jobs overwrite only their own
    datasets in it and leave everything else unchanged.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or new_scratch_folder(spark)).rstrip("/")
        self.tables = ParquetStore(spark, f"{self.root}/tables")
        self.reports = ParquetStore(spark, f"{self.root}/reports")
        self.findings = ParquetStore(spark, f"{self.root}/findings")

    def progress_path(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/progress/{stream_name}"

    def write_report(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite a report dataset, preserving row order, and read it back."""
        return self.reports.overwrite_table(name, df, Layout(file_format))

    def write_report_tables(
        self,
        tables: Mapping[str, DataFrame],
        file_format: str = "parquet",
        by_metro: bool = False,
    ) -> dict[str, DataFrame]:
        """Atomically overwrite several report datasets and read them back. If one write fails, none is replaced.

        ``by_metro`` partitions each dataset by ``geo_id``, so ``reports.scan_metro`` reads only one partition.
        """
        layout = Layout(file_format, by_metro=by_metro)
        with self.reports.release() as staging_store:
            writes = [
                partial(staging_store.overwrite_table, name, df, layout)
                for name, df in tables.items()
            ]
            return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))

    def record_finding(self, name: str, df: DataFrame) -> DataFrame:
        """Write rows that need review and log a warning if there are any, without failing the run."""
        stored_df = self.findings.overwrite_table(name, df)
        snapshot = self.findings.snapshot()
        if row_count := snapshot.row_count(name):
            log.warning("%s: %d rows, see %s", name, row_count, snapshot.path(name))
        return stored_df
