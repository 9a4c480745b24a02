"""Exactly-once commits of inserts and deletes across multiple input tables."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from metrolens import filesystem
from metrolens.runtime import run_concurrently
from metrolens.sinks.incremental import read_parquet_or_empty
from metrolens.sources.lines import relative_path
from metrolens.sources.tables import (
    INGEST_MARKER,
    generation,
    generation_marker,
    table_path,
)


@dataclass(frozen=True)
class TableChange:
    """Rows to insert into a table, an optional predicate for rows to delete, and the partition columns."""

    added: DataFrame
    withdrawn: Column | None = None
    partitions: Sequence[str] = ()


class LandedTables:
    """The plain Parquet tables that one ingest ``job`` maintains in a data directory. One commit runs at a time.

    A commit stages its files, writes a commit record, and then applies it. A crash before the record is written
    leaves the tables unchanged; after that point, the commit is completed the next time the tables are opened.

    Deletes are copy-on-write: only files with matching rows are rewritten. The old files are archived in the
    commit directory, and the table moves to a new generation, which signals streams to restart.
    """

    def __init__(self, spark: SparkSession, data_dir: str, job: str) -> None:
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self._job = job
        self._work = f"{self.data_dir}/progress/{job}"
        self.commits = filesystem.find_last_file_number(spark, self._record_path)
        self.last_note = {}
        if self.commits:
            self._carry_out(
                json.loads(filesystem.read_text(spark, self._record_path(self.commits)))
            )

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table's current rows, or return an empty DataFrame if it has not been written yet."""
        return read_parquet_or_empty(self.spark, self.path(name), schema)

    def path(self, name: str) -> str:
        """Return the table's directory."""
        return table_path(self.data_dir, name)

    def is_empty(self, name: str) -> bool:
        """Return whether the table's directory is missing or empty."""
        return not filesystem.child_names(self.spark, self.path(name))

    def is_flat(self, name: str) -> bool:
        """Return whether the table has unpartitioned files, which readers would skip once partitions were added."""
        return any(
            file.startswith("part-")
            for file in filesystem.child_names(self.spark, self.path(name))
        )

    def require_own(self, name: str, shared: bool = False) -> None:
        """Raise unless the table is empty or was written by this job, or by any ingest job if it is ``shared``."""
        marker = f"{self.path(name)}/{INGEST_MARKER}" + (
            "" if shared else f"_{self._job}"
        )
        if not filesystem.exists(self.spark, marker) and not self.is_empty(name):
            raise FileExistsError(
                f"{self.path(name)} was not filled by this job, so adding to it could double rows."
            )

    def commit(self, changes: Mapping[str, TableChange], **note: object) -> None:
        """Commit the changes to all tables, persisting the ``note`` metadata as ``last_note`` for the next run."""
        commit_id = f"{self.commits + 1:06d}-{uuid.uuid4().hex}"
        writes = [
            partial(self._stage, f"{self._work}/{commit_id}/{name}", name, change)
            for name, change in changes.items()
        ]
        table_plans = dict(
            zip(changes, run_concurrently(self.spark, *writes), strict=True)
        )
        record = {"folder": commit_id, "tables": table_plans, "note": note}
        if not filesystem.create_whole(
            self.spark, self._record_path(self.commits + 1), json.dumps(record)
        ):
            raise FileExistsError(
                f"Another run has changed {self.data_dir} meanwhile; start this one again."
            )
        self.commits += 1
        self._carry_out(record)

    def _stage(self, staging_dir: str, name: str, change: TableChange) -> dict:
        """Stage the new rows and the rows retained from files being replaced. Return the table's commit plan."""
        spark, path, df, retired_files = self.spark, self.path(name), change.added, []
        if change.withdrawn is not None and filesystem.exists(spark, path):
            reader = spark.read.schema(df.schema).option("basePath", path)
            affected_files = (
                reader.parquet(path)
                .filter(change.withdrawn)
                .select(relative_path(spark, path))
                .distinct()
            )
            if retired_files := [file for (file,) in affected_files.collect()]:
                stored_df = reader.parquet(
                    *[
                        filesystem.escape_glob(f"{path}/{file}")
                        for file in retired_files
                    ]
                )
                df = df.unionByName(stored_df.filter(~change.withdrawn))
        df.write.parquet(staging_dir, partitionBy=list(change.partitions) or None)
        return {
            "retired": retired_files,
            "new_generation": generation(spark, path) + 1 if retired_files else None,
        }

    def _carry_out(self, record: dict) -> None:
        commit_dir, self.last_note = f"{self._work}/{record['folder']}", record["note"]
        if not filesystem.exists(self.spark, f"{commit_dir}/_DONE"):
            swaps = [
                partial(self._switch, commit_dir, name, **plan)
                for name, plan in record["tables"].items()
            ]
            run_concurrently(self.spark, *swaps)
            filesystem.set_marker(self.spark, f"{commit_dir}/_DONE")

    def _switch(
        self,
        commit_dir: str,
        name: str,
        retired: Sequence[str],
        new_generation: int | None,
    ) -> None:
        """Archive old files, advance the generation, then move in new files, so that no generation contains both."""
        spark, path = self.spark, self.path(name)
        if not filesystem.exists(
            spark, job_marker := f"{path}/{INGEST_MARKER}_{self._job}"
        ):
            filesystem.set_marker(spark, f"{path}/{INGEST_MARKER}")
            filesystem.set_marker(spark, job_marker)
        for file in retired:
            if filesystem.exists(spark, f"{path}/{file}"):
                filesystem.move(
                    spark, f"{path}/{file}", f"{commit_dir}/withdrawn/{name}/{file}"
                )
        if new_generation:
            filesystem.set_marker(spark, generation_marker(path, new_generation))
        self._move_parts(f"{commit_dir}/{name}", path)

    def _move_parts(self, source: str, target: str) -> None:
        for name in filesystem.child_names(self.spark, source):
            if name.startswith("part-"):
                filesystem.move(self.spark, f"{source}/{name}", f"{target}/{name}")
            elif "=" in name:
                self._move_parts(f"{source}/{name}", f"{target}/{name}")

    def _record_path(self, commit_number: int) -> str:
        return f"{self._work}/{commit_number:06d}.json"
