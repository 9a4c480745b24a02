"""Incremental sync of raw files to the input tables, shared by all ingest jobs.

A ledger has one row for every file fetch seen by a run. Each run compares the file listing with the ledger and reads
only files with a new stamp. Files whose content has also changed are loaded, replacing all their existing rows.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metrolens import filesystem
from metrolens.operators.rows import (
    keep_latest,
    create_local_df,
    create_empty_df,
    add_constant_columns,
    union_batches,
)
from metrolens.runtime import materialize_with_metrics, run_concurrently
from metrolens.schemas import INPUT_SCHEMAS, PERMIT_COLUMNS
from metrolens.sinks.landing import TableChange, LandedTables
from metrolens.sources import downloads, housing, permits
from metrolens.sources.crosswalk import standard_crosswalk
from metrolens.sources.downloads import (
    BAD_VALUES,
    CROSSWALK,
    REJECTED_LINES,
    TYPE_TABLES,
    Readers,
)
from metrolens.sources.landing import Landing

FILES_PER_COMMIT = 10_000
_FILE_KEY = ["file_type", "file_path"]
_LEDGER_SCHEMA = (
    "file_type string, file_path string, landed_at timestamp_ntz, stamp string, digest string, loaded boolean, "
    "load_run int, commit_no int"
)
_LINES_SCHEMA = "file_path string, line_no bigint, line_text string, landed_at timestamp_ntz, part bigint"
# Row-level SQL expressions for each table, summed into the per-file control totals.
_CONTROL_TOTALS = {
    housing.PACKED_TABLE: {
        "cells": "size(amount)",
        "amount_total": "aggregate(array_compact(amount), 0D, (total, cell) -> total + cell)",
    },
    "labor_lines": {"records": "int(series_id IS NOT NULL)", "amount_total": "amount"},
    "national_rate_lines": {"amount_total": "amount"},
    downloads.PERMIT_RECORDS: {
        "amount_total": " + ".join(f"double(nvl({name}, 0))" for name in PERMIT_COLUMNS)
    },
    "sales_export": {"amount_total": "double(price)"},
}


@dataclass
class _LoadResult:
    """Result of loading files of one type: ledger entries, paths whose stored rows must be deleted, and new rows."""

    entries: list[tuple] = field(default_factory=list)
    withdrawn: list[str] = field(default_factory=list)
    rows: dict[str, DataFrame] = field(default_factory=dict)


class FolderSync:
    """Syncs an ingest ``job``'s tables for the given ``file_types`` into ``data_dir``, where all jobs can read them.

    Several jobs can share a data folder, but none modifies a table populated by another job or a user. With
    ``reload`` disabled, each file is loaded only once. Rows from a removed file are retained unless its type is in
    ``mirrored``. A run commits after every ``files_per_commit`` files, which limits both the data collected to the
    driver and the work lost to an interruption.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        job: str,
        file_types: Collection[str],
        readers: Readers = Readers(),
        *,
        reload: bool = True,
        mirrored: Collection[str] = (),
        files_per_commit: int = FILES_PER_COMMIT,
    ) -> None:
        self.tables = LandedTables(spark, data_dir, job)
        self._spark = spark
        self._ledger_name = f"{job}_files"
        self._types = file_types
        self._readers = readers
        self._reload = reload
        self._mirrored = mirrored
        self._files_per_commit = files_per_commit

    @property
    def last_run(self) -> int:
        """The ID of the last completed run, or 0 if there is none."""
        return self.tables.last_note.get("last_run", 0)

    def run(
        self,
        landing: Landing,
        run_id: int | None = None,
        landed_before: dt.date | None = None,
    ) -> None:
        """Sync the tables with the landed files, optionally limited to those that landed before a cutoff date.

        A completed ``run_id`` is skipped. If omitted, the next ID is used, provided there is work to do.
        """
        if run_id is not None and run_id <= self.last_run:
            return
        current_run = run_id or self.last_run + 1
        row_number = F.row_number().over(
            Window.partitionBy(F.lit(0)).orderBy("landed_at", *_FILE_KEY)
        )
        batch_expr = F.ceil(row_number / self._files_per_commit)
        pending, num_batches = materialize_with_metrics(
            self._pending(landing.files(), landed_before).withColumn(
                "turn", batch_expr
            ),
            F.max("turn"),
        )
        if num_batches:
            prepared = landing.prepared(
                pending.filter(
                    F.col("file_type").isin(*TYPE_TABLES) & F.col("stamp").isNotNull()
                )
            )
            for batch in range(1, num_batches + 1):
                self._commit(
                    prepared,
                    pending.filter(F.col("turn") == batch).collect(),
                    current_run,
                    is_last=batch == num_batches,
                )
        elif run_id is not None or self.tables.last_note.get("run") == current_run:
            self._commit(landing, [], current_run, is_last=True)
        for name in {
            name for file_type in self._types for name in TYPE_TABLES[file_type]
        } | {CROSSWALK}:
            if not filesystem.exists(self._spark, self.tables.path(name)):
                filesystem.ensure_directory(self._spark, self.tables.path(name))

    def supply_crosswalk(self) -> None:
        """Seed an empty crosswalk with the standard mappings. A crosswalk file loaded later replaces them."""
        if self.tables.is_empty(CROSSWALK):
            self.tables.commit(
                {CROSSWALK: TableChange(standard_crosswalk(self._spark))},
                **self.tables.last_note,
            )

    def stored(self, name: str) -> DataFrame:
        """Read a stored table, including each row's source file and line number."""
        return self.tables.read(name, self._readers.schema(name))

    def account(self) -> DataFrame:
        """Return an audit summary with the load history and control totals of every known file."""
        run_if_loaded = F.when(F.col("loaded"), F.col("load_run"))
        history = (
            self._ledger()
            .groupBy(*_FILE_KEY)
            .agg(
                F.max_by("stamp", "commit_no").alias("stamp"),
                F.min("load_run").alias("first_run"),
                F.count_distinct(run_if_loaded).cast("int").alias("loads"),
                F.max(run_if_loaded).alias("last_run"),
            )
        )
        defaults = dict.fromkeys(
            ["records", "cells", "rejected", "bad_values"], "0L"
        ) | {"amount_total": "0D"}

        def select_metrics(
            name: str, file_type_expr: str, **metric_exprs: str
        ) -> DataFrame:
            columns = [
                f"{expr} AS {column}"
                for column, expr in (defaults | metric_exprs).items()
            ]
            return self.stored(name).selectExpr(
                f"{file_type_expr} AS file_type", "file_path", *columns
            )

        table_by_type = {
            file_type: TYPE_TABLES[file_type][-1] for file_type in self._types
        }
        metrics = [
            select_metrics(
                name,
                f"'{file_type}'",
                **{"records": "1"} | _CONTROL_TOTALS.get(name, {}),
            )
            for file_type, name in table_by_type.items()
        ]
        metrics += [
            select_metrics(REJECTED_LINES, "file_type", rejected="1"),
            select_metrics(BAD_VALUES, "file_type", bad_values="1"),
        ]
        totals = (
            union_batches(metrics)
            .groupBy(*_FILE_KEY)
            .agg(*[F.sum(name).alias(name) for name in defaults])
        )
        return (
            history.filter("stamp IS NOT NULL")
            .join(totals, _FILE_KEY, "left")
            .fillna(0, list(defaults))
        )

    def _ledger(self) -> DataFrame:
        return self.tables.read(self._ledger_name, StructType.fromDDL(_LEDGER_SCHEMA))

    def _pending(self, listing: DataFrame, landed_before: dt.date | None) -> DataFrame:
        """Return the new, refetched and removed files, with the ``known_digest`` of those previously loaded."""
        latest = keep_latest(
            self._ledger().select(*_FILE_KEY, "commit_no", "stamp", "digest"),
            _FILE_KEY,
            ["commit_no"],
        )
        known_files = latest.filter("stamp IS NOT NULL").selectExpr(
            *_FILE_KEY, "stamp AS known_stamp", "digest AS known_digest"
        )
        schema_hash = F.when(
            F.col("file_type") == downloads.ATTRIBUTES,
            self._settings(downloads.ATTRIBUTES),
        )
        files = listing.withColumn(
            "stamp", F.concat_ws(" ", "stamp", schema_hash)
        ).join(known_files, _FILE_KEY, "full")
        is_new_fetch = F.col("known_stamp").isNull() | (
            F.lit(self._reload) & (F.col("stamp") != F.col("known_stamp"))
        )
        if landed_before:
            is_new_fetch &= F.col("landed_at") < F.lit(landed_before)
        return files.filter(
            is_new_fetch
            | (F.col("stamp").isNull() & F.col("file_type").isin(list(self._mirrored)))
        )

    def _settings(self, file_type: str) -> str:
        """Hash a file type's schema to detect column changes, e.g. in demographics when the open year changes."""
        return f"{zlib.crc32(self._readers.schema(TYPE_TABLES[file_type][-1]).json().encode()):08x}"

    def _commit(
        self, landing: Landing, files: Sequence[Row], run_id: int, is_last: bool
    ) -> None:
        files_by_type = defaultdict(list)
        for file in files:
            files_by_type[file.file_type].append(file)
        for name in (
            name
            for file_type in files_by_type
            for name in TYPE_TABLES.get(file_type, ())
        ):
            self.tables.require_own(name)
        # Parse all files before writing anything, so that a bad download leaves every table unchanged.
        results = run_concurrently(
            self._spark,
            *[partial(self._load, landing, *group) for group in files_by_type.items()],
        )

        inserts = defaultdict(list)
        delete_conditions = defaultdict(list)
        for file_type, result in zip(files_by_type, results, strict=True):
            for name, rows in result.rows.items():
                inserts[name].append(add_constant_columns(rows, file_type=file_type))
            if result.withdrawn:
                is_stale = F.col("file_path").isin(result.withdrawn)
                for name in TYPE_TABLES[file_type]:
                    delete_conditions[name].append(is_stale)
                for name in (REJECTED_LINES, BAD_VALUES):
                    delete_conditions[name].append(
                        is_stale & (F.col("file_type") == file_type)
                    )
        changes = {
            name: self._change(name, inserts[name], delete_conditions[name])
            for name in {*inserts, *delete_conditions}
        }
        if crosswalk_change := changes.get(TYPE_TABLES[CROSSWALK][0]):
            changes[CROSSWALK] = self._settled_crosswalk(crosswalk_change)
        entries = [
            (*entry, run_id, self.tables.commits + 1)
            for result in results
            for entry in result.entries
        ]
        changes[self._ledger_name] = TableChange(
            create_local_df(self._spark, entries, _LEDGER_SCHEMA).coalesce(1)
        )
        self.tables.commit(
            changes, run=run_id, last_run=run_id if is_last else self.last_run
        )

    def _load(
        self, landing: Landing, file_type: str, files: Sequence[Row]
    ) -> _LoadResult:
        readable_files = [
            file
            for file in files
            if file_type in TYPE_TABLES and file.stamp is not None
        ]
        lines = landing.lines(file_type, readable_files) if readable_files else None
        content_hashes = (
            dict(landing.digests(lines).collect()) if readable_files else {}
        )
        schema_hash = readable_files and self._settings(file_type)
        digests = {
            file.file_path: f"{content_hashes.get(file.file_path)} {file.bytes} {schema_hash}"
            for file in readable_files
        }

        changed_files = [
            file for file in files if digests.get(file.file_path) != file.known_digest
        ]
        files_to_load = {
            file.file_path: file for file in changed_files if file.file_path in digests
        }
        result = _LoadResult(
            withdrawn=[file.file_path for file in changed_files if file.known_digest]
        )
        for file in files:
            path = file.file_path
            result.entries.append(
                (
                    file_type,
                    path,
                    file.landed_at,
                    file.stamp,
                    digests.get(path),
                    path in files_to_load,
                )
            )
        if files_to_load:
            if len(files_to_load) < len(readable_files):
                lines = lines.filter(F.col("file_path").isin(*files_to_load))
            # Add a blank placeholder line for each empty file, so that an empty permit month still counts as delivered.
            if blank_lines := [
                (path, 0, "", file.landed_at, 0)
                for path, file in files_to_load.items()
                if path not in content_hashes
            ]:
                lines = lines.unionByName(
                    create_local_df(self._spark, blank_lines, _LINES_SCHEMA)
                )
            result.rows = self._readers.read(
                file_type,
                lines,
                self._last_row_id() if file_type == downloads.SALES else 0,
            )
        return result

    def _last_row_id(self) -> int:
        return self.stored("sales_export").agg(F.max("row_id")).first()[0] or 0

    def _change(
        self,
        name: str,
        inserts: Sequence[DataFrame],
        delete_conditions: Sequence[Column],
    ) -> TableChange:
        schema = self._readers.schema(name)
        is_stale = reduce(or_, delete_conditions) if delete_conditions else None
        rows = union_batches(
            [
                create_empty_df(self._spark, schema),
                *[df.select(*schema.names) for df in inserts],
            ]
        )
        if name in TYPE_TABLES[downloads.PERMITS] and not self.tables.is_flat(name):
            partitioned = permits.with_period_partitions(rows).hint(
                "rebalance", *permits.PERIOD_PARTITION_COLUMNS
            )
            return TableChange(partitioned, is_stale, permits.PERIOD_PARTITION_COLUMNS)
        return TableChange(
            (
                rows.hint("rebalance", "file_path")
                if name in (REJECTED_LINES, BAD_VALUES)
                else rows
            ),
            is_stale,
        )

    def _settled_crosswalk(self, change: TableChange) -> TableChange:
        """Rebuild the crosswalk after ``change``, dropping rows with nulls and keeping the lowest new ID per old ID and feed."""
        self.tables.require_own(CROSSWALK, shared=True)
        existing = self.stored(TYPE_TABLES[CROSSWALK][0])
        records = (
            existing if change.withdrawn is None else existing.filter(~change.withdrawn)
        ).unionByName(change.added)
        mappings = (
            records.dropna()
            .groupBy("old_id", "feed")
            .agg(F.min("new_id").alias("new_id"))
        )
        return TableChange(
            mappings.select(*INPUT_SCHEMAS[CROSSWALK].names), withdrawn=F.lit(True)
        )
