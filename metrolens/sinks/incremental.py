"""Incrementally updated Parquet tables that can recover from a crash at any point.

All table types are readable as plain partitioned Parquet and assume a single writer.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metrolens import filesystem
from metrolens.operators.rows import create_empty_df
from metrolens.runtime import materialize

# Matches the UUID that Spark puts in the name of every part file from the same write.
_WRITE_ID = re.compile(r"part-\d+-([0-9a-f-]{36})")


def partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct partition values in ``df``. They are calendar periods or buckets, so the list is small."""
    return [row[0] for row in df.select(column).distinct().collect()]


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if the path does not exist."""
    if not filesystem.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


class MergedTable:
    """A table that merges changes by rewriting only the affected partitions.

    New partitions are written to a staging directory and then copied over the old ones. A marker is
    set during the copy; if the copy is interrupted, the next access to the table retries it first.
    The first merge has no data to protect and skips staging; while its marker is set, the table is treated as absent.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition
        self._staged, self._creating, self._copying = (
            f"{path}.work/{name}" for name in ("staged", "creating", "copying")
        )

    def exists(self) -> bool:
        """Return whether the first merge has completed."""
        return filesystem.exists(
            self.spark, self.path
        ) and not filesystem.is_marker_set(self.spark, self._creating)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame before the first merge."""
        self._recover()
        stored_df = read_parquet_or_empty(self.spark, self.path, self.schema)
        return stored_df if self.exists() else stored_df.limit(0)

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(stored_rows, changes)``.

        ``merge_fn`` must be idempotent and must not leave a partition empty.
        """
        if not self.exists():
            filesystem.set_marker(self.spark, self._creating)
            self._write(merge_fn(self.read(), changes), overwrite="static")
            filesystem.set_marker(self.spark, self._creating, raised=False)
            return
        changes = materialize(changes)
        if affected_partitions := partition_values(changes, self.partition):
            self._replace_partitions(
                merge_fn(
                    self.read().filter(F.col(self.partition).isin(affected_partitions)),
                    changes,
                )
            )

    def _replace_partitions(self, df: DataFrame) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            self._staged
        )
        filesystem.set_marker(self.spark, self._copying)
        self._publish()

    def _recover(self) -> None:
        if filesystem.is_marker_set(self.spark, self._copying):
            self._publish()

    def _publish(self) -> None:
        self._write(
            self.spark.read.schema(self.schema).parquet(self._staged),
            overwrite="dynamic",
        )
        filesystem.set_marker(self.spark, self._copying, raised=False)

    def _write(self, df: DataFrame, overwrite: str) -> None:
        writer = df.select(*self.schema.fieldNames()).write.option(
            "partitionOverwriteMode", overwrite
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=self.partition)


class AppendedTable(MergedTable):
    """A periodically compacted table that appends changes as new files, so write cost scales with batch size."""

    def append(self, df: DataFrame) -> None:
        """Append rows without rewriting existing files. An interrupted append may leave some of the rows written."""
        self._recover()
        rebalanced_df = df.select(*self.schema.fieldNames()).hint(
            "rebalance", self.partition
        )
        rebalanced_df.write.parquet(
            self.path, mode="append", partitionBy=self.partition
        )

    def append_unseen(self, df: DataFrame) -> None:
        """Append distinct rows not already stored, using a null-safe anti join against only their partitions."""
        df = materialize(df.distinct())
        stored_df = self.read().filter(
            F.col(self.partition).isin(partition_values(df, self.partition))
        )
        join_conditions = [
            F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")) for name in df.columns
        ]
        self.append(
            df.alias("new").join(stored_df.alias("old"), join_conditions, "left_anti")
        )

    def compact(
        self,
        max_appends: int,
        resolve_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Rewrite partitions with files from more than ``max_appends`` writes, applying ``resolve_fn`` to the rows."""
        partitions_to_compact = [
            partition_dir.partition("=")[2]
            for partition_dir in filesystem.child_names(self.spark, self.path)
            if partition_dir.startswith(f"{self.partition}=")
            and self._appends(partition_dir) > max_appends
        ]
        if partitions_to_compact:
            df = resolve_fn(
                self.read().filter(
                    F.col(self.partition).cast("string").isin(partitions_to_compact)
                )
            )
            self._replace_partitions(df.hint("rebalance", self.partition))

    def _appends(self, partition_dir: str) -> int:
        return len(
            set(
                _WRITE_ID.findall(
                    " ".join(
                        filesystem.child_names(
                            self.spark, f"{self.path}/{partition_dir}"
                        )
                    )
                )
            )
        )


class BatchedTable:
    """A table partitioned by batch number, with one directory per batch.

    Writes overwrite the whole batch, so replaying or retrying a batch does not create duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        batch_column: str = "batch",
    ) -> None:
        self.spark = spark
        self.path = path
        self.batch_column = batch_column
        self.schema = StructType(list(schema)).add(batch_column, "integer")

    def read(self) -> DataFrame:
        """Read all batches, including the batch column."""
        return read_parquet_or_empty(self.spark, self.path, self.schema)

    def read_before(self, batch_id: int) -> DataFrame:
        """Read the rows of all batches before ``batch_id``."""
        return (
            self.read()
            .filter(F.col(self.batch_column) < batch_id)
            .drop(self.batch_column)
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a single batch."""
        return (
            self.read()
            .filter(F.col(self.batch_column) == batch_id)
            .drop(self.batch_column)
        )

    def write_batch(
        self, batch_id: int, df: DataFrame, partition: str | None = None
    ) -> None:
        """Write a batch, optionally subpartitioned by the ``partition`` column."""
        batch_dir = f"{self.path}/{self.batch_column}={batch_id}"
        df.write.option("partitionOverwriteMode", "static").parquet(
            batch_dir, mode="overwrite", partitionBy=partition
        )
        filesystem.set_marker(self.spark, f"{batch_dir}/_COMPLETE")

    def withdraw(self, batch_id: int, keys_df: DataFrame) -> None:
        """Delete the rows matching ``keys_df`` from a batch that has no subpartitions.

        The remaining rows are staged in a work directory and swapped in; the old batch is kept there as ``withdrawn``.
        A crash during the swap leaves the batch missing, as if it had never been written.
        """
        batch_dir = f"{self.path}/{self.batch_column}={batch_id}"
        work_dir = f"{self.path}.work/{uuid.uuid4().hex}"
        self.read_batch(batch_id).join(
            keys_df, keys_df.columns, "left_anti"
        ).write.parquet(f"{work_dir}/kept")
        filesystem.set_marker(self.spark, f"{work_dir}/kept/_COMPLETE")
        filesystem.move(self.spark, batch_dir, f"{work_dir}/withdrawn")
        filesystem.move(self.spark, f"{work_dir}/kept", batch_dir)

    def complete_batches(self) -> set[int]:
        """Return the ids of the batches that were fully written."""
        prefix = f"{self.batch_column}="
        return {
            int(name.removeprefix(prefix))
            for name in filesystem.child_names(self.spark, self.path)
            if name.startswith(prefix)
            and filesystem.is_marker_set(self.spark, f"{self.path}/{name}/_COMPLETE")
        }
