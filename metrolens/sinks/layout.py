"""Physical layout of stored tables: file format, bucketing and partitioning."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F

from metrolens.csv_dialect import CSV_WRITE_OPTIONS
from metrolens.functions.text import matches
from metrolens.operators.rows import quoted
from metrolens.sinks.small_files import write_parquet_folders

FILE_FORMATS = ("parquet", "csv")
_FOLDER, _PLAIN_ID = "of_metro", "[0-9A-Z]{1,32}"
# The partition directory value that Spark writes for nulls.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """A table's ``file_format`` and its bucketing or partitioning by metro. Ignored for SQL databases.

    ``buckets`` sets the number of buckets by metro: joins avoid shuffling the table, and a single-metro read
    scans one bucket. ``clustered`` means that the input is already partitioned that way, so the shuffle is skipped.
    ``by_metro`` writes one partition directory per metro, preserving row order within it. In both layouts a
    skewed metro is written by multiple tasks. A sketch of the ``sketch_keys``, if any, is stored with the table.
    """

    file_format: str = "parquet"
    buckets: int | None = None
    clustered: bool = False
    by_metro: bool = False
    sketch_keys: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"Tables are written as one of {FILE_FORMATS}, not as {self.file_format!r}."
            )
        if self.buckets and (self.by_metro or self.file_format != "parquet"):
            raise ValueError(
                "Buckets are for Parquet tables without a folder per metro."
            )

    def writer(
        self, df: DataFrame, key: str, observation: Observation
    ) -> DataFrameWriter:
        """Return a writer for ``df``, laid out by the metro id column ``key``. ``observation`` counts its ``rows``."""
        observed_df = self._arranged(df, key).observe(
            observation, F.count("*").alias("rows")
        )
        writer = observed_df.write.format(self.file_format)
        if self.file_format == "csv":
            writer = writer.options(**CSV_WRITE_OPTIONS)
        if self.buckets:
            return writer.bucketBy(self.buckets, key).sortBy(key)
        return writer.partitionBy(_FOLDER) if self.by_metro else writer

    def index_writer(
        self, df: DataFrame, key: str, observation: Observation, root: str
    ) -> DataFrameWriter:
        """Like ``writer``, but tasks write ``by_metro`` Parquet under a mounted ``root`` and it saves the index."""
        partition_dir = F.concat(
            F.lit(f"{_FOLDER}="), F.coalesce(_FOLDER, F.lit(NULL_FOLDER))
        )
        index = write_parquet_folders(
            self._arranged(df, key).withColumn(_FOLDER, partition_dir), _FOLDER, root
        )
        return index.observe(
            observation, F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")
        ).write.format("parquet")

    def _arranged(self, df: DataFrame, key: str) -> DataFrame:
        metro_id = F.col(quoted(key))
        if self.by_metro:
            partition_value = F.when(matches(metro_id, _PLAIN_ID), metro_id).otherwise(
                F.sha2(metro_id, 256)
            )
            numbered_df = df.withColumns(
                {_FOLDER: partition_value, "_place": F.monotonically_increasing_id()}
            )
            return (
                numbered_df.hint("rebalance", _FOLDER)
                .sortWithinPartitions(_FOLDER, "_place")
                .drop("_place")
            )
        return (
            df.hint("rebalance", self.buckets, metro_id)
            if self.buckets and not self.clustered
            else df
        )


def metro_folder(geo_id: str) -> str:
    """Return a metro's partition directory name, using a SHA-256 hash of the id if it is not path-safe."""
    return f"{_FOLDER}={geo_id if re.fullmatch(_PLAIN_ID, geo_id) else hashlib.sha256(geo_id.encode()).hexdigest()}"
