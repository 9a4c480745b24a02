"""Batch and streaming readers for the input tables in a data directory."""

from __future__ import annotations

from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metrolens import filesystem
from metrolens.periods import DEFAULT_PERIODS, Periods
from metrolens.schemas import INPUT_SCHEMAS, attributes_schema

# Marker file indicating that a table directory is managed by an ingest job.
INGEST_MARKER = "_kept_by"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def generation_marker(folder: str, number: int) -> str:
    """Return the path of the marker file for generation ``number`` of a table."""
    return f"{folder}/_generation_{number}"


def generation(spark: SparkSession, folder: str) -> int:
    """Return how many times rows have been deleted from a table. Within a generation, it is append-only."""
    return filesystem.find_last_file_number(spark, partial(generation_marker, folder))


class InputTables:
    """Lazy DataFrames over a directory of ``<table>.parquet`` inputs, each a single file or a directory.

    A keyword argument overrides the table of the same name, for example with a lookup read from a database.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        periods: Periods = DEFAULT_PERIODS,
        **tables: DataFrame,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.periods = periods
        self._replaced = tables
        self._tables = dict(tables)
        self._schemas = INPUT_SCHEMAS | {
            "geo_attributes": attributes_schema(periods.population_years)
        }

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Return a raw input table, read with ``schema`` or else its declared schema, if any."""
        if name not in self._tables:
            schema = schema or self._schemas.get(name)
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            self._tables[name] = reader.parquet(table_path(self.data_dir, name))
        return self._tables[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream an input table's Parquet files, oldest first, including those in subdirectories."""
        reader = self.spark.readStream.schema(self._schemas[name]).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a path to a single file but accepts a glob that matches it.
        return reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")

    def replacing(self, **tables: DataFrame) -> Self:
        """Return a copy with the given tables overridden."""
        return type(self)(
            self.spark, self.data_dir, self.periods, **(self._replaced | tables)
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists in storage or as an override."""
        return name in self._tables or filesystem.exists(
            self.spark, table_path(self.data_dir, name)
        )

    def was_ingested(self, name: str) -> bool:
        """Return whether the table is managed by an ingest job."""
        return filesystem.exists(
            self.spark, f"{table_path(self.data_dir, name)}/{INGEST_MARKER}"
        )

    def generation(self, name: str) -> int:
        """Return how many times an ingest job has deleted rows from the table."""
        return generation(self.spark, table_path(self.data_dir, name))

    def fits(self, name: str, max_bytes: int) -> bool:
        """Return whether the table's size is known and at most ``max_bytes``. Overrides have no known size."""
        path = table_path(self.data_dir, name)
        return (
            name not in self._replaced
            and self.has(name)
            and filesystem.is_within_size_limit(self.spark, path, max_bytes)
        )
