"""Helpers for reading a feed as a stream and processing all available input."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from metrolens.operators.skew import salt_join_inputs
from metrolens.sinks.derived import DerivedTable
from metrolens.sources.feeds import Feeds

MAX_BROADCAST_BYTES = 8 * 1024 * 1024
_SALT_BUCKETS = 256
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SETTINGS_LOCK = threading.Lock()


def prepare_stream_join(
    feeds: Feeds,
    stream_df: DataFrame,
    lookup_df: DataFrame,
    lookup_table: str,
    row_id_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Prepare a stream and a lookup derived from ``lookup_table`` for a join on a potentially skewed key.

    Stateful streams run without adaptive query execution, so a lookup too large to broadcast is salted.
    """
    if feeds.fits(lookup_table, MAX_BROADCAST_BYTES):
        return stream_df, F.broadcast(lookup_df)
    return salt_join_inputs(stream_df, lookup_df, row_id_col, _SALT_BUCKETS)


def stream_with_crosswalk(
    feeds: Feeds, table: str, row_id_col: str, files_per_batch: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return a table's stream and the crosswalk, prepared for a stream-static join."""
    return prepare_stream_join(
        feeds,
        feeds.stream(table, files_per_batch),
        feeds.crosswalk(),
        "geo_crosswalk",
        row_id_col,
    )


class StreamRun(DerivedTable):
    """A single run of the streaming query that maintains a table.

    Each run resumes from the last checkpoint. State and checkpoints are also scoped to a generation, so if rows
    are deleted from the feed or a source lookup, the stream reprocesses the feed from the beginning.
    """

    def catch_up(self, writer: DataStreamWriter) -> None:
        """Process all pending input in as many micro-batches as the source requires, then stop."""
        self._finish(self._start(writer))

    def catch_up_with_state(
        self, writer: DataStreamWriter, num_partitions: int | None
    ) -> None:
        """Like ``catch_up``, for a stateful query with ``num_partitions`` state partitions (default: one per core).

        Each partition writes files in every batch, and the partition count is fixed when the query first starts.
        """
        spark = self._outputs.spark
        # A query copies the session config on startup, so the original value can be restored immediately.
        with _SETTINGS_LOCK:
            original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
            spark.conf.set(
                _SHUFFLE_PARTITIONS_KEY,
                num_partitions or spark.sparkContext.defaultParallelism,
            )
            try:
                query = self._start(writer)
            finally:
                spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
        self._finish(query)

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        checkpoint_path = self._outputs.progress_path(self._folder(self._name))
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )

    def _finish(self, query: StreamingQuery) -> None:
        try:
            query.awaitTermination()
        finally:
            query.stop()
        self._require_same_generation()
