"""Scratch space, reliable checkpoints, size-checked broadcasts and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000
_ONE_BLOCK_AT_A_TIME = threading.RLock()
_ONE_LISTING_AT_A_TIME = threading.RLock()


def get_scratch_root(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may do without one; it gets a temporary folder.
    """
    context = spark.sparkContext
    scratch_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not scratch_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        scratch_dir = tempfile.mkdtemp(prefix="metrolens-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/metrolens-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Return ``materialize(df)`` followed by the value of each aggregate, observed during the checkpoint."""
    observation = Observation()
    metrics = {f"measure_{index}": expr for index, expr in enumerate(aggregates)}
    checkpointed_df = materialize(
        df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    )
    values = observation.get
    return checkpointed_df, *[values[name] for name in metrics]


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a join side of fixed-width rows and add a broadcast hint if it has at most ``max_rows`` rows.

    Intended for a small subset of a large table: Spark overestimates its size and would shuffle the
    other side before learning the actual size. Above the limit, it falls back to a shuffle join.
    """
    return prepare_join_side_with_count(df, max_rows)[0]


def prepare_join_side_with_count(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> tuple[DataFrame, int]:
    """Return the materialized ``df``, with a broadcast hint if it is within ``max_rows``, and its row count."""
    checkpointed_df, row_count = materialize_with_metrics(df, F.count("*"))
    return (
        F.broadcast(checkpointed_df) if row_count <= max_rows else checkpointed_df
    ), row_count


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def joining_by_buckets(spark: SparkSession) -> Iterator[None]:
    """Allow joins run in this block to reuse existing bucketing, even on a subset of the join keys.

    By default Spark shuffles on all join keys, which is safer for joins that do not split their skewed keys.
    """
    conf_key = "spark.sql.requireAllClusterKeysForCoPartition"
    with _ONE_BLOCK_AT_A_TIME:
        previous_value = spark.conf.get(conf_key)
        spark.conf.set(conf_key, "false")
        try:
            yield
        finally:
            spark.conf.set(conf_key, previous_value)


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Limit file listing to one task per core, rather than one per path, for readers created in this block."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with _ONE_LISTING_AT_A_TIME:
        previous_value = spark.conf.get(conf_key)
        spark.conf.set(
            conf_key, min(int(previous_value), spark.sparkContext.defaultParallelism)
        )
        try:
            yield
        finally:
            spark.conf.set(conf_key, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    Returns their results in order. All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
