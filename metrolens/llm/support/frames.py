"""Shared DataFrame helpers for corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.llm.support.arrays import iter_slices
from metrolens.operators.rows import quoted, with_column_evaluated_once
from metrolens.runtime import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Kernel = Callable[[pa.Array], Mapping[str, pa.Array]]


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains a dot."""
    return F.col(quoted(name))


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deterministic_rand(*keys: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on ``keys``, so it is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("lottery"), *keys), 11) / float(
        1 << 53
    )


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a reliable checkpoint and have Spark clean up its upstream shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_kernel_columns(
    df: DataFrame, source: Column, make_kernel: Callable[[], Kernel], schema: str
) -> DataFrame:
    """Add or overwrite the columns in ``schema`` by applying an Arrow kernel to ``source``.

    Each task creates one kernel and calls it on slices of bounded size. No other column leaves the JVM.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            for results in map(kernel, iter_slices(batch)):
                yield pa.StructArray.from_arrays(list(results.values()), list(results))

    struct_col = unique_column_name(df, "computed")
    computed = with_column_evaluated_once(
        df, struct_col, F.arrow_udf(compute, schema)(source)
    )
    return computed.select(
        *columns_except(df, *computed.schema[struct_col].dataType.names),
        f"{struct_col}.*",
    )


def select_finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return one ``vec_id`` and ``vector`` per non-null id. A vector is null unless all its components are finite.

    If an id has several finite vectors, the lexicographically greatest is kept.
    """
    is_finite = F.forall(
        column(vector_col), lambda component: F.abs(component) < float("inf")
    )
    rows = df.select(
        column(id_col).cast("long").alias("vec_id"),
        F.when(is_finite, column(vector_col)).alias("vector"),
    )
    return (
        rows.filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
