"""Estimate month fixed effects in an unbalanced panel.

The model is ``value = member effect + month effect``, fitted by least squares per group. Demeaning each
member's values eliminates the member effects, leaving normal equations with one row and column per
month. The equations are combined map-side and only those partial results are shuffled by group, so a
group of any size reduces to a small matrix.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_SIZE = 256
_EQUATIONS_SCHEMA = "name string, months array<int>, counts array<double>, sums array<double>, weights array<double>"


class _NormalEquations(NamedTuple):
    """The system ``(diag(counts) - W.T @ W) @ effects = sums``; ``weights`` is ``W`` flattened in row-major order."""

    months: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    weights: np.ndarray


def estimate_month_effects(
    df: DataFrame, group_col: str, member_col: str, value_col: str
) -> DataFrame:
    """Return the ``members`` count and ``effect`` per group and ``month``, relative to the group's first month.

    ``df`` must have one row per member and month. Months not connected to the first through shared members
    have no identifiable effect and are omitted.
    """
    members = df.groupBy(group_col, member_col).agg(
        F.collect_list(
            F.struct(
                F.unix_date("month").alias("month"), F.col(value_col).alias("value")
            )
        ).alias("rows"),
        F.avg(value_col).alias("mean"),
    )
    num_months = F.size("rows")
    member_equations = members.select(
        F.col(group_col).alias("name"),
        F.col("rows.month").alias("months"),
        F.array_repeat(F.lit(1.0), num_months).alias("counts"),
        F.transform("rows.value", lambda x: x - F.col("mean")).alias("sums"),
        F.array_repeat(1 / F.sqrt(num_months), num_months).alias("weights"),
    )
    return (
        member_equations.sortWithinPartitions("name")
        .mapInPandas(_combine_groups, _EQUATIONS_SCHEMA)
        .repartition("name")
        .sortWithinPartitions("name")
        .mapInPandas(
            _solve_groups,
            "name string, month array<int>, members array<bigint>, effect array<double>",
        )
        .select(
            F.col("name").alias(group_col),
            F.inline(F.arrays_zip("month", "members", "effect")),
        )
        .withColumn("month", F.date_from_unix_date("month"))
    )


def _combine_equations(parts: list[_NormalEquations]) -> _NormalEquations:
    months = np.unique(np.concatenate([part.months for part in parts]))
    counts = np.zeros(len(months))
    sums = np.zeros(len(months))
    blocks = []
    for part in parts:
        indices = np.searchsorted(months, part.months)
        counts[indices] += part.counts
        sums[indices] += part.sums
        blocks.append(np.zeros((len(part.weights) // len(indices), len(months))))
        blocks[-1][:, indices] = part.weights.reshape(-1, len(indices))
    # Compress W to its QR factor R, which preserves W.T @ W and has at most one row per month.
    return _NormalEquations(
        months, counts, sums, np.linalg.qr(np.vstack(blocks), mode="r").ravel()
    )


def _reduce_by_group(
    batches: Iterable[pd.DataFrame],
) -> Iterator[tuple[str, _NormalEquations]]:
    """Combine the equations of consecutive rows with the same group name, ``_BATCH_SIZE`` rows at a time."""
    rows = (
        row for batch in batches for row in batch.itertuples(index=False, name=None)
    )
    for name, group in groupby(rows, key=itemgetter(0)):
        acc: list[_NormalEquations] = []
        while parts := [
            _NormalEquations(*row[1:]) for row in islice(group, _BATCH_SIZE)
        ]:
            acc = [_combine_equations(acc + parts)]
        yield name, acc[0]


def _solve_equations(
    equations: _NormalEquations,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    num_months = len(equations.months)
    weights = equations.weights.reshape(-1, num_months)
    gram = weights.T @ weights
    # Each member contributes at least 1 / num_months to the entry for every pair of months it appears in.
    adjacency = gram > 0.5 / num_months
    reachable = np.arange(num_months) == 0
    while (expanded := adjacency[reachable].any(axis=0)).sum() > reachable.sum():
        reachable = expanded
    free_idx = np.flatnonzero(reachable)[1:]
    effects = np.zeros(num_months)
    effects[free_idx] = np.linalg.solve(
        (np.diag(equations.counts) - gram)[np.ix_(free_idx, free_idx)],
        equations.sums[free_idx],
    )
    return (
        equations.months[reachable],
        equations.counts[reachable].astype(np.int64),
        effects[reachable],
    )


def _to_pandas_batches(rows: Iterator[tuple]) -> Iterator[pd.DataFrame]:
    while batch := list(islice(rows, _BATCH_SIZE)):
        yield pd.DataFrame(batch)


def _combine_groups(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _to_pandas_batches(
        (name, *equations) for name, equations in _reduce_by_group(batches)
    )


def _solve_groups(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _to_pandas_batches(
        (name, *_solve_equations(equations))
        for name, equations in _reduce_by_group(batches)
    )
