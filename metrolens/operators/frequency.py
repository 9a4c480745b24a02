"""Mergeable key frequency sketches for planning skewed joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.operators.rows import quoted, union_batches
from metrolens.runtime import materialize

# Feeds normally have a few duplicates per key because records are resent or revised.
FEED_SLACK = 4


@dataclass(frozen=True)
class FrequencySketch:
    """Per-key row count bounds, based on Manku and Motwani's lossy counting.

    Keys in ``counts`` have between ``least`` and ``most`` rows; all others have at most ``slack``. The error bound is
    absolute rather than relative to table size, which matters because joins multiply the counts of their inputs.
    """

    counts: DataFrame
    slack: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        slack: int = 1,
        weight: Column | None = None,
    ) -> FrequencySketch:
        """Build a sketch of ``df``, weighting each row by ``weight`` (default 1). Null keys are excluded."""
        weighted_keys = df.select(
            *map(quoted, keys), (F.lit(1) if weight is None else weight).alias("least")
        ).dropna()
        counts = weighted_keys.groupBy(*map(quoted, keys)).agg(
            F.sum("least").alias("least")
        )
        return cls(
            counts.filter(F.col("least") > slack).withColumn("most", F.col("least")),
            slack,
        )

    @property
    def keys(self) -> list[str]:
        """Names of the key columns."""
        return self.counts.columns[:-2]

    def merge(self, other: FrequencySketch) -> FrequencySketch:
        """Return a sketch of the union of both tables without rescanning either."""
        slack = self.slack + other.slack
        combined = union_batches(
            sketch.counts.withColumn("most", F.col("most") - sketch.slack)
            for sketch in (self, other)
        )
        bounds = F.sum("least").alias("least"), (F.sum("most") + slack).alias("most")
        return FrequencySketch(
            combined.groupBy(*map(quoted, self.keys)).agg(*bounds), slack
        )


@dataclass(frozen=True)
class SketchedFrame:
    """A join input paired with its key frequency sketch, so its rows are scanned only for the join itself."""

    rows: DataFrame
    sketch: FrequencySketch

    @classmethod
    def of(
        cls, side: DataFrame | SketchedFrame, keys: Sequence[str], slack: int = 1
    ) -> SketchedFrame:
        """Return ``side`` unchanged if it has a sketch; otherwise attach one, which costs an extra scan of its keys."""
        return (
            side
            if isinstance(side, SketchedFrame)
            else cls(side, FrequencySketch.of(side, keys, slack))
        )

    def drop(self, *columns: str) -> SketchedFrame:
        """Drop the given columns, which must not be key columns."""
        return SketchedFrame(self.rows.drop(*columns), self.sketch)

    def counted(self) -> SketchedFrame:
        """Return a copy with the sketch eagerly materialized, e.g. while other join inputs are still loading."""
        return SketchedFrame(
            self.rows,
            FrequencySketch(materialize(self.sketch.counts), self.sketch.slack),
        )

    def union(self, other: SketchedFrame) -> SketchedFrame:
        """Union the rows by column name and merge the sketches."""
        return SketchedFrame(
            self.rows.unionByName(other.rows), self.sketch.merge(other.sketch)
        )


JoinSide = DataFrame | SketchedFrame
