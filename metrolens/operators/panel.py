"""Joins that build the metro-by-month panel.

Duplicate keys fan out by design and are reported by the data quality jobs. A metro-month that produces more than
``rows_per_task`` rows is split across tasks (see ``join_all_skewed``). Inputs that already have a frequency
sketch are evaluated once; others need an extra pass to count their keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.operators.frequency import JoinSide, SketchedFrame
from metrolens.operators.geography import distinct_geographies, restrict_to_metros
from metrolens.operators.rows import quoted
from metrolens.operators.skew import ROWS_PER_TASK, prepare_skew_lookup, join_all_skewed

METRO_MONTH = ["geo_id", "month"]


def filter_min_year(df: DataFrame, year: int) -> DataFrame:
    """Filter to months from January of ``year`` onward."""
    return df.filter(F.col("month") >= dt.date(year, 1, 1))


def merge_metrics(
    base: JoinSide, others: Iterable[JoinSide], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Left join additional metrics to ``base``, which determines the output keys and ``geo_name``."""
    return _join_to_anchor(base, [(other, "left") for other in others], rows_per_task)


def merge_series(base: DataFrame, *others: DataFrame) -> DataFrame:
    """Left join series that have at most one row per metro-month and so need no skew handling."""
    for other in others:
        base = base.join(other.drop("geo_name"), METRO_MONTH, "left")
    return base


def join_unemployment(
    housing: JoinSide, unemployment: JoinSide, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Inner join the unemployment rate on metro and month."""
    return _join_to_anchor(housing, [(unemployment, "inner")], rows_per_task)


def join_permits(
    panel: JoinSide, permits: JoinSide, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Left join the permit counts. Months without permit data get nulls, not zeros."""
    return merge_metrics(panel, [permits], rows_per_task)


def build_trends(
    metrics: Sequence[JoinSide],
    unemployment: JoinSide,
    permits: JoinSide,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Build the trends panel with a single pass over the frequency sketches.

    Combines ``merge_metrics``, ``join_unemployment`` and ``join_permits``. Permits are joined first so that, if
    they are bucketed, every other input is shuffled only once, to match their bucketing.
    """
    sides = [
        SketchedFrame.of(side, METRO_MONTH)
        for side in (*metrics, unemployment, permits)
    ]
    base, *others, unemployment_side, permits_side = sides
    panel = _join_to_anchor(
        base,
        [
            (permits_side, "left"),
            (unemployment_side, "inner"),
            *[(other, "left") for other in others],
        ],
        rows_per_task,
    )
    return panel.select(
        *map(
            quoted, dict.fromkeys(name for side in sides for name in side.rows.columns)
        )
    )


def _join_to_anchor(
    base: JoinSide, joins: Sequence[tuple[JoinSide, str]], rows_per_task: int
) -> DataFrame:
    return join_all_skewed(
        base,
        [(side.drop("geo_name"), how) for side, how in joins],
        METRO_MONTH,
        rows_per_task,
    )


def build_geo_lookup(housing: DataFrame, unemployment: DataFrame) -> DataFrame:
    """Return the distinct IDs and names in the trends panel without building the full panel."""
    unemployment_keys = prepare_skew_lookup(
        unemployment.select(*METRO_MONTH).distinct(), "geo_id"
    )
    return distinct_geographies(
        housing.join(unemployment_keys, METRO_MONTH, "left_semi")
    )


def filter_population_to_panel(population: DataFrame, lookup: DataFrame) -> DataFrame:
    """Filter population data to the panel's metros, emitting each row once per matching name in ``lookup``."""
    panel_population = restrict_to_metros(population, lookup, take_name=True)
    return panel_population.select("geo_id", "geo_name", "year", "population")
