"""Test distributed operators against brute-force results, using groups that span many tasks."""

from __future__ import annotations

import math
import statistics
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from metrolens.operators.chains import resolve_chains
from metrolens.operators.fixed_effects import estimate_month_effects
from metrolens.operators.neighbours import nearest_neighbours
from metrolens.operators.ranking import median_from_rank_stats, with_rank_stats
from metrolens.operators.regression import (
    correlation,
    fit_least_squares,
    standardize_columns,
)
from metrolens.operators.rows import project_columns
from metrolens.operators.series import compute_max_drawdown, find_gaps, interpolate_gaps
from metrolens.operators.slices import SLICE_ID, with_slice_id
from metrolens.operators.versions import build_version_history
from tests.building import month
from tests.comparing import assert_rows


def generate_skewed_rows(count=900):
    """Generate skewed rows with one hot group key and one dominant value within each group."""
    rng = Random(3)
    groups = ["hot"] * 12 + ["a", "b", "z", None]
    return [
        (
            str(i),
            rng.choice([*groups, f"alone{i}"]),
            rng.choice([5, 5, 5, 6, None, rng.randrange(12)]),
        )
        for i in range(count)
    ]


@pytest.mark.parametrize("slices", [1, 7, 40])
@pytest.mark.parametrize("by", [["team"], []])
def test_rank_stats_count_smaller_values(spark, by, slices):
    rows = generate_skewed_rows()
    df = spark.createDataFrame(rows, "geo_id string, team string, value int")

    def expected_rank_stats(row):
        group_values = [
            -1 if other[2] is None else other[2]
            for other in rows
            if not by or other[1] == row[1]
        ]
        return sum(
            row[2] is not None and value < row[2] for value in group_values
        ), len(group_values)

    assert_rows(
        with_rank_stats(df, by, F.col("value"), slices=slices),
        [(*row, *expected_rank_stats(row)) for row in rows],
    )


def test_median_is_exact_across_slices(spark):
    rows = [
        (key, team, value * 7 + int(key) % 5)
        for key, team, value in generate_skewed_rows()
        if value is not None
    ]
    df = spark.createDataFrame(rows, "geo_id string, team string, value int")
    ranked = with_rank_stats(df, ["team"], F.col("value"), slices=23)
    teams = {row[1] for row in rows}
    expected = [
        (team, float(statistics.median(row[2] for row in rows if row[1] == team)))
        for team in teams
    ]
    assert_rows(
        ranked.groupBy("team").agg(median_from_rank_stats(F.col("value"))), expected
    )


def test_rank_stats_are_stable_after_shuffle_output_loss(spark):
    df = spark.createDataFrame(
        generate_skewed_rows(), "geo_id string, team string, value int"
    )
    ranked = with_rank_stats(df, ["team"], F.col("value"), slices=23)
    expected = ranked.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(ranked.select("*"), expected)


def test_hot_key_is_split_across_slices(spark):
    skewed_df = spark.range(8000).selectExpr("'hot' AS team", "5 AS value", "id")
    slice_sizes = (
        with_slice_id(skewed_df, ["team", "value", "id"], 8).groupBy(SLICE_ID).count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < 2000


@pytest.mark.parametrize("slices", [1, 9, 60])
def test_version_history_is_merged_across_slices(spark, slices):
    rng, rows, state = Random(5), [], 1
    for sequence in range(700):
        state = (
            rng.choice([1, 2, None])
            if rng.random() < (0.6 if sequence > 500 else 0.03)
            else state
        )
        rows.append(
            (rng.choice(["hot"] * 6 + ["a", "z"]), sequence // 150, sequence, state)
        )
    expected = []
    for key, records in groupby(sorted(rows), key=lambda row: row[0]):
        change_rows = [next(run) for _, run in groupby(records, key=lambda row: row[3])]
        end_times = [row[1] for row in change_rows[1:]] + [None]
        expected += [
            (key, i + 1, row[3], row[1], end_times[i])
            for i, row in enumerate(change_rows)
        ]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key string, at int, number int, state int")
    assert_rows(
        build_version_history(df, ["key"], ["state"], "at", "number", slices), expected
    )


def test_resolves_long_chains_and_flags_cycles(spark):
    chain = [(f"c{step}", f"c{step + 1}") for step in range(300)]
    cycle_edges = [(f"r{step}", f"r{(step + 1) % 8}") for step in range(8)] + [
        ("self", "self"),
        ("tail", "r3"),
    ]
    edges = spark.createDataFrame(
        [*chain, *cycle_edges, ("side", "c298")], "old_id string, new_id string"
    )
    expected = [(f"c{step}", "c300", 300 - step, False) for step in range(300)] + [
        ("side", "c300", 3, False)
    ]
    assert_rows(
        resolve_chains(edges),
        expected + [(old_id, None, None, True) for old_id, _ in cycle_edges],
    )


def test_nearest_neighbours_are_exact_with_duplicates_ties_and_outliers(spark):
    rng = Random(2)
    coordinates = [
        [rng.gauss(0, 1), rng.gauss(0, 1), float(rng.random() < 0.9)]
        for _ in range(260)
    ]
    coordinates += [[0.25, 0.25, 1.0]] * 150 + [[900.0, -900.0, 0.0]]
    coordinates += [[float(x), float(y), 5.0] for x in range(5) for y in range(5)]
    rng.shuffle(coordinates)
    points = {f"p{i}": point for i, point in enumerate(coordinates)}
    expected = []
    for point_id, point in points.items():
        nearest = sorted(
            (math.dist(point, other), other_id)
            for other_id, other in points.items()
            if other_id != point_id
        )[:4]
        expected += [
            (point_id, rank, other_id, distance)
            for rank, (distance, other_id) in enumerate(nearest, start=1)
        ]
    df = spark.createDataFrame(points.items(), "id string, point array<double>")
    assert_rows(nearest_neighbours(df, dimensions=3, count=4, cell_size=12), expected)


def test_nearest_neighbours_returns_all_other_points_when_fewer_than_k(spark):
    df = spark.createDataFrame(
        [("a", [0.0]), ("b", [3.0])], "id string, point array<double>"
    )
    assert_rows(
        nearest_neighbours(df, dimensions=1, count=5),
        [("a", 1, "b", 3.0), ("b", 1, "a", 3.0)],
    )


def test_month_effects_match_full_least_squares_fit(spark):
    rng = Random(4)
    observations = [
        (area, m, rng.gauss(area + m / 9, 0.3))
        for area in range(400)
        for m in range(6)
        if rng.random() < 0.6
    ]
    design = np.zeros((len(observations), 406))
    for row, (area, m, _) in enumerate(observations):
        design[row, [area, 400 + m]] = 1
    effects = np.linalg.lstsq(
        design, np.array([obs[2] for obs in observations]), rcond=None
    )[0][400:]
    counts = design[:, 400:].sum(axis=0)
    expected = [
        ("big", month(2020, m + 1), int(counts[m]), float(effects[m] - effects[0]))
        for m in range(6)
    ]

    # March is connected to January only through February; May and June form a separate connected component.
    sparse_observations = [
        ("a", 1, 1.0),
        ("a", 2, 3.0),
        ("b", 2, 10.0),
        ("b", 3, 11.0),
        ("c", 5, 0.0),
        ("c", 6, 9.0),
    ]
    expected += [("small", month(2020, 1), 1, 0.0), ("small", month(2020, 2), 2, 2.0)]
    expected += [("small", month(2020, 3), 1, 3.0), ("single", month(2020, 9), 1, 0.0)]
    rows = [
        ("big", str(area), month(2020, m + 1), value) for area, m, value in observations
    ]
    rows += [
        ("small", area, month(2020, m), value) for area, m, value in sparse_observations
    ]
    rows += [("single", "a", month(2020, 9), 4.0)]
    df = spark.createDataFrame(
        rows, "metro string, area string, month date, value double"
    )
    assert_rows(estimate_month_effects(df, "metro", "area", "value"), expected)


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(0)
    features = rng.normal([0, 1000, 5], [1, 20, 0.01], (200, 3))
    target = features @ [2, -0.1, 30] + rng.normal(size=200)
    coefficients, (residual_ss,), *_ = np.linalg.lstsq(
        np.c_[np.ones(200), features], target, rcond=None
    )
    df = spark.createDataFrame(
        np.c_[features, target].tolist(), "a double, b double, c double, y double"
    )
    fit = fit_least_squares(df, "y", ["a", "b", "c"]).first()
    assert [fit.intercept, *fit.slopes] == pytest.approx(coefficients, rel=1e-8)
    assert (fit.cases, fit.r_squared) == (
        200,
        pytest.approx(1 - residual_ss / (200 * target.var())),
    )


@pytest.mark.parametrize(
    ("cases", "second"),
    [(50, "0.1D"), (50, "id * 0.3D + 7"), (2, "id * id"), (0, "id * id")],
)
def test_least_squares_returns_nulls_when_rank_deficient(spark, cases, second):
    df = spark.range(cases).selectExpr("id AS a", f"{second} AS b", "sin(id) AS y")
    assert_rows(
        fit_least_squares(df, "y", ["a", "b"]), [(cases, None, [None, None], None)]
    )


def test_constant_columns_standardize_to_zero_and_have_null_correlation(spark):
    df = spark.createDataFrame(
        [(1.0, 0.1), (3.0, 0.1), (None, 0.1)], "varied double, fixed double"
    )
    assert_rows(
        standardize_columns(df, df.columns), [(-1.0, 0.0), (1.0, 0.0), (0.0, 0.0)]
    )
    assert_rows(df.dropna().agg(correlation("varied", "fixed")), [(None,)])


def create_monthly_series(spark, values_by_month):
    rows = [("a", month(2019, m), value) for m, value in values_by_month.items()]
    return spark.createDataFrame(rows, "geo_id string, month date, value double")


def test_gaps_are_detected_and_interpolated_by_calendar_month(spark):
    observed_df = create_monthly_series(spark, {11: 10.0, 14: 16.0, 15: 1.0})
    assert_rows(find_gaps(observed_df), [("a", month(2019, 12), month(2020, 1), 2)])
    expected = {
        11: (10.0, False),
        12: (12.0, True),
        13: (14.0, True),
        14: (16.0, False),
        15: (1.0, False),
    }
    assert_rows(
        interpolate_gaps(observed_df, "value"),
        [("a", month(2019, m), *row) for m, row in expected.items()],
    )


def test_drawdown_uses_earliest_peak_and_trough(spark):
    tied_df = create_monthly_series(
        spark, {1: 8.0, 2: 8.0, 3: 4.0, 4: 4.0, 6: 8.0, 7: 20.0, 8: 10.0}
    )
    assert_rows(
        compute_max_drawdown(tied_df, "value"),
        [("a", month(2019, 1), 8.0, month(2019, 3), 0.5, month(2019, 6))],
    )
    rising_df = create_monthly_series(spark, {1: 1.0, 2: 2.0})
    assert_rows(
        compute_max_drawdown(rising_df, "value"),
        [("a", month(2019, 1), 1.0, month(2019, 1), 1.0, None)],
    )


def test_projection_handles_missing_columns_and_special_characters(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["a.b", "c d", "e"])
    assert project_columns(
        df, drop=["e", "absent"], rename={"a.b": "x`y", "other": "z"}
    ).columns == ["x`y", "c d"]
