"""Test estimates and models for holdout accuracy, agreement with brute-force results and absence of data leakage."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from metrolens.definitions import get_sql_definition, with_dependencies
from metrolens.plans.models.cycles import (
    classify_market_phases,
    market_turning_points,
    with_seasonal_adjustment,
    find_turning_points,
    unemployment_seasonal_adjustment,
)
from metrolens.plans.models.home_values import home_value_forecast
from metrolens.plans.models.prices import constant_mix_price_index, price_decline_risk
from metrolens.plans.models.rents import rent_estimates
from metrolens.plans.models.similarity import metro_segments
from metrolens.plans.sales.sketches import approx_active_markets, approx_price_quantiles
from tests.building import download, month, with_row_ids, sales_row, write_feeds
from tests.comparing import assert_rows, connect
from tests.messy_feeds import generate_messy_tables


def run_query(data_dir: str, sql: str) -> pd.DataFrame:
    with connect(data_dir) as connection:
        return connection.sql(sql).df()


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def mean_absolute_log_error(estimate, actual) -> float:
    return np.abs(np.log(estimate / actual)).mean()


def is_positive_and_finite(values: pd.Series) -> bool:
    return bool(((values > 0) & np.isfinite(values)).all())


def test_price_quantile_rank_error_is_within_one_percent(spark, sample_dir):
    sql = """-- uses: current_sales
        SELECT region_type, unnest([year(month)::VARCHAR, 'all']) AS period, price FROM current_sales WHERE price > 0"""
    groups = (
        run_query(sample_dir, with_dependencies(sql))
        .groupby(["region_type", "period"])
        .price
    )
    estimates = approx_price_quantiles(spark, sample_dir).collect()
    assert len(estimates) == 5 * groups.ngroups
    for row in estimates:
        prices = groups.get_group((row.region_type, row.period))
        quantile = row.percentile / 100
        assert row.price_count == len(prices) and (prices == row.price).any()
        assert (prices < row.price).sum() <= (quantile + 0.01) * len(prices) + 1
        assert (prices <= row.price).sum() >= (quantile - 0.01) * len(prices) - 1


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_approx_active_markets_is_close_to_exact_count(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """-- uses: dated_sales
        SELECT coalesce('metro:' || metro_id, 'all') AS scope, coalesce(year::VARCHAR, 'all') AS period,
               count(*) AS exact_rows, count(DISTINCT geo_id) AS exact
        FROM (SELECT *, year(month) AS year FROM dated_sales WHERE submarket AND new_listings > 0)
        GROUP BY CUBE (metro_id, year)"""
    joined = to_pandas(approx_active_markets(spark, data_dir)).merge(
        run_query(data_dir, with_dependencies(sql)), how="outer"
    )
    assert (joined.row_count == joined.exact_rows).all()
    assert ((joined.active_regions - joined.exact).abs() <= 0.03 * joined.exact).all()


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_price_index_minimizes_squared_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """-- uses: current_sales
        SELECT metro_id, geo_id, month::VARCHAR AS month, ln(price) AS log_price
        FROM current_sales WHERE submarket AND region_type = 'zip code' AND price > 0"""
    index = to_pandas(constant_mix_price_index(spark, data_dir)).astype({"month": str})
    pdf = run_query(data_dir, with_dependencies(sql)).merge(index, how="left")
    assert (
        pdf[pdf.month == pdf.groupby("metro_id").month.transform("min")].price_index
        == 100
    ).all()
    assert (
        pdf.price_index.notna().groupby([pdf.metro_id, pdf.geo_id]).nunique().max() == 1
    )

    # At the least-squares solution, residuals demeaned by area sum to zero within each month.
    pdf = pdf.dropna().assign(rest=lambda df: df.log_price - np.log(df.price_index))
    residuals = pdf.rest - pdf.groupby(["metro_id", "geo_id"]).rest.transform("mean")
    by_month = residuals.groupby([pdf.metro_id, pdf.month])
    assert by_month.sum().abs().max() < 1e-9
    assert (
        by_month.ngroups == len(index)
        and (by_month.transform("size") == pdf.regions).all()
    )


def test_forecast_beats_naive_baseline(spark, sample_dir):
    pdf = to_pandas(home_value_forecast(spark, sample_dir))
    assert (
        pdf.groupby("geo_id").month.nunique() == 12
    ).all() and is_positive_and_finite(pdf.forecast)
    assert mean_absolute_log_error(
        pdf.forecast, pdf.actual
    ) < 0.6 * mean_absolute_log_error(pdf.origin_value, pdf.actual)


def test_forecast_ignores_values_after_origin(spark, messy_dir, tmp_path):
    tables = generate_messy_tables()
    for row in tables["home_values_wide"]:
        row.update(
            {
                column: 1.0
                for column in row
                if column.startswith("m2") and column > "m2019_06"
            }
        )
    forecasts = home_value_forecast(spark, messy_dir).drop("actual")
    assert is_positive_and_finite(to_pandas(forecasts).forecast)
    assert_rows(
        home_value_forecast(spark, write_feeds(tmp_path, **tables)).drop("actual"),
        forecasts.collect(),
    )


def test_single_observation_produces_forecast_and_rent_estimate(spark, tmp_path):
    home_values = [download("r", "Alone", {month(2019, 6): 180_000.0})]
    data_dir = write_feeds(
        tmp_path, home_values_wide=home_values, region_lookup=[("r", "1")]
    )
    assert_rows(
        home_value_forecast(spark, data_dir).select("forecast", "actual"),
        [(180_000.0, None)] * 12,
    )
    assert_rows(rent_estimates(spark, data_dir), [("1", month(2019, 6), None, 1000.0)])


def test_rent_estimates_beat_median_baseline(spark, sample_dir):
    pdf = to_pandas(rent_estimates(spark, sample_dir))
    assert is_positive_and_finite(pdf.estimated_rent) and pdf.observed_rent.isna().any()
    observed = pdf.observed_rent
    assert mean_absolute_log_error(
        pdf.estimated_rent, observed
    ) < 0.4 * mean_absolute_log_error(observed.median(), observed)


def test_observed_rents_do_not_leak_into_same_metro_estimates(
    spark, messy_dir, tmp_path
):
    tables = generate_messy_tables()
    for row in tables["rents_wide"]:
        if row["region_id"] == "r30000":
            row.update({column: 77.0 for column in row if column.startswith("m2")})
    before, after = (
        to_pandas(rent_estimates(spark, data_dir))
        .set_index(["geo_id", "month"])
        .estimated_rent.sort_index()
        for data_dir in (messy_dir, write_feeds(tmp_path, **tables))
    )
    assert is_positive_and_finite(before)
    assert np.allclose(before["30000"], after["30000"], rtol=1e-9) and not np.allclose(
        before, after
    )


def test_segments_are_compact_and_assign_metros_to_nearest_centroid(spark, sample_dir):
    pdf = to_pandas(metro_segments(spark, sample_dir)).merge(
        run_query(sample_dir, get_sql_definition("demographic_points"))
    )
    points = np.stack(pdf.point)
    centroids = np.stack(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(distances[np.arange(len(pdf)), pdf.segment], pdf.distance)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.97
    assert (pdf.distance**2).sum() < 0.4 * (points**2).sum()


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_segment_count_matches_distinct_feature_vectors(spark, tmp_path, kinds):
    base_attributes = {
        "totpop_cy": 9,
        "medhinc_cy": 9.0,
        "tothu_cy": 9,
        "owner_cy": 1,
        "vacant_cy": 1,
    }
    growth = [0.0] * 60 + [1e-3, 1.0, 1e3, 1e6][: kinds - 1]
    attributes = [
        base_attributes | {"std_geography_id": str(i), "popgrw10cy": value}
        for i, value in enumerate(growth)
    ]
    metros = [(row["std_geography_id"], None) for row in attributes]
    pdf = to_pandas(
        metro_segments(
            spark, write_feeds(tmp_path, geo_attributes=attributes, metro_list=metros)
        )
    )
    assert (
        len(pdf) == len(growth)
        and pdf.segment.nunique() == kinds
        and pdf.distance.max() < 1e-12
    )


def test_decline_risk_ranks_declining_markets_higher(spark, sample_dir):
    pdf = to_pandas(price_decline_risk(spark, sample_dir))
    assert pdf.risk.between(0, 1).all() and pdf.geo_id.is_unique
    positives, negatives = (
        pdf.risk[pdf.declined.eq(label)].to_numpy() for label in (True, False)
    )
    assert (
        len(positives) + len(negatives) >= 200
        and (positives[:, None] > negatives).mean() > 0.72
    )


def test_decline_risk_ignores_months_after_origin(spark, messy_dir, tmp_path):
    tables = generate_messy_tables()
    for i in range(14):
        future_row = sales_row(
            f"z{i}",
            month(2019, 7 + i),
            5,
            months_of_supply=99.0,
            loaded_at=dt.datetime(2030, 1, 1),
        )
        tables["sales_export"].append(future_row)
    data_dir = write_feeds(
        tmp_path, **(tables | {"sales_export": with_row_ids(tables["sales_export"])})
    )
    risks = price_decline_risk(spark, messy_dir).drop("declined").collect()
    assert len({row.risk for row in risks}) > 1
    assert_rows(price_decline_risk(spark, data_dir).drop("declined"), risks)


def test_decline_risk_defaults_to_half_without_training_labels(spark, tmp_path):
    rows = with_row_ids(
        [
            sales_row("a", month(2019, 6), 5),
            sales_row("a", month(2020, 6), 4),
            sales_row("b", month(2019, 6), 7),
        ]
    )
    risks = price_decline_risk(spark, write_feeds(tmp_path, sales_export=rows))
    assert_rows(risks, [("a", 5, True, 0.5), ("b", 7, None, 0.5)])


def test_seasonal_adjustment_approximates_published_rates(spark, sample_dir):
    pdf = to_pandas(unemployment_seasonal_adjustment(spark, sample_dir))
    assert (
        is_positive_and_finite(pdf.adjusted_rate)
        and pdf.groupby("geo_id").size().min() >= 36
    )
    adjusted_mae, raw_mae = (
        (pdf[name] - pdf.published_rate).abs().mean()
        for name in ("adjusted_rate", "unemployment_rate")
    )
    assert adjusted_mae < 0.5 * raw_mae


def test_adjustment_removes_seasonality_and_preserves_trend_and_shock(spark):
    def nonseasonal_rate(step):
        return 5 * 0.995**step * (3 if step == 70 else 1)

    steps = [step for step in range(96) if step != 20]
    rows = [
        (
            "a",
            month(2012, s + 1),
            nonseasonal_rate(s) * math.exp(0.2 * math.sin(s * math.pi / 6)),
        )
        for s in steps
    ]
    series = spark.createDataFrame(rows, "geo_id string, month date, rate double")
    adjusted = [
        row.adjusted
        for row in with_seasonal_adjustment(series, "rate", "adjusted")
        .orderBy("month")
        .collect()
    ]
    assert adjusted == pytest.approx(
        [nonseasonal_rate(step) for step in steps], rel=1e-6
    )


def test_turning_points_follow_full_cycle(spark):
    def home_value(step):
        return 100 * math.exp(0.002 * step + 0.15 * math.sin(step * math.pi / 48))

    rows = []
    for step in range(60, 215):
        momentum = math.cos(step * math.pi / 48)
        rows.append(
            (
                "a",
                month(2000, step),
                home_value(step),
                100 + 50 * momentum,
                6 - home_value(step) / 50,
                4 - home_value(step) / 90,
            )
        )
    columns = [
        "geo_id",
        "month",
        "home_value",
        "units",
        "unemployment_rate",
        "months_of_supply",
    ]
    turning_points = (
        find_turning_points(
            classify_market_phases(spark.createDataFrame(rows, columns)), 4
        )
        .orderBy("month")
        .collect()
    )
    assert [row.phase for row in turning_points][:5] == [
        "recovery",
        "boom",
        "cooling",
        "decline",
        "recovery",
    ]
    first_decline = next(
        step for step in range(100, 200) if home_value(step) < home_value(step - 6)
    )
    assert turning_points[3].month == month(2000, first_decline)


def test_flat_market_is_classified_as_cooling(spark):
    columns = [
        "geo_id",
        "month",
        "home_value",
        "units",
        "unemployment_rate",
        "months_of_supply",
    ]
    panel = spark.createDataFrame(
        [("a", month(2015, step), 100.0, 5, 4.0, 3.0) for step in range(39)], columns
    )
    assert_rows(
        classify_market_phases(panel).groupBy("phase").count(), [("cooling", 33)]
    )


def test_forecast_uses_history_before_long_gap(spark, tmp_path):
    history = {month(2016, m): 100.0 + m for m in range(1, 13)} | {
        month(2019, 6): 150.0
    }
    data_dir = write_feeds(
        tmp_path,
        region_lookup=[("r", "1")],
        home_values_wide=[download("r", "A", history)],
    )
    assert all(
        row.forecast > 150.5 for row in home_value_forecast(spark, data_dir).collect()
    )


def test_previous_phase_matches_preceding_turning_point(spark, messy_dir):
    turning_points = to_pandas(market_turning_points(spark, messy_dir)).sort_values(
        ["geo_id", "month"]
    )
    lagged_phase = turning_points.groupby("geo_id").phase.shift()
    assert (
        len(turning_points) > 10
        and (turning_points.phase != turning_points.previous_phase).all()
    )
    assert (lagged_phase.isna() | (lagged_phase == turning_points.previous_phase)).all()
    assert (
        (turning_points.phase == "decline") == (turning_points.value_growth < 0)
    ).all()
