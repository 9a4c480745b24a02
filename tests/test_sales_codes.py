"""Tests for mapping sales export codes through the crosswalk. All rows are synthetic."""

from __future__ import annotations

from functools import partial

import pytest

from metrolens.catalog import JOBS
from metrolens.plans.sales import submarkets
from metrolens.runtime import broadcast_if_small
from metrolens.sources import feeds
from metrolens.sources.sales import submarket_rows
from tests.building import month, with_row_ids, sales_row, write_feeds
from tests.comparing import assert_rows
from tests.settings import LARGE_DATA_CONF, get_max_partition_share, configured

CROSSWALK = [("1", "sales", "2"), ("2", "sales", "3"), ("4", "labor", "5")]


def test_partitioning_is_preserved_when_crosswalk_exceeds_broadcast_threshold(
    spark, tmp_path
):
    rows = with_row_ids([sales_row("1", month(2020, 1), 5)] * 800)
    source_feeds = feeds.Feeds(
        spark, write_feeds(tmp_path, sales_export=rows, geo_crosswalk=CROSSWALK)
    )
    repartitioned_feeds = source_feeds.replacing(
        sales_export=source_feeds.table("sales_export").repartition(8).checkpoint()
    )
    assert (
        get_max_partition_share(repartitioned_feeds.sales().filter("geo_id = '2'"))
        == 1 / 8
    )


@pytest.mark.parametrize("job", ["sales_monthly", "submarket_rollup", "top_submarkets"])
def test_region_and_metro_code_mapping_avoids_shuffle(
    spark, tmp_path, monkeypatch, capsys, job
):
    def explain_submarket_rows(sales, crosswalk):
        df = submarket_rows(sales, crosswalk)
        df.explain()
        return df

    # Print the plan here because a job that materializes these rows no longer shows the join in its own plan.
    monkeypatch.setattr(submarkets, "submarket_rows", explain_submarket_rows)
    with configured(spark, LARGE_DATA_CONF):
        JOBS[job](spark, write_feeds(tmp_path, geo_crosswalk=CROSSWALK)).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin [_code" in plan and "hashpartitioning(_code" not in plan


@pytest.mark.parametrize(
    ("max_rows", "join"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_large_crosswalk_falls_back_to_sort_merge_join_with_same_ids(
    spark, tmp_path, monkeypatch, capsys, max_rows, join
):
    monkeypatch.setattr(
        feeds, "broadcast_if_small", partial(broadcast_if_small, max_rows=max_rows)
    )
    expected = [("1", "2"), ("2", "3"), ("4", "4"), ("1400", "99999"), (None, None)]
    rows = with_row_ids(sales_row(code, month(2020, 1), 5) for code, _ in expected)
    with configured(spark, LARGE_DATA_CONF):
        sales_df = feeds.Feeds(
            spark, write_feeds(tmp_path, sales_export=rows, geo_crosswalk=CROSSWALK)
        ).sales()
        sales_df.explain()
        assert_rows(sales_df.select("table_id", "geo_id"), expected)
    assert join in capsys.readouterr().out
