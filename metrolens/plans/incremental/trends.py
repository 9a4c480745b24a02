"""Incremental refresh of the stored trends, limited to the metro-months affected by labor addenda."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metrolens.operators.frequency import SketchedFrame
from metrolens.operators.geography import restrict_to_metros
from metrolens.operators.panel import METRO_MONTH, build_trends
from metrolens.operators.rows import add_constant_columns
from metrolens.operators.skew import prepare_skew_lookup
from metrolens.periods import DEFAULT_PERIODS, Periods
from metrolens.runtime import materialize, run_concurrently
from metrolens.schemas import WAREHOUSE_SCHEMAS
from metrolens.sinks.derived import DerivedTable
from metrolens.sinks.incremental import MergedTable
from metrolens.sinks.outputs import Outputs
from metrolens.sources.feeds import Feeds
from metrolens.sources.housing import PACKED_TABLE

ADDENDUM_SUFFIX = "_addendum.txt"
_FEED_TABLES = PACKED_TABLE, "labor_lines", "national_rate_lines", "permit_lines"
_LOOKUP_TABLES = "metro_list", "region_lookup", "geo_crosswalk"
_SCHEMA = (
    StructType(list(WAREHOUSE_SCHEMAS["market_trends"]))
    .add("refreshed", "boolean")
    .add("year", "integer")
)


def _replace_metro_months(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    rebuilt_keys = prepare_skew_lookup(
        rebuilt.select(*METRO_MONTH).distinct(), "geo_id"
    )
    return stored.join(rebuilt_keys, METRO_MONTH, "left_anti").unionByName(rebuilt)


def trends_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Apply the labor addenda to the stored ``refreshed_trends`` table, and return it.

    If the table does not exist, it is first built without the addenda. Metro-months with a rate in an addendum
    are then recomputed from all files and flagged as ``refreshed``; other rows are left unchanged.
    If a revised file has removed rows from any input, the table is fully rebuilt and then replaces the old one.
    """
    feeds = Feeds(spark, data_dir, periods)
    derived = DerivedTable(
        feeds,
        Outputs(spark, output_dir),
        "refreshed_trends",
        *_FEED_TABLES,
        *_LOOKUP_TABLES,
    )
    table = MergedTable(spark, derived.path(), _SCHEMA, "year")
    lines = feeds.table("labor_lines")
    is_addendum = F.col("file_path").endswith(ADDENDUM_SUFFIX)
    base_feeds, addenda_feeds = (
        feeds.replacing(labor_lines=lines.filter(condition))
        for condition in (~is_addendum, is_addendum)
    )
    addenda_feeds = addenda_feeds.replacing(
        national_rate_lines=feeds.table("national_rate_lines").limit(0)
    )
    permits, rates, addenda_rates = run_concurrently(
        spark,
        feeds.sketched_permits,
        base_feeds.sketched_unemployment,
        addenda_feeds.sketched_unemployment,
    )

    def merge_trends(trends: DataFrame, refreshed: bool) -> None:
        table.merge(
            add_constant_columns(trends, refreshed=refreshed).withColumn(
                "year", F.year("month")
            ),
            _replace_metro_months,
        )

    if not table.exists():
        merge_trends(
            build_trends(feeds.listed_metrics(), rates, permits), refreshed=False
        )

    affected_keys = materialize(addenda_rates.rows.select(*METRO_MONTH).distinct())
    rates = rates.union(addenda_rates)
    affected_feeds = feeds.replacing(
        metro_list=restrict_to_metros(feeds.table("metro_list"), affected_keys)
    )
    affected_rates = SketchedFrame(
        rates.rows.join(affected_keys, METRO_MONTH, "left_semi"), rates.sketch
    )
    merge_trends(
        build_trends(affected_feeds.listed_metrics(), affected_rates, permits),
        refreshed=True,
    )
    derived.publish()
    return table.read().drop("year")
