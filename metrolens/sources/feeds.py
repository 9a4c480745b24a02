"""Cleaned views of the source feeds, shared across jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.operators import geography, panel
from metrolens.operators.frequency import FEED_SLACK, JoinSide, SketchedFrame
from metrolens.operators.rows import union_batches
from metrolens.runtime import broadcast_if_small, materialize, run_concurrently
from metrolens.sources import demographics, housing, labor, permits, sales
from metrolens.sources.downloads import PERMIT_RECORDS, REJECTED_LINES, Readers
from metrolens.sources.files import normalize_column_name
from metrolens.sources.permits import NO_YEARS
from metrolens.sources.tables import InputTables


class Feeds(InputTables):
    """The input tables together with their typed, canonical and deduplicated views."""

    def _ingested(self, name: str) -> DataFrame:
        return self.table(name, Readers().schema(name))

    # Geography

    def metros(self) -> DataFrame:
        """Return the deduplicated ids and names in the metro list, which may include the national id."""
        return geography.deduplicate_metro_list(self.table("metro_list"))

    def crosswalk(self) -> DataFrame:
        """Return the per-feed mapping from alternative and retired codes to their replacements."""
        return self.table("geo_crosswalk")

    @cached_property
    def sales_crosswalk(self) -> DataFrame:
        """The crosswalk rows for the sales export, counted once and broadcast if small enough.

        Otherwise Spark would estimate their size from the whole crosswalk and shuffle the entire export for the join.
        """
        return broadcast_if_small(self.crosswalk().filter(F.col("feed") == "sales"))

    def renamings(self) -> DataFrame:
        """Return the history of area code changes as ``old_id`` and ``new_id``."""
        return self.crosswalk().filter(F.col("feed") == "history").drop("feed")

    def region_lookup(self) -> DataFrame:
        """Return the mapping from housing regions to metros."""
        return self.table("region_lookup")

    # Housing

    @cached_property
    def metrics(self) -> dict[str, list[str]]:
        """Mapping from each housing metric's column name to its stored names, with the standard metrics first."""
        metrics = {metric: [metric] for metric in housing.METRIC_TABLES}
        if self.has(housing.PACKED_TABLE):
            packed_df = self._ingested(housing.PACKED_TABLE)
            for metric in housing.metric_names(
                packed_df.filter(~F.col("metric").isin(*metrics))
            ):
                metrics.setdefault(
                    normalize_column_name(metric.removesuffix(".csv")), []
                ).append(metric)
        return metrics

    def download(self, metric: str) -> DataFrame:
        """Return a metric's rows, wide or packed. Only home values are required; other metrics are empty if missing."""
        if self.has(housing.PACKED_TABLE):
            return (
                self._ingested(housing.PACKED_TABLE)
                .filter(F.col("metric").isin(self.metrics[metric]))
                .drop("metric")
            )
        table_name = housing.METRIC_TABLES[metric]
        return (
            self.table(table_name)
            if self.has(table_name)
            else self.table(housing.METRIC_TABLES["home_value"]).limit(0)
        )

    def downloads(self) -> dict[str, DataFrame]:
        """Return the source rows of every metric, keyed by metric name."""
        return {metric: self.download(metric) for metric in self.metrics}

    def cells(self, metric: str, min_year: int = dt.MINYEAR) -> DataFrame:
        """Return a metric's unpivoted values mapped to metros, including unlisted metros."""
        return housing.metro_cells(
            self.download(metric), self.region_lookup(), min_year
        )

    def monthly(self, metric: str, min_year: int = dt.MINYEAR) -> DataFrame:
        """Return the mean of a metric's positive values per metro-month, in a column named after the metric."""
        return housing.monthly_means(self.cells(metric, min_year), metric)

    def listed_cells(self, metric: str = "home_value") -> DataFrame:
        """Return a metric's unpivoted values for the listed metros and the years in scope."""
        metric_df = self.download(metric)
        return housing.select_metric_for_metros(
            metric_df,
            metric,
            self.region_lookup(),
            self.metros(),
            self.periods.housing_from,
        )

    def sketched_cells(self, metric: str = "home_value") -> SketchedFrame:
        """Return ``listed_cells`` with a frequency sketch for joining on metro and month."""
        sketch = housing.cell_sketch(
            self.download(metric), self.region_lookup(), self.periods.housing_from
        )
        return SketchedFrame(self.listed_cells(metric), sketch)

    def listed_metrics(self) -> list[SketchedFrame]:
        """Return ``sketched_cells`` for every metric, with home values first."""
        return [self.sketched_cells(metric) for metric in self.metrics]

    def housing(self) -> DataFrame:
        """Build the housing panel for the listed metros. Missing standard metrics are null."""
        base_metric, *other_metrics = self.listed_metrics()
        return panel.merge_metrics(base_metric, other_metrics)

    # Labor

    def labor_records(self) -> DataFrame:
        """Return the labor records for all measures and periods."""
        return labor.labor_records(self.table("labor_lines"))

    def rate_records(self) -> DataFrame:
        """Return monthly unadjusted unemployment rates with canonical ids, including superseded records."""
        records = labor.labor_records(
            labor.filter_lines_by_measure(self.table("labor_lines"))
        )
        return labor.monthly_records(
            labor.filter_labor_series(records), self.crosswalk()
        )

    def current_rates(self) -> DataFrame:
        """Return the latest revision of the unemployment rate per metro-month."""
        return labor.current_rates(self.rate_records())

    def national_observations(self) -> DataFrame:
        """Return the unrounded national unemployment rates."""
        return labor.national_observations(self.table("national_rate_lines"))

    def unemployment(self) -> DataFrame:
        """Build the unemployment panel for the listed metros and the nation."""
        return labor.unemployment_panel(
            self.rate_records(),
            self.national_observations(),
            self.metros(),
            self.periods.labor_from,
        )

    def sketched_unemployment(self) -> SketchedFrame:
        """Return the unemployment rates with a metro-month frequency sketch, materialized to avoid reparsing."""
        return SketchedFrame.of(
            materialize(self.unemployment().drop("geo_name")),
            panel.METRO_MONTH,
            FEED_SLACK,
        )

    # Permits

    def permit_lines(
        self, monthly: range | None = NO_YEARS, annual: range | None = NO_YEARS
    ) -> DataFrame:
        """Return the raw lines of the monthly and annual permit files for the given years."""
        return permits.select_period_files(self.table("permit_lines"), monthly, annual)

    def permit_files(
        self, monthly: range | None = NO_YEARS, annual: range | None = NO_YEARS
    ) -> DataFrame:
        """List the permit files for the given years, each with its period and ``landed_at`` timestamp."""
        return permits.delivered_files(self.permit_lines(monthly, annual))

    def read_permits(
        self,
        monthly: range | None = NO_YEARS,
        annual: range | None = NO_YEARS,
        areas: Collection[str] | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the parsed permit lines and the file list, using one pass for headers and one for data.

        If ``areas`` is given, lines containing none of those codes may be skipped. Lines already parsed by an ingest
        job are not parsed again.
        """
        lines = self.permit_lines(monthly, annual)
        if "permit_lines" not in self._replaced and self.was_ingested(PERMIT_RECORDS):
            records, quarantine = map(self._ingested, (PERMIT_RECORDS, REJECTED_LINES))
            rejected = (
                permits.with_file_period(quarantine)
                .withColumnRenamed("reason", "status")
                .drop("file_type")
            )
            batches = [
                permits.select_period_files(df, monthly, annual)
                for df in (records, rejected)
            ]
            return union_batches(batches), permits.delivered_files(lines)
        layouts = permits.materialize_layouts(lines)
        return (
            permits.parse_permit_lines(
                permits.prefilter_by_area_codes(lines, areas), layouts
            ),
            layouts,
        )

    def parsed_permits(
        self, monthly: range | None = NO_YEARS, annual: range | None = NO_YEARS
    ) -> DataFrame:
        """Return the permit records and rejected lines for the given years."""
        return self.read_permits(monthly, annual)[0]

    def staged_permits(
        self,
        monthly: range | None = NO_YEARS,
        annual: range | None = NO_YEARS,
        areas: Collection[str] | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Like ``read_permits``, but drop the estimate columns and materialize the parsed lines for reuse."""
        parsed, files = self.read_permits(monthly, annual, areas)
        return materialize(parsed.drop(*permits.ESTIMATED_HEADERS)), files

    def canonical_permits(
        self, monthly: range | None = NO_YEARS, annual: range | None = NO_YEARS
    ) -> DataFrame:
        """Return the valid permit records with their canonical ``geo_id``, regardless of missing months."""
        return permits.with_canonical_geo_id(
            permits.filter_valid_records(self.parsed_permits(monthly, annual)),
            self.crosswalk(),
        )

    def monthly_permits(self) -> DataFrame:
        """Return permits per metro-month, by default stopping at each year's first month without a file."""
        parsed, files = self.read_permits(self.periods.monthly_permit_years)
        return permits.monthly_permits(
            parsed, files, self.crosswalk(), self.periods.stop_at_missing_month
        )

    def sketched_permits(self) -> SketchedFrame:
        """Return materialized ``monthly_permits`` with a frequency sketch for joining on metro and month."""
        return SketchedFrame.of(
            materialize(self.monthly_permits().drop("geo_name")),
            panel.METRO_MONTH,
            FEED_SLACK,
        )

    def annual_permits(self, areas: Collection[str] | None = None) -> DataFrame:
        """Return permits per area and year, using annual files for closed years and year-to-date sums for the open year."""
        parsed, files = self.staged_permits(
            **self.periods.permit_report_years, areas=areas
        )
        annual_df = permits.annual_permits(
            parsed, files, self.periods.stop_at_missing_month
        )
        return geography.filter_geographies(annual_df, areas)

    # Demographics

    def attributes(self) -> DataFrame:
        """Return the demographic variables for every geography."""
        return demographics.typed_attributes(self.table("geo_attributes"))

    def metro_attributes(self, with_nation: bool = False) -> DataFrame:
        """Return the demographic variables for the listed metros."""
        return demographics.enrich_geographies(
            self.metros(), self.attributes(), with_nation
        )

    def population(self) -> DataFrame:
        """Return the yearly population of the listed metros and the nation."""
        return demographics.unpivot_years(
            self.metro_attributes(with_nation=True), self.periods.population_years
        )

    # Sales

    def sales(self) -> DataFrame:
        """Return all rows of the sales export with typed columns and canonical ids."""
        return sales.typed_sales(self.table("sales_export"), self.sales_crosswalk)

    def dated_sales(self) -> DataFrame:
        """Return the sales rows that have a region and a month, including superseded rows."""
        return self.sales().filter(sales.has_region_and_month())

    def market_sales(self, geo_ids: Collection[str] | None) -> DataFrame:
        """Return ``dated_sales`` for the given markets and the nation, or for all markets if ``geo_ids`` is ``None``.

        The ids are first mapped back to the export's source codes so the filter can be pushed down to the scan.
        """
        if geo_ids is None:
            return self.dated_sales()
        target_ids = [*geo_ids, geography.NATION_GEO_ID]
        aliases = (
            self.crosswalk()
            .filter((F.col("feed") == "sales") & F.col("new_id").isin(target_ids))
            .collect()
        )
        source_ids = sorted(
            {*target_ids, sales.EXPORT_NATION_ID, *(alias.old_id for alias in aliases)}
        )
        filtered_feeds = self.replacing(
            sales_export=self.table("sales_export").filter(
                F.col("table_id").isin(source_ids)
            )
        )
        return geography.filter_geographies(
            filtered_feeds.dated_sales(), geo_ids, with_nation=True
        )

    def current_sales(self, *columns: str) -> DataFrame:
        """Return the given columns from the latest row per region and month."""
        return sales.get_latest_rows(self.dated_sales(), *columns).drop(
            *sales.ARRIVAL_ORDER
        )

    def current_prices(self, *columns: str) -> DataFrame:
        """Return ``price`` and the given columns from the ``current_sales`` rows with a positive price."""
        return self.current_sales("price", *columns).filter(F.col("price") > 0)

    # Trends

    def trends(self, loaded_permits: JoinSide | None = None) -> DataFrame:
        """Build the trends panel, optionally reusing previously loaded monthly permits."""
        get_permits = (
            self.sketched_permits if loaded_permits is None else lambda: loaded_permits
        )
        return panel.build_trends(
            *run_concurrently(
                self.spark, self.listed_metrics, self.sketched_unemployment, get_permits
            )
        )

    def geo_lookup(self) -> DataFrame:
        """Return the geography ids and names in the trends panel."""
        return panel.build_geo_lookup(self.listed_cells(), self.unemployment())
