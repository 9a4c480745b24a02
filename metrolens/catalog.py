"""Registry of all jobs, indexed by topic and by name."""

from metrolens.plans.construction.monthly import (
    permits_trailing_year,
    permits_ytd_change,
)
from metrolens.plans.construction.yearly import (
    housing_supply_gap,
    permit_history_restated,
    permit_reporting_share,
    permits_per_capita,
)
from metrolens.plans.economy.population import population_growth
from metrolens.plans.economy.unemployment import (
    state_unemployment,
    unemployment_multiplier_refresh,
    unemployment_spells,
)
from metrolens.plans.housing.history import (
    home_value_drawdown,
    home_value_trend_fit,
    housing_growth,
    rent_gap_fill,
)
from metrolens.plans.housing.valuation import (
    affordability_ranking,
    price_to_rent,
    weighted_state_values,
)
from metrolens.plans.incremental.permits import permits_incremental_load
from metrolens.plans.incremental.sales import (
    sales_revision_history,
    sales_revision_impact,
    sales_upsert,
)
from metrolens.plans.incremental.trends import trends_incremental_refresh
from metrolens.plans.landing.ingest import ingest_landed_files
from metrolens.plans.landing.pulls import (
    downloads_incremental_ingest,
    housing_all_metrics,
)
from metrolens.plans.landing.refetch import (
    downloads_refetch_sync,
    sales_download_load,
    trends_change_report,
)
from metrolens.plans.landing.typed import (
    housing_metrics_long,
    labor_observations,
    permit_records,
    sales_monthly,
)
from metrolens.plans.landing.validation import validate_sales_export
from metrolens.plans.models.cycles import (
    market_turning_points,
    unemployment_seasonal_adjustment,
)
from metrolens.plans.models.home_values import (
    growth_drivers,
    home_value_forecast,
    permit_price_lead_lag,
)
from metrolens.plans.models.prices import constant_mix_price_index, price_decline_risk
from metrolens.plans.models.rents import rent_estimates
from metrolens.plans.models.similarity import (
    metro_segments,
    peer_growth_comparison,
    peer_metros,
)
from metrolens.plans.quality.coverage import (
    coverage_counts,
    feed_freshness,
    permit_file_calendar,
    series_gaps,
    unmatched_metros,
)
from metrolens.plans.quality.keys import (
    crosswalk_audit,
    declared_schema_check,
    duplicate_keys,
    region_lookup_suggestions,
    retired_code_resolution,
)
from metrolens.plans.quality.values import (
    home_values_vs_sale_prices,
    labor_rate_audit,
    permits_annual_vs_monthly,
    sale_price_outliers,
    sales_change_audit,
)
from metrolens.plans.reports.export import market_report_export, single_metro_report
from metrolens.plans.reports.market import (
    market_changes,
    median_price_comparison,
    supply_comparison,
)
from metrolens.plans.reports.per_metro import per_metro_reports
from metrolens.plans.reports.permits import permits_annual
from metrolens.plans.reports.profile import demographic_profile, housing_type_shares
from metrolens.plans.sales.markets import listing_seasonality, market_heat_ranking
from metrolens.plans.sales.sketches import approx_active_markets, approx_price_quantiles
from metrolens.plans.sales.submarkets import (
    submarket_price_premium,
    submarket_rollup,
    top_submarkets,
)
from metrolens.plans.steps.feeds import (
    all_populations,
    canonical_labor_areas,
    download_metrics,
    download_regions,
    home_value_cells,
    home_value_regions,
    listed_regions,
    mapped_regions,
    metro_and_national_rates,
    recent_metro_rates,
    repaired_labor_lines,
    report_permit_files,
    reported_permit_units,
    unadjusted_rate_lines,
    usable_permit_files,
)
from metrolens.plans.steps.readings import (
    iso_period_readings,
    labor_period_readings,
    labor_value_readings,
    list_name_readings,
    permit_date_readings,
    permit_year_readings,
    price_readings,
    sales_name_readings,
    sales_period_readings,
    series_area_readings,
)
from metrolens.plans.steps.report import (
    corrected_unemployment,
    effective_multipliers,
    floored_unemployment,
    growth_wording,
    income_wording,
    latest_changes,
    listed_profile_figures,
    market_names,
    market_spans,
    monthly_permit_sums,
    national_partners,
    occupancy_figures,
    price_drop_wording,
    prices_newest_first,
    profile_figures,
    provisional_annual_permits,
    rounded_supply,
    snapshot_choices,
    spreadsheet_report_sizes,
)
from metrolens.plans.steps.trends import (
    dimension_counts,
    home_values_with_permits,
    home_values_with_rents,
    home_values_with_unemployment,
    housing_population,
    lookup_population_flags,
    metros_without_trends,
    minimal_trends,
    permit_metro_names,
    stored_population_figures,
    stored_region_lookup,
)
from metrolens.plans.trends.own_store import separate_store_runs
from metrolens.plans.trends.panels import housing_monthly, unemployment_monthly
from metrolens.plans.trends.views import (
    latest_scorecard,
    panel_population,
    trends_period_rollup,
    trends_with_sales,
)
from metrolens.plans.trends.warehouse import (
    geo_lookup,
    market_trends,
    permits_monthly,
    population_yearly,
    sql_database_publish,
    warehouse_refresh,
)
from metrolens.streaming.labor import stream_unemployment_alerts
from metrolens.streaming.permits import stream_permit_totals
from metrolens.streaming.sales import (
    stream_arrival_monitor,
    stream_market_snapshot,
    stream_price_vs_nation,
    stream_sales_dedup,
)

JOBS_BY_TOPIC = {
    "trends": (
        market_trends,
        warehouse_refresh,
        housing_monthly,
        unemployment_monthly,
        permits_monthly,
        population_yearly,
        geo_lookup,
        sql_database_publish,
        separate_store_runs,
        panel_population,
        trends_with_sales,
        trends_period_rollup,
        latest_scorecard,
    ),
    "reports": (
        market_report_export,
        single_metro_report,
        per_metro_reports,
        market_changes,
        median_price_comparison,
        supply_comparison,
        permits_annual,
        demographic_profile,
        housing_type_shares,
    ),
    "landing": (
        ingest_landed_files,
        downloads_refetch_sync,
        downloads_incremental_ingest,
        trends_change_report,
        sales_download_load,
        housing_all_metrics,
        housing_metrics_long,
        labor_observations,
        permit_records,
        sales_monthly,
        validate_sales_export,
    ),
    "quality": (
        unmatched_metros,
        coverage_counts,
        series_gaps,
        permit_file_calendar,
        feed_freshness,
        duplicate_keys,
        declared_schema_check,
        crosswalk_audit,
        retired_code_resolution,
        region_lookup_suggestions,
        sales_change_audit,
        sale_price_outliers,
        permits_annual_vs_monthly,
        labor_rate_audit,
        home_values_vs_sale_prices,
    ),
    "housing": (
        housing_growth,
        home_value_drawdown,
        rent_gap_fill,
        home_value_trend_fit,
        price_to_rent,
        affordability_ranking,
        weighted_state_values,
    ),
    "construction": (
        permits_trailing_year,
        permits_ytd_change,
        permits_per_capita,
        housing_supply_gap,
        permit_reporting_share,
        permit_history_restated,
    ),
    "economy": (
        population_growth,
        unemployment_spells,
        state_unemployment,
        unemployment_multiplier_refresh,
    ),
    "sales": (
        market_heat_ranking,
        listing_seasonality,
        approx_price_quantiles,
        approx_active_markets,
        submarket_rollup,
        submarket_price_premium,
        top_submarkets,
    ),
    "models": (
        unemployment_seasonal_adjustment,
        market_turning_points,
        permit_price_lead_lag,
        growth_drivers,
        home_value_forecast,
        constant_mix_price_index,
        price_decline_risk,
        rent_estimates,
        peer_metros,
        peer_growth_comparison,
        metro_segments,
    ),
    "incremental": (
        permits_incremental_load,
        sales_upsert,
        sales_revision_history,
        sales_revision_impact,
        trends_incremental_refresh,
    ),
    "streaming": (
        stream_unemployment_alerts,
        stream_permit_totals,
        stream_sales_dedup,
        stream_market_snapshot,
        stream_price_vs_nation,
        stream_arrival_monitor,
    ),
    "steps": (
        download_regions,
        home_value_regions,
        download_metrics,
        home_value_cells,
        mapped_regions,
        listed_regions,
        repaired_labor_lines,
        unadjusted_rate_lines,
        canonical_labor_areas,
        recent_metro_rates,
        metro_and_national_rates,
        report_permit_files,
        usable_permit_files,
        reported_permit_units,
        all_populations,
        series_area_readings,
        labor_value_readings,
        labor_period_readings,
        permit_date_readings,
        permit_year_readings,
        iso_period_readings,
        sales_period_readings,
        price_readings,
        list_name_readings,
        sales_name_readings,
        profile_figures,
        listed_profile_figures,
        occupancy_figures,
        effective_multipliers,
        corrected_unemployment,
        floored_unemployment,
        growth_wording,
        income_wording,
        rounded_supply,
        price_drop_wording,
        market_spans,
        market_names,
        prices_newest_first,
        snapshot_choices,
        latest_changes,
        national_partners,
        monthly_permit_sums,
        provisional_annual_permits,
        spreadsheet_report_sizes,
        home_values_with_rents,
        home_values_with_unemployment,
        home_values_with_permits,
        minimal_trends,
        permit_metro_names,
        lookup_population_flags,
        housing_population,
        metros_without_trends,
        dimension_counts,
        stored_region_lookup,
        stored_population_figures,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
