"""Plan checks: built-in expressions only, no all-pairs joins, filters at the scan."""

from __future__ import annotations

import pytest

from cropmart.plans import harvest_jobs as hj
from cropmart.plans import olap_jobs as oj
from cropmart.plans import quality_jobs as qj
from cropmart.plans import report_jobs as rj
from cropmart.plans import warehouse_jobs as wj

# Jobs whose DataFrame is built without running anything first.
LAZY_JOBS = [
    wj.staged_prices, wj.staged_weather, wj.staged_production, wj.product_names,
    wj.monthly_market, wj.monthly_supply,
    rj.market_slice, rj.market_dice, rj.market_and_supply, rj.price_history,
    rj.market_with_month_start, rj.headline_kpis, rj.headline_labels, rj.monthly_price_trend,
    rj.regional_supply_share, rj.regional_price_pivot, rj.annual_national_price,
    rj.region_drilldown, rj.filter_menu, rj.market_preview, rj.latest_months,
    rj.next_month_forecast, rj.month_over_month, rj.regional_premium,
    oj.product_region_rollup, oj.price_cube, oj.maize_slice, oj.star_dice, oj.annual_drill,
    oj.quarterly_drill, oj.monthly_drill, oj.rain_band_impact, oj.rain_band_impact_contiguous,
    oj.top_producing_region, oj.year_over_year, oj.monthly_supply_ranking, oj.country_price_summary,
    oj.weather_correlations, oj.weather_price_regression, oj.fact_measure_cube,
    oj.region_product_subtotals, oj.year_month_rollup, oj.heavy_rain_subtotals,
    oj.price_volatility, oj.harvest_seasonality, oj.price_quantiles,
    qj.null_key_counts, qj.price_range_count, qj.conformance_counts, qj.duplicate_grain_counts,
    qj.feed_check_results, qj.name_spellings, qj.job_run_health, qj.quality_log_summary,
    hj.harvest_forward_fill, hj.harvest_interpolation,
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_plan_is_builtin_and_pair_free(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_price_filter_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(wj.monthly_market(spark, small_dir))
    price_scan = [line for line in plan.splitlines() if "crop_prices" in line and "FileScan" in line][0]
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,0.0)]" in price_scan
    weather_scan = [line for line in plan.splitlines() if "weather_readings" in line][0]
    assert "IsNotNull(temperature)" in weather_scan


def test_slice_keeps_only_needed_columns(spark, small_dir):
    plan = _plan(qj.price_range_count(spark, small_dir))
    scan = [line for line in plan.splitlines() if "crop_prices" in line and "FileScan" in line][0]
    schema = scan.split("ReadSchema: ")[1]
    assert "price:double" in schema
    assert "product" not in schema and "region" not in schema and "date" not in schema


def test_cube_expands_preaggregated_rows(spark, small_dir):
    plan = _plan(oj.fact_measure_cube(spark, small_dir))
    expand_at = plan.index("Expand")
    assert "HashAggregate" in plan[expand_at:], "the fact is aggregated before the expansion"
