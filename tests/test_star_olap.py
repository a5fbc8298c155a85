"""Star schema, OLAP statements and statistics against independent DuckDB SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cropmart.plans import olap_jobs as oj
from cropmart.plans import star_jobs as sj
from cropmart.plans.build import Warehouse
from tests.conftest import assert_same

CASES = [
    (sj.calendar, sj.CALENDAR_SQL),
    (sj.keyed_products, sj.KEYED_PRODUCTS_SQL),
    (sj.keyed_regions, sj.KEYED_REGIONS_SQL),
    (sj.id_keyed_fact, sj.ID_KEYED_FACT_SQL),
    (sj.star_rows_joined, sj.STAR_ROWS_JOINED_SQL),
    (oj.product_region_rollup, oj.PRODUCT_REGION_ROLLUP_SQL),
    (oj.price_cube, oj.PRICE_CUBE_SQL),
    (oj.maize_slice, oj.MAIZE_SLICE_SQL),
    (oj.star_dice, oj.STAR_DICE_SQL),
    (oj.annual_drill, oj.ANNUAL_DRILL_SQL),
    (oj.quarterly_drill, oj.QUARTERLY_DRILL_SQL),
    (oj.monthly_drill, oj.MONTHLY_DRILL_SQL),
    (oj.rain_band_impact, oj.RAIN_BAND_IMPACT_SQL),
    (oj.top_producing_region, oj.TOP_PRODUCING_REGION_SQL),
    (oj.year_over_year, oj.YEAR_OVER_YEAR_SQL),
    (oj.monthly_supply_ranking, oj.MONTHLY_SUPPLY_RANKING_SQL),
    (oj.weather_correlations, oj.WEATHER_CORRELATIONS_SQL),
    (oj.weather_price_regression, oj.WEATHER_PRICE_REGRESSION_SQL),
    (oj.fact_measure_cube, oj.FACT_MEASURE_CUBE_SQL),
    (oj.region_product_subtotals, oj.REGION_PRODUCT_SUBTOTALS_SQL),
    (oj.year_month_rollup, oj.YEAR_MONTH_ROLLUP_SQL),
    (oj.heavy_rain_subtotals, oj.HEAVY_RAIN_SUBTOTALS_SQL),
    (oj.price_volatility, oj.PRICE_VOLATILITY_SQL),
    (oj.harvest_seasonality, oj.HARVEST_SEASONALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_star_and_olap_match_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def test_star_join_equals_direct_star_rows(spark, sf_dir):
    w = Warehouse(spark, sf_dir)
    joined, direct = w.star_joined, w.star
    assert joined.count() == direct.count()
    assert joined.exceptAll(direct.select(*joined.columns)).count() == 0


def test_star_rows_law(spark, sf_dir):
    w = Warehouse(spark, sf_dir)
    full = w.fact.where(F.col("date").isNotNull() & F.col("product_name").isNotNull()
                        & F.col("region_name").isNotNull()).count()
    assert w.star_joined.count() == full


def test_quantiles_within_rank_error(spark, sf_dir):
    """Each quantile is a value of its group whose rank is within 1% + 1 of q * n."""
    w = Warehouse(spark, sf_dir)
    got = oj.price_quantiles(spark, sf_dir)
    prices = (w.staged_prices.where(F.col("product_name").isNotNull() & F.col("date").isNotNull())
              .select("product_name", F.year("date").alias("year"), F.month("date").alias("month"),
                      "avg_price"))
    joined = prices.join(got, ["product_name", "year", "month"])
    ranks = joined.groupBy("product_name", "year", "month", "n", "median_price", "p90_price").agg(
        F.sum((F.col("avg_price") < F.col("median_price")).cast("int")).alias("m_lo"),
        F.sum((F.col("avg_price") <= F.col("median_price")).cast("int")).alias("m_hi"),
        F.sum((F.col("avg_price") < F.col("p90_price")).cast("int")).alias("p_lo"),
        F.sum((F.col("avg_price") <= F.col("p90_price")).cast("int")).alias("p_hi"))
    bad = ranks.where(
        ~(((F.col("m_lo") + 1) <= 0.5 * F.col("n") + 0.01 * F.col("n") + 1)
          & (F.col("m_hi") >= 0.5 * F.col("n") - 0.01 * F.col("n") - 1)
          & ((F.col("p_lo") + 1) <= 0.9 * F.col("n") + 0.01 * F.col("n") + 1)
          & (F.col("p_hi") >= 0.9 * F.col("n") - 0.01 * F.col("n") - 1)
          & (F.col("m_hi") > F.col("m_lo")) & (F.col("p_hi") > F.col("p_lo"))))
    assert bad.count() == 0
    assert got.count() == prices.select("product_name", "year", "month").distinct().count()


def test_dimensions_are_judged_by_their_own_size(spark, sf_dir):
    """Both dimensions are joined by broadcast, although the feeds behind them are larger."""
    from cropmart.plans.build import Warehouse
    w = Warehouse(spark, sf_dir)
    for dim in w.stored_dimensions:
        size = dim._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        assert int(str(size)) < 20_000
