"""Mart reports against independent DuckDB SQL, plus hand-computed edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cropmart.operators import reporting as rp
from cropmart.plans import report_jobs as rj
from tests.conftest import assert_same

CASES = [
    (rj.market_slice, rj.MARKET_SLICE_SQL),
    (rj.market_dice, rj.MARKET_DICE_SQL),
    (rj.market_and_supply, rj.MARKET_AND_SUPPLY_SQL),
    (rj.price_history, rj.PRICE_HISTORY_SQL),
    (rj.market_with_month_start, rj.MARKET_WITH_MONTH_START_SQL),
    (rj.headline_kpis, rj.HEADLINE_KPIS_SQL),
    (rj.monthly_price_trend, rj.MONTHLY_PRICE_TREND_SQL),
    (rj.regional_supply_share, rj.REGIONAL_SUPPLY_SHARE_SQL),
    (rj.regional_price_pivot, rj.REGIONAL_PRICE_PIVOT_SQL),
    (rj.annual_national_price, rj.ANNUAL_NATIONAL_PRICE_SQL),
    (rj.region_drilldown, rj.REGION_DRILLDOWN_SQL),
    (rj.filter_menu, rj.FILTER_MENU_SQL),
    (rj.market_preview, rj.MARKET_PREVIEW_SQL),
    (rj.latest_months, rj.LATEST_MONTHS_SQL),
    (rj.next_month_forecast, rj.NEXT_MONTH_FORECAST_SQL),
    (rj.month_over_month, rj.MONTH_OVER_MONTH_SQL),
    (rj.regional_premium, rj.REGIONAL_PREMIUM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def test_history_and_preview_are_ordered(spark, sf_dir):
    rows = rj.price_history(spark, sf_dir).collect()
    keys = [(r.year, r.month) for r in rows]
    assert keys == sorted(keys) and len(keys) > 0
    prev = rj.market_preview(spark, sf_dir).collect()
    assert len(prev) == 50
    grain = [(r.year, r.month, r.product_name, r.region_name) for r in prev]
    assert grain == sorted(grain, key=lambda t: tuple((x is None, x) for x in t))


def _mart(spark, rows):
    return spark.createDataFrame(
        rows, "year int, month int, product_name string, region_name string, "
              "avg_price decimal(18,2), max_price decimal(18,4), min_price decimal(18,4), "
              "record_count bigint")


def test_kpis_of_empty_selection(spark):
    from pyspark.sql import functions as F
    m = _mart(spark, [(2025, 1, "Maize", "A", Decimal("10"), None, None, 3)]) \
        .withColumn("total_quantity", F.lit(5))
    row = rp.kpis(m, "Nothing", None).first()
    assert (row.avg_price, row.total_quantity, row.total_records) == (None, 0, 0)


def test_kpis_mean_of_means(spark):
    from pyspark.sql import functions as F
    m = _mart(spark, [(2020, 1, "Maize", "A", Decimal("10"), None, None, 3),
                      (2020, 2, "Maize", "A", Decimal("20"), None, None, 1)]) \
        .withColumn("total_quantity", F.lit(1))
    assert rp.kpis(m).first().avg_price == 15.0


def test_month_start_null_when_key_missing(spark):
    m = _mart(spark, [(None, 3, "Maize", "A", Decimal("1"), None, None, 1),
                      (2021, 2, "Maize", "A", Decimal("1"), None, None, 1)])
    got = sorted((r.date is None, r.date) for r in rp.with_month_start(m).collect())
    assert got == [(False, dt.date(2021, 2, 1)), (True, None)]
