"""Staging, fact and marts against independent DuckDB SQL, plus their laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cropmart.operators.warehouse import build_fact
from cropmart.plans import warehouse_jobs as wj
from tests.conftest import assert_same

DAY = dt.date(2023, 6, 15)


def test_staged_prices(spark, sf_dir, duck):
    assert_same(wj.staged_prices(spark, sf_dir), duck, wj.STAGED_PRICES_SQL,
                drop=("extracted_at",))


def test_staged_weather(spark, sf_dir, duck):
    assert_same(wj.staged_weather(spark, sf_dir), duck, wj.STAGED_WEATHER_SQL,
                drop=("extracted_at",))


def test_staged_production(spark, sf_dir, duck):
    assert_same(wj.staged_production(spark, sf_dir), duck, wj.STAGED_PRODUCTION_SQL,
                drop=("extracted_at",))


def test_fact_is_stored_and_matches(spark, sf_dir, duck):
    fact = wj.daily_fact(spark, sf_dir)
    assert_same(fact, duck, wj.DAILY_FACT_SQL, drop=("loaded_at",))
    assert fact.select("loaded_at").distinct().count() == 1


def test_product_names(spark, sf_dir, duck):
    assert_same(wj.product_names(spark, sf_dir), duck, wj.PRODUCT_NAMES_SQL)


def test_market_mart(spark, sf_dir, duck):
    assert_same(wj.monthly_market(spark, sf_dir), duck, wj.MONTHLY_MARKET_SQL)


def test_supply_mart(spark, sf_dir, duck):
    assert_same(wj.monthly_supply(spark, sf_dir), duck, wj.MONTHLY_SUPPLY_SQL)


def test_record_count_sums_to_fact_rows(spark, sf_dir):
    from cropmart.plans.build import Warehouse
    w = Warehouse(spark, sf_dir)
    total = w.market.agg(F.sum("record_count")).first()[0]
    assert total == w.fact.count()


def test_views_answer_sql(spark, small_dir):
    from cropmart.plans.build import Warehouse
    w = Warehouse(spark, small_dir)
    names = w.register_views("t_")
    assert "t_mart_market" in names
    got = spark.sql("SELECT product_name, sum(record_count) AS n FROM t_mart_market "
                    "WHERE product_name IS NOT NULL GROUP BY product_name").collect()
    want = (w.market.where("product_name IS NOT NULL").groupBy("product_name")
            .agg(F.sum("record_count").alias("n")).collect())
    assert sorted(got) == sorted(want)
    assert spark.sql("SELECT count(*) FROM t_star_rows").first()[0] == w.star.count()


def test_a_month_of_a_region_stays_together(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    earlier = {name: spark.conf.get(name, None) for name in settings}
    days = spark.range(31).select(F.expr("date_add(date'2021-03-01', int(id))").alias("date"),
                                  F.lit("Nairo").alias("region_name"), F.lit("Maize").alias("product_name"))
    price = F.lit(Decimal("10.0000"))
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = build_fact(days.withColumn("avg_price", price),
                          days.withColumn("temperature", price + F.day("date")).withColumn("rainfall", price),
                          days.withColumn("quantity", F.day("date"))).select(
            F.spark_partition_id().alias("task"), F.day("date").alias("day"), "quantity", "temperature").collect()
    finally:
        for name, value in earlier.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert sorted((r.day, r.quantity, int(r.temperature)) for r in rows) == [(d, d, d + 10) for d in range(1, 32)]
    assert len({r.task for r in rows}) == 1


def test_fact_shuffles_every_feed_once(spark, capsys):
    prices = spark.createDataFrame(
        [(DAY, "Maize", "Nairo", Decimal("10.0000")), (DAY, "Beans", "Nairo", Decimal("20.0000")),
         (DAY, None, "Nairo", Decimal("30.0000")), (None, "Maize", None, Decimal("40.0000"))],
        "date date, product_name string, region_name string, avg_price decimal(18,4)")
    weather = spark.createDataFrame(
        [(DAY, "Nairo", Decimal("20.0000"), Decimal("1.0000"))],
        "date date, region_name string, temperature decimal(18,4), rainfall decimal(18,4)")
    harvests = spark.createDataFrame(
        [(DAY, "Maize", "Nairo", 70), (DAY, "Maize", "Nairo", 80), (DAY, None, "Nairo", 90)],
        "date date, product_name string, region_name string, quantity int")
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    earlier = {name: spark.conf.get(name, None) for name in names}
    for name in names:
        spark.conf.set(name, "-1")
    try:
        fact = build_fact(prices, weather, harvests, fill_quantity=None)
        fact.explain()
        rows = fact.select("avg_price", "quantity", "temperature").collect()
    finally:
        for name, value in earlier.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3
    assert sorted((int(r.avg_price), r.quantity or 0, int(r.temperature or 0)) for r in rows) == [
        (10, 70, 20), (10, 80, 20), (20, 0, 20), (30, 0, 20), (40, 0, 0)]
