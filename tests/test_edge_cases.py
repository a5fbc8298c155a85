"""Hand-computed edge cases on small frames built here, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from cropmart.operators import dimensions, marts, olap, staging, warehouse
from cropmart.operators.quality import HARVEST, duplicate_surplus

PRICE_RAW = "date string, product string, region string, price double, received_at timestamp_ntz"
WEATHER_RAW = "date string, region string, temperature double, rainfall double, received_at timestamp_ntz"
HARVEST_RAW = "date string, product string, region string, quantity double, received_at timestamp_ntz"
T0 = dt.datetime(2023, 6, 16)
STAMP = dt.datetime(2026, 1, 1)


def _fact(spark, prices, weather=(), harvest=(), fill=0):
    p = staging.stage_prices(spark.createDataFrame(prices, PRICE_RAW), STAMP)
    w = staging.stage_weather(spark.createDataFrame(list(weather), WEATHER_RAW), STAMP)
    h = staging.stage_production(spark.createDataFrame(list(harvest), HARVEST_RAW), STAMP)
    return warehouse.build_fact(p, w, h, STAMP, fill_quantity=fill)


def test_price_filter_keeps_only_positive(spark):
    rows = [("2023-06-15", "maize", "Up", v, T0) for v in (None, float("nan"), 0.0, -1.0, 0.01)]
    got = staging.stage_prices(spark.createDataFrame(rows, PRICE_RAW)).collect()
    assert [r.avg_price for r in got] == [D("0.0100")]


def test_weather_needs_temperature_only(spark):
    rows = [("2023-06-15", "Up", None, 3.0, T0), ("2023-06-15", "Up", 20.0, None, T0),
            ("2023-06-15", "Up", 21.0, -0.5, T0)]
    got = staging.stage_weather(spark.createDataFrame(rows, WEATHER_RAW)).collect()
    assert sorted((r.temperature, r.rainfall) for r in got if r.rainfall is not None) == [
        (D("21.0000"), D("-0.5000"))]
    assert len(got) == 2


def test_unmatched_price_gets_null_weather_and_zero_or_null_quantity(spark):
    prices = [("2023-06-15", "maize", "Up", 10.0, T0)]
    filled = _fact(spark, prices).first()
    unfilled = _fact(spark, prices, fill=None).first()
    assert filled.temperature is None and filled.rainfall is None
    assert filled.quantity == 0 and unfilled.quantity is None


def test_null_region_is_kept_with_null_key(spark):
    prices = [("2023-06-15", "maize", None, 10.0, T0)]
    weather = [("2023-06-15", None, 20.0, 1.0, T0)]
    row = _fact(spark, prices, weather).first()
    assert row.fact_id is None and row.temperature is None and row.region_name is None


def test_repeated_weather_multiplies_fact_rows(spark):
    prices = [("2023-06-15", "maize", "Up", 10.0, T0)]
    weather = [("2023-06-15", "Up", 20.0, 1.0, T0), ("2023-06-15", " UP ", 21.0, 2.0, T0)]
    rows = _fact(spark, prices, weather).collect()
    assert len(rows) == 2 and len({r.fact_id for r in rows}) == 1
    from cropmart.operators.quality import WEATHER
    typed = staging.typed_weather(spark.createDataFrame(weather, WEATHER_RAW))
    assert duplicate_surplus(typed, WEATHER).first().failed_rows == 1


def test_product_only_in_production_is_in_dimension_not_fact(spark):
    p = staging.stage_prices(spark.createDataFrame([("2023-06-15", "maize", "Up", 10.0, T0)], PRICE_RAW))
    h = staging.stage_production(spark.createDataFrame(
        [("2023-06-15", "teff", "Up", 80.0, T0), ("2023-06-15", None, "Up", 80.0, T0)], HARVEST_RAW))
    names = sorted(r.product_name for r in warehouse.product_dimension(p, h).collect())
    assert names == ["Maize", "Teff"]


def test_empty_fact_gives_no_cube_rows(spark):
    empty = _fact(spark, [("2023-06-15", "maize", "Up", -1.0, T0)])
    assert empty.count() == 0
    assert olap.measure_cube(empty).count() == 0


def test_time_rollup_orders_months_numerically(spark):
    prices = [("2023-02-01", "maize", "Up", 10.0, T0), ("2023-10-01", "maize", "Up", 20.0, T0)]
    got = [(r.year, r.month) for r in olap.time_rollup(_fact(spark, prices)).collect()]
    assert got == [("2023", "2"), ("2023", "10"), ("2023", "ALL MONTHS"), ("ALL YEARS", "ALL MONTHS")]


def test_heavy_rain_threshold_and_null_rainfall(spark):
    prices = [(f"2023-06-{d:02d}", "maize", "Up", 10.0, T0) for d in (1, 2, 3)]
    weather = [("2023-06-01", "Up", 20.0, 10.0, T0), ("2023-06-02", "Up", 20.0, 10.1, T0),
               ("2023-06-03", "Up", 20.0, None, T0)]
    rows = olap.rain_subtotals(_fact(spark, prices, weather)).collect()
    detail = {r.weather_condition for r in rows if r.region == "Up"}
    assert detail == {"Light/No Rain", "Heavy Rain (>10mm)", "ANY RAIN"}
    total = [r for r in rows if r.region == "ALL REGIONS" and r.weather_condition == "ANY RAIN"][0]
    assert total.avg_price == D("10.00")


def _star(spark, rows):
    return spark.createDataFrame(
        rows, "date date, year int, quarter int, month int, product_name string, region_name string, "
              "country string, price decimal(18,4), quantity int, rainfall decimal(18,4), "
              "temperature decimal(18,4)")


def test_top_region_keeps_ties(spark):
    d = dt.date(2021, 5, 1)
    rows = [(d, 2021, 2, 5, "Maize", r, None, D("1"), q, None, None)
            for r, q in (("A", 100), ("B", 100), ("C", 90))]
    got = sorted((r.region_name, r.total_qty, r.supply_rank)
                 for r in olap.top_regions(_star(spark, rows)).collect())
    assert got == [("A", 100, 1), ("B", 100, 1)]


def test_year_over_year_needs_the_exact_prior_year(spark):
    rows = [(dt.date(y, 1, 5), y, 1, 1, "Maize", "A", None, D(p), None, None, None)
            for y, p in ((2020, "50"), (2021, "55"), (2023, "60"))]
    got = {r.year: (r.price_change, r.pct_change) for r in olap.year_over_year(_star(spark, rows)).collect()}
    assert got == {2020: (None, None), 2021: (D("5.00"), D("10.0")), 2023: (None, None)}


def test_monthly_mean_of_one_cent_apart_prices(spark):
    prices = [("2023-06-01", "maize", "Up", 1.00, T0), ("2023-06-02", "maize", "Up", 1.01, T0)]
    assert marts.market_mart(_fact(spark, prices)).first().avg_price == D("1.01")


def test_calendar_week_and_star_ids(spark):
    prices = [("2020-12-31", "maize", "Up", 1.0, T0), ("2021-01-02", "beans", "Down", 2.0, T0),
              ("2021-01-02", None, "Up", 2.0, T0)]
    fact = _fact(spark, prices, fill=None)
    cal = {r.date: r for r in dimensions.date_dimension(fact).collect()}
    assert len(cal) == 3 and cal[dt.date(2021, 1, 1)].week == 53
    seed = spark.createDataFrame([(7, "Maize", "cereal", "kg")], "product_id long, product_name string, category string, unit string")
    names = spark.createDataFrame([("Maize",), ("Beans",), ("Apples",)], "product_name string")
    keyed = {r.product_name: r.product_id for r in dimensions.product_keyed(seed, names).collect()}
    assert keyed == {"Maize": 7, "Apples": 8, "Beans": 9}
    star_fact = dimensions.star_fact(fact, dimensions.product_keyed(seed, names),
                                     spark.createDataFrame([(1, "Up", "X")], "region_id long, region_name string, country string"))
    ids = sorted(((r.product_id, r.region_id) for r in star_fact.collect()),
                 key=lambda t: tuple(-1 if x is None else x for x in t))
    assert ids == [(None, 1), (7, 1), (9, None)]


def test_quantity_minimum_uses_rounded_value(spark):
    # 49.5 and 50.5 round to 50 (halves to even) and pass; 49.4 rounds to 49 and NULL fail.
    rows = [("2023-06-01", "maize", "Up", q, T0) for q in (49.5, 50.5, 49.4, None)]
    from cropmart.operators.quality import count_failures
    typed = staging.typed_production(spark.createDataFrame(rows, HARVEST_RAW))
    got = count_failures(typed, HARVEST, ["quantity_minimum"]).first().failed_rows
    assert got == 2


def test_sequential_ids_over_many_partitions(spark):
    names = spark.range(0, 5000, numPartitions=7).select(
        F.format_string("n%05d", F.col("id")).alias("name"))
    from cropmart.operators.ids import sequential_ids
    got = sequential_ids(names.repartition(5), "name", "id", F.lit(100)).collect()
    assert sorted((r.name, r.id) for r in got) == [(f"n{i:05d}", 101 + i) for i in range(5000)]


def test_null_keys_are_spread_but_never_match(spark):
    """The salt stays a join key, and rows with a NULL key keep NULL right columns."""
    from cropmart.operators.common import left_join
    left = spark.range(200).select(
        F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id") % 5).alias("k"), F.col("id").alias("v"))
    right = spark.range(5).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    joined = left_join(left, right, ["k"])
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "__null_key_salt" in plan.split("Join LeftOuter")[1].splitlines()[0]
    rows = joined.collect()
    assert len(rows) == 200
    assert all((r.w is None) == (r.k is None) for r in rows)
    assert all(r.w == r.k * 10 for r in rows if r.k is not None)


def test_a_third_of_null_keys_is_spread_over_the_shuffle(spark):
    """With broadcast off, NULL-key rows of a shuffle join do not pile into one task."""
    from cropmart.operators.common import left_join
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled",
            "spark.sql.shuffle.partitions")
    before = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "16")
        left = spark.range(30000).select(
            F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id") % 100).alias("k"),
            F.col("id").alias("v"))
        right = spark.range(100).select(F.col("id").alias("k"), F.lit(1).alias("w"))
        joined = left_join(left, right, ["k"])
        per_task = (joined.where(F.col("k").isNull())
                    .groupBy(F.spark_partition_id().alias("p")).count().collect())
        counts = [r["count"] for r in per_task]
        assert sum(counts) == 10000
        assert len(counts) >= 8 and max(counts) < 0.25 * sum(counts)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
