"""Landing, refresh, logs, quarantine, upsert, incremental refresh and JDBC round trip."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from cropmart.plans import ops_jobs as xj
from cropmart.plans import refresh
from cropmart.sources.joblog import OpsLog
from cropmart.sources.landing import land_feeds
from cropmart.sources.tables import table_path
from cropmart.sources.versions import TableSet
from tests.conftest import assert_same, rows_of

CASES = [
    (xj.land_raw_feeds, xj.LAND_RAW_FEEDS_SQL),
    (xj.rebuild_warehouse, xj.REBUILD_WAREHOUSE_SQL),
    (xj.append_job_run, xj.APPEND_JOB_RUN_SQL),
    (xj.run_quality_checks, xj.RUN_QUALITY_CHECKS_SQL),
    (xj.quarantine_feeds, xj.QUARANTINE_FEEDS_SQL),
    (xj.upsert_latest_prices, xj.UPSERT_LATEST_PRICES_SQL),
    (xj.refresh_mart_incrementally, xj.REFRESH_MART_INCREMENTALLY_SQL),
    (xj.export_mart_roundtrip, xj.EXPORT_MART_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_operation_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def test_missing_feed_is_skipped_and_old_table_kept(spark, small_dir):
    root = tempfile.mkdtemp(prefix="cropmart-land-")
    feeds = {n: table_path(small_dir, n) for n in ("crop_prices", "weather_readings")}
    land_feeds(spark, feeds, root).collect()
    before = spark.read.parquet(f"{root}/weather_readings").count()
    feeds["weather_readings"] = os.path.join(root, "no_such_feed.parquet")
    report = {r.table_name: (r.status, r.rows) for r in land_feeds(spark, feeds, root).collect()}
    assert report["weather_readings"] == ("SKIPPED", None)
    assert report["crop_prices"][0] == "LOADED"
    assert spark.read.parquet(f"{root}/weather_readings").count() == before


def test_refresh_twice_gives_identical_tables_and_logs_runs(spark, small_dir):
    root = tempfile.mkdtemp(prefix="cropmart-refresh-")
    feeds = {n: table_path(small_dir, n) for n in ("crop_prices", "weather_readings", "harvest_reports")}
    stamp = dt.datetime(2026, 1, 1)
    first = sorted(refresh.full_refresh(spark, feeds, root, stamp).collect())
    mart1 = spark.read.parquet(f"{root}/marts/mart_market").collect()
    second = sorted(refresh.full_refresh(spark, feeds, root, stamp).collect())
    mart2 = spark.read.parquet(f"{root}/marts/mart_market").collect()
    assert first == second and len(first) == 10
    assert rows_of(mart1) == rows_of(mart2)
    runs = OpsLog(spark, f"{root}/logs").job_runs().collect()
    assert [r.status for r in runs] == ["SUCCESS", "SUCCESS"]
    assert sorted(r.job_id for r in runs) == [1, 2]


def test_failed_refresh_is_logged_and_raises(spark, small_dir):
    root = tempfile.mkdtemp(prefix="cropmart-fail-")
    feeds = {"crop_prices": table_path(small_dir, "crop_prices"),
             "weather_readings": os.path.join(root, "missing.parquet"),
             "harvest_reports": table_path(small_dir, "harvest_reports")}
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        refresh.full_refresh(spark, feeds, root)
    (run,) = OpsLog(spark, f"{root}/logs").job_runs().collect()
    assert run.status == "FAILED" and run.records_written == 0


def test_failed_run_records_zero_written(spark):
    log = OpsLog(spark, tempfile.mkdtemp(prefix="cropmart-log-"))
    log.record_run("load", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1, 0, 1), "FAILED", 10, 7, "x")
    log.record_run("load", dt.datetime(2026, 1, 2), None, "RUNNING", None, None)
    rows = sorted(log.job_runs().collect(), key=lambda r: r.job_id)
    assert [(r.job_id, r.status, r.records_written) for r in rows] == [(1, "FAILED", 0), (2, "RUNNING", None)]


def test_incremental_refresh_rerun_changes_nothing(spark, small_dir, duck):
    from cropmart.plans.build import Warehouse
    w = Warehouse(spark, small_dir)
    prices = xj._staged_with_arrival(spark, small_dir)
    cut = F.lit(xj.ARRIVAL_CUT).cast("timestamp_ntz")
    old, new = prices.where(F.col("received_at") < cut), prices.where(F.col("received_at") >= cut)
    mart = TableSet(spark, tempfile.mkdtemp(prefix="cropmart-inc-"))
    from cropmart.operators import warehouse
    refresh.store_market_mart(warehouse.build_fact(old, w.staged_weather, w.staged_production), mart)
    refresh.refresh_touched_months(refresh.touched_month_keys(new), prices, w.staged_weather, w.staged_production, mart)
    once = mart.read(refresh.MART).collect()
    refresh.refresh_touched_months(refresh.touched_month_keys(new), prices, w.staged_weather, w.staged_production, mart)
    twice = mart.read(refresh.MART).collect()
    assert rows_of(once) == rows_of(twice) == rows_of(w.market.collect())


def test_stored_warehouse_serves_reports_like_the_lazy_one(spark, small_dir):
    from cropmart.operators import olap, reporting
    from cropmart.plans.build import StoredWarehouse, Warehouse
    root = tempfile.mkdtemp(prefix="cropmart-stored-")
    feeds = {n: table_path(small_dir, n) for n in ("crop_prices", "weather_readings", "harvest_reports")}
    refresh.full_refresh(spark, feeds, root, dt.datetime(2026, 1, 1))
    stored, lazy = StoredWarehouse(spark, root, small_dir), Warehouse(spark, small_dir)
    assert rows_of(stored.market.collect()) == rows_of(lazy.market.collect())
    assert rows_of(reporting.kpis(stored.monthly).collect()) == rows_of(reporting.kpis(lazy.monthly).collect())
    assert rows_of(olap.price_cube(stored.star).collect()) == rows_of(olap.price_cube(lazy.star).collect())
    fact_2021 = stored.fact_for_years(2021)
    plan = fact_2021._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "year" in partition_filters and "2021" in partition_filters
    assert fact_2021.count() == lazy.fact.where(F.year("date") == 2021).count()


def test_missing_feed_keeps_its_earlier_raw_table(spark, small_dir):
    root = tempfile.mkdtemp(prefix="cropmart-skip-")
    feeds = {n: table_path(small_dir, n) for n in ("crop_prices", "weather_readings", "harvest_reports")}
    first = {r.table_name: r.rows for r in refresh.full_refresh(spark, feeds, root).collect()}
    feeds["weather_readings"] = os.path.join(root, "missing.parquet")
    second = {r.table_name: r.rows for r in refresh.full_refresh(spark, feeds, root).collect()}
    assert second == {k: v for k, v in first.items() if k != "weather_readings"}


def test_refresh_stamp_is_the_time_in_any_zone(spark, small_dir, monkeypatch):
    import time
    monkeypatch.setenv("TZ", "Africa/Nairobi")
    time.tzset()
    try:
        root = tempfile.mkdtemp(prefix="cropmart-zone-")
        feeds = {n: table_path(small_dir, n) for n in ("crop_prices", "weather_readings", "harvest_reports")}
        before = time.time()
        refresh.full_refresh(spark, feeds, root)
        stamps = [c for c, t in spark.read.parquet(f"{root}/warehouse/fact_agri").dtypes if t == "timestamp"]
        (value,) = spark.read.parquet(f"{root}/warehouse/fact_agri").select(
            F.unix_timestamp(stamps[0]).alias("t")).distinct().collect()
        assert before - 2 <= value.t <= time.time() + 1
    finally:
        monkeypatch.undo()
        time.tzset()


def test_upsert_rewrites_only_touched_months(spark):
    # Made-up prices: three months, a correction of one, and a stop before the second merge.
    schema = "date date, product_name string, region_name string, avg_price double, received_at timestamp_ntz"
    row = lambda month, price, day: (dt.date(2024, month, 1), "Maize", "A", price, dt.datetime(2025, 1, day))
    path = os.path.join(tempfile.mkdtemp(prefix="cropmart-upsert-"), "prices")
    refresh.upsert_prices(spark, spark.createDataFrame([row(1, 1.0, 1), row(2, 2.0, 1), row(3, 3.0, 1)], schema), path)
    prices = TableSet(spark, path)
    before = prices.folders()
    fix = spark.createDataFrame([row(2, 9.0, 2), row(2, 5.0, 1)], schema)
    failing = fix.withColumn("avg_price", F.when(F.col("avg_price") > 8, F.raise_error(F.lit("stopped")))
                             .otherwise(F.col("avg_price")).cast("double"))
    with pytest.raises(Exception, match="stopped"):
        refresh.upsert_prices(spark, failing, path)
    assert prices.folders() == before
    for _ in range(2):
        rows = refresh.upsert_prices(spark, fix, path).collect()
        assert sorted((r.date.month, r.avg_price) for r in rows) == [(1, 1.0), (2, 9.0), (3, 3.0)]
    kept = {f for f in before if "month=2" not in f}
    assert len(kept) == 2 and kept < set(prices.folders()) and len(prices.folders()) == 3


def test_jobs_go_on_from_their_root(spark, small_dir):
    root = tempfile.mkdtemp(prefix="cropmart-root-")
    once = xj.append_job_run(spark, small_dir, f"{root}/log").count()
    assert xj.append_job_run(spark, small_dir, f"{root}/log").count() == once + 1
    first = rows_of(xj.upsert_latest_prices(spark, small_dir, root).collect())
    assert rows_of(xj.upsert_latest_prices(spark, small_dir, root).collect()) == first
    first = rows_of(xj.refresh_mart_incrementally(spark, small_dir, root).collect())
    assert rows_of(xj.refresh_mart_incrementally(spark, small_dir, root).collect()) == first


def test_refresh_from_csv_feeds_equals_parquet_refresh(spark, small_dir):
    from cropmart.sources.sinks import write_feed_csv
    from cropmart.sources.tables import TableSource
    names = ("crop_prices", "weather_readings", "harvest_reports")
    src = TableSource(spark, small_dir)
    inbox = tempfile.mkdtemp(prefix="cropmart-csvfeeds-")
    for n in names:
        write_feed_csv(src.table(n), f"{inbox}/{n}")
    stamp = dt.datetime(2026, 1, 1)
    a = tempfile.mkdtemp(prefix="cropmart-pq-")
    b = tempfile.mkdtemp(prefix="cropmart-csv-")
    ra = refresh.full_refresh(spark, {n: table_path(small_dir, n) for n in names}, a, stamp).collect()
    rb = refresh.full_refresh(spark, {n: f"{inbox}/{n}" for n in names}, b, stamp, fmt="csv").collect()
    assert sorted(ra) == sorted(rb)
    ma = spark.read.parquet(f"{a}/marts/mart_market").collect()
    mb = spark.read.parquet(f"{b}/marts/mart_market").collect()
    assert rows_of(ma) == rows_of(mb)
