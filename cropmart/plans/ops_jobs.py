"""Operational jobs: landing, refresh, logs, quality runs, quarantine, upserts,
incremental refresh and database export.

These jobs store tables under ``root``, which every executor must reach, and return
what is stored there.  Given the same ``root`` again they replace, append or go on, as
each says.  Without one they use a fresh folder of the session's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropmart.functions import ntz_literal
from cropmart.operators import quality, staging
from cropmart.operators.marts import restated
from cropmart.plans import quality_jobs as qj
from cropmart.plans import refresh
from cropmart.plans import sql_parts as q
from cropmart.plans.build import Warehouse
from cropmart.plans.warehouse_jobs import MONTHLY_MARKET_SQL
from cropmart.session import run_dir
from cropmart.sources import jdbc
from cropmart.sources.joblog import OpsLog
from cropmart.sources.landing import land_feeds
from cropmart.sources.schemas import FEEDS
from cropmart.sources.tables import TableSource, table_path
from cropmart.sources.versions import TableSet

# Arrival time that splits the price feed into the stored part and the new part.
ARRIVAL_CUT = dt.datetime(2025, 7, 1)
DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def _feeds(source_dir: str) -> dict[str, str]:
    return {name: table_path(source_dir, name) for name in FEEDS}


def land_raw_feeds(spark: SparkSession, source_dir: str,
                   root: str | None = None) -> DataFrame:
    """Land the three feeds untouched as raw tables; rows landed per feed."""
    return land_feeds(spark, _feeds(source_dir), f"{root or run_dir(spark, 'landing')}/raw")


def rebuild_warehouse(spark: SparkSession, source_dir: str,
                      root: str | None = None) -> DataFrame:
    """Full refresh from the feeds; rows per published table, run logged."""
    return refresh.full_refresh(spark, _feeds(source_dir), root or run_dir(spark, "refresh"))


def append_job_run(spark: SparkSession, source_dir: str,
                   root: str | None = None) -> DataFrame:
    """Record one finished build run in a stored copy of the job log; the whole log."""
    log = OpsLog(spark, root or run_dir(spark, "joblog"))
    if not log.started():
        log.seed(job_runs=TableSource(spark, source_dir).job_runs())
    log.record_run("build_fact", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1, 0, 2, 30, 500000),
                   "SUCCESS", 500, 490, None)
    return log.job_runs()


def run_quality_checks(spark: SparkSession, source_dir: str,
                       root: str | None = None) -> DataFrame:
    """Run every feed check, append the results and the run to the logs."""
    src = TableSource(spark, source_dir)
    log = OpsLog(spark, root or run_dir(spark, "quality"))
    if not log.started():
        log.seed(job_runs=src.job_runs(), quality_results=src.quality_results())
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    job_id = log.next_job_id()
    log.append_quality(qj.feed_check_results(spark, source_dir), job_id, start)
    stored = log.quality_results().where(F.col("job_id") == job_id)
    written = stored.count()
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    log.record_run("run_quality_checks", start, end, "SUCCESS", None, written, job_id=job_id)
    return stored.select("table_name", "check_name", "failed_rows")


def quarantine_feeds(spark: SparkSession, source_dir: str,
                     root: str | None = None) -> DataFrame:
    """Split each feed into clean and quarantined rows; rows per table and reason.

    Each feed is tagged once and written once, partitioned by
    ``quality_status``: the ``passed`` folder is the clean table and the
    ``quarantined`` folder, which keeps the reason, the quarantine table.
    """
    src = TableSource(spark, source_dir)
    root = root or run_dir(spark, "quarantine")
    products = src.catalog().select("product_name")
    regions = src.regions().select("region_name")
    parts = []
    for name, typed in qj.typed_feeds(src).items():
        tagged = quality.tag_rows(typed, quality.FEED_SPECS[name], products, regions)
        status = F.when(F.col("reason") == "passed", "passed").otherwise("quarantined")
        path = f"{root}/{name}"
        tagged.withColumn("quality_status", status).write.mode("overwrite") \
            .partitionBy("quality_status").parquet(path)
        counts = (spark.read.parquet(path).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(name).alias("table_name"), "reason", "rows"))
        parts.append(counts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _staged_with_arrival(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_prices(TableSource(spark, source_dir).prices(), keep_arrival=True)


def upsert_latest_prices(spark: SparkSession, source_dir: str,
                         root: str | None = None) -> DataFrame:
    """Merge the staged price feed, in two arrival batches, into the stored staged table."""
    staged = _staged_with_arrival(spark, source_dir)
    cut = ntz_literal(ARRIVAL_CUT)
    batches = [staged.where(F.col("received_at") < cut), staged.where(F.col("received_at") >= cut)]
    path = f"{root or run_dir(spark, 'upsert')}/prices"
    for batch in batches:
        table = refresh.upsert_prices(spark, batch, path)
    return table.select("date", "product_name", "region_name", "avg_price", "received_at")


def refresh_mart_incrementally(spark: SparkSession, source_dir: str,
                               root: str | None = None) -> DataFrame:
    """Store the price mart from rows received before the cut, then rebuild only the
    months touched by the rows received after it; the stored mart."""
    from cropmart.operators import warehouse
    w = Warehouse(spark, source_dir)
    prices = _staged_with_arrival(spark, source_dir)
    cut = ntz_literal(ARRIVAL_CUT)
    old, new = prices.where(F.col("received_at") < cut), prices.where(F.col("received_at") >= cut)
    mart = TableSet(spark, f"{root or run_dir(spark, 'incremental')}/marts")
    if mart.version() == 0:
        refresh.store_market_mart(
            warehouse.build_fact(old, w.staged_weather, w.staged_production), mart)
    refresh.refresh_touched_months(refresh.touched_month_keys(new), prices, w.staged_weather,
                                   w.staged_production, mart)
    return mart.read(refresh.MART)


def restate_mart(spark: SparkSession, source_dir: str, root: str | None = None,
                 received_before: dt.datetime = ARRIVAL_CUT) -> DataFrame:
    """Refresh the stored price mart again after more rows arrived; what that changed.

    The first refresh knows the rows received before ``received_before``, the second all.
    Both marts stay stored, as versions of one table, and both runs are in one job log.
    """
    root = root or run_dir(spark, "restatement")
    source, mart, log = TableSource(spark, source_dir), TableSet(spark, f"{root}/marts"), OpsLog(spark, f"{root}/logs")
    feeds = {name: source.table(name) for name in FEEDS}
    before, after = (mart.read(refresh.MART, refresh.refresh_mart(feeds, mart, log, cut))
                     for cut in (received_before, None))
    return restated(before, after)


def export_mart_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the price mart to an in-process database table and read it back in
    four parallel ranges of year."""
    url = f"jdbc:derby:memory:cropmart_{uuid.uuid4().hex};create=true"
    return jdbc.roundtrip(Warehouse(spark, source_dir).market, url, "MART_MARKET", "year",
                          4, DERBY_DRIVER)


def csv_feed_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the price feed as headered CSV and read it back with its declared schema.

    Feeds arrive as CSV files; this checks that the CSV reader binds columns
    by header and keeps every value, NULL and repeat of the whole feed.
    """
    from cropmart.sources.schemas import CROP_PRICES
    from cropmart.sources.sinks import write_feed_csv
    from cropmart.sources.tables import read_feed
    path = f"{run_dir(spark, 'csv')}/crop_prices"
    write_feed_csv(TableSource(spark, source_dir).table("crop_prices"), path)
    return read_feed(spark, path, CROP_PRICES, "csv")


# Expected results, as DuckDB SQL over the raw input tables.
CSV_FEED_ROUNDTRIP_SQL = "SELECT * FROM crop_prices"
LAND_RAW_FEEDS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, 'LOADED' AS status, count(*) AS rows FROM {n}" for n in FEEDS)
REBUILD_WAREHOUSE_SQL = f"""{q.WITH_MARTS}
SELECT 'raw' AS layer, 'crop_prices' AS table_name, (SELECT count(*) FROM crop_prices) AS rows
UNION ALL SELECT 'raw', 'weather_readings', (SELECT count(*) FROM weather_readings)
UNION ALL SELECT 'raw', 'harvest_reports', (SELECT count(*) FROM harvest_reports)
UNION ALL SELECT 'staging', 'stg_market_prices', (SELECT count(*) FROM sp)
UNION ALL SELECT 'staging', 'stg_weather', (SELECT count(*) FROM sw)
UNION ALL SELECT 'staging', 'stg_production', (SELECT count(*) FROM spr)
UNION ALL SELECT 'warehouse', 'fact_agri', (SELECT count(*) FROM fact)
UNION ALL SELECT 'warehouse', 'dim_product', (SELECT count(DISTINCT product_name) FROM (
    SELECT product_name FROM sp UNION ALL SELECT product_name FROM spr))
UNION ALL SELECT 'mart', 'mart_market', (SELECT count(*) FROM market)
UNION ALL SELECT 'mart', 'mart_supply', (SELECT count(*) FROM supply)"""
APPEND_JOB_RUN_SQL = """
SELECT * FROM job_runs
UNION ALL
SELECT (SELECT max(job_id) + 1 FROM job_runs), 'build_fact', TIMESTAMP '2026-01-01 00:00:00',
       TIMESTAMP '2026-01-01 00:02:30.5', 'SUCCESS', 500, 490, NULL"""
RUN_QUALITY_CHECKS_SQL = qj.FEED_CHECK_RESULTS_SQL


def _reason(alias: str, table: str, rules: list[tuple[str, str]]) -> str:
    chain = " ".join(f"WHEN {cond} THEN '{name}'" for name, cond in rules)
    return (f"SELECT '{table}' AS table_name, CASE {chain} ELSE 'passed' END AS reason, "
            f"count(*) AS rows FROM {alias} GROUP BY 1, 2")


_NK3 = "date IS NULL OR region_name IS NULL OR product_name IS NULL"
_OUT = "date IS NOT NULL AND (date < DATE '2020-01-01' OR date > DATE '2025-12-31')"
_REG = "region_name IS NOT NULL AND region_name NOT IN (SELECT region_name FROM market_regions)"
_PRO = "product_name IS NOT NULL AND product_name NOT IN (SELECT product_name FROM crop_catalog)"
QUARANTINE_RULES_SQL = [
    ("tp", "crop_prices", [("null_keys", _NK3), ("date_range", _OUT), ("region_conformance", _REG),
                           ("product_conformance", _PRO),
                           ("price_range", "avg_price IS NULL OR avg_price < 5 OR avg_price > 500")]),
    ("tw", "weather_readings", [("null_keys", "date IS NULL OR region_name IS NULL"),
                                ("date_range", _OUT), ("region_conformance", _REG),
                                ("temperature_range", "temperature IS NULL OR temperature < 5 OR temperature > 40"),
                                ("rainfall_nonnegative", "rainfall IS NULL OR rainfall < 0")]),
    ("th", "harvest_reports", [("null_keys", _NK3), ("date_range", _OUT), ("region_conformance", _REG),
                               ("product_conformance", _PRO),
                               ("quantity_minimum", "quantity IS NULL OR quantity < 50")])]
QUARANTINE_FEEDS_SQL = qj._TYPED + " UNION ALL ".join(_reason(*feed) for feed in QUARANTINE_RULES_SQL)
UPSERT_LATEST_PRICES_SQL = f"""WITH sp AS ({q.STAGED_PRICES})
SELECT date, product_name, region_name,
       arg_max(avg_price, (received_at, avg_price)) AS avg_price, max(received_at) AS received_at
FROM sp WHERE date IS NOT NULL AND product_name IS NOT NULL AND region_name IS NOT NULL
GROUP BY 1, 2, 3"""
REFRESH_MART_INCREMENTALLY_SQL = MONTHLY_MARKET_SQL
_EARLY_MARKET_SQL = MONTHLY_MARKET_SQL
for _feed in FEEDS:
    _EARLY_MARKET_SQL = _EARLY_MARKET_SQL.replace(
        f"FROM {_feed}", f"FROM (SELECT * FROM {_feed} WHERE received_at < TIMESTAMP '{ARRIVAL_CUT}')")
RESTATE_MART_SQL = f"""
SELECT CASE WHEN o.record_count IS NULL THEN 'added' ELSE 'changed' END AS change,
       n.year, n.month, n.product_name, n.region_name, o.avg_price AS old_price, n.avg_price AS new_price,
       o.record_count AS old_count, n.record_count AS new_count
FROM ({MONTHLY_MARKET_SQL}) n LEFT JOIN ({_EARLY_MARKET_SQL}) o
  ON n.year IS NOT DISTINCT FROM o.year AND n.month IS NOT DISTINCT FROM o.month
 AND n.product_name IS NOT DISTINCT FROM o.product_name
 AND n.region_name IS NOT DISTINCT FROM o.region_name
WHERE o.record_count IS NULL OR o.record_count != n.record_count OR o.avg_price != n.avg_price"""
EXPORT_MART_ROUNDTRIP_SQL = MONTHLY_MARKET_SQL
