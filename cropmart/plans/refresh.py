"""Warehouse refresh jobs: full rebuild, incremental mart update, staged-price upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropmart.functions import ntz_literal
from cropmart.operators import dimensions, marts, staging, warehouse
from cropmart.operators.common import any_null
from cropmart.operators.upsert import PRICE_GRAIN, merge_latest
from cropmart.operators.warehouse import FACT_COLUMNS
from cropmart.plans.build import Warehouse
from cropmart.sources.joblog import OpsLog
from cropmart.sources.landing import land_feeds
from cropmart.sources.schemas import FEEDS
from cropmart.sources.sinks import for_partitioned_write, publish_view, write_counted
from cropmart.sources.versions import TableSet

MART = "mart_market"
PRICES = "stg_market_prices"
REFRESH_SCHEMA = "layer string, table_name string, rows bigint"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def full_refresh(spark: SparkSession, feeds: dict[str, str], root: str,
                 as_of: dt.datetime | None = None, job_name: str = "full_refresh",
                 fmt: str = "parquet") -> DataFrame:
    """Rebuild raw, staging, fact, product dimension and both marts under ``root``.

    Order: land the feeds, publish the staging views, write the fact (by
    year) and the product dimension, then the marts from one aggregation of
    the stored fact (kept as ``marts/monthly_measures``, both marts' columns).
    Every table replaces its earlier version, so a rerun after a stop
    rebuilds everything without duplicates.  Feeds are Parquet or, with
    ``fmt="csv"``, headered CSV read by header name.  The run is appended to
    ``root/logs/job_runs``: SUCCESS with feed rows read and fact rows
    written, or FAILED with 0 written, after which the error is raised and
    tables not yet rebuilt keep their previous versions.  A missing feed is
    skipped as long as an earlier run landed it.
    """
    root = root.rstrip("/")
    log = OpsLog(spark, f"{root}/logs")
    start = _now()
    report: list[tuple[str, str, int]] = []
    read_rows = None
    try:
        landed = land_feeds(spark, feeds, f"{root}/raw", fmt).collect()
        for r in landed:
            if r.status == "LOADED":
                report.append(("raw", r.table_name, r.rows))
        read_rows = sum(r.rows for r in landed if r.status == "LOADED")
        # A skipped feed keeps its earlier raw table; without one, reading it fails the run.
        raw = {name: spark.read.parquet(f"{root}/raw/{name}") for name in FEEDS}
        stamp = as_of or dt.datetime.now(dt.timezone.utc)
        staged = {
            "stg_market_prices": staging.stage_prices(raw["crop_prices"], stamp),
            "stg_weather": staging.stage_weather(raw["weather_readings"], stamp),
            "stg_production": staging.stage_production(raw["harvest_reports"], stamp),
        }
        for name, df in staged.items():
            report.append(("staging", name, publish_view(df, name).count()))
        # The star schema needs to tell a missing harvest report from a harvest of 0.
        fact = warehouse.build_fact(
            staged["stg_market_prices"], staged["stg_weather"], staged["stg_production"], stamp,
            fill_quantity=None).withColumn("reported_quantity", F.col("quantity")).withColumn(
            "quantity", F.coalesce("quantity", F.lit(0)))
        fact_path = f"{root}/warehouse/fact_agri"
        fact_rows = write_counted(for_partitioned_write(fact.withColumn("year", F.year("date")),
                                                        ["year"], ["date"]),
                                  fact_path, partition_by=["year"])
        report.append(("warehouse", "fact_agri", fact_rows))
        dim = warehouse.product_dimension(staged["stg_market_prices"], staged["stg_production"])
        report.append(("warehouse", "dim_product",
                       write_counted(dim, f"{root}/warehouse/dim_product")))
        # Both marts share one grain: aggregate the stored fact once into the
        # combined monthly table, then cut each mart from that small table.
        stored_fact = spark.read.parquet(fact_path).select(*FACT_COLUMNS)
        monthly_path = f"{root}/marts/monthly_measures"
        marts.monthly_measures(stored_fact).write.mode("overwrite").parquet(monthly_path)
        monthly = spark.read.parquet(monthly_path)
        for name, cols in (("mart_market", marts.MARKET_COLUMNS),
                           ("mart_supply", marts.SUPPLY_COLUMNS)):
            report.append(("mart", name, write_counted(monthly.select(*cols),
                                                       f"{root}/marts/{name}")))
    except Exception as err:
        log.record_run(job_name, start, _now(), "FAILED", read_rows, 0, repr(err))
        raise
    log.record_run(job_name, start, _now(), "SUCCESS", read_rows, fact_rows)
    return spark.createDataFrame(report, REFRESH_SCHEMA)


def _year_month(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("date")).withColumn("month", F.month("date"))


def store_market_mart(fact: DataFrame, mart: TableSet, keep_other_months: bool = False) -> int:
    """Store the price mart by year and month as the next version of ``mart``; its rows.

    With ``keep_other_months`` only the months that ``fact`` holds are replaced.
    """
    draft = mart.draft()
    draft.store(MART, marts.market_mart(fact), ["year", "month"], keep_other_months)
    draft.commit()
    return draft.rows[MART]


def refresh_mart(feeds: dict[str, DataFrame], mart: TableSet, log: OpsLog,
                 received_before: dt.datetime | None = None) -> int:
    """Rebuild the price mart as the next version of ``mart``; returns the version's number.

    ``feeds`` are the three raw feeds by name; with ``received_before`` only rows that had
    arrived by then count.  The run is logged with the rows written, or as failed.
    """
    start = _now()
    if received_before is not None:
        feeds = {name: rows.where(F.col("received_at") < ntz_literal(received_before))
                 for name, rows in feeds.items()}
    try:
        rows = store_market_mart(warehouse.build_fact(
            staging.stage_prices(feeds["crop_prices"]), staging.stage_weather(feeds["weather_readings"]),
            staging.stage_production(feeds["harvest_reports"])), mart)
    except Exception as err:
        log.record_run("refresh_mart", start, _now(), "FAILED", None, 0, repr(err))
        raise
    log.record_run("refresh_mart", start, _now(), "SUCCESS", None, rows)
    return mart.version()


def refresh_star(layers: Warehouse, star: TableSet) -> int:
    """Rebuild calendar, products, regions and the ID-keyed fact as one version of ``star``.

    The fact takes its ids from the very tables that are stored with it, and all four become
    current together, so no reader meets a fact with the ids of another version.
    """
    draft = star.draft()
    draft.store("dim_date", layers.stored_calendar)
    products, regions = layers.stored_dimensions
    products = draft.store("dim_product_keyed", products)
    regions = draft.store("dim_region", regions)
    draft.store("fact_star", dimensions.star_fact(layers.fact_unfilled, products, regions))
    return draft.commit()


def touched_month_keys(new_rows: DataFrame) -> list[tuple[int | None, int | None]]:
    """The (year, month) pairs of the ``date`` of new staged rows.

    At most one pair per calendar month plus one for a missing date, so the
    list is small whatever the volume of new rows.
    """
    rows = _year_month(new_rows).select("year", "month").distinct().collect()
    return [(r.year, r.month) for r in rows]


def in_months(rows: DataFrame, months: list[tuple[int | None, int | None]],
              year: Column, month: Column) -> DataFrame:
    """The rows of some months; the pair (None, None) keeps rows without a date."""
    wanted = (year * 100 + month).isin([y * 100 + m for y, m in months if y is not None])
    if any(y is None for y, _ in months):
        wanted = wanted | year.isNull()
    return rows.where(wanted)


def refresh_touched_months(months: list[tuple[int | None, int | None]], prices: DataFrame,
                           weather: DataFrame, production: DataFrame, mart: TableSet,
                           as_of: dt.datetime | None = None) -> int:
    """Rebuild only the given months of the stored price mart from all staged rows.

    Every staged table is cut to the months before the joins.  All other months stay as
    they were, so running again with the same rows changes nothing.
    """
    cut = [in_months(df, months, F.year("date"), F.month("date"))
           for df in (prices, weather, production)]
    return store_market_mart(warehouse.build_fact(*cut, as_of), mart, keep_other_months=True)


def upsert_prices(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Merge staged prices into the tables at ``path``, stored by month; the latest arrival wins.

    Only months that the batch touches are read and rewritten.  The new months count once
    all are written, and merging the same batch again changes nothing, so a job that
    stopped midway is simply run again.
    """
    batch = batch.where(~any_null(*PRICE_GRAIN))
    prices = TableSet(spark, path)
    stored = prices.read(PRICES)
    if stored is not None:
        stored = in_months(stored, touched_month_keys(batch), F.col("year"),
                           F.col("month")).select(*batch.columns)
    draft = prices.draft()
    merged = draft.store(PRICES, _year_month(merge_latest(stored, batch)), ["year", "month"],
                         keep_other_parts=True)
    draft.commit()
    return merged.select(*batch.columns)
