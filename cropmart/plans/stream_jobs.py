"""Streaming jobs run to completion over the price feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropmart.operators.marts import MARKET_COLUMNS
from cropmart.operators.conformed import FACT_COLUMNS
from cropmart.plans import sql_parts as q
from cropmart.plans.monitoring_jobs import CONFORMED_FACT_SQL
from cropmart.session import run_dir
from cropmart.sources.schemas import FEEDS, SCHEMAS
from cropmart.sources.tables import TableSource, table_path
from cropmart.sources.versions import TableSet
from cropmart.streaming import fact as live_fact
from cropmart.streaming import prices as ps

STAGED_STREAM_COLUMNS = ["product_name", "region_name", "date", "avg_price", "received_at"]


def _source(spark: SparkSession, source_dir: str, feed: str = "crop_prices") -> DataFrame:
    # Written as a pattern, since a stream reads a plain path only if it is a folder.
    pattern = f"{feed[:-1]}[{feed[-1]}]"
    return ps.read_feed_stream(spark, table_path(source_dir, pattern), SCHEMAS[feed])


def stream_staged_prices(spark: SparkSession, source_dir: str,
                         root: str | None = None) -> DataFrame:
    """Stage the price feed as a stream into the staged table; the table's rows.

    With the ``root`` of an earlier run the stream goes on where that run ended.
    """
    root = root or run_dir(spark, "price_stream")
    query = ps.append_staged(ps.staged_price_stream(_source(spark, source_dir)),
                             f"{root}/stg_market_prices", f"{root}/_checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/stg_market_prices").select(*STAGED_STREAM_COLUMNS)


def stream_monthly_prices(spark: SparkSession, source_dir: str,
                          root: str | None = None) -> DataFrame:
    """Keep the monthly price aggregates current while the price feed streams in.

    With the ``root`` of an earlier run the stream goes on where that run ended.
    """
    root = root or run_dir(spark, "mart_stream")
    agg = ps.monthly_price_state(ps.staged_price_stream(_source(spark, source_dir)))
    query = ps.keep_mart_current(agg, f"{root}/mart_market", f"{root}/_checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/mart_market").select(*MARKET_COLUMNS)


def stream_conformed_fact(spark: SparkSession, source_dir: str,
                          root: str | None = None) -> DataFrame:
    """Keep the conformed fact current while prices, weather and harvests stream in.

    With the ``root`` of an earlier run the stream goes on where that run ended.
    """
    root = root or run_dir(spark, "fact_stream")
    source, tables = TableSource(spark, source_dir), TableSet(spark, f"{root}/tables")
    raw = {name: _source(spark, source_dir, name) for name in FEEDS}
    live_fact.keep_fact_current(live_fact.one_stream(raw), tables, source.catalog(), source.regions(),
                                f"{root}/_checkpoint").awaitTermination()
    return tables.read(live_fact.FACT).select(*FACT_COLUMNS)


STREAM_CONFORMED_FACT_SQL = CONFORMED_FACT_SQL
STREAM_STAGED_PRICES_SQL = f"SELECT product_name, region_name, date, avg_price, received_at FROM ({q.STAGED_PRICES})"
STREAM_MONTHLY_PRICES_SQL = f"""WITH sp AS ({q.STAGED_PRICES})
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       product_name, region_name, {q.xmean('avg_price', 2)} AS avg_price,
       max(avg_price) AS max_price, min(avg_price) AS min_price, count(*) AS record_count
FROM sp GROUP BY ALL"""
