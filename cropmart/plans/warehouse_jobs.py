"""Jobs that build the warehouse layers: staging, fact, product dimension, marts.

Every job takes ``(spark, source_dir)``, reads the input tables under
``source_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropmart.operators.warehouse import FACT_COLUMNS
from cropmart.plans import sql_parts as q
from cropmart.plans.build import Warehouse
from cropmart.session import run_dir
from cropmart.sources.sinks import publish_table


def staged_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged price feed: cleaned names, parsed dates, exact positive prices."""
    return Warehouse(spark, source_dir).staged_prices


def staged_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged weather feed: readings with a temperature, exact measures."""
    return Warehouse(spark, source_dir).staged_weather


def staged_production(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged harvest snapshots: cleaned names, whole tonnes, no filter."""
    return Warehouse(spark, source_dir).staged_production


def daily_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the daily fact and store it as a year-partitioned table."""
    fact = Warehouse(spark, source_dir).fact
    stored = publish_table(fact.withColumn("year", F.year("date")),
                           run_dir(spark, "fact_agri"), partition_by=["year"],
                           sort_within=["date"])
    return stored.select(*FACT_COLUMNS)


def product_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product name of staged prices and staged production, once each."""
    return Warehouse(spark, source_dir).dim_product


def monthly_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly price mart per year, month, product and region."""
    return Warehouse(spark, source_dir).market


def monthly_supply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly supply mart per year, month, product and region."""
    return Warehouse(spark, source_dir).supply


# Expected results, as DuckDB SQL over the raw input tables.
STAGED_PRICES_SQL = f"SELECT product_name, region_name, date, avg_price FROM ({q.STAGED_PRICES})"
STAGED_WEATHER_SQL = f"SELECT region_name, date, temperature, rainfall FROM ({q.STAGED_WEATHER})"
STAGED_PRODUCTION_SQL = (f"SELECT product_name, region_name, date, quantity "
                         f"FROM ({q.STAGED_PRODUCTION})")
DAILY_FACT_SQL = (f"{q.WITH_FACT} SELECT fact_id, date, product_name, region_name, "
                  "avg_price, quantity, temperature, rainfall FROM fact")
PRODUCT_NAMES_SQL = f"""WITH sp AS ({q.STAGED_PRICES}), spr AS ({q.STAGED_PRODUCTION})
SELECT DISTINCT product_name FROM (
  SELECT product_name FROM sp UNION ALL SELECT product_name FROM spr)
WHERE product_name IS NOT NULL"""
MONTHLY_MARKET_SQL = f"{q.WITH_MARTS} SELECT * FROM market"
MONTHLY_SUPPLY_SQL = f"{q.WITH_MARTS} SELECT * FROM supply"
