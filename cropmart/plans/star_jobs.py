"""Star schema jobs: calendar, keyed dimensions, ID-keyed fact and the star join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropmart.operators.dimensions import reference_counts, star_join
from cropmart.plans import sql_parts as q
from cropmart.plans.build import Warehouse
from cropmart.plans.refresh import refresh_star
from cropmart.session import run_dir
from cropmart.sources.versions import TableSet


def calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per day across the fact's dates with day, month, quarter, year, ISO week."""
    return Warehouse(spark, source_dir).dim_date


def keyed_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with ids: catalog ids kept, new names numbered after them."""
    return Warehouse(spark, source_dir).dim_product_keyed


def keyed_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region dimension with ids and country: master rows kept, new names after them."""
    return Warehouse(spark, source_dir).dim_region


def id_keyed_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily fact keyed by date, product and region ids."""
    return Warehouse(spark, source_dir).fact_star


def star_rows_joined(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ID-keyed fact joined to its three dimensions."""
    return Warehouse(spark, source_dir).star_joined


#: The stored dimensions and the column that the fact refers to.
STAR_KEYS = {"dim_date": "date_id", "dim_product_keyed": "product_id", "dim_region": "region_id"}


def refresh_star_schema(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the four tables of the star schema; their sizes and how the fact uses each.

    With the ``root`` of an earlier run its tables are replaced, all four at once.
    """
    star = TableSet(spark, f"{root or run_dir(spark, 'star')}/star")
    refresh_star(Warehouse(spark, source_dir), star)
    return reference_counts(star.read("fact_star"), {
        name: (star.read(name), key) for name, key in STAR_KEYS.items()})


def stored_star_rows(star: TableSet) -> DataFrame:
    """The star rows of the stored schema, for every statement of ``operators.olap``."""
    return star_join(star.read("fact_star"), *[star.read(name) for name in STAR_KEYS])


_WITH_DIMS = f"""WITH sp AS ({q.STAGED_PRICES}),
sw AS ({q.STAGED_WEATHER}),
spr AS ({q.STAGED_PRODUCTION}),
fs AS ({q.fact(None)}),
dp AS (SELECT DISTINCT product_name FROM (
         SELECT product_name FROM sp UNION ALL SELECT product_name FROM spr)
       WHERE product_name IS NOT NULL),
dpk AS (
  SELECT product_id, product_name FROM crop_catalog
  UNION ALL
  SELECT (SELECT max(product_id) FROM crop_catalog) + row_number() OVER (ORDER BY product_name),
         product_name
  FROM dp WHERE product_name NOT IN (SELECT product_name FROM crop_catalog)),
rn AS (SELECT DISTINCT region_name FROM (
         SELECT region_name FROM sp UNION ALL SELECT region_name FROM sw
         UNION ALL SELECT region_name FROM spr) WHERE region_name IS NOT NULL),
dr AS (
  SELECT region_id, region_name, country FROM market_regions
  UNION ALL
  SELECT (SELECT max(region_id) FROM market_regions) + row_number() OVER (ORDER BY region_name),
         region_name, CAST(NULL AS VARCHAR)
  FROM rn WHERE region_name NOT IN (SELECT region_name FROM market_regions)),
fst AS (
  SELECT CAST(strftime(f.date, '%Y%m%d') AS INTEGER) AS date_id, p.product_id, r.region_id,
         f.avg_price AS price, f.quantity, f.rainfall, f.temperature
  FROM fs f
  LEFT JOIN (SELECT product_name, min(product_id) AS product_id FROM dpk GROUP BY 1) p
    ON f.product_name = p.product_name
  LEFT JOIN (SELECT region_name, min(region_id) AS region_id FROM dr GROUP BY 1) r
    ON f.region_name = r.region_name)"""

CALENDAR_SQL = f"""WITH sp AS ({q.STAGED_PRICES}),
b AS (SELECT min(date) AS lo, max(date) AS hi FROM sp),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_id, date,
       CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
       CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(weekofyear(date) AS INTEGER) AS week
FROM d"""
KEYED_PRODUCTS_SQL = f"{_WITH_DIMS} SELECT * FROM dpk"
KEYED_REGIONS_SQL = f"{_WITH_DIMS} SELECT * FROM dr"
ID_KEYED_FACT_SQL = f"{_WITH_DIMS} SELECT * FROM fst"
STAR_ROWS_JOINED_SQL = f"""{q.WITH_STAR}
SELECT date, year, quarter, month, product_name, region_name, country, price, quantity,
       rainfall, temperature FROM star"""

REFRESH_STAR_SCHEMA_SQL = f"""{_WITH_DIMS},
dd AS ({CALENDAR_SQL})
SELECT 'fact_star' AS table_name, count(*) AS rows, CAST(NULL AS BIGINT) AS fact_rows,
       CAST(NULL AS BIGINT) AS null_rows, CAST(NULL AS BIGINT) AS unused_rows FROM fst""" + "".join(f"""
UNION ALL SELECT '{name}', (SELECT count(*) FROM {view}),
       (SELECT count(*) FROM fst WHERE {key} IN (SELECT {key} FROM {view})),
       (SELECT count(*) FROM fst WHERE {key} IS NULL),
       (SELECT count(*) FROM {view} WHERE {key} NOT IN (SELECT {key} FROM fst WHERE {key} IS NOT NULL))"""
    for (name, key), view in zip(STAR_KEYS.items(), ("dd", "dpk", "dr")))
