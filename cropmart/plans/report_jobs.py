"""Dashboard and notebook reports over the monthly marts.

Every job takes ``(spark, source_dir)`` and builds the marts from the feeds
under ``source_dir``; the parameters are the ones the reports ship with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropmart.operators import reporting as rp
from cropmart.operators import series as se
from cropmart.operators.marts import MARKET_COLUMNS
from cropmart.plans import sql_parts as q
from cropmart.plans.build import Warehouse

PRODUCT = "Maize"
PRODUCTS = ("Maize", "Beans")
DICE_REGION_IDS = (1, 5)
DICE_MONTHS = (6, 7)
PIVOT_REGION_IDS = (1, 2, 3, 4, 5)
DRILL_YEAR = 2020


def _regions_by_id(w: Warehouse, ids) -> DataFrame:
    return rp.named_members(w.source.regions(), "region_id", ids, "region_name")


def market_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """The price mart for one product, without the product column."""
    return rp.slice_on(Warehouse(spark, source_dir).market, "product_name", PRODUCT)


def market_dice(spark: SparkSession, source_dir: str) -> DataFrame:
    """The price mart for two products, two regions (by id) and two months of every year."""
    w = Warehouse(spark, source_dir)
    return rp.dice(w.market, {"product_name": PRODUCTS, "month": DICE_MONTHS,
                              "region_name": _regions_by_id(w, DICE_REGION_IDS)})


def market_and_supply(spark: SparkSession, source_dir: str,
                      product: str | None = PRODUCT, region: str | None = rp.ALL) -> DataFrame:
    """Both marts' measures side by side for the selected groups.

    The marts share their groups, so both come from one aggregation of the
    fact and no join is needed to put them side by side.
    """
    w = Warehouse(spark, source_dir)
    return rp.filter_mart(w.monthly, product, region)


def price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly price history of one product in the region with id 1."""
    w = Warehouse(spark, source_dir)
    sel = rp.dice(w.market, {"region_name": _regions_by_id(w, (1,))})
    return rp.history(sel, PRODUCT)


def market_with_month_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """The price mart with the first day of each row's month."""
    return rp.with_month_start(Warehouse(spark, source_dir).market)


def headline_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean monthly price, total harvest and total price records, unfiltered."""
    return rp.kpis(Warehouse(spark, source_dir).monthly, rp.ALL, rp.ALL)


def headline_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unfiltered headline figures formatted for display."""
    return rp.kpi_labels(rp.kpis(Warehouse(spark, source_dir).monthly, rp.ALL, rp.ALL))


def monthly_price_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean monthly price per product across regions by month start."""
    return rp.price_trend(Warehouse(spark, source_dir).market)


def regional_supply_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Harvest total per region and its share of the whole."""
    return rp.supply_share(Warehouse(spark, source_dir).supply)


def regional_price_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """One product's monthly prices with one column per region id 1 to 5."""
    w = Warehouse(spark, source_dir)
    chosen = (w.source.regions().where(F.col("region_id").isin(list(PIVOT_REGION_IDS)))
              .select(F.concat(F.lit("region_"), F.col("region_id").cast("string")).alias("label"),
                      "region_name"))
    labels = [f"region_{k}" for k in PIVOT_REGION_IDS]
    return rp.pivot_prices(w.market, PRODUCT, chosen, labels)


def annual_national_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of monthly prices per year and product, all products."""
    return rp.national_annual(Warehouse(spark, source_dir).market)


def region_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean monthly price per region for one product and year."""
    return rp.drill_region(Warehouse(spark, source_dir).market, PRODUCT, DRILL_YEAR)


def filter_menu(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products and regions present in the price mart."""
    return rp.members(Warehouse(spark, source_dir).market)


def market_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """First 50 price mart rows in grain order."""
    return rp.preview(Warehouse(spark, source_dir).market, 50)


def latest_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three latest months of every series."""
    return se.latest(Warehouse(spark, source_dir).market, 3).select(*MARKET_COLUMNS)


def next_month_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next month's price of every series from its last three months."""
    return se.forecast(Warehouse(spark, source_dir).market, 3)


def month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The price mart with each series' change from the previous calendar month."""
    return se.with_price_delta(Warehouse(spark, source_dir).market)


def regional_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region's monthly price against the all-region mean."""
    return rp.regional_premium(Warehouse(spark, source_dir).market)


# Expected results, as DuckDB SQL over the raw input tables.
_NOT_NULL_GRAIN = ("year IS NOT NULL AND month IS NOT NULL AND product_name IS NOT NULL "
                   "AND region_name IS NOT NULL")
MARKET_SLICE_SQL = f"""{q.WITH_MARTS}
SELECT year, month, region_name, avg_price, max_price, min_price, record_count
FROM market WHERE product_name = 'Maize'"""
MARKET_DICE_SQL = f"""{q.WITH_MARTS}
SELECT * FROM market WHERE product_name IN ('Maize', 'Beans') AND month IN (6, 7)
  AND region_name IN (SELECT region_name FROM market_regions WHERE region_id IN (1, 5))"""
MARKET_AND_SUPPLY_SQL = f"""{q.WITH_MARTS}
SELECT m.*, s.total_quantity, s.avg_temp, s.avg_rainfall
FROM market m JOIN supply s
  ON m.year IS NOT DISTINCT FROM s.year AND m.month IS NOT DISTINCT FROM s.month
 AND m.product_name IS NOT DISTINCT FROM s.product_name
 AND m.region_name IS NOT DISTINCT FROM s.region_name
WHERE m.product_name = 'Maize'"""
PRICE_HISTORY_SQL = f"""{q.WITH_MARTS}
SELECT year, month, avg_price FROM market
WHERE product_name = 'Maize' AND region_name = {q.region_named(1)}
  AND year IS NOT NULL AND month IS NOT NULL ORDER BY year, month"""
MARKET_WITH_MONTH_START_SQL = f"{q.WITH_MARTS} SELECT *, make_date(year, month, 1) AS date FROM market"
HEADLINE_KPIS_SQL = f"""{q.WITH_MARTS}
SELECT (SELECT avg(CAST(avg_price AS DOUBLE)) FROM market) AS avg_price,
       (SELECT CAST(coalesce(sum(total_quantity), 0) AS BIGINT) FROM supply) AS total_quantity,
       (SELECT CAST(coalesce(sum(record_count), 0) AS BIGINT) FROM market) AS total_records"""
HEADLINE_LABELS_SQL = f"""{q.WITH_MARTS},
k AS (SELECT (SELECT avg(CAST(avg_price AS DOUBLE)) FROM market) AS p,
             (SELECT coalesce(sum(total_quantity), 0) FROM supply) AS t,
             (SELECT coalesce(sum(record_count), 0) FROM market) AS n)
SELECT CASE WHEN p IS NULL THEN 'N/A' ELSE 'KES ' || format('{{:,.2f}}', p) END AS avg_price_label,
       format('{{:,.0f}}', CAST(t AS DOUBLE)) AS total_harvest_label,
       format('{{:,.0f}}', CAST(n AS DOUBLE)) AS records_label
FROM k"""
MONTHLY_PRICE_TREND_SQL = f"""{q.WITH_MARTS}
SELECT make_date(year, month, 1) AS date, product_name, avg(CAST(avg_price AS DOUBLE)) AS avg_price
FROM market WHERE year IS NOT NULL AND month IS NOT NULL AND product_name IS NOT NULL
GROUP BY 1, 2"""
REGIONAL_SUPPLY_SHARE_SQL = f"""{q.WITH_MARTS},
r AS (SELECT region_name, CAST(sum(total_quantity) AS BIGINT) AS total_quantity
      FROM supply WHERE region_name IS NOT NULL GROUP BY 1)
SELECT region_name, total_quantity,
       CAST(total_quantity AS DOUBLE) / NULLIF((SELECT sum(total_quantity) FROM r), 0) AS share
FROM r"""
REGIONAL_PRICE_PIVOT_SQL = f"""{q.WITH_MARTS}
SELECT m.year, m.month,
""" + ",\n".join(
    f"  avg(CASE WHEN r.region_id = {k} THEN CAST(m.avg_price AS DOUBLE) END) AS region_{k}"
    for k in PIVOT_REGION_IDS) + """
FROM market m JOIN market_regions r ON m.region_name = r.region_name
WHERE r.region_id BETWEEN 1 AND 5 AND m.product_name = 'Maize'
  AND m.year IS NOT NULL AND m.month IS NOT NULL
GROUP BY 1, 2"""
ANNUAL_NATIONAL_PRICE_SQL = f"""{q.WITH_MARTS}
SELECT year, product_name,
       CAST({q.xround_even('sum(CAST(avg_price * 100 AS HUGEINT))', 'count(avg_price)')} / 100.0
            AS DECIMAL(18,2)) AS avg_price
FROM market WHERE year IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2"""
REGION_DRILLDOWN_SQL = f"""{q.WITH_MARTS}
SELECT region_name, avg(CAST(avg_price AS DOUBLE)) AS avg_price FROM market
WHERE product_name = 'Maize' AND year = 2020 AND region_name IS NOT NULL GROUP BY 1"""
FILTER_MENU_SQL = f"""{q.WITH_MARTS}
SELECT 'product' AS dimension, product_name AS value FROM market WHERE product_name IS NOT NULL
UNION
SELECT 'region', region_name FROM market WHERE region_name IS NOT NULL"""
MARKET_PREVIEW_SQL = f"""{q.WITH_MARTS}
SELECT * FROM market ORDER BY year NULLS LAST, month NULLS LAST,
  product_name NULLS LAST, region_name NULLS LAST LIMIT 50"""
_RECENT = f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_name, region_name
                               ORDER BY year DESC, month DESC) AS rn
  FROM market WHERE {_NOT_NULL_GRAIN}) WHERE rn <= 3"""
LATEST_MONTHS_SQL = f"{q.WITH_MARTS} {_RECENT}"
NEXT_MONTH_FORECAST_SQL = f"""{q.WITH_MARTS},
r AS ({_RECENT}),
g AS (SELECT product_name, region_name, count(*) AS n,
             sum(CAST(avg_price * 100 AS HUGEINT)) AS u, max(year * 12 + month - 1) AS last
      FROM r GROUP BY 1, 2)
SELECT product_name, region_name, CAST((last + 1) // 12 AS INTEGER) AS year,
       CAST((last + 1) % 12 + 1 AS INTEGER) AS month,
       CAST({q.xround('u', 'n', 2)} / 100.0 AS DECIMAL(18,2)) AS predicted_price
FROM g WHERE n = 3"""
MONTH_OVER_MONTH_SQL = f"""{q.WITH_MARTS}
SELECT m.*, CAST(m.avg_price - p.avg_price AS DECIMAL(18,2)) AS price_delta
FROM market m LEFT JOIN market p
  ON p.product_name = m.product_name AND p.region_name = m.region_name
 AND p.year * 12 + p.month = m.year * 12 + m.month - 1"""
REGIONAL_PREMIUM_SQL = f"""{q.WITH_MARTS},
r AS (SELECT year, month, product_name, region_name, avg_price,
             avg(CAST(avg_price AS DOUBLE)) OVER (PARTITION BY year, month, product_name) AS national_avg
      FROM market WHERE {_NOT_NULL_GRAIN})
SELECT *, CAST(avg_price AS DOUBLE) - national_avg AS premium,
       CASE WHEN national_avg <> 0
            THEN 100 * (CAST(avg_price AS DOUBLE) - national_avg) / national_avg END AS premium_pct
FROM r"""
