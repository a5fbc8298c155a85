"""OLAP statements and statistics over the star rows and the daily fact.

Star rows are the fact rows whose date, product and region are all present,
with quantity left NULL on days without a harvest snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropmart.operators import olap, stats
from cropmart.operators.reporting import named_members
from cropmart.plans import sql_parts as q
from cropmart.plans.build import Warehouse

PRODUCT = "Maize"
DICE_PRODUCTS = ("Maize", "Beans")
DICE_REGION_IDS = (1, 2)
DICE_YEAR = 2023
HEAVY_RAIN_MM = 10


def product_region_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price and rows per product and region with subtotals."""
    return olap.price_rollup(Warehouse(spark, source_dir).star)


def price_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price over every combination of product, region and year."""
    return olap.price_cube(Warehouse(spark, source_dir).star)


def maize_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """One product's monthly mean price, harvest and rainfall per region."""
    return olap.product_slice(Warehouse(spark, source_dir).star, PRODUCT)


def star_dice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily star rows for two products, two regions (ids 1 and 2) and one year."""
    w = Warehouse(spark, source_dir)
    regions = named_members(w.source.regions(), "region_id", DICE_REGION_IDS, "region_name")
    return olap.star_dice(w.star, DICE_PRODUCTS, regions, DICE_YEAR)


def annual_drill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price per year."""
    return olap.drill(Warehouse(spark, source_dir).star, "year")


def quarterly_drill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price per year and quarter."""
    return olap.drill(Warehouse(spark, source_dir).star, "quarter")


def monthly_drill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price per year and month."""
    return olap.drill(Warehouse(spark, source_dir).star, "month")


def country_price_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days, mean price and harvest total per country and product over the star rows."""
    return olap.country_summary(Warehouse(spark, source_dir).star)


def rain_band_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days, mean price and mean harvest per product, region and rainfall band."""
    return olap.rain_bands(Warehouse(spark, source_dir).star)


def rain_band_impact_contiguous(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rainfall band impact with the gaps between bands closed: (0, 15], (15, 30], above 30."""
    return olap.rain_bands(Warehouse(spark, source_dir).star, contiguous=True)


def top_producing_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top harvest region per product and year, ties kept."""
    return olap.top_regions(Warehouse(spark, source_dir).star, 1)


def year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mean price per product against the same month a year earlier."""
    return olap.year_over_year(Warehouse(spark, source_dir).star)


def monthly_supply_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly harvest total and mean per product and region, ranked among regions."""
    return olap.supply_ranking(Warehouse(spark, source_dir).star)


def weather_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rainfall-price and temperature-harvest correlations per product and region."""
    return stats.weather_correlations(Warehouse(spark, source_dir).star)


def weather_price_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product least-squares fit of daily price on rainfall and temperature."""
    return stats.price_regression(Warehouse(spark, source_dir).star)


def fact_measure_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price, mean temperature and total supply over every combination of
    product, region and year of the fact."""
    return olap.measure_cube(Warehouse(spark, source_dir).fact)


def region_product_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price and total supply by region and product, each alone and in total."""
    return olap.region_product_sets(Warehouse(spark, source_dir).fact)


def year_month_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total supply and mean price per year and month with subtotals."""
    return olap.time_rollup(Warehouse(spark, source_dir).fact)


def heavy_rain_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price and harvest by region and heavy-rain flag with subtotals."""
    return olap.rain_subtotals(Warehouse(spark, source_dir).fact, HEAVY_RAIN_MM)


def price_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price mean, sample standard deviation and CV per product, region and year."""
    return stats.volatility(Warehouse(spark, source_dir).fact)


def harvest_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean snapshot quantity per product and calendar month."""
    return stats.seasonality(Warehouse(spark, source_dir).staged_production)


def price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of staged prices per product and month."""
    return stats.price_quantiles(Warehouse(spark, source_dir).staged_prices)


# Expected results, as DuckDB SQL over the raw input tables.
def _lab(col: str, label: str, null_too: bool = False) -> str:
    cond = f"GROUPING({col}) = 1" + (f" OR {col} IS NULL" if null_too else "")
    return f"CASE WHEN {cond} THEN '{label}' ELSE CAST({col} AS VARCHAR) END"


PRODUCT_REGION_ROLLUP_SQL = f"""{q.WITH_STAR}
SELECT {_lab('product_name', '** ALL PRODUCTS **')} AS product,
       {_lab('region_name', '** ALL REGIONS **')} AS region,
       {q.xmean('price', 2)} AS avg_price, count(*) AS records
FROM star GROUP BY ROLLUP (product_name, region_name)"""
PRICE_CUBE_SQL = f"""{q.WITH_STAR}
SELECT {_lab('product_name', '** ALL **')} AS product, {_lab('region_name', '** ALL **')} AS region,
       {_lab('year', '** ALL **')} AS year, {q.xmean('price', 2)} AS avg_price
FROM star GROUP BY CUBE (product_name, region_name, year)"""
MAIZE_SLICE_SQL = f"""{q.WITH_STAR}
SELECT year, month, region_name, {q.xmean('price', 2)} AS avg_price,
       CAST(sum(quantity) AS BIGINT) AS total_qty, {q.xmean('rainfall', 1)} AS avg_rainfall
FROM star WHERE product_name = 'Maize' GROUP BY year, month, region_name"""
STAR_DICE_SQL = f"""{q.WITH_STAR}
SELECT date, product_name, region_name, price, quantity, temperature, rainfall FROM star
WHERE product_name IN ('Maize', 'Beans') AND year = 2023
  AND region_name IN (SELECT region_name FROM market_regions WHERE region_id IN (1, 2))"""
ANNUAL_DRILL_SQL = f"{q.WITH_STAR} SELECT year, {q.xmean('price', 2)} AS avg_price FROM star GROUP BY year"
QUARTERLY_DRILL_SQL = (f"{q.WITH_STAR} SELECT year, quarter, {q.xmean('price', 2)} AS avg_price "
                       "FROM star GROUP BY year, quarter")
MONTHLY_DRILL_SQL = (f"{q.WITH_STAR} SELECT year, month, {q.xmean('price', 2)} AS avg_price "
                     "FROM star GROUP BY year, month")
COUNTRY_PRICE_SUMMARY_SQL = f"""{q.WITH_STAR}
SELECT country, product_name, count(*) AS days, {q.xmean('price', 2)} AS avg_price,
       CAST(sum(quantity) AS BIGINT) AS total_qty
FROM star GROUP BY country, product_name"""
RAIN_BAND_IMPACT_SQL = f"""{q.WITH_STAR}
SELECT product_name, region_name,
       CASE WHEN rainfall = 0 THEN 'Dry' WHEN rainfall BETWEEN 1 AND 15 THEN 'Light Rain'
            WHEN rainfall BETWEEN 16 AND 30 THEN 'Moderate Rain' ELSE 'Heavy Rain' END
         AS rain_category,
       count(*) AS days, {q.xmean('price', 2)} AS avg_price,
       {q.xmean('quantity', 0, scale=0)} AS avg_quantity
FROM star WHERE rainfall IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2, 3"""
RAIN_BAND_IMPACT_CONTIGUOUS_SQL = f"""{q.WITH_STAR}
SELECT product_name, region_name,
       CASE WHEN rainfall = 0 THEN 'Dry' WHEN rainfall > 0 AND rainfall <= 15 THEN 'Light Rain'
            WHEN rainfall > 15 AND rainfall <= 30 THEN 'Moderate Rain' ELSE 'Heavy Rain' END
         AS rain_category,
       count(*) AS days, {q.xmean('price', 2)} AS avg_price,
       {q.xmean('quantity', 0, scale=0)} AS avg_quantity
FROM star WHERE rainfall IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2, 3"""
TOP_PRODUCING_REGION_SQL = f"""{q.WITH_STAR},
t AS (SELECT year, product_name, region_name, CAST(sum(quantity) AS BIGINT) AS total_qty
      FROM star WHERE quantity IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year, product_name ORDER BY total_qty DESC)
                     AS INTEGER) AS supply_rank FROM t)
SELECT * FROM r WHERE supply_rank = 1"""
YEAR_OVER_YEAR_SQL = f"""{q.WITH_STAR},
m AS (SELECT year, month, product_name, {q.xmean('price', 2)} AS current_price
      FROM star GROUP BY 1, 2, 3)
SELECT c.year, c.month, c.product_name, c.current_price, p.current_price AS prior_year_price,
       CAST(c.current_price - p.current_price AS DECIMAL(18,2)) AS price_change,
       CASE WHEN p.current_price <> 0 THEN CAST({q.xround(
           '1000 * CAST((c.current_price - p.current_price) * 100 AS HUGEINT)',
           'CAST(p.current_price * 100 AS HUGEINT)', 1)} / 10.0 AS DECIMAL(18,1)) END AS pct_change
FROM m c LEFT JOIN m p
  ON p.product_name = c.product_name AND p.month = c.month AND p.year = c.year - 1"""
MONTHLY_SUPPLY_RANKING_SQL = f"""{q.WITH_STAR},
t AS (SELECT year, month, product_name, region_name, CAST(sum(quantity) AS BIGINT) AS total_qty,
             {q.xmean('quantity', 2, scale=0)} AS avg_qty
      FROM star WHERE quantity IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT *, CAST(rank() OVER (PARTITION BY year, month, product_name ORDER BY total_qty DESC)
               AS INTEGER) AS qty_rank FROM t"""


def _corr(y: str, x: str) -> str:
    a = f"CAST({y} AS DOUBLE), CAST({x} AS DOUBLE)"
    return (f"CASE WHEN regr_count({a}) >= 2 AND regr_sxx({a}) > 0 AND regr_syy({a}) > 0 "
            f"THEN regr_sxy({a}) / sqrt(regr_sxx({a}) * regr_syy({a})) END")


WEATHER_CORRELATIONS_SQL = f"""{q.WITH_STAR}
SELECT product_name, region_name, {_corr('price', 'rainfall')} AS rain_price_corr,
       {_corr('quantity', 'temperature')} AS temp_qty_corr,
       regr_count(CAST(price AS DOUBLE), CAST(rainfall AS DOUBLE)) AS rain_pairs,
       regr_count(CAST(quantity AS DOUBLE), CAST(temperature AS DOUBLE)) AS temp_pairs
FROM star GROUP BY 1, 2"""
WEATHER_PRICE_REGRESSION_SQL = f"""{q.WITH_STAR},
k AS (SELECT product_name, CAST(price AS DOUBLE) AS y, CAST(rainfall AS DOUBLE) AS r,
             CAST(temperature AS DOUBLE) AS t
      FROM star WHERE price IS NOT NULL AND rainfall IS NOT NULL AND temperature IS NOT NULL),
m AS (SELECT product_name, count(*) AS n, avg(y) AS my, avg(r) AS mr, avg(t) AS mt,
             regr_sxx(y, r) AS srr, regr_sxx(y, t) AS stt, regr_sxy(r, t) AS srt,
             regr_sxy(y, r) AS sry, regr_sxy(y, t) AS sty, regr_syy(y, r) AS syy
      FROM k GROUP BY 1),
s AS (SELECT *, srr * stt - srt * srt AS det FROM m),
b AS (SELECT *,
        CASE WHEN n >= 3 AND syy > 0 AND det > 1e-10 * srr * stt
             THEN (sry * stt - sty * srt) / det END AS coef_rainfall,
        CASE WHEN n >= 3 AND syy > 0 AND det > 1e-10 * srr * stt
             THEN (sty * srr - sry * srt) / det END AS coef_temperature
      FROM s)
SELECT product_name, n, my - coef_rainfall * mr - coef_temperature * mt AS intercept,
       coef_rainfall, coef_temperature,
       1 - (syy - coef_rainfall * sry - coef_temperature * sty) / syy AS r2
FROM b"""
FACT_MEASURE_CUBE_SQL = f"""{q.WITH_FACT},
f AS (SELECT *, year(date) AS year FROM fact)
SELECT {_lab('product_name', 'GRAND TOTAL / ALL PRODUCTS', True)} AS product,
       {_lab('region_name', 'ALL REGIONS', True)} AS region,
       {_lab('year', 'ALL YEARS', True)} AS year,
       {q.xmean('avg_price', 2)} AS avg_price, {q.xmean('temperature', 1)} AS avg_temp,
       CAST(sum(quantity) AS BIGINT) AS total_supply
FROM f GROUP BY CUBE (product_name, region_name, year)"""
REGION_PRODUCT_SUBTOTALS_SQL = f"""{q.WITH_FACT}
SELECT {_lab('product_name', 'ALL PRODUCTS', True)} AS product,
       {_lab('region_name', 'ALL REGIONS', True)} AS region,
       {q.xmean('avg_price', 2)} AS avg_price, CAST(sum(quantity) AS BIGINT) AS total_supply
FROM fact GROUP BY GROUPING SETS ((), (region_name), (product_name), (region_name, product_name))"""
YEAR_MONTH_ROLLUP_SQL = f"""{q.WITH_FACT},
f AS (SELECT *, year(date) AS year, month(date) AS month FROM fact)
SELECT {_lab('year', 'ALL YEARS', True)} AS year, {_lab('month', 'ALL MONTHS', True)} AS month,
       CAST(sum(quantity) AS BIGINT) AS total_supply, {q.xmean('avg_price', 2)} AS avg_price
FROM f GROUP BY ROLLUP (year, month)"""
HEAVY_RAIN_SUBTOTALS_SQL = f"""{q.WITH_FACT},
f AS (SELECT *, rainfall > 10 AS heavy FROM fact WHERE rainfall IS NOT NULL)
SELECT {_lab('region_name', 'ALL REGIONS', True)} AS region,
       CASE WHEN GROUPING(heavy) = 1 THEN 'ANY RAIN' WHEN heavy THEN 'Heavy Rain (>10mm)'
            ELSE 'Light/No Rain' END AS weather_condition,
       {q.xmean('avg_price', 2)} AS avg_price, CAST(sum(quantity) AS BIGINT) AS total_harvest
FROM f GROUP BY GROUPING SETS ((), (region_name), (heavy), (region_name, heavy))"""
PRICE_VOLATILITY_SQL = f"""{q.WITH_FACT},
g AS (SELECT product_name, region_name, CAST(year(date) AS INTEGER) AS year, count(*) AS n,
             avg(CAST(avg_price AS DOUBLE)) AS mean_price,
             stddev_samp(CAST(avg_price AS DOUBLE)) AS stddev_price
      FROM fact GROUP BY 1, 2, 3)
SELECT *, CASE WHEN mean_price <> 0 THEN stddev_price / mean_price END AS cv FROM g"""
HARVEST_SEASONALITY_SQL = f"""WITH spr AS ({q.STAGED_PRODUCTION})
SELECT product_name, CAST(month(date) AS INTEGER) AS month,
       avg(CAST(quantity AS DOUBLE)) AS avg_quantity, count(*) AS snapshots
FROM spr WHERE product_name IS NOT NULL AND date IS NOT NULL AND quantity IS NOT NULL
GROUP BY 1, 2"""
