"""Data-quality jobs over the three feeds and reports over the operational logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropmart.operators import logs, quality, staging
from cropmart.plans import sql_parts as q
from cropmart.sources.tables import TableSource


def typed_feeds(source: TableSource) -> dict[str, DataFrame]:
    """The three feeds typed and name-cleaned as in staging, before any filter."""
    return {
        "crop_prices": staging.typed_prices(source.prices()),
        "weather_readings": staging.typed_weather(source.weather()),
        "harvest_reports": staging.typed_production(source.harvest()),
    }


def feed_check_results(spark: SparkSession, source_dir: str,
                       checks: list[str] | None = None) -> DataFrame:
    """Failed-row counts per feed and check (all applicable checks by default)."""
    src = TableSource(spark, source_dir)
    products = src.catalog().select("product_name")
    regions = src.regions().select("region_name")
    parts = []
    for name, typed in typed_feeds(src).items():
        spec = quality.FEED_SPECS[name]
        wanted = [c for c in quality.applicable_checks(spec) if checks is None or c in checks]
        if wanted:
            parts.append(quality.count_failures(typed, spec, wanted, products, regions))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _per_table(spark, source_dir, check) -> DataFrame:
    return feed_check_results(spark, source_dir, [check]).select("table_name", "failed_rows")


def null_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with a missing date, region or (prices, harvest) product, per feed."""
    return _per_table(spark, source_dir, "null_keys")


def price_range_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price rows whose price is missing or outside 5 to 500."""
    return _per_table(spark, source_dir, "price_range")


def temperature_range_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather rows whose temperature is missing or outside 5 to 40 degrees."""
    return _per_table(spark, source_dir, "temperature_range")


def rainfall_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather rows whose rainfall is missing or negative."""
    return _per_table(spark, source_dir, "rainfall_nonnegative")


def quantity_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Harvest rows whose whole-tonne quantity is missing or below 50."""
    return _per_table(spark, source_dir, "quantity_minimum")


def conformance_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose cleaned region or product is not in its master list."""
    return feed_check_results(spark, source_dir, ["region_conformance", "product_conformance"])


def date_range_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows dated outside the covered period, per feed."""
    return _per_table(spark, source_dir, "date_range")


def duplicate_grain_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus rows repeating a grain, per feed."""
    return _per_table(spark, source_dir, "duplicate_grain")


def name_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw product and region spelling of the feeds with its cleaned name and rows."""
    src = TableSource(spark, source_dir)
    return (quality.name_spellings(src.prices(), "crop_prices", ["product", "region"])
            .unionByName(quality.name_spellings(src.weather(), "weather_readings", ["region"]))
            .unionByName(quality.name_spellings(src.harvest(), "harvest_reports",
                                                ["product", "region"])))


def job_run_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs, successes, failures, mean run time and rows written per job name."""
    return logs.pipeline_health(TableSource(spark, source_dir).job_runs())


def quality_log_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs, failures, failed rows and latest result per feed table and check."""
    return logs.quality_summary(TableSource(spark, source_dir).quality_results())


# Expected results, as DuckDB SQL over the raw input tables.
def _num(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE CAST({col} AS DECIMAL(18,4)) END"


_TYPED = f"""WITH tp AS (
  SELECT {q.clean('product')} AS product_name, {q.clean('region')} AS region_name,
         CAST(date AS DATE) AS date, {_num('price')} AS avg_price, received_at
  FROM crop_prices),
tw AS (
  SELECT {q.clean('region')} AS region_name, CAST(date AS DATE) AS date,
         {_num('temperature')} AS temperature, {_num('rainfall')} AS rainfall, received_at
  FROM weather_readings),
th AS (
  SELECT {q.clean('product')} AS product_name, {q.clean('region')} AS region_name,
         CAST(date AS DATE) AS date, CAST(round_even(quantity, 0) AS INTEGER) AS quantity,
         received_at
  FROM harvest_reports)"""


def _count(table: str, alias: str, cond: str, check: str | None = None) -> str:
    check_col = f"'{check}' AS check_name, " if check else ""
    return (f"SELECT '{table}' AS table_name, {check_col}"
            f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS failed_rows FROM {alias}")


_OUT = "date IS NOT NULL AND (date < DATE '2020-01-01' OR date > DATE '2025-12-31')"
_REG = "region_name IS NOT NULL AND region_name NOT IN (SELECT region_name FROM market_regions)"
_PRO = "product_name IS NOT NULL AND product_name NOT IN (SELECT product_name FROM crop_catalog)"

NULL_KEY_COUNTS_SQL = f"""{_TYPED}
{_count('crop_prices', 'tp', 'date IS NULL OR region_name IS NULL OR product_name IS NULL')}
UNION ALL {_count('weather_readings', 'tw', 'date IS NULL OR region_name IS NULL')}
UNION ALL {_count('harvest_reports', 'th', 'date IS NULL OR region_name IS NULL OR product_name IS NULL')}"""
PRICE_RANGE_COUNT_SQL = (f"{_TYPED} " +
                         _count('crop_prices', 'tp', 'avg_price IS NULL OR avg_price < 5 OR avg_price > 500'))
TEMPERATURE_RANGE_COUNT_SQL = (f"{_TYPED} " + _count(
    'weather_readings', 'tw', 'temperature IS NULL OR temperature < 5 OR temperature > 40'))
RAINFALL_COUNT_SQL = f"{_TYPED} " + _count('weather_readings', 'tw', 'rainfall IS NULL OR rainfall < 0')
QUANTITY_COUNT_SQL = f"{_TYPED} " + _count('harvest_reports', 'th', 'quantity IS NULL OR quantity < 50')
CONFORMANCE_COUNTS_SQL = f"""{_TYPED}
{_count('crop_prices', 'tp', _REG, 'region_conformance')}
UNION ALL {_count('crop_prices', 'tp', _PRO, 'product_conformance')}
UNION ALL {_count('weather_readings', 'tw', _REG, 'region_conformance')}
UNION ALL {_count('harvest_reports', 'th', _REG, 'region_conformance')}
UNION ALL {_count('harvest_reports', 'th', _PRO, 'product_conformance')}"""
DATE_RANGE_COUNTS_SQL = f"""{_TYPED}
{_count('crop_prices', 'tp', _OUT)}
UNION ALL {_count('weather_readings', 'tw', _OUT)}
UNION ALL {_count('harvest_reports', 'th', _OUT)}"""


def _dups(table: str, alias: str, grain: str) -> str:
    return (f"SELECT '{table}' AS table_name, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS failed_rows "
            f"FROM (SELECT count(*) AS n FROM {alias} GROUP BY {grain})")


DUPLICATE_GRAIN_COUNTS_SQL = f"""{_TYPED}
{_dups('crop_prices', 'tp', 'date, product_name, region_name')}
UNION ALL {_dups('weather_readings', 'tw', 'date, region_name')}
UNION ALL {_dups('harvest_reports', 'th', 'date, product_name, region_name')}"""

FEED_CHECK_RESULTS_SQL = f"""{_TYPED},
d AS ({_dups('crop_prices', 'tp', 'date, product_name, region_name')}
      UNION ALL {_dups('weather_readings', 'tw', 'date, region_name')}
      UNION ALL {_dups('harvest_reports', 'th', 'date, product_name, region_name')})
{_count('crop_prices', 'tp', 'date IS NULL OR region_name IS NULL OR product_name IS NULL', 'null_keys')}
UNION ALL {_count('crop_prices', 'tp', 'avg_price IS NULL OR avg_price < 5 OR avg_price > 500', 'price_range')}
UNION ALL {_count('crop_prices', 'tp', _REG, 'region_conformance')}
UNION ALL {_count('crop_prices', 'tp', _PRO, 'product_conformance')}
UNION ALL {_count('crop_prices', 'tp', _OUT, 'date_range')}
UNION ALL {_count('weather_readings', 'tw', 'date IS NULL OR region_name IS NULL', 'null_keys')}
UNION ALL {_count('weather_readings', 'tw', 'temperature IS NULL OR temperature < 5 OR temperature > 40', 'temperature_range')}
UNION ALL {_count('weather_readings', 'tw', 'rainfall IS NULL OR rainfall < 0', 'rainfall_nonnegative')}
UNION ALL {_count('weather_readings', 'tw', _REG, 'region_conformance')}
UNION ALL {_count('weather_readings', 'tw', _OUT, 'date_range')}
UNION ALL {_count('harvest_reports', 'th', 'date IS NULL OR region_name IS NULL OR product_name IS NULL', 'null_keys')}
UNION ALL {_count('harvest_reports', 'th', 'quantity IS NULL OR quantity < 50', 'quantity_minimum')}
UNION ALL {_count('harvest_reports', 'th', _REG, 'region_conformance')}
UNION ALL {_count('harvest_reports', 'th', _PRO, 'product_conformance')}
UNION ALL {_count('harvest_reports', 'th', _OUT, 'date_range')}
UNION ALL SELECT table_name, 'duplicate_grain', failed_rows FROM d"""

def _spell(table: str, col: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS raw_value, "
            f"{q.clean(col)} AS clean_value, count(*) AS rows FROM {table} GROUP BY {col}")


NAME_SPELLINGS_SQL = " UNION ALL ".join([
    _spell("crop_prices", "product"), _spell("crop_prices", "region"),
    _spell("weather_readings", "region"), _spell("harvest_reports", "product"),
    _spell("harvest_reports", "region")])
JOB_RUN_HEALTH_SQL = """
SELECT job_name, count(*) AS run_count,
       count(*) FILTER (WHERE status = 'SUCCESS') AS success_count,
       count(*) FILTER (WHERE status = 'FAILED') AS fail_count,
       avg(date_diff('microsecond', start_time, end_time) / 1e6) AS avg_duration_seconds,
       CAST(sum(records_written) AS BIGINT) AS total_rows_processed
FROM job_runs GROUP BY job_name"""
QUALITY_LOG_SUMMARY_SQL = """
SELECT table_name, check_name, count(DISTINCT job_id) AS runs, count(*) AS results,
       count(DISTINCT job_id) FILTER (WHERE failed_rows > 0) AS failing_runs,
       CAST(sum(failed_rows) AS BIGINT) AS total_failed,
       arg_max(failed_rows, (logged_at, log_id)) AS latest_failed_rows,
       max(logged_at) AS last_logged_at
FROM quality_results GROUP BY table_name, check_name"""
