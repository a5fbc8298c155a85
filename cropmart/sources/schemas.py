"""Declared schemas of the landed feeds, master lists and operational logs."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()
_TS = T.TimestampNTZType()

CROP_PRICES = T.StructType([
    T.StructField("date", _S), T.StructField("product", _S),
    T.StructField("region", _S), T.StructField("price", _D),
    T.StructField("received_at", _TS),
])

WEATHER_READINGS = T.StructType([
    T.StructField("date", _S), T.StructField("region", _S),
    T.StructField("temperature", _D), T.StructField("rainfall", _D),
    T.StructField("received_at", _TS),
])

HARVEST_REPORTS = T.StructType([
    T.StructField("date", _S), T.StructField("product", _S),
    T.StructField("region", _S), T.StructField("quantity", _D),
    T.StructField("received_at", _TS),
])

CROP_CATALOG = T.StructType([
    T.StructField("product_id", _L), T.StructField("product_name", _S),
    T.StructField("category", _S), T.StructField("unit", _S),
])

MARKET_REGIONS = T.StructType([
    T.StructField("region_id", _L), T.StructField("region_name", _S),
    T.StructField("country", _S), T.StructField("active_since", T.IntegerType()),
])

JOB_RUNS = T.StructType([
    T.StructField("job_id", _L), T.StructField("job_name", _S),
    T.StructField("start_time", _TS), T.StructField("end_time", _TS),
    T.StructField("status", _S), T.StructField("records_read", _L),
    T.StructField("records_written", _L), T.StructField("error_message", _S),
])

QUALITY_RESULTS = T.StructType([
    T.StructField("log_id", _L), T.StructField("job_id", _L),
    T.StructField("table_name", _S), T.StructField("check_name", _S),
    T.StructField("failed_rows", _L), T.StructField("logged_at", _TS),
])

SCHEMAS: dict[str, T.StructType] = {
    "crop_prices": CROP_PRICES,
    "weather_readings": WEATHER_READINGS,
    "harvest_reports": HARVEST_REPORTS,
    "crop_catalog": CROP_CATALOG,
    "market_regions": MARKET_REGIONS,
    "job_runs": JOB_RUNS,
    "quality_results": QUALITY_RESULTS,
}

# The three landed feeds, in landing order.
FEEDS = ("crop_prices", "weather_readings", "harvest_reports")
