"""cropmart: an agricultural market warehouse built on Spark DataFrames.

The package lands crop-price, weather and harvest feeds, cleans and
quality-checks them, conforms them into a daily fact with dimensions and
monthly marts, and answers analytical questions (cubes, rollups, slices,
pivots, rankings, year-over-year change, weather impact, forecasts) as
composable ``DataFrame -> DataFrame`` functions.

Layout:

* ``cropmart.functions`` - column expressions (name cleaning, exact rounding,
  calendar helpers, surrogate keys).
* ``cropmart.sources`` - feed schemas, readers, landing, JDBC export and the
  job log.
* ``cropmart.operators`` - staging, fact, marts, star schema, OLAP, reports,
  time series, statistics and data-quality checks.
* ``cropmart.plans`` - end-to-end jobs that read a folder of tables and
  return a result DataFrame; also the refresh, upsert and incremental jobs.
* ``cropmart.streaming`` - Structured Streaming staging and mart upkeep.
"""

__version__ = "0.1.0"
