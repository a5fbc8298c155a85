"""Daily harvest series filled from the ten-day snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropmart.operators import snapshots, staging
from cropmart.plans import sql_parts as q
from cropmart.sources.tables import TableSource


def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_production(TableSource(spark, source_dir).harvest(), keep_arrival=True)


def harvest_forward_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily quantity per series carried forward from the latest snapshot."""
    return snapshots.forward_fill(_staged(spark, source_dir))


def harvest_interpolation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily quantity per series, linear between neighbouring snapshots."""
    return snapshots.interpolate(_staged(spark, source_dir))


_DAYS = f"""WITH spr AS ({q.STAGED_PRODUCTION}),
s AS (SELECT date, product_name, region_name,
             arg_max(quantity, (received_at, quantity)) AS quantity
      FROM spr WHERE product_name IS NOT NULL AND region_name IS NOT NULL
        AND quantity IS NOT NULL AND date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
      GROUP BY 1, 2, 3),
n AS (SELECT *, lead(date) OVER w AS nd, lead(quantity) OVER w AS nq FROM s
      WINDOW w AS (PARTITION BY product_name, region_name ORDER BY date)),
d AS (SELECT n.*, CAST(unnest(generate_series(date, coalesce(nd - 1, date), INTERVAL 1 DAY))
                       AS DATE) AS day FROM n)"""
HARVEST_FORWARD_FILL_SQL = f"{_DAYS} SELECT day AS date, product_name, region_name, quantity FROM d"
_NUM = "CAST(100 * (quantity * (nd - date) + (nq - quantity) * (day - date)) AS HUGEINT)"
HARVEST_INTERPOLATION_SQL = f"""{_DAYS}
SELECT day AS date, product_name, region_name,
       CASE WHEN nd IS NULL OR day = date THEN CAST(quantity AS DECIMAL(18,2))
            ELSE CAST({q.xround(_NUM, 'CAST(nd - date AS HUGEINT)', 2)} / 100.0 AS DECIMAL(18,2))
       END AS quantity
FROM d"""
