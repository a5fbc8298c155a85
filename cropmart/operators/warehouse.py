"""The price-driven daily fact and the product dimension."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropmart.functions import surrogate_key
from cropmart.operators.common import NULL_SALT, left_join, run_stamp, spread_null_keys

FACT_COLUMNS = ["fact_id", "date", "product_name", "region_name", "avg_price",
                "quantity", "temperature", "rainfall", "loaded_at"]

# The keys of both joins, so that price rows are shuffled once for the two.  A month of a region
# stays together, so that the monthly marts shuffle one row per group instead of one per day.
MONTH = "__month"
REGION_MONTH = [MONTH, "region_name"]


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(MONTH, F.trunc("date", "month"))


def _join_by_month(prices: DataFrame, feed: DataFrame, *same: str) -> DataFrame:
    """Each price row with the rows of ``feed`` that have its region, date and columns ``same``.

    Those equalities are written as ranges: as join keys they would call for another shuffle
    of the prices, while a region has only few rows to compare in a month.
    """
    on = ["date", *same]
    f = _with_month(feed).withColumnsRenamed({c: f"__feed_{c}" for c in on})
    equal = [F.col(c).between(F.col(f"__feed_{c}"), F.col(f"__feed_{c}")) for c in on]
    p = prices if MONTH in prices.columns else _with_month(prices)
    joined = left_join(p, f, REGION_MONTH, reduce(Column.__and__, equal)).drop(*[f"__feed_{c}" for c in on])
    return joined if p is prices else joined.drop(MONTH)


def attach_weather(prices: DataFrame, weather: DataFrame) -> DataFrame:
    """Each price row with every weather reading of its date and region.

    A reading fans out to every product of that region and day; a price
    row without a reading keeps NULL weather; repeated readings multiply it.
    """
    w = weather.select("date", "region_name", "temperature", "rainfall")
    return _join_by_month(prices, w)


def attach_production(prices: DataFrame, production: DataFrame,
                      fill: int | None = 0) -> DataFrame:
    """Each price row with every harvest snapshot of its date, product and region.

    An unmatched or NULL quantity becomes ``fill`` (NULL when ``fill`` is
    None).  Production rows without a price row are not kept.
    """
    h = production.select("date", "region_name", "product_name", F.col("quantity").alias("__quantity"))
    joined = _join_by_month(prices, h, "product_name")
    qty = F.col("__quantity")
    if fill is not None:
        qty = F.coalesce(qty, F.lit(fill).cast("int"))
    return joined.withColumn("quantity", qty).drop("__quantity")


def build_fact(prices: DataFrame, weather: DataFrame, production: DataFrame,
               as_of: Column | _dt.datetime | None = None,
               fill_quantity: int | None = 0) -> DataFrame:
    """The daily fact: one row per staged price and matching weather and snapshot.

    ``fill_quantity=None`` keeps quantity NULL on days without a snapshot,
    which is what the star schema needs.
    """
    p = _with_month(prices.select("date", "product_name", "region_name", "avg_price"))
    p = spread_null_keys(p, REGION_MONTH).repartition(*REGION_MONTH, NULL_SALT)
    fact = attach_production(attach_weather(p, weather), production, fill_quantity)
    return fact.select(
        surrogate_key(F.col("date"), F.col("product_name"), F.col("region_name")).alias("fact_id"),
        "date", "product_name", "region_name", "avg_price",
        F.col("quantity").cast("int").alias("quantity"),
        "temperature", "rainfall",
        run_stamp(as_of).alias("loaded_at"),
    )


def product_dimension(prices: DataFrame, production: DataFrame) -> DataFrame:
    """Every product name of staged prices or staged production, once each."""
    names = (prices.select("product_name")
             .unionByName(production.select("product_name")))
    return names.where(F.col("product_name").isNotNull()).distinct()
