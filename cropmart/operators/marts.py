"""Monthly marts over the daily fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropmart.functions import exact_avg

GRAIN = ["year", "month", "product_name", "region_name"]
MARKET_COLUMNS = GRAIN + ["avg_price", "max_price", "min_price", "record_count"]
SUPPLY_COLUMNS = GRAIN + ["total_quantity", "avg_temp", "avg_rainfall"]


def monthly_measures(fact: DataFrame) -> DataFrame:
    """Both marts' measures per year, month, product and region in one pass.

    NULL keys form their own groups.  Every measure is algebraic, so Spark
    aggregates partially before the shuffle and a hot product adds no skew.
    The two marts select from this one aggregate; unused measures are
    pruned by the optimizer.
    """
    return (fact
            .groupBy(F.year("date").alias("year"), F.month("date").alias("month"),
                     "product_name", "region_name")
            .agg(exact_avg("avg_price", 2).alias("avg_price"),
                 F.max("avg_price").alias("max_price"),
                 F.min("avg_price").alias("min_price"),
                 F.count(F.lit(1)).alias("record_count"),
                 F.sum("quantity").cast("bigint").alias("total_quantity"),
                 exact_avg("temperature", 1).alias("avg_temp"),
                 exact_avg("rainfall", 1).alias("avg_rainfall")))


def market_mart(fact: DataFrame) -> DataFrame:
    """Monthly mean (2 places, halves away from zero), highest and lowest price and rows."""
    return monthly_measures(fact).select(*MARKET_COLUMNS)


def supply_mart(fact: DataFrame) -> DataFrame:
    """Monthly harvest total and mean temperature and rainfall (1 place)."""
    return monthly_measures(fact).select(*SUPPLY_COLUMNS)


def restated(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups of the price mart that a later version added or changed.

    Compares mean price and row count group by group; NULL keys equal each other.  Groups
    that stayed the same, or are gone, give no row.
    """
    old, new = before.alias("old"), after.alias("new")
    same_group = reduce(Column.__and__, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in GRAIN])
    changed = ~(F.col("old.avg_price").eqNullSafe(F.col("new.avg_price"))
                & (F.col("old.record_count") == F.col("new.record_count")))
    added = F.col("old.record_count").isNull()
    return new.join(old, same_group, "left").where(added | changed).select(
        F.when(added, "added").otherwise("changed").alias("change"), *[f"new.{c}" for c in GRAIN],
        F.col("old.avg_price").alias("old_price"), F.col("new.avg_price").alias("new_price"),
        F.col("old.record_count").alias("old_count"), F.col("new.record_count").alias("new_count"))
