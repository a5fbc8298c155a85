"""The cost of a fixed basket of crops over time, per country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def basket_index(star: DataFrame, base_year: int) -> DataFrame:
    """Monthly price index per country: a basket's cost, 100 in the average of ``base_year``.

    ``star`` has ``country, year, month, product_name, price, quantity``.  A country's basket
    holds the products harvested there in the base year, weighted by that harvest.  A
    product's price in a month, and in the base year, is its exact median; the index
    compares the cost of the basket products that have a price in the month with the cost
    of the same products in the base year.

    Equal prices are counted before they are brought together, so a median sees the
    distinct prices of its group, however many rows there are.
    """
    product = ["country", "product_name"]
    prices = (star.where(F.col("country").isNotNull())
              .groupBy(*product, "year", "month", "price")
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("quantity").alias("quantity")))
    # Rows of the base year count for their month and, as month 0, for the whole year.
    months = F.when(F.col("year") == base_year, F.array("month", F.lit(0))).otherwise(F.array("month"))
    medians = (prices.withColumn("month", F.explode(months))
               .groupBy(*product, "year", "month")
               .agg(F.percentile("price", F.lit(0.5), F.col("rows")).alias("price"),
                    F.sum("quantity").alias("quantity")))
    base = F.when(F.col("month") == 0, F.struct("price", "quantity"))
    weighed = (medians.withColumn("base", F.max(base).over(Window.partitionBy(*product)))
               .where((F.col("month") > 0) & (F.col("base.quantity") > 0)))
    cost = F.sum(F.col("price") * F.col("base.quantity"))
    base_cost = F.sum(F.col("base.price") * F.col("base.quantity"))
    return (weighed.groupBy("country", "year", "month")
            .agg((100 * cost / base_cost).alias("price_index"), F.count(F.lit(1)).alias("products")))
