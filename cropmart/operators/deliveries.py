"""Judging whole deliveries: all rows of a feed that arrived on the same day."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY = "delivery_date"


def judge_deliveries(tagged: DataFrame, most_bad: Decimal) -> DataFrame:
    """``rows``, ``bad_rows`` and ``status`` per delivery of rows tagged with a ``reason``.

    A delivery is held if more than the share ``most_bad`` of its rows did not pass; a share of
    exactly that much is still published.  Rows without an arrival time form one delivery.
    """
    bad = F.col("bad_rows") > F.col("rows") * F.lit(most_bad)
    return (tagged.groupBy(DAY)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("reason") != "passed").alias("bad_rows"))
            .withColumn("status", F.when(bad, "held").otherwise("published")))


def of_deliveries(rows: DataFrame, deliveries: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows that belong to ``deliveries`` (with ``how="left_anti"``: to none of them)."""
    days = deliveries.select(F.col(DAY).alias("__day"))
    return rows.join(days, F.col(DAY).eqNullSafe(F.col("__day")), how)
