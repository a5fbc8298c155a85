"""Daily harvest series from ten-day snapshots: forward fill and interpolation.

Never feed these into a harvest *sum*: filling ten-day snapshots multiplies
totals by about ten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropmart.functions.numeric import round_ratio_long
from cropmart.operators.common import any_null
from cropmart.operators.quality import PERIOD

SERIES = ["product_name", "region_name"]


def latest_snapshots(production: DataFrame, period=PERIOD) -> DataFrame:
    """One snapshot per date and series: the latest received (ties: larger quantity).

    ``production`` is staged harvest with ``received_at``.  Rows with a
    missing name or quantity, or a date outside the covered period, are
    left out.  ``max`` over a struct is an ordinary mergeable aggregate.
    """
    rows = production.where(~any_null("product_name", "region_name", "quantity", "date")
                            & F.col("date").between(F.lit(period[0]), F.lit(period[1])))
    best = F.max(F.struct("received_at", "quantity"))
    return (rows.groupBy("date", *SERIES).agg(best.alias("__b"))
            .select("date", *SERIES, F.col("__b.quantity").alias("quantity")))


def _spans(snapshots: DataFrame) -> DataFrame:
    """Each snapshot with the next one of its series (NULL for the last)."""
    w = Window.partitionBy(*SERIES).orderBy("date")
    return snapshots.select("date", *SERIES, "quantity",
                            F.lead("date").over(w).alias("__next_date"),
                            F.lead("quantity").over(w).alias("__next_qty"))


def _days(spans: DataFrame) -> DataFrame:
    """One row per day from a snapshot up to the day before the next one."""
    last_day = F.coalesce(F.date_sub("__next_date", 1), F.col("date"))
    return spans.withColumn("__day", F.explode(F.sequence(F.col("date"), last_day)))


def forward_fill(production: DataFrame, period=PERIOD) -> DataFrame:
    """Daily quantity carried forward from the latest snapshot, first to last snapshot."""
    days = _days(_spans(latest_snapshots(production, period)))
    return days.select(F.col("__day").alias("date"), *SERIES, "quantity")


def interpolate(production: DataFrame, period=PERIOD) -> DataFrame:
    """Daily quantity linear between neighbouring snapshots, 2 places, no extrapolation."""
    days = _days(_spans(latest_snapshots(production, period)))
    # Integer arithmetic in 64 bits: q0 * gap + (q1 - q0) * step is exact and,
    # even for outlier quantities over multi-year gaps, far below 2**63 / 100.
    gap = F.datediff("__next_date", "date").cast("bigint")
    step = F.datediff("__day", "date").cast("bigint")
    q0, q1 = F.col("quantity").cast("bigint"), F.col("__next_qty").cast("bigint")
    num = q0 * gap + (q1 - q0) * step
    value = F.when(F.col("__next_date").isNull() | (step == 0),
                   F.col("quantity").cast("decimal(18,2)")).otherwise(
        round_ratio_long(num, gap, 2))
    return days.select(F.col("__day").alias("date"), *SERIES, value.alias("quantity"))
