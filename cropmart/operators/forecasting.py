"""A price model: next month's price of a series from its own past months.

All series share one linear model.  A price is taken relative to the usual level of its
series, as the logarithm of the ratio, so cheap and dear crops, and growing prices, look
alike; the model then learns how a month follows from the twelve and more before it, the
season of a year ago among them.  It is fitted with the Huber loss, which a few wrong
entries hardly move.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropmart.functions import month_index
from cropmart.operators.common import any_null
from cropmart.operators.marts import GRAIN
from cropmart.operators.series import SERIES

#: Months whose prices the model sees; thirteen reach the month before the same one a year ago.
LAGS = 13
#: The usual level of a series is the median of so many months.
LEVEL_MONTHS = 12
#: Earlier months that a series needs before its price can be predicted.
LEAST_HISTORY = 3
#: A month further from the usual level than this (as a logarithm) counts as this far.
FURTHEST = 0.5
SMALLEST_PRICE = 0.01


def with_history(mart: DataFrame) -> DataFrame:
    """Rows of the price mart with what their series' earlier months say.

    ``baseline_price`` is the mean of the latest three earlier rows, ``level`` the logarithm
    of the usual price and ``features`` the months before, relative to it, latest first; a month without a
    price counts as usual.  Rows with a NULL key or too short a history are left out.
    """
    rows = mart.where(~any_null(*GRAIN)).select(
        *GRAIN, "avg_price", month_index("year", "month").alias("at"))
    series = Window.partitionBy(*SERIES).orderBy("at")
    recent = series.rowsBetween(-LEAST_HISTORY, -1)
    past = F.collect_list(F.when(F.col("avg_price") > 0, F.struct(
        (F.col("at")).alias("at"), F.log(F.col("avg_price").cast("double")).alias("price"))))
    rows = (rows.withColumn("baseline_price",
                            (F.sum("avg_price").over(recent) / F.count("avg_price").over(recent)).cast("double"))
            .withColumn("known", F.count(F.lit(1)).over(recent))
            .withColumn("past", past.over(series.rangeBetween(-LAGS, -1)))
            .where(F.col("known") == LEAST_HISTORY))
    recent_prices = F.array_sort(F.transform(
        F.filter("past", lambda m: m.at >= F.col("at") - LEVEL_MONTHS), lambda m: m.price))
    rows = rows.withColumn("usual", recent_prices)
    size = F.size("usual")
    middle = (F.get("usual", F.floor((size - 1) / 2)) + F.get("usual", F.floor(size / 2))) / 2
    otherwise = F.log(F.greatest("baseline_price", F.lit(SMALLEST_PRICE)))
    rows = rows.withColumn("level", F.coalesce(middle, otherwise)).withColumn(
        "by_month", F.map_from_entries("past"))

    def relative(lag: Column) -> Column:
        price = F.try_element_at("by_month", F.col("at") - lag)
        return F.coalesce(F.greatest(F.least(price - F.col("level"), F.lit(FURTHEST)), F.lit(-FURTHEST)),
                          F.lit(0.0))

    features = F.transform(F.sequence(F.lit(1), F.lit(LAGS)), relative)
    return rows.select(*GRAIN, "avg_price", "baseline_price", "level", features.alias("features"))


@dataclass(frozen=True)
class PriceModel:
    """Weights of the earlier months and what is added to all."""

    weights: tuple[float, ...]
    intercept: float

    def predicted_price(self) -> Column:
        """The price that the columns ``level`` and ``features`` lead to; always above 0."""
        weights = F.array(*map(F.lit, self.weights))
        change = F.aggregate(F.zip_with("features", weights, lambda x, w: x * w),
                             F.lit(self.intercept), lambda total, x: total + x)
        return F.exp(F.col("level") + change)


def fit(history: DataFrame) -> PriceModel:
    """Fit the model to rows of :func:`with_history`; without any, prices stay at their level."""
    change = F.log(F.col("avg_price").cast("double")) - F.col("level")
    rows = history.where(F.col("avg_price") > 0).select(
        array_to_vector("features").alias("features"), change.alias("change"))
    if rows.isEmpty():
        return PriceModel((0.0,) * LAGS, 0.0)
    model = LinearRegression(featuresCol="features", labelCol="change", loss="huber",
                             regParam=1e-6, maxIter=50).fit(rows)
    return PriceModel(tuple(map(float, model.coefficients)), float(model.intercept))


def predict_year(history: DataFrame, year: int) -> DataFrame:
    """Predict every price of ``year`` by a model that has seen earlier years only."""
    model = fit(history.where(F.col("year") < year))
    return history.where(F.col("year") == year).select(
        *GRAIN, F.col("avg_price").alias("actual_price"), "baseline_price",
        model.predicted_price().alias("predicted_price"))
