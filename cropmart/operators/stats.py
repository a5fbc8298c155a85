"""Statistics over the fact and the feeds: volatility, seasonality, correlation,
regression and quantiles.

Every statistic here is computed from aggregates that Spark merges across
partitions (sums, counts, co-moments, quantile sketches), so a hot product
or region is combined map-side and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropmart.operators.common import any_null


def _d(col: str) -> Column:
    return F.col(col).cast("double")


def volatility(fact: DataFrame) -> DataFrame:
    """Per product, region and year: rows, mean, sample standard deviation, CV.

    NULL keys form their own groups.  The standard deviation is NULL for a
    single row; the coefficient of variation is NULL when either part is
    NULL or the mean is 0.
    """
    grouped = (fact.groupBy("product_name", "region_name", F.year("date").alias("year"))
               .agg(F.count(F.lit(1)).alias("n"),
                    (F.sum("avg_price") / F.count("avg_price")).cast("double").alias("mean_price"),
                    F.stddev_samp(_d("avg_price")).alias("stddev_price")))
    cv = F.when(F.col("mean_price") != 0, F.col("stddev_price") / F.col("mean_price"))
    return grouped.withColumn("cv", cv)


def seasonality(production: DataFrame) -> DataFrame:
    """Mean snapshot quantity and snapshots per product and calendar month, years pooled."""
    rows = production.where(~any_null("product_name", "date", "quantity"))
    return (rows.groupBy("product_name", F.month("date").alias("month"))
            .agg(F.avg(_d("quantity")).alias("avg_quantity"),
                 F.count(F.lit(1)).alias("snapshots")))


def _varies(value: Column) -> Column:
    """Aggregate: does a group hold two different non-NULL values?"""
    return F.min(value) < F.max(value)


def _corr(y: str, x: str) -> Column:
    """Pearson correlation over rows where both are non-NULL.

    A variable that is constant over the pairs, or fewer than two pairs, gives
    NULL.  Constancy is tested on the values themselves: co-moments merged from
    several partitions can leave a tiny variance where there is none.
    """
    pairs = F.col(y).isNotNull() & F.col(x).isNotNull()
    sxy = F.regr_sxy(_d(y), _d(x))
    sxx = F.regr_sxx(_d(y), _d(x))
    syy = F.regr_syy(_d(y), _d(x))
    return F.when(_varies(F.when(pairs, F.col(x))) & _varies(F.when(pairs, F.col(y))),
                  sxy / F.sqrt(sxx * syy))


def weather_correlations(star: DataFrame) -> DataFrame:
    """Per product and region: correlation of rainfall with price and of temperature
    with quantity, with the number of pairs behind each."""
    return (star.groupBy("product_name", "region_name")
            .agg(_corr("price", "rainfall").alias("rain_price_corr"),
                 _corr("quantity", "temperature").alias("temp_qty_corr"),
                 F.regr_count(_d("price"), _d("rainfall")).alias("rain_pairs"),
                 F.regr_count(_d("quantity"), _d("temperature")).alias("temp_pairs")))


# Relative size below which the regressors' cross-product determinant counts
# as zero, i.e. rainfall and temperature are collinear within float precision.
SINGULAR = 1e-10


def price_regression(star: DataFrame) -> DataFrame:
    """Per product: least-squares fit price ~ intercept + rainfall + temperature.

    The fit needs only centred second moments, which are one distributed
    aggregation; the 2x2 normal equations are then solved per product with
    column arithmetic.  Coefficients and r2 are NULL when there are fewer
    than 3 rows, price is constant, or the fit is not unique.
    """
    rows = star.where(~any_null("price", "rainfall", "temperature"))
    y, r, t = _d("price"), _d("rainfall"), _d("temperature")
    m = (rows.groupBy("product_name")
         .agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("my"), F.avg(r).alias("mr"),
              F.avg(t).alias("mt"), F.regr_sxx(y, r).alias("srr"), F.regr_sxx(y, t).alias("stt"),
              F.regr_sxy(r, t).alias("srt"), F.regr_sxy(y, r).alias("sry"),
              F.regr_sxy(y, t).alias("sty"), F.regr_syy(y, r).alias("syy"),
              (_varies(F.col("price")) & _varies(F.col("rainfall"))
               & _varies(F.col("temperature"))).alias("varies")))
    det = F.col("srr") * F.col("stt") - F.col("srt") * F.col("srt")
    ok = ((F.col("n") >= 3) & F.col("varies")
          & (det > F.lit(SINGULAR) * F.col("srr") * F.col("stt")))
    b_r = (F.col("sry") * F.col("stt") - F.col("sty") * F.col("srt")) / det
    b_t = (F.col("sty") * F.col("srr") - F.col("sry") * F.col("srt")) / det
    solved = m.select("product_name", "n", "my", "mr", "mt", "syy", "sry", "sty",
                      F.when(ok, b_r).alias("coef_rainfall"), F.when(ok, b_t).alias("coef_temperature"))
    intercept = F.col("my") - F.col("coef_rainfall") * F.col("mr") - F.col("coef_temperature") * F.col("mt")
    ss_res = F.col("syy") - F.col("coef_rainfall") * F.col("sry") - F.col("coef_temperature") * F.col("sty")
    return solved.select("product_name", "n", intercept.alias("intercept"), "coef_rainfall",
                         "coef_temperature", (1 - ss_res / F.col("syy")).alias("r2"))


def price_quantiles(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of staged prices per product and month.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so
    the partial aggregates are combined after the shuffle like any other
    aggregate.  With the default accuracy the rank error is at most
    ``n / accuracy``, far inside one percent of the group.
    """
    rows = prices.where(~any_null("product_name", "date"))
    q = F.percentile_approx("avg_price", [0.5, 0.9], accuracy)
    return (rows.groupBy("product_name", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("product_name", "year", "month", "n",
                    F.col("__q")[0].cast("decimal(18,4)").alias("median_price"),
                    F.col("__q")[1].cast("decimal(18,4)").alias("p90_price")))
