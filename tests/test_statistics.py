"""Statistics with hand-computed results, above all for variables that do not vary."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cropmart.functions import clean_name
from cropmart.operators import reporting, stats

STAR = ("product_name string, region_name string, price decimal(18,4), quantity int, "
        "rainfall decimal(18,4), temperature decimal(18,4)")


def star(spark, sizes=(75, 76, 81), **constant):
    """Made-up rows in partitions of the given sizes; each measure varies unless it is constant."""
    parts, n = [], 0
    for size in sizes:
        rows = []
        for i in range(n, n + size):
            row = {"price": Decimal(i % 7 + 10), "quantity": i % 5 + 50, "rainfall": Decimal(i % 3),
                   "temperature": Decimal(i % 11 + 20)} | constant
            rows.append(("Maize", "A", row["price"], row["quantity"], row["rainfall"], row["temperature"]))
        parts.append(spark.createDataFrame(rows, STAR).coalesce(1))
        n += size
    return parts[0].union(parts[1]).union(parts[2])


@pytest.mark.parametrize("name", ["price", "rainfall", "temperature"])
@pytest.mark.parametrize("sizes", [(75, 75, 75), (75, 76, 81)])
def test_constant_variables_give_null(spark, name, sizes):
    rows = star(spark, sizes, **{name: Decimal("0.1")})
    (fit,) = stats.price_regression(rows).collect()
    assert (fit.n, fit.intercept, fit.coef_rainfall, fit.coef_temperature, fit.r2) == (sum(sizes), *[None] * 4)
    (corr,) = stats.weather_correlations(rows).collect()
    assert (corr.rain_price_corr is None) == (name != "temperature")
    assert (corr.temp_qty_corr is None) == (name == "temperature")


def test_regression_and_correlation_by_hand(spark):
    # price = 3 + 2 * rainfall - 1 * temperature, exactly
    points = [(0, 0), (1, 0), (0, 1), (2, 1)]
    rows = spark.createDataFrame(
        [("Maize", "A", Decimal(3 + 2 * r - t), 50 + 10 * t, Decimal(r), Decimal(t)) for r, t in points], STAR)
    (fit,) = stats.price_regression(rows).collect()
    assert tuple(fit)[2:] == pytest.approx((3, 2, -1, 1))
    (corr,) = stats.weather_correlations(rows).collect()
    # rainfall 0 1 0 2 and price 3 5 2 6: their deviations give 5, 2.75 and 10
    assert corr.rain_price_corr == pytest.approx(5 / (2.75 * 10) ** 0.5)
    assert corr.temp_qty_corr == pytest.approx(1)


def test_volatility_and_seasonality_by_hand(spark):
    fact = spark.createDataFrame(
        [("Maize", "A", dt.date(2024, 1, d), Decimal(p)) for d, p in ((1, 2), (2, 4), (3, 6))]
        + [("Beans", "A", dt.date(2024, 1, 1), Decimal(5))],
        "product_name string, region_name string, date date, avg_price decimal(18,4)")
    got = {r.product_name: tuple(r)[3:] for r in stats.volatility(fact).collect()}
    assert got == {"Maize": (3, 4.0, 2.0, 0.5), "Beans": (1, 5.0, None, None)}
    harvest = spark.createDataFrame(
        [("Maize", dt.date(2023, 5, 1), 100), ("Maize", dt.date(2024, 5, 11), 50), ("Maize", dt.date(2024, 6, 1), 7)],
        "product_name string, date date, quantity int")
    assert {tuple(r) for r in stats.seasonality(harvest).collect()} == {("Maize", 5, 75.0, 2), ("Maize", 6, 7.0, 1)}


def test_dotted_capital_i_stays_one_letter(spark):
    (row,) = spark.createDataFrame([("İSTANBUL ol'kanu",)], "n string").select(clean_name("n").alias("n")).collect()
    assert row.n == "İstanbul Ol'Kanu"
