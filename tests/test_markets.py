"""The trained forecast and the price index."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cropmart.operators import forecasting
from cropmart.operators.price_index import basket_index
from tests.conftest import assert_same

MART = "year int, month int, product_name string, region_name string, avg_price decimal(18,2)"


def seasonal_mart(spark, change=1):
    """Made-up prices of three series with a season; ``change`` multiplies those from June 2025 on."""
    rows = []
    for n, name in enumerate("ABC", 1):
        for at in range(72):
            year, month = 2020 + at // 12, at % 12 + 1
            price = 50 * n * (1 + 0.01 * at) * (1 + 0.2 * math.sin(at * math.pi / 6 + n))
            late = (year, month) >= (2025, 6)
            rows.append((year, month, "Maize", name, round(price * (change if late else 1), 2)))
    rows += [(2025, 1, "Yams", "A", 9), (2025, 3, "Yams", "A", 8), (2025, 4, "Yams", "A", 0),
             (2025, 8, "Yams", "A", 5), (None, None, "Yams", "A", 5), (2024, 1, None, "A", 5)]
    return (spark.createDataFrame([(*r[:4], str(r[4])) for r in rows], MART.replace("decimal(18,2)", "string"))
            .withColumn("avg_price", F.col("avg_price").cast("decimal(18,2)")))


def predictions(spark, change):
    history = forecasting.with_history(seasonal_mart(spark, change))
    return {tuple(r)[:4]: r for r in forecasting.predict_year(history, 2025).collect()}


def test_forecast_sees_nothing_of_its_month_or_later(spark):
    first, second = predictions(spark, 1), predictions(spark, 3)
    assert len(first) == 37
    for key, row in first.items():
        same = second[key].predicted_price == row.predicted_price
        assert same or (key[2] == "Maize" and key[1] > 6)
        if key[2] == "Maize":
            assert abs(row.predicted_price / float(row.actual_price) - 1) < 0.05
    assert first[2025, 8, "Yams", "A"].baseline_price == pytest.approx(17 / 3, rel=1e-12)


def test_forecast_without_earlier_years(spark):
    mart = seasonal_mart(spark).where(F.col("year") == 2025)
    rows = forecasting.predict_year(forecasting.with_history(mart), 2025).collect()
    assert len(rows) == 28 and all(r.predicted_price > 0 for r in rows)
    assert forecasting.predict_year(forecasting.with_history(mart.limit(0)), 2025).count() == 0


def test_index_by_hand(spark):
    # Made-up prices: weights 2 and 1, base prices 10 and 40; yams are not harvested in 2020.
    row = lambda year, month, name, price, quantity=None, country="K": (country, year, month, name, price, quantity)
    rows = [row(2020, 1, "Maize", 9.0, 1), row(2020, 2, "Maize", 11.0, 1), row(2020, 3, "Beans", 40.0, 1),
            row(2020, 3, "Yams", 5.0), row(2021, 5, "Maize", 15.0), row(2021, 5, "Beans", 30.0, 7),
            row(2021, 5, "Beans", 50.0), row(2021, 5, "Yams", 500.0, 3), row(2021, 6, "Maize", 20.0),
            row(2021, 7, "Yams", 1.0), row(2021, 6, "Maize", 1.0, 5, None), row(2021, 6, "Maize", 1.0, 5, "L")]
    star = spark.createDataFrame(rows, "country string, year int, month int, product_name string, "
                                       "price double, quantity int")
    index = lambda df: {(r.country, r.year, r.month): (round(r.price_index, 9), r.products)
                        for r in basket_index(df, 2020).collect()}
    got = index(star)
    assert got["K", 2021, 5] == (round(100 * 70 / 60, 9), 2)
    assert got["K", 2021, 6] == (200, 1) and got["K", 2020, 1] == (90, 1)
    assert set(got) == {("K", 2020, 1), ("K", 2020, 2), ("K", 2020, 3), ("K", 2021, 5), ("K", 2021, 6)}
    assert index(star.withColumn("price", F.col("price") * 2)) == got
