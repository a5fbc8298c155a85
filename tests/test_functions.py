"""Column expressions: name cleaning, exact rounding, calendar helpers, keys, CSV reading."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cropmart.functions import (clean_name, date_id, exact_avg, month_start, round_half_away,
                                round_half_even_int, surrogate_key)
from cropmart.functions.numeric import round_half_even
from cropmart.operators.olap import rain_category
from cropmart.sources.schemas import CROP_PRICES
from cropmart.sources.tables import read_feed


def test_clean_name_cases(spark):
    raw = [" MAIZE ", "sweet-POTATOES", "ol'kanu", "maize\t", "ÑUMAAN  x", "2nd-ROUND",
           "murang'a", "a- b", None, "east-taline-central", "  "]
    want = ["Maize", "Sweet-Potatoes", "Ol'Kanu", "Maize\t", "Ñumaan  X", "2nd-Round",
            "Murang'A", "A- B", None, "East-Taline-Central", ""]
    df = spark.createDataFrame([(r,) for r in raw], "s string")
    got = [r.c for r in df.select(clean_name("s").alias("c")).collect()]
    assert got == want
    again = [r.c for r in df.select(clean_name(clean_name("s")).alias("c")).collect()]
    assert again == want


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("1.00"),), (Decimal("1.01"),)], "p decimal(18,4)")
    assert df.agg(exact_avg("p", 2)).first()[0] == Decimal("1.01")
    neg = spark.createDataFrame([(Decimal("-1.00"),), (Decimal("-1.01"),)], "p decimal(18,4)")
    assert neg.agg(exact_avg("p", 2)).first()[0] == Decimal("-1.01")
    none = spark.createDataFrame([(None,)], "p decimal(18,4)")
    assert none.agg(exact_avg("p", 2)).first()[0] is None


def test_round_with_decimal_divisor(spark):
    df = spark.createDataFrame([(Decimal("22569.00"), Decimal("118.16"))], "n decimal(18,2), d decimal(18,2)")
    assert df.select(round_half_away(F.col("n"), F.col("d"), 1)).first()[0] == Decimal("191.0")
    assert df.select(round_half_away(F.col("n"), F.lit(0), 1)).first()[0] is None


def test_round_half_even(spark):
    df = spark.createDataFrame([(5, 2), (15, 2), (-5, 2), (7, 3)], "n long, d long")
    got = [r[0] for r in df.select(round_half_even(F.col("n"), F.col("d"), 0)).collect()]
    assert got == [Decimal("2"), Decimal("8"), Decimal("-2"), Decimal("2")]


def test_quantity_rounds_to_even(spark):
    df = spark.createDataFrame([(2.5,), (2.7,), (3.5,), (-1.5,), (None,)], "q double")
    assert [r[0] for r in df.select(round_half_even_int("q")).collect()] == [2, 3, 4, -2, None]


def test_calendar_and_key(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1), "Maize", "Up")], "d date, p string, r string")
    row = df.select(date_id("d"), F.weekofyear("d"), month_start(F.lit(2021), F.lit(2)),
                    surrogate_key(F.col("d"), F.col("p"), F.col("r")),
                    surrogate_key(F.col("d"), F.lit(None).cast("string"), F.col("r"))).first()
    import hashlib
    assert row[0] == 20210101 and row[1] == 53 and row[2] == dt.date(2021, 2, 1)
    assert row[3] == hashlib.md5(b"2021-01-01MaizeUp").hexdigest() and row[4] is None


def test_rain_bands_keep_their_gaps(spark):
    vals = [0.0, 0.5, 1.0, 15.0, 15.5, 16.0, 30.0, 30.1, -0.2]
    df = spark.createDataFrame([(Decimal(str(v)),) for v in vals], "r decimal(18,4)")
    got = [x[0] for x in df.select(rain_category(F.col("r"))).collect()]
    assert got == ["Dry", "Heavy Rain", "Light Rain", "Light Rain", "Heavy Rain",
                   "Moderate Rain", "Moderate Rain", "Heavy Rain", "Heavy Rain"]
    closed = [x[0] for x in df.select(rain_category(F.col("r"), contiguous=True)).collect()]
    assert closed[1] == "Light Rain" and closed[4] == "Moderate Rain"


def test_csv_feed_reads_by_header_and_nulls_markers(spark):
    folder = tempfile.mkdtemp(prefix="cropmart-csv-")
    path = os.path.join(folder, "prices.csv")
    with open(path, "w") as fh:  # columns out of schema order, made up for the test
        fh.write("region,price,date,product,received_at\n")
        fh.write("Up,12.5,2023-06-15,maize,2023-06-15 18:00:00\n")
        fh.write("Up,NA,2023-06-16,maize,2023-06-16 18:00:00\n")
        fh.write("Up,NaN,2023-06-17,maize,2023-06-17 18:00:00\n")
    rows = read_feed(spark, path, CROP_PRICES, "csv").orderBy("date").collect()
    assert [r.price for r in rows] == [12.5, None, None]
    assert rows[0].product == "maize" and rows[0].region == "Up"
    bad = os.path.join(folder, "bad.csv")
    with open(bad, "w") as fh:
        fh.write("date,product,region,price,received_at\nx,maize,Up,abc,2023-06-15 18:00:00\n")
    with pytest.raises(Exception):
        read_feed(spark, bad, CROP_PRICES, "csv").collect()


def test_ntz_literal_keeps_wall_clock_in_any_session_zone(spark):
    from cropmart.functions import ntz_literal
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = spark.range(1).select(ntz_literal(dt.datetime(2025, 7, 1, 0, 0, 0, 5)).alias("t")).first().t
            assert got == dt.datetime(2025, 7, 1, 0, 0, 0, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
