"""Snapshot forward fill and interpolation against DuckDB SQL and a hand example."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cropmart.operators import snapshots
from cropmart.plans import harvest_jobs as hj
from tests.conftest import assert_same


def test_forward_fill_matches_sql(spark, sf_dir, duck):
    assert_same(hj.harvest_forward_fill(spark, sf_dir), duck, hj.HARVEST_FORWARD_FILL_SQL)


def test_interpolation_matches_sql(spark, sf_dir, duck):
    assert_same(hj.harvest_interpolation(spark, sf_dir), duck, hj.HARVEST_INTERPOLATION_SQL)


def test_fill_example(spark):
    t0 = dt.datetime(2021, 1, 2)
    rows = spark.createDataFrame([
        ("Maize", "Up", dt.date(2021, 1, 1), 100, t0),
        ("Maize", "Up", dt.date(2021, 1, 11), 200, t0),
        ("Maize", "Up", dt.date(2021, 1, 11), 300, t0 - dt.timedelta(days=1)),  # older resend
        ("Maize", "Up", dt.date(2019, 12, 31), 900, t0),                         # outside the period
    ], "product_name string, region_name string, date date, quantity int, received_at timestamp_ntz")
    ff = {r.date: r.quantity for r in snapshots.forward_fill(rows).collect()}
    li = {r.date: r.quantity for r in snapshots.interpolate(rows).collect()}
    assert len(ff) == 11 and ff[dt.date(2021, 1, 6)] == 100 and ff[dt.date(2021, 1, 11)] == 200
    assert li[dt.date(2021, 1, 6)] == Decimal("150.00")
    assert li[dt.date(2021, 1, 2)] == Decimal("110.00") and li[dt.date(2021, 1, 11)] == Decimal("200.00")


def test_interpolation_with_outlier_quantities_over_long_gaps(spark):
    """Quantities in the millions over a five-year gap must not overflow."""
    t0 = dt.datetime(2026, 1, 1)
    rows = spark.createDataFrame([
        ("Maize", "Up", dt.date(2020, 1, 1), 3_000_000, t0),
        ("Maize", "Up", dt.date(2025, 1, 1), 50, t0),
    ], "product_name string, region_name string, date date, quantity int, received_at timestamp_ntz")
    got = {r.date: r.quantity for r in snapshots.interpolate(rows).collect()}
    gap = (dt.date(2025, 1, 1) - dt.date(2020, 1, 1)).days
    step = (dt.date(2022, 7, 2) - dt.date(2020, 1, 1)).days
    exact = Decimal(3_000_000 * gap + (50 - 3_000_000) * step) / Decimal(gap)
    assert got[dt.date(2022, 7, 2)] == exact.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    assert len(got) == gap + 1
