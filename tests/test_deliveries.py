"""The gate that judges whole deliveries before their rows are published."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from cropmart.plans import delivery_jobs as dj
from cropmart.sources.joblog import OpsLog
from cropmart.sources.versions import Draft, TableSet
from tests.conftest import assert_same, duck_for, rows_of

PRICES = "product_name string, region_name string, date date, avg_price decimal(20,4), received_at timestamp_ntz"


@pytest.fixture
def admit(spark):
    """Hand over made-up prices, given as pairs of arrival day and price; 0 is a bad price."""
    names = [spark.createDataFrame([(n,)], "name string") for n in ("Maize", "A")]
    root = tempfile.mkdtemp(prefix="cropmart-gate-")
    gate, log = TableSet(spark, f"{root}/gate"), OpsLog(spark, f"{root}/logs")

    def run(*rows):
        feed = spark.createDataFrame(
            [("Maize", "A", dt.date(2024, 1, 1), Decimal(price), day and dt.datetime(2024, 1, day, 23, 59))
             for day, price in rows], PRICES)
        found = dj.admit_deliveries({"crop_prices": feed}, *names, gate, log)
        return sorted((r.delivery_date and r.delivery_date.day or 0, r.rows, r.bad_rows, r.status)
                      for r in found.collect())
    run.gate, run.log = gate, log
    return run


EDGE = [(1, 0)] + [(1, 9)] * 19
OVER = [(2, 0)] * 2 + [(2, 8)] * 18
UNDATED = [(None, 7)]


def stored(gate):
    return [rows_of(gate.read(name).drop("run").collect()) for name in ("crop_prices", "crop_prices_held")]


def test_one_bad_row_of_twenty_passes_and_two_are_held_whole(admit):
    assert admit(*EDGE, *OVER, *UNDATED) == [(0, 1, 0, "published"), (1, 20, 1, "published"), (2, 20, 2, "held")]
    clean, held = stored(admit.gate)
    assert sorted(int(r[3]) for r in clean) == [7] + [9] * 19
    assert sorted((int(r[3]), r[5]) for r in held) == [(0, "price_range")] * 2 + [(8, "passed")] * 18


def test_deliveries_one_by_one_or_twice_give_the_same_tables(spark, admit, monkeypatch):
    assert admit() == []
    admit(*EDGE)

    def stop(draft):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(Draft, "commit", stop)
        with pytest.raises(RuntimeError):
            admit(*OVER)
    admit(*EDGE, *OVER)
    found = admit(*EDGE, *OVER, *UNDATED)
    assert found == admit(*OVER, *UNDATED) == [(0, 1, 0, "published"), (1, 20, 1, "published"), (2, 20, 2, "held")]
    clean, held = stored(admit.gate)
    assert (len(clean), len(held)) == (20, 20)
    runs = admit.log.job_runs().orderBy("job_id").collect()
    assert [(r.status, r.records_written) for r in runs] == [
        ("SUCCESS", 0), ("SUCCESS", 19), ("FAILED", 0), ("SUCCESS", 0), ("SUCCESS", 1), ("SUCCESS", 0)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_deliveries_equal_sql(spark, folder):
    from tests.conftest import data_root
    assert_same(dj.gate_deliveries(spark, f"{data_root()}/{folder}"), duck_for(f"{data_root()}/{folder}"),
                dj.GATE_DELIVERIES_SQL)
