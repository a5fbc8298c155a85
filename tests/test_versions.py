"""Stored tables whose versions change as a whole, wherever a job stops."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from cropmart.plans import ops_jobs, refresh
from cropmart.sources.versions import Draft, TableSet
from tests.conftest import rows_of


def numbers(spark, *rows):
    return spark.createDataFrame(list(rows), "place string, n int")


def test_versions_switch_together(spark):
    tables = TableSet(spark, tempfile.mkdtemp(prefix="cropmart versions-"))
    assert tables.version() == 0 and tables.read("a") is None
    draft = tables.draft()
    draft.store("a", numbers(spark, ("x/y z", 1), ("ü%20", 2), (None, 3)), ["place"])
    draft.store("b", numbers(spark))
    assert tables.read("a") is None
    assert draft.commit() == 1
    draft = tables.draft()
    draft.store("a", numbers(spark, ("x/y z", 9)), ["place"], keep_other_parts=True)
    assert rows_of(tables.read("a").collect()) == rows_of([("x/y z", 1), ("ü%20", 2), (None, 3)])
    draft.commit()
    assert rows_of(tables.read("a").collect()) == rows_of([("x/y z", 9), ("ü%20", 2), (None, 3)])
    assert rows_of(tables.read("a", 1).collect()) == rows_of([("x/y z", 1), ("ü%20", 2), (None, 3)])
    assert tables.read("b").count() == 0 and tables.read("b").columns == ["place", "n"]
    draft = tables.draft()
    draft.store("a", numbers(spark), ["place"], keep_other_parts=True)
    draft.commit()
    assert tables.read("a").count() == 3


@pytest.mark.parametrize("stop_at", [0, 1])
def test_a_stop_before_the_switch_loses_nothing(spark, monkeypatch, stop_at):
    # Made-up prices; the first or the second merge stops after writing all its files.
    schema = "date date, product_name string, region_name string, avg_price double, received_at timestamp_ntz"
    row = lambda month, price, day: (dt.date(2024, month, 1), "Maize", "A", price, dt.datetime(2025, 1, day))
    batches = [spark.createDataFrame(rows, schema)
               for rows in ([row(1, 1.0, 1), row(2, 2.0, 1)], [row(2, 5.0, 2), row(3, 3.0, 2)])]
    path = tempfile.mkdtemp(prefix="cropmart-stop-")
    for batch in batches[:stop_at]:
        refresh.upsert_prices(spark, batch, path)
    before = TableSet(spark, path).folders()
    commit = Draft.commit

    def stop(draft):
        raise KeyboardInterrupt

    monkeypatch.setattr(Draft, "commit", stop)
    with pytest.raises(KeyboardInterrupt):
        refresh.upsert_prices(spark, batches[stop_at], path)
    assert TableSet(spark, path).folders() == before
    monkeypatch.setattr(Draft, "commit", commit)
    for batch in batches[stop_at:]:
        rows = refresh.upsert_prices(spark, batch, path).collect()
    assert sorted((r.date.month, r.avg_price) for r in rows) == [(1, 1.0), (2, 5.0), (3, 3.0)]


def test_a_stopped_first_mart_is_built_anew(spark, small_dir, monkeypatch):
    root = tempfile.mkdtemp(prefix="cropmart-first-")
    with monkeypatch.context() as patched:
        patched.setattr(Draft, "commit", lambda draft: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ops_jobs.refresh_mart_incrementally(spark, small_dir, root)
    again = rows_of(ops_jobs.refresh_mart_incrementally(spark, small_dir, root).collect())
    assert again == rows_of(ops_jobs.refresh_mart_incrementally(spark, small_dir).collect())
