"""Repaired names, prices as known at their arrival, and the fact kept current by streams."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from cropmart.operators.repair import repair_names
from cropmart.plans import stream_jobs as sj
from cropmart.sources.tables import table_path
from cropmart.streaming.prices import read_feed_stream
from tests.conftest import assert_same, duck_for, rows_of


def edits(a, b):
    """Levenshtein distance by the full table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def expected_repairs(names, masters):
    out = {}
    for field, name in names:
        if name in masters[field]:
            continue
        near = {m: edits(name, m) for m in masters[field] if abs(len(m) - len(name)) < 3}
        least = min(near.values(), default=3)
        best = [m for m, d in near.items() if d == least] if least < 3 else []
        out[field, name] = (least if best else None, len(best), best[0] if len(best) == 1 else None)
    return out


def test_repairs_equal_comparing_all_names(spark):
    # Made-up names over few letters, so that many are near each other; one is very long.
    chance = random.Random(2)
    word = lambda: "".join(chance.choice("abñ ") for _ in range(chance.randrange(7)))
    masters = {f: {word() for _ in range(25)} for f in ("product", "region")}
    names = {(f, word()) for f in masters for _ in range(150)} | {("region", "x" * 700)}
    got = repair_names(
        spark.createDataFrame([(f, n, 1) for f, n in names] + [("region", None, 9)], "field string, name string, rows long"),
        spark.createDataFrame([(f, n) for f, all_names in masters.items() for n in all_names], "field string, name string"))
    assert {(r.field, r.name): (r.distance, r.candidates, r.repaired_name)
            for r in got.collect()} == expected_repairs(names, masters)


def known_by_loops(rows, asked, same_day):
    out = {}
    for key, date, at in asked:
        known = [f for f in rows if f[0] == key and f[2] <= at and (f[1] < date or same_day and f[1] == date)]
        best = max(known, key=lambda f: (f[1], f[2], f[3]), default=None)
        out[key, date, at] = (best and best[1], best and best[3])
    return out


def test_streamed_fact_equals_the_batch_fact(spark, odd_dir):
    assert_same(sj.stream_conformed_fact(spark, odd_dir), duck_for(odd_dir), sj.STREAM_CONFORMED_FACT_SQL)
