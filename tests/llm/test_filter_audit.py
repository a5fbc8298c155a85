"""The audit of filter orders against SQL, and how odd rows are treated."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cropmart.llm import filter_audit as fa
from tests.conftest import assert_same


def test_matches_sql(spark, sf_dir, corpus):
    assert_same(fa.document_filters(spark, sf_dir), corpus, fa.DOCUMENT_FILTERS_SQL)


def test_bit_counts():
    chance = np.random.default_rng(3)
    for size in (0, 1, 2, 3, 4, 5, 100, 4097):
        words = chance.integers(0, 1 << 32, size, np.uint32)
        assert fa.bit_counts(words).tolist() == [int((words >> i & 1).sum()) for i in range(32)]


def steps(df, order):
    return {(r.part, r.step): r for r in df.where(F.col("filter_order") == order).collect()}


def test_odd_rows(spark, make_docs):
    # Made-up texts: NULL and empty ones are short and equal; one clean text comes three times.
    clean = " ".join(f"word{i}" for i in range(100))
    docs = make_docs([(1, None), (2, ""), (7, clean), (5, clean), (5, clean), (None, "x")])
    labels = spark.createDataFrame([(5, 1, None), (5, None, 1), (9, 1, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    got = fa.audit(docs.withColumn("failed", F.lit(1)).withColumn("part", F.lit(2)), labels)
    rows = steps(got, "AEBCD")
    first, second = rows["", 1], rows["", 2]
    assert (first.kept, first.removed, first.redundant, first.unique_fails) == (3, 3, 0, 2)
    assert (second.kept, second.removed, second.redundant, second.unique_fails) == (1, 2, 1, 2)
    assert (second.good_lost, second.toxic_lost) == (1, 1)
    assert got.count() == 600


def test_empty_table(spark, make_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert fa.audit(make_docs([]), labels).count() == 0
