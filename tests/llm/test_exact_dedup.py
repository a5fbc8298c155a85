from pyspark.sql import functions as F

from cropmart.llm import exact_dedup as ed
from tests.conftest import assert_same


def test_matches_sql(spark, sf_dir, corpus):
    assert_same(ed.document_copies(spark, sf_dir), corpus, ed.DOCUMENT_COPIES_SQL)


def test_odd_rows(spark, make_docs):
    # Made-up texts: white-space variants, a no-break space, empty, NULL and one repeated row.
    docs = make_docs([(5, "a b"), (3, "ab"), (4, "a\tb"), (1, None), (2, " \n"), (7, "x"),
                      (7, "x"), (8, "a b")]).withColumn("content", F.lit(1))
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in ed.find_copies(docs).collect()}
    assert got == {(5, 4, 3, False), (3, 4, 3, False), (4, 4, 3, True), (1, 2, 2, False),
                   (2, 2, 2, True), (7, 7, 2, True), (7, 7, 2, False), (8, 8, 1, True)}


def test_frequent_text_is_sliced_yet_one_group(make_docs):
    docs = make_docs([(i, "same words") for i in range(400)] + [(900, "same  words")])
    rows = ed.find_copies(docs).collect()
    assert {(r.keep_id, r.group_size) for r in rows} == {(900, 401)}
    assert [r.doc_id for r in rows if r.kept] == [900]


def test_empty_table(make_docs):
    assert ed.find_copies(make_docs([])).count() == 0
