from pyspark.sql import functions as F

import corpus_pipeline as cp
from cropmart.llm.tables import read, stored


def test_stages_keep_clean_documents(spark, small_dir):
    docs = read(spark, small_dir, "documents")
    toxic = {r.doc_id for r in read(spark, small_dir, "labels").where("toxic = 1").collect()}
    kept = {}
    for name, stage in cp.STAGES:
        columns = docs.columns
        docs = stored(stage(spark, docs, small_dir), "stage")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns or name == "packing"
    assert len(kept["toxicity"] & toxic) <= len(toxic) // 4
    assert kept["toxicity"] > kept["exact copies"] > kept["near duplicates"]
    assert kept["near duplicates"] == kept["repeated passages"] == kept["packing"]


def test_odd_rows(spark, make_docs):
    # Made-up texts: NULL, empty, a repeated row and a repeated passage with split characters.
    passage = "é" * 120
    docs = make_docs([None, "", (9, "row"), (9, "row"), "a " + passage, "b " + passage + " tail"])
    copies = cp.drop_copies(spark, docs, "")
    assert sorted(r.doc_id for r in copies.collect()) == [0, 4, 5, 9]
    cut = {r.doc_id: r.text for r in cp.cut_repeats(spark, docs.dropDuplicates(["doc_id"]), "")
           .collect()}
    assert cut[0] is None and cut[1] == "" and cut[4] == "a é" and cut[5] == "b tail"
    assert cp.pack_windows(spark, docs, "").count() == docs.count()


def test_rows_that_share_an_id(spark, make_docs):
    # Made-up rows: repeated ones, ids with two texts, rows without an id, clashing columns.
    near = " ".join(f"w{i}" for i in range(60))
    docs = make_docs([(9, "row"), (9, "row"), (9, "other"), (1, "same"), (2, "same"), (2, "own"), (None, "x"),
                      (None, "y"), (3, near), (4, near + " end"), (4, "apart")]).selectExpr(
        "*", "7 AS left", "8 AS text_sha256", "9 AS kept")

    def texts(rows):
        assert rows.columns == docs.columns
        assert {(r["left"], r.text_sha256, r.kept) for r in rows.collect()} == {(7, 8, 9)}
        return sorted((r.doc_id or 0, r.text) for r in rows.collect())

    copies = cp.drop_copies(spark, docs, "")
    alone = [(0, "x"), (0, "y"), (1, "same"), (2, "own"), (3, near), (4, "apart"), (9, "other"), (9, "row")]
    assert texts(copies) == sorted([*alone, (4, near + " end")])
    assert texts(cp.drop_near_duplicates(spark, copies, "")) == alone
    cut = texts(cp.cut_repeats(spark, copies, ""))
    assert [row for row in cut if not row[1].endswith("end")] == alone and len(cut) == 9


def test_toxic_text_of_a_shared_id(spark, make_docs, monkeypatch):
    # Made-up scores: only the text with the word "bad" is rejected.
    class Model:
        def score(self, docs):
            return docs.select("doc_id", F.col("text").contains("bad").cast("double").alias("score"))

    monkeypatch.setattr(cp, "read", lambda *_: None)
    monkeypatch.setattr(cp.toxicity, "fit", lambda *_: Model())
    docs = make_docs([(1, "bad"), (1, "good"), (None, "bad"), (None, None)])
    assert {r.text for r in cp.drop_toxic(spark, docs, "").collect()} == {"good", None}


def test_cut_texts_are_shuffled_with_their_rows(make_docs, capsys):
    # Made-up texts with one repeated passage; large and missing numbers stay as they are.
    passage = "".join(f"{i:03}" for i in range(60))
    docs = make_docs([passage, "b " + passage, None]).selectExpr(
        "*", "IF(doc_id = 2, NULL, 9007199254740993 + doc_id) AS number")
    cut = cp.cut_repeats(None, docs, "")
    cut.explain()
    assert capsys.readouterr().out.count("Join") == 2  # to cut pieces out, and to cut the texts
    assert sorted((r.doc_id, r.text, r.number) for r in cut.collect()) == [
        (0, passage, 9007199254740993), (1, "b ", 9007199254740994), (2, None, None)]
