import random

import pytest
from pyspark.sql import functions as F

from cropmart.llm import toxicity


def test_held_out_accuracy(spark, sf_dir):
    scores = toxicity.document_toxicity(spark, sf_dir)
    labels = toxicity.read(spark, sf_dir, "labels").select("doc_id", "toxic")
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    assert scores.count() == 1000
    assert sum(r.predicted == r.toxic for r in rows) / len(rows) >= 0.9
    assert all(0 <= r.score <= 1 for r in rows)


def test_disguised_words():
    assert toxicity.plain("1d1ot!") == ("idiot", True)
    assert toxicity.plain("House,") == ("house", False)
    assert toxicity.plain("2024") == ("oa", False)


def test_features_of_odd_texts():
    rows = toxicity.text_features([None, "", " \n", "You bad, bad man! YOU"], frozenset(["bad"]), {})
    assert (rows[:3] == 0).all()
    found = dict(zip(toxicity.FEATURES, rows[3]))
    assert found["lexicon_density"] == pytest.approx(0.4)
    assert found["near_you"] == pytest.approx(0.4) and found["densest_passage"] == 2
    assert found["shouted"] == pytest.approx(0.2)


def test_missing_classes(spark, make_docs):
    docs = make_docs(["one", None, ""]).withColumn("toxic", F.lit(1))
    none = spark.createDataFrame([(0, None)], "doc_id long, toxic int")
    assert {r.score for r in toxicity.fit(docs, none).score(docs).collect()} == {0.0}
    only = spark.createDataFrame([(0, 1), (0, 1)], "doc_id long, toxic int")
    assert {r.score for r in toxicity.fit(docs, only).score(docs).collect()} == {1.0}
    assert toxicity.fit(docs, only).score(make_docs([])).count() == 0


def test_a_banner_on_all_texts_changes_little(spark, make_docs):
    # Made-up texts: all begin with the same long banner; toxic ones hold one of few insults.
    chance = random.Random(3)
    banner = "Welcome to the village forum, please be kind to each other and read the rules first. "
    word = lambda: "".join(chance.choice("bcdfgklmn") + chance.choice("aeiou") for _ in range(3))
    clean = [word() for _ in range(400)]
    insults = ["zorvik", "quaxel", "wexpot"]
    texts, toxic = [], []
    for i in range(480):
        words = chance.choices(clean, k=40)
        if i % 3 == 0:
            words[5::9] = [chance.choice(insults) for _ in words[5::9]]
        texts.append(banner + " ".join(words))
        toxic.append(int(i % 3 == 0))
    docs = make_docs([*texts, (None, texts[0]), (2**60 + 1, texts[1])])
    labels = spark.createDataFrame(list(enumerate(toxic[:360])), "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.fit(docs, labels).score(docs).collect()}
    right = [(scores[i] >= toxicity.REJECT_FROM) == bool(toxic[i]) for i in range(360, 480)]
    assert sum(right) / len(right) >= 0.95
    assert scores[None] == scores[0] and scores[2**60 + 1] == scores[1]
