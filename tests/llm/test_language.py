from itertools import product

import numpy as np
from pyspark.sql import functions as F

from cropmart.llm import language


def test_held_out_accuracy(spark, sf_dir):
    found = language.document_languages(spark, sf_dir)
    truth = language.read(spark, sf_dir, "documents").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert found.count() == truth.count()
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) >= 0.97


def test_mixed_and_odd_texts(make_docs):
    # Made-up sentences in three languages, one of them in another script.
    english = "the weather is nice and we walk through the green fields "
    german = "das wetter ist schön und wir gehen durch die grünen felder "
    russian = "погода хорошая и мы идём по зелёным полям "
    train = make_docs([english, german, russian]).withColumn(
        "lang", F.element_at(F.array(*map(F.lit, ("en", "de", "ru"))), (F.col("doc_id") + 1).cast("int")))
    model = language.learn(train)
    docs = make_docs([None, "", "123 !?", english * 3 + german * 2, "погода the", "İ " + english])
    rows = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [rows[i].lang_pred for i in range(3)] == ["und"] * 3
    assert [s.lang for s in rows[3].spans] == ["en", "de"] and rows[3].lang_pred == "en"
    assert abs(rows[3].spans[1].start - 3 * len(english)) <= 8 and 0.5 < rows[3].score < 0.7
    assert [s.lang for s in rows[4].spans] == ["ru", "en"]
    assert rows[5].lang_pred == "en"
    assert language.identify(make_docs([]), model).count() == 0
    untaught = language.learn(make_docs(["a"]))
    assert {r.lang_pred for r in language.identify(docs, untaught).collect()} == {"und"}


def test_decoding_is_the_best_of_all_sequences():
    rng = np.random.default_rng(6)
    sizes = np.array([3, 0, 5, 1])
    scores = rng.normal(size=(9, 3)) * 3
    labels = language.best_labels(scores, sizes, cost=2.0)
    for start, size in zip(np.cumsum(sizes) - sizes, sizes):
        value = lambda path: (sum(scores[start + i, k] for i, k in enumerate(path))
                              - 2.0 * sum(a != b for a, b in zip(path, path[1:])))
        if size:
            best = max(product(range(3), repeat=int(size)), key=value)
            assert value(labels[start:start + size]) == value(best)
