import random

import numpy as np
import pytest

from cropmart.llm import repeats


def brute_force(rows):
    """Cut repeated strings out with a set of all earlier ones."""
    seen, result = set(), set()
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for at in range(len(data) - repeats.LENGTH + 1):
            string = data[at:at + repeats.LENGTH]
            if string in seen:
                removed[at:at + repeats.LENGTH] = b"\1" * repeats.LENGTH
            seen.add(string)
        kept = bytes(b for b, r in zip(data, removed) if not r)
        spans = len([s for s in bytes(removed).split(b"\0") if s])
        result.add((doc_id, len(data), sum(removed), spans, kept))
    return result


def found(df):
    return {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in df.collect()}


def test_matches_brute_force(spark, small_dir):
    docs = repeats.read(spark, small_dir, "documents")
    assert found(repeats.remove_repeats(docs)) == brute_force(docs.select("doc_id", "text").collect())


def test_odd_texts(make_docs, monkeypatch):
    # Made-up texts: shared passages with different surroundings, runs of one letter, slices.
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choices("abcdé ", k=n))
    passage = letters(300)
    texts = [letters(80) + passage[rng.randrange(150):rng.randrange(180, 300)] + letters(80)
             for _ in range(40)]
    texts += [None, "", "x" * 99, "x" * 100, "x" * 350, "y" * 101, passage, passage, "abc" * 90]
    assert found(repeats.remove_repeats(make_docs(texts))) == brute_force(enumerate(texts))
    assert repeats.remove_repeats(make_docs([])).count() == 0


def test_merged_shards_equal_one_order():
    rng = np.random.default_rng(2)
    base = rng.integers(97, 100, 400, dtype=np.uint8)
    pieces = [base[a:a + rng.integers(100, 200)] for a in rng.integers(0, 200, 50)]
    ids, starts = np.arange(50) // 2, np.arange(50) % 2 * 1000
    many = repeats.repeated_windows(pieces, ids, starts, shard_bytes=300)
    assert (many == repeats.repeated_windows(pieces, ids, starts)).all()
    seen = set()
    expected = [len(p) - at >= 100 and (key := p[at:at + 100].tobytes()) in seen or seen.add(key)
                if len(p) - at >= 100 else False for p in pieces for at in range(len(p))]
    assert (many == [bool(e) for e in expected]).all()


def test_repeated_rows_are_one_document(make_docs):
    # Made-up text, given twice under one id and once more, with a new end, under another.
    text = "".join(random.Random(1).choices("abcdef ", k=500))
    rows = repeats.remove_repeats(make_docs([(1, text), (1, text), (2, text[:300] + "new end")])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(1, 0), (1, 0), (2, 300)]


@pytest.mark.parametrize("partitions", [1, 2])
def test_first_of_a_widely_shared_passage_stays(spark, make_docs, monkeypatch, partitions):
    # Made-up texts: one passage in many documents, alone or between different words.
    monkeypatch.setattr(repeats, "SAMPLED", 1)
    monkeypatch.setattr(repeats, "FEWEST", 2)
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = letters(400)
    texts = [passage if i % 3 else letters(50) + passage + letters(50) for i in range(90)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert found(repeats.remove_repeats(make_docs(texts))) == brute_force(enumerate(texts))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
