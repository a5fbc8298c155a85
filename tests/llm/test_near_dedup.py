import random
import re

import numpy as np
import pandas as pd

from cropmart.llm import near_dedup as nd
from cropmart.llm.components import connected_components


def brute_force(rows, n):
    """Components by comparing every pair of shingle sets."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = ({tuple(words[i:i + n]) for i in range(len(words) - n + 1)}
                        or ({tuple(words)} if words else set()))
    least = {i: i for i in sets}
    ids, changed = sorted(sets), True
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and min(len(sets[a]), len(sets[b])) * 5 >= max(len(sets[a]), len(sets[b])) * 4
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return {(i, len(sets[i]), least[i], least[i] == i) for i in ids}


def found(df):
    return {tuple(r) for r in df.collect()}


def test_matches_brute_force(spark, small_dir):
    docs = nd.read(spark, small_dir, "documents")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert found(nd.document_components(spark, small_dir)) == brute_force(rows, 4)


def test_chains_stars_and_odd_texts(make_docs, monkeypatch):
    # Made-up texts: edited copies of one text, a chain of edits, shared passages, odd texts.
    monkeypatch.setattr(nd, "BLOCK", 16)
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    original = [word() for _ in range(200)]
    texts = []
    for _ in range(60):
        copy = list(original)
        for at in rng.sample(range(200), 3):
            copy[at] = word()
        texts.append(" ".join(copy))
    chain = list(original[::-1])
    for _ in range(12):
        chain[rng.randrange(200)] = word()
        texts.append(" ".join(chain))
    texts += [" ".join(original[:60] + [word() for _ in range(60)]) for _ in range(40)]
    texts += [None, "", " \n", "Two words", "two WORDS", "É a b c", "é a b c", " ".join(original)]
    assert found(nd.near_duplicates(make_docs(texts), 4)) == brute_force(enumerate(texts), 4)
    assert nd.near_duplicates(make_docs([])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(60, 50), (50, 50)],
                                  "a long, b long")
    got = {(r.id, r.component) for r in connected_components(links).collect()}
    assert got == {(i, 0) for i in range(41)} | {(50, 50), (60, 50)}


def test_signature_distance_estimates_similarity():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    differ = [(nd.signature(values[i:i + 900]) != nd.signature(values[i + 100:i + 1000])).sum()
              for i in range(0, 2000, 50)]
    assert 3 < np.mean(differ) < 10


def test_links_between_components_from_differences():
    rng = np.random.default_rng(8)
    pivot = set(range(50))
    sets = [{int(v) for v in rng.choice(70, rng.integers(30, 50), replace=False)} for _ in range(20)]
    sets += [set(sets[i]) ^ {100 + i} for i in range(5)]
    component = np.array([*range(20), 0, 1, 30, 31, 32])
    only = [np.array(sorted(s ^ pivot), np.uint32) for s in sets]
    links = nd.link_components(np.arange(25), component, np.array([len(s) for s in sets]), only)
    similar = lambda i, j: 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    expected = {frozenset((component[i], component[j])) for i in range(25) for j in range(i)
                if component[i] != component[j] and similar(i, j)}
    assert {frozenset((component[i], component[j])) for i, j in links} == expected
    assert all(similar(i, j) for i, j in links)


def test_last_row_of_a_cut_bucket_stays(monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 4)
    keys = [[0, 0], [1, 1, 1], [1, 1], [1, 2, 2], [3, 3]]
    batches = [pd.DataFrame({"key": k, "id": range(10 * i, 10 * i + len(k)), "size": 5, "quick1": 0,
                             "quick2": 0}) for i, k in enumerate(keys)]
    kept = pd.concat(nd._pivots(batches))
    assert sorted(kept["id"]) == sorted(i for b in batches for i in b["id"])
