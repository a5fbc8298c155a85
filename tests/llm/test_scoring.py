import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cropmart.llm import scoring


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), ""]


def check_base(rows, texts, training):
    counts = Counter(t for text in training for t in tokens(text))
    total = sum(counts.values())
    for r in rows:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (
            len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(sum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own), rel=1e-9)


def test_scores_beat_word_frequencies_on_held_out_documents(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(scoring, "FREQUENT", 20_000)
    texts = {r.doc_id: r.text for r in scoring.read(spark, sf_dir, "documents").collect()}
    rows = scoring.document_scores(spark, sf_dir).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id for r in rows if r.held_out} == {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    check_base(rows, texts, [t for i, t in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2])
    gain = [(r.score - r.base_score) / r.n_tokens for r in rows if r.held_out]
    assert np.mean(gain) > 0.1


def test_odd_texts(make_docs):
    # Made-up texts: NULL, empty, unseen words; then a model without any training text.
    texts = [None, "", "A b a", "unseen É b", "a " * 5000]
    docs = make_docs(texts)
    rows = scoring.score(docs, docs.where("doc_id < 3")).collect()
    check_base(rows, texts, texts[:3])
    assert all(r.score < 0 and math.isfinite(r.score) for r in rows)
    empty = make_docs([])
    check_base(scoring.score(docs, empty).collect(), texts, [])
    assert scoring.score(empty, docs).count() == 0


def test_gradients():
    rng = np.random.default_rng(0)
    net = scoring.Network(np.ones(3), np.ones((2, scoring.CLASS_SIZE)), 9)
    for k, w in net.weights.items():
        net.weights[k] = w.astype(float) + rng.normal(0, 0.3, w.shape)
    symbols, kind = rng.integers(0, 9, (5, 4)), rng.integers(0, 3, (5, 4))
    place = np.where(kind < 2, rng.integers(0, scoring.CLASS_SIZE, (5, 4)), -1)
    starts, state = rng.random((5, 4)) < 0.2, rng.normal(size=(4, scoring.HIDDEN))

    def loss():
        states, _, _ = net.read(symbols, starts, state)
        return -net.output(states.reshape(-1, scoring.HIDDEN), kind.ravel(), place.ravel())[0].mean()

    grads, _ = net.gradients(symbols, starts, state, kind, place)
    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        before = net.weights[name][at]
        net.weights[name][at] = before + 0.01
        high = loss()
        net.weights[name][at] = before - 0.01
        assert (high - loss()) / 0.02 == pytest.approx(grad[at], rel=0.02), name
        net.weights[name][at] = before


def test_every_token_is_learned_from(spark, make_docs, monkeypatch):
    # Made-up texts: one very long document beside short ones.
    monkeypatch.setattr(scoring, "TOKENS_AT_ONCE", 3000)
    learned = []
    train = scoring.train
    monkeypatch.setattr(scoring, "train", lambda *given: learned.append(train(*given)))
    docs = make_docs(["a b c " * 5000, *(f"d{i % 7} e f" for i in range(300)), None])
    rows = scoring.score(docs, docs).collect()
    assert learned == [15_001 + 300 * 4 + 1] == [rows[0].train_tokens]
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
