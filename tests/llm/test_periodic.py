"""Periodic runs against a search of every period, and how odd rows are treated."""

from __future__ import annotations

import random

import numpy as np

from cropmart.llm import periodic as p


def runs_by_trying_periods(words, least_words):
    """Every maximal stretch for every period; of equal stretches the smallest period."""
    best = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i - start + period
                if length >= max(least_words, 2 * period):
                    best.setdefault((start, length), period)
                start = None
    return sorted((s, n, q) for (s, n), q in best.items())


def test_equals_trying_every_period():
    chance = random.Random(5)
    for _ in range(400):
        words = [chance.randrange(chance.choice([1, 2, 3])) for _ in range(chance.randrange(60))]
        if chance.random() < 0.5:
            words += words[-chance.randrange(1, 9):] * chance.randrange(9)
        for least in (4, 12):
            got = [tuple(r) for r in p.find_in(np.array(words, np.int64), least).tolist()]
            assert got == runs_by_trying_periods(words, least)


def test_texts_of_a_batch_do_not_mix():
    chance = random.Random(6)
    texts = [" ".join(chance.choice("ab") for _ in range(chance.randrange(40))) for _ in range(200)]
    for text, (size, runs, rest) in zip(texts, p.runs_and_rest(texts, 6)):
        words = text.split()
        want = runs_by_trying_periods(words, 6)
        dropped = {i for s, n, q in want for i in range(s + q, s + n)}
        assert (size, [tuple(r) for r in runs.tolist()]) == (len(words), want)
        assert rest == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_rows(make_docs):
    # Made-up texts: NULL, empty, white space only, a no-break space inside a word, very long.
    docs = make_docs([(2**60 + 1, "so it goes " * 5), (None, None), (3, ""), (4, " \n\t"),
                      (5, "x\u00a0y " * 12), (6, "a " * 300_000), (6, "a " * 300_000)])
    rows = p.find_runs(docs.selectExpr("*", "1 AS runs", "2 AS collapsed")).collect()
    got = sorted((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in rows)
    assert got == [(0, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""),
                   (5, 12, [(0, 12, 1)], "x\u00a0y"),
                   (6, 300_000, [(0, 300_000, 1)], "a"), (6, 300_000, [(0, 300_000, 1)], "a"),
                   (2**60 + 1, 15, [(0, 15, 3)], "so it goes")]
    assert p.find_runs(make_docs([])).count() == 0
