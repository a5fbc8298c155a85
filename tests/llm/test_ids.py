"""Ids beyond the exact range of doubles stay as they are beside a missing id."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from cropmart.llm import language, near_dedup, scoring, subwords

LARGE = 2**60 + 1


@pytest.fixture
def docs(make_docs):
    return make_docs([(LARGE, "the cat and the dog of the house"), (None, "der Hund und die Katze im Haus"),
                      (3, "the dog and the cat")]).coalesce(1)


def ids(rows):
    return {r.doc_id for r in rows.select("doc_id").collect()}


def test_language(docs):
    training = docs.selectExpr("text", "CASE WHEN text LIKE 'der%' THEN 'de' ELSE 'en' END AS lang")
    assert ids(language.identify(docs, language.learn(training))) == {LARGE, None, 3}


def test_near_duplicates(docs):
    assert ids(near_dedup.near_duplicates(docs)) == {LARGE, None, 3}


def test_scores(docs):
    assert ids(scoring.score(docs, docs)) == {LARGE, None, 3}


def test_segmentations(docs):
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    assert ids(subwords.sample_segmentations(docs, model)) == {LARGE, None, 3}
