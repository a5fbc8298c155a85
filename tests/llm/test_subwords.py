import math
import os
import zlib
from collections import Counter
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest

from cropmart.llm import subwords


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def test_round_trip_of_distinct_segmentations(spark, small_dir, model):
    docs = subwords.read(spark, small_dir, "documents").limit(60)
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = subwords.sample_segmentations(docs, model, 3)
    rows = found.collect()
    assert len({(r.doc_id, bytes(r.ids)) for r in rows}) == len(rows) == 3 * len(texts)
    assert all(r.log_probability <= 0 and 0 <= r.inclusion <= 1 for r in rows)
    assert all(r.text == texts[r.doc_id] for r in subwords.decoded(found, model).collect())
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in rows}


def test_odd_texts(make_docs, model):
    # Made-up texts: NULL, empty, spaces, line ends, letters without a piece, a very long word.
    texts = [None, "", " ", "a  b\n\n c ", "é漢\U0001F600 x", "ab" * 3000, "x"]
    found = subwords.sample_segmentations(make_docs(texts), model, 2)
    back = {(r.doc_id, r.text) for r in subwords.decoded(found, model).collect()}
    assert back == {(i, t or "") for i, t in enumerate(texts)}
    assert subwords.sample_segmentations(make_docs([]), model).count() == 0


def test_every_segmentation_of_a_document_is_decoded(spark, make_docs, model, tmp_path):
    # Made-up texts.
    texts = [None, "", "two  words\n", "é漢\U0001F600 x", "a longer text, cut in many ways"]
    make_docs(texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = subwords.document_segmentations(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.n_chars, r.text_crc32) for r in found} == {
        (i, len(t or ""), zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    assert Counter(r.doc_id for r in found) == {0: 1, 1: 1, 2: 2, 3: 2, 4: 2}


def every_segmentation(pieces, word):
    """All ways to spell ``word`` and their weights, by plain recursion over the model's pieces."""
    own = {text.replace(b" ", subwords.SPACE.encode()): i for i, text in pieces.text.items()
           if pieces.weights[i] != subwords.BYTE_WEIGHT}

    def ways(left):
        if not left:
            return {(): 0.0}
        found, data = {}, left[0].encode()
        for n in range(1, len(left) + 1):
            if (piece := own.get(left[:n].encode())) is not None:
                found |= {(piece, *rest): -math.log(piece + 2) + w for rest, w in ways(left[n:]).items()}
        if data not in own:
            codes = tuple(int(pieces.byte_ids[b]) for b in data)
            found |= {codes + rest: subwords.BYTE_WEIGHT * len(data) + w for rest, w in ways(left[1:]).items()}
        return found

    return ways(word)


@pytest.mark.parametrize("text", ["cat a", "x", "Größe", "a\U0001F600b", "one  two"])
def test_all_segmentations_and_their_chances_equal_plain_recursion(model, text):
    pieces = subwords.Pieces(model)
    expected = {(): 0.0}
    for word in pieces.words(text):
        expected = {a + b: v + w for a, v in expected.items()
                    for b, w in every_segmentation(pieces, word).items()}
    total = math.log(math.fsum(map(math.exp, expected.values())))
    (found,) = subwords.samples(pieces, [pieces.words(text)], ["all"], len(expected) + 5)
    assert {tuple(np.frombuffer(ids, "<u4").tolist()) for ids, _, _ in found} == set(expected)
    assert len(found) == len(expected)
    for ids, value, inclusion in found:
        assert value == pytest.approx(expected[tuple(np.frombuffer(ids, "<u4").tolist())] - total, abs=1e-9)
        assert inclusion == 1


def test_a_text_is_segmented_alike_whatever_comes_with_it(model):
    pieces = subwords.Pieces(model)
    texts = [pieces.words(t) for t in ("some words to cut", "", "others, longer ones; 漢 too", "a")]
    together = list(subwords.samples(pieces, texts, list("abcd"), 3))
    assert together == [next(subwords.samples(pieces, [t], [s], 3)) for t, s in zip(texts, "abcd")]


def test_samples_follow_sampling_without_replacement(model):
    pieces, draws = subwords.Pieces(model), 20_000
    words = pieces.words("cat a")
    (every,) = subwords.samples(pieces, [words], ["all"], 1000)
    every = {ids: math.exp(p) for ids, p, _ in every}
    assert math.fsum(every.values()) == pytest.approx(1)
    pairs = Counter(tuple(ids for ids, _, _ in found) for found in subwords.samples(
        pieces, [words] * draws, list(map(str, range(draws))), 2))
    for a, b in permutations(sorted(every, key=every.get)[-4:], 2):
        expected = every[a] * every[b] / (1 - every[a])
        assert pairs[a, b] / draws == pytest.approx(expected, abs=4 * (expected / draws) ** 0.5 + 1e-3)
