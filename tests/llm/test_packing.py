import os
import random
from itertools import product
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from cropmart.llm import packing


def definition():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def check_packing(docs, pieces, window):
    """Every id lies in one piece, and sequences are gapless and no longer than a window."""
    tokenizer = Tokenizer.from_str(definition())
    expected = [(r.doc_id, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1])
                for r in docs.collect()]
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
        assert p.length * 4 == len(p.ids)
    for doc_id, ids in expected:
        parts = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist() == ids
        assert {p.doc_tokens for p in parts} == {len(ids)}
    for parts in by_sequence.values():
        end = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= window
    return 1 - sum(p.length for p in pieces) / (len(by_sequence) * window)


def test_documents_round_trip_with_little_padding(spark, small_dir):
    docs = packing.read(spark, small_dir, "documents")
    pieces = packing.pack(docs, definition(), 512).collect()
    assert check_packing(docs, pieces, 512) < 0.01


def test_odd_texts(make_docs):
    # Made-up texts: special marks, case folding, accents and one very long word.
    docs = make_docs([None, "", "a <|endoftext|>b", "İI ΑΣ Σ, é É.", "don't x\x1cy", "ab" * 5000,
                      "word, " * 3000])
    check_packing(docs, packing.pack(docs.repartition(1), definition(), 64).collect(), 64)


def test_empty_table(make_docs):
    assert packing.packed_pieces(make_docs([])).count() == 0


def test_multiset_is_the_fullest():
    rng = random.Random(5)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(4)}
        room = rng.randint(1, 60)
        chosen = packing.fullest_multiset(counts, room)
        sums = [sum(n * k for n, k in zip(counts, ks))
                for ks in product(*[range(c + 1) for c in counts.values()])]
        assert all(chosen[n] <= counts[n] for n in chosen)
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)


def test_dotted_capitals_before_punctuation(make_docs):
    # Made-up words; İ becomes two characters in lower case, of which one is no letter.
    chance = random.Random(9)
    words = ["".join(chance.choices("İIıabÉ", k=chance.randrange(1, 6))) + chance.choice(["", ",", "!?", "."])
             for _ in range(400)]
    docs = make_docs(["BELEDİYESİ, " + " ".join(words)])
    check_packing(docs, packing.pack(docs, definition()).collect(), packing.WINDOW)


def test_frequent_words_are_encoded_once(monkeypatch):
    # Made-up words: two frequent ones among many that never come again.
    monkeypatch.setattr(packing, "WORD_MEMORY", 40)
    encoder, tokenizer = packing.WordEncoder(definition()), Tokenizer.from_str(definition())
    asked = []

    class Counting:
        model = property(lambda self: self)

        def tokenize(self, word):
            asked.append(word)
            return tokenizer.model.tokenize(word)

        def encode(self, word, **options):
            asked.append(word)
            return tokenizer.encode(word, **options)

    encoder.tokenizer = Counting()
    letters = "abcdefghij"
    for i in range(300):
        rare = "".join(letters[int(d)] for d in f"{i:04}")
        text = f"often {rare}*** École, {rare} déjà"
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(
            text, add_special_tokens=False).ids
    assert asked.count("often") == 1 and len(asked) < 310
