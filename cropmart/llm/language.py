"""Language identification of whole texts and of the spans of mixed ones.

Every word is scored for every language by the frequency of its letter grams in training
texts.  The word's script narrows the candidates: a language that hardly uses the script is
out.  Viterbi decoding then labels the words so that the sum of scores is largest, where
every change of language costs ``SWITCH_COST``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropmart.llm.tables import id_remainder, read, with_own_ids, with_text_ids

UNKNOWN = "und"
SWITCH_COST = 12.0
#: Letter grams share this many counters for each language.
GRAMS = 1 << 16
#: A language uses a script that at least this share of its letters belongs to.
SCRIPT_SHARE = 0.01
#: Characters scored at a time, and words decoded at a time.
LETTERS_AT_ONCE, WORDS_AT_ONCE = 400_000, 500_000

#: First code point of each block of one script; 0 is any other script.
SCRIPTS = {"Latin": 1, "Greek": 2, "Cyrillic": 3, "Armenian": 4, "Hebrew": 5, "Arabic": 6,
           "Indic": 7, "Thai": 8, "Georgian": 9, "Hangul": 10, "Kana": 11, "Han": 12}
SCRIPT_RANGES = (
    (0x0041, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"),
    (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0900, "Indic"), (0x0E00, "Thai"),
    (0x0E80, ""), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, ""), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, ""), (0x3040, "Kana"), (0x3100, ""), (0x3400, "Han"),
    (0xA000, ""), (0xAC00, "Hangul"), (0xD7B0, ""), (0x20000, "Han"), (0x32000, ""))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letters_of(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Grams of all letters of the texts, where their words start, and each word's place.

    Returns grams (letters x 3), first letter of each word, script of each word, and the
    text, first character and length of each word.
    """
    joined = "\n".join(texts)
    lowered = joined.lower()
    if len(lowered) != len(joined):  # a few letters grow; keep the positions
        lowered = "".join(c.lower()[0] for c in joined)
    codes = np.frombuffer(lowered.encode("utf-32-le", "replace"), np.uint32)
    is_letter = _letters()[codes]
    codes = np.concatenate([[0], np.where(is_letter, codes, 0), [0]]).astype(np.uint32)
    at = np.flatnonzero(is_letter)
    before, here, after = codes[at], codes[at + 1], codes[at + 2]
    one = here * np.uint32(0x9E3779B1)
    two = (one ^ before) * np.uint32(0x85EBCA77)
    three = (two ^ (two >> np.uint32(15)) ^ after) * np.uint32(0xC2B2AE3D)
    grams = np.stack([one, two + np.uint32(7), three], axis=1) >> np.uint32(16)
    first = np.flatnonzero(np.append(True, np.diff(at) > 1)) if len(at) else at
    starts, names = zip(*SCRIPT_RANGES)
    kinds = np.array([0] + [SCRIPTS.get(n, 0) for n in names])
    script = kinds[np.searchsorted(starts, here[first], side="right")]
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    text = np.searchsorted(begins, at[first], side="right") - 1
    return grams, first, script, text, at[first] - begins[text], np.diff(np.append(first, len(at)))


def _in_portions(texts: Iterable[str]) -> Iterator[list[str]]:
    portion, size = [], 0
    for text in texts:
        portion.append(text)
        size += len(text)
        if size > LETTERS_AT_ONCE:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def _gram_counts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per language, how often each gram and (above ``GRAMS``) each script occurs."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            own = counts.setdefault(lang, np.zeros(GRAMS + len(SCRIPTS) + 1, np.int64))
            for portion in _in_portions(texts):
                grams, _, script, _, _, length = letters_of(portion)
                own[:GRAMS] += np.bincount(grams.ravel(), minlength=GRAMS)
                own[GRAMS:] += np.bincount(script, length, len(SCRIPTS) + 1).astype(np.int64)
    for lang, own in counts.items():
        gram = np.flatnonzero(own)
        yield pd.DataFrame({"lang": lang, "gram": gram, "n": own[gram]})


@dataclass
class LanguageModel:
    """Log-likelihoods of grams for each language, and which scripts a language uses."""

    languages: list[str]
    grams: np.ndarray
    scripts: np.ndarray

    def word_scores(self, grams: np.ndarray, first: np.ndarray, script: np.ndarray) -> np.ndarray:
        """Words x languages; minus infinity where the script rules a language out."""
        letters = self.grams[grams[:, 0]]
        letters += self.grams[grams[:, 1]]
        letters += self.grams[grams[:, 2]]
        return np.add.reduceat(letters, first, axis=0) + self.scripts[script]


def learn(docs: DataFrame) -> LanguageModel:
    """Learn from every row of ``docs`` whose ``text`` and ``lang`` are not NULL.

    What reaches the driver is bounded by the number of languages, not of texts.
    """
    counts = (docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
              .mapInPandas(_gram_counts, "lang string, gram int, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((GRAMS + len(SCRIPTS) + 1, len(languages)))
    table[counts["gram"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    grams, scripts = table[:GRAMS] + 0.5, table[GRAMS:]
    used = scripts >= SCRIPT_SHARE * scripts.sum(axis=0)
    used |= ~used.any(axis=1, keepdims=True)
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32),
                         np.where(used, 0, -np.inf).astype(np.float32))


def best_labels(scores: np.ndarray, sizes: np.ndarray, cost: float = SWITCH_COST) -> np.ndarray:
    """The best sequence of labels of each text, whose words lie one after another.

    ``scores`` is words x labels, ``sizes`` the number of words of each text.  All texts are
    decoded side by side, the longest first, so that a step serves every text still running.
    """
    by_size = np.argsort(-sizes, kind="stable")
    start, sizes = (np.cumsum(sizes) - sizes)[by_size], sizes[by_size]
    running = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))
    total, came = np.zeros((len(sizes), scores.shape[1])), np.empty(scores.shape, np.int16)
    own = np.arange(scores.shape[1])
    for step, n in enumerate(running):
        before, at = total[:n], start[:n] + step
        best = before.argmax(axis=1)[:, None]
        changed = np.take_along_axis(before, best, axis=1) - (cost if step else 0)
        came[at] = np.where(changed > before, best, own)
        total[:n] = np.maximum(before, changed) + scores[at]
    labels, label = np.empty(len(scores), np.int64), total.argmax(axis=1)
    for step in range(len(running) - 1, -1, -1):
        n = running[step]
        at = start[:n] + step
        labels[at] = label[:n]
        label[:n] = came[at, label[:n]]
    return labels


def _labelled(texts: list[str], model: LanguageModel) -> pd.DataFrame:
    """Main language, its share of the letters, and the spans of each text."""
    parts, done = [], 0
    for portion in _in_portions(texts):
        grams, first, script, text, begin, length = letters_of(portion)
        if len(first) and model.languages:
            parts.append((model.word_scores(grams, first, script), text + done, begin, length))
        done += len(portion)
    rows = [(UNKNOWN, 0.0, [])] * len(texts)
    if parts:
        scores, text, begin, length = map(np.concatenate, zip(*parts))
        label = best_labels(scores, np.bincount(text, minlength=len(texts)))
        count = len(model.languages)
        letters = np.bincount(text * count + label, length, len(texts) * count)
        letters = letters.reshape(-1, count)
        cut = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (label[1:] != label[:-1])))
        last = np.append(cut[1:], len(text)) - 1
        spans: dict[int, list] = {}
        for t, b, e, k in zip(text[cut], begin[cut], begin[last] + length[last], label[cut]):
            spans.setdefault(t, []).append((b, e, model.languages[k]))
        for t, found in spans.items():
            main = letters[t].argmax()
            rows[t] = (model.languages[main], letters[t, main] / letters[t].sum(), found)
    return pd.DataFrame(rows, columns=["lang_pred", "score", "spans"])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``lang_pred`` (the language of most letters), ``score`` (its share of
    the letters) and ``spans`` of one language each (``start`` and ``stop`` in characters).
    A NULL text, or one without letters, is ``und`` with score 0 and no spans, as is every
    text if the model learned no language.
    """
    def label(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            ends = np.cumsum([len(t) // 6 + 1 for t in texts]) // WORDS_AT_ONCE
            for portion in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
                if len(portion):
                    found = _labelled([texts[i] for i in portion], model)
                    found.insert(0, "doc_id", batch["doc_id"].to_numpy()[portion])
                    yield found

    return with_own_ids(with_text_ids(docs).mapInPandas(
        label, "doc_id string, lang_pred string, score double, "
               "spans array<struct<start: int, stop: int, lang: string>>"), docs)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify every text of ``documents`` by a model of two thirds of its labelled rows.

    Rows whose crc32 of the id is 1 modulo 3 are held out of the learning.
    """
    docs = read(spark, source_dir, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    found = identify(docs, learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
