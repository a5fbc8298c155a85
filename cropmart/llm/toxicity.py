"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

The lexicon is learned first: words, and word beginnings, that toxic training texts
hold and clean ones do not.  Each text then gives densities of lexicon words, their
closeness to a word for "you", and rates of capitals, exclamation marks and disguised
words.  Trees are fitted on part of the training rows and an isotonic regression on
the rest turns their output into a calibrated probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropmart.llm.near_dedup import near_duplicates
from cropmart.llm.tables import id_remainder, read, stored, with_own_ids, with_text_ids

#: Most labelled rows, in expectation, that the lexicon and the trees are fitted on.
TRAINING_ROWS = 20_000
#: A lexicon term occurs in so many toxic texts, in this share of them, and with this precision.
TERM_TEXTS = 4
TERM_SHARE = 0.006
TERM_PRECISION = 0.95
#: Lengths of the word beginnings that can be lexicon terms, for inflected languages.
BEGINNINGS = (4, 5)
REJECT_FROM = 0.3
#: Words for "you" and "your" in English, German, Spanish and French.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tú tu te ti "
                          "usted ustedes vosotros vous toi votre vos".split())
#: Signs that stand in for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
NEAR = 5
WORD_MEMORY = 400_000
LEXICON, YOU, DISGUISED, SHOUTED = 1, 2, 4, 8
FEATURES = ("words", "lexicon_density", "lexicon_hits", "densest_passage", "near_you",
            "capitals", "shouted", "exclamations", "punctuation", "disguised")


def plain(word: str) -> tuple[str, bool]:
    """The letters of a word in lower case, signs for letters undone, and if it had any."""
    bare = word.strip(".,;:!?\"'()[]").lower()
    if bare.isalpha() or not bare:
        return bare, False
    letters = "".join(filter(str.isalpha, bare.translate(DISGUISES)))
    return letters, any(c.isalpha() for c in bare)


def terms(word: str) -> list[str]:
    """The word and its beginnings, marked by a star."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


def _term_texts(candidates: frozenset[str] | None) -> Callable:
    """Count the texts that hold each term; only ``candidates`` if given."""
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found = {t for w in set((text or "").split()) for t in terms(plain(w)[0])}
                texts.update(found if candidates is None else found & candidates)
        counts = iter(texts.items())
        while rows := list(islice(counts, 50_000)):
            yield pd.DataFrame(rows, columns=["term", "texts"])
    return count


def learn_lexicon(labelled: DataFrame) -> frozenset[str]:
    """Terms of the bounded sample ``labelled`` (``text``, ``toxic``) that mark toxic texts.

    Copies would make any of their words look telling, so of near duplicates with the same
    label only the text with the smallest id counts.
    """
    groups = near_duplicates(labelled).select("doc_id", "component_id")
    labelled = stored(labelled.join(groups, "doc_id").groupBy("component_id", "toxic")
                      .agg(F.min_by("text", "doc_id").alias("text")), "distinct-texts")

    def texts_with(toxic: int, candidates: frozenset[str] | None, least: int) -> dict[str, int]:
        counts = (labelled.where(F.col("toxic") == toxic).select("text")
                  .mapInPandas(_term_texts(candidates), "term string, texts long")
                  .groupBy("term").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= least))
        return {r.term: r.texts for r in counts.collect() if r.term}
    size = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic = texts_with(1, None, max(TERM_TEXTS, int(TERM_SHARE * size.get(1, 0))))
    clean = texts_with(0, frozenset(toxic), 1)
    weight = size.get(1, 0) / max(size.get(0, 0), 1)
    return frozenset(t for t, n in toxic.items()
                     if n >= TERM_PRECISION * (n + weight * clean.get(t, 0)))


def text_features(texts: Iterable[str | None], lexicon: frozenset[str],
                  known: dict[str, int]) -> np.ndarray:
    """One row of ``FEATURES`` for each text; zeros for a NULL or empty one."""
    rows = np.zeros((len(texts), len(FEATURES)), np.float32)
    for row, text in zip(rows, texts):
        words = (text or "").split()
        if not words:
            continue
        if len(known) > WORD_MEMORY:
            known.clear()
        for word in set(words).difference(known):
            letters, disguised = plain(word)
            known[word] = (LEXICON * (not lexicon.isdisjoint(terms(letters)))
                           | YOU * (letters in SECOND_PERSON) | DISGUISED * disguised
                           | SHOUTED * (len(letters) > 2 and word.isupper()))
        kinds = np.frombuffer(bytes(map(known.__getitem__, words)), np.uint8)
        signs = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        hits, you = np.flatnonzero(kinds & LEXICON), np.flatnonzero(kinds & YOU)
        at = np.searchsorted(you, hits - NEAR)
        near = (np.append(you, len(words) + 2 * NEAR)[at] <= hits + NEAR).sum()
        passage = np.searchsorted(hits, hits + 50) - np.arange(len(hits))
        row[:] = (np.log1p(len(words)), len(hits) / len(words), np.log1p(len(hits)),
                  passage.max(initial=0), near / len(words),
                  ((signs >= 65) & (signs <= 90)).mean(), (kinds & SHOUTED > 0).mean(),
                  (signs == 33).mean(), np.isin(signs, PUNCTUATION).mean(),
                  (kinds & DISGUISED > 0).mean())
    return rows


PUNCTUATION = np.frombuffer(b".,;:!?\"'()-", np.uint8)


def with_features(docs: DataFrame, lexicon: frozenset[str], *kept: str) -> DataFrame:
    """The columns ``kept`` of ``docs`` and the vector ``features`` of ``text``."""
    def compute(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for batch in batches:
            yield batch[list(kept)].assign(
                features=list(text_features(batch["text"], lexicon, known)))
    fields = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept)
    return (docs.select(*kept, "text").mapInPandas(compute, f"{fields}, features array<float>")
            .withColumn("features", array_to_vector("features")))


@dataclass
class ToxicityModel:
    """A fitted lexicon, trees and calibration; without trees, one score for all texts."""

    lexicon: frozenset[str]
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``, repeated ones too.

        Whole texts are read, however long; a NULL or empty one has a score as well.
        """
        if self.trees is None:
            return docs.select("doc_id", F.lit(self.base_rate).alias("score"))
        raw = _raw_scores(self.trees, with_features(with_text_ids(docs), self.lexicon, "doc_id"))
        calibrated = self.calibration.setPredictionCol("score").transform(raw)
        return with_own_ids(calibrated, docs).select(
            "doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def _raw_scores(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return (trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])
            .drop("rawPrediction", "probability", "prediction", "features"))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    Rows with a NULL label or text are left out.  At most about ``TRAINING_ROWS`` rows
    are used, chosen by a hash of the id.  If one of the classes is missing, the model
    gives every text the share of toxic labels, 0 without any label.
    """
    labels = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select(
        F.col("doc_id"), F.col("toxic").cast("double").alias("toxic"))
    share = min(1.0, TRAINING_ROWS / max(labels.count(), 1))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    labelled = stored(docs.select("doc_id", "text").where(F.col("text").isNotNull())
                      .join(sample, "doc_id"), "labelled")
    counts = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel(frozenset(), float(counts.get(1.0, 0) > 0))
    # A quarter calibrates the scores; neither the lexicon nor the trees learn from it.
    aside = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    if labelled.where(~aside).select("toxic").distinct().count() < 2 or labelled.where(aside).isEmpty():
        learned = calibrating = F.lit(True)
    else:
        learned, calibrating = ~aside, aside
    lexicon = learn_lexicon(labelled.where(learned))
    rows = stored(with_features(labelled, lexicon, "doc_id", "toxic"), "features")
    grown, calibration = rows.where(learned), rows.where(calibrating)
    trees = GBTClassifier(labelCol="toxic", featuresCol="features", maxIter=15, maxDepth=3,
                          stepSize=0.3, seed=7).fit(grown)
    isotonic = IsotonicRegression(labelCol="toxic", featuresCol="raw").fit(
        _raw_scores(trees, calibration))
    return ToxicityModel(lexicon, counts[1.0] / sum(counts.values()), trees, isotonic)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every text of ``documents`` by a model fitted on three quarters of the labels.

    Rows whose crc32 of the id is 2 modulo 4 are held out of the fit.
    """
    docs, labels = read(spark, source_dir, "documents"), read(spark, source_dir, "labels")
    scores = fit(docs, labels.where(id_remainder("doc_id", 4) != 2)).score(docs)
    return scores.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))
