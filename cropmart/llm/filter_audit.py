"""How quality filters overlap: what each removes at every place of every order.

Filters remove a document only by what it is, so what an order leaves after some steps
depends on the set of filters applied, not on their order.  Each document becomes a 32-bit
word, one bit for every subset of the five filters, set if the document survives that subset.
The number of words with each bit set, per part and label, then answers every order at once.

Words are counted by carry-save addition: three words become one of bits that count once
and one of bits that count twice, for all 32 places at a time.

Whether a text is a copy depends on other rows.  So every row first counts as a copy, with
the half of its word that leaves the copy filter out, and the first row of each text adds
the other half.  No group of equal texts ever has to meet in one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropmart.llm.tables import read, stored

#: Short, repetitive, shouting, with signs of markup, and a copy of an earlier document's text.
FILTERS = "ABCDE"
COPY = 1 << 4
SUBSETS = 1 << len(FILTERS)
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SIGNS = b"#$%&*|"

MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
COUNTS = ("documents", "good", "toxic")


def failures(text: str) -> int:
    """The filters that ``text`` fails by itself, as bits in the order of ``FILTERS``."""
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return ((len(words) < LEAST_WORDS)
            | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MOST_CAPITALS_PERCENT * len(text)) << 2
            | (len(data.translate(None, SIGNS)) < len(data)) << 3)


#: For each set of failed filters, the word of the subsets that let such a document pass.
SURVIVAL = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed)
                     for failed in range(SUBSETS)], np.uint32)
#: The bits of subsets that hold the copy filter.
WITH_COPY = np.uint32(sum(1 << s for s in range(SUBSETS) if s & COPY))


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of ``words`` have each of the 32 bits set."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            carries.append((a & b) | (c & (a ^ b)))
            words = np.concatenate([a ^ b ^ c, words[3 * third:]])
        for word in words:
            counts += weight * (int(word) >> np.arange(32) & 1)
        words, weight = np.concatenate(carries or [words[:0]]), 2 * weight
    return counts


def _examine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.as_py() or "" for t in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["part"], pa.array(map(failures, texts), pa.int32()),
             pa.array([sha256(t.encode()).digest() for t in texts], pa.binary())],
            ["doc_id", "part", "failed", "digest"])


def _survivors(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per batch, part and subset: the surviving documents, and how many are good and toxic."""
    for batch in batches:
        words = SURVIVAL[batch["failed"].to_numpy()]
        first = batch["first"].to_numpy()
        words = np.where(first, words & WITH_COPY, words & ~WITH_COPY)
        for part, rows in batch.groupby("part").indices.items():
            good, toxic = (rows[batch[label].to_numpy()[rows]] for label in ("good", "toxic"))
            yield pd.DataFrame({"part": part, "subset": np.arange(SUBSETS),
                                **{name: bit_counts(words[chosen])
                                   for name, chosen in zip(COUNTS, (rows, good, toxic))}})


def _tabulate(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From the survivors of every subset, one row per part: each order and step."""
    orders = list(permutations(range(len(FILTERS))))
    before = np.array([[sum(1 << f for f in order[:i]) for i in range(len(order))]
                       for order in orders]).ravel()
    which = np.array(orders).ravel()
    after, everything = before | 1 << which, SUBSETS - 1
    table = {"filter_order": np.repeat(["".join(FILTERS[f] for f in o) for o in orders], len(FILTERS)),
             "step": np.tile(np.arange(1, len(FILTERS) + 1), len(orders))}
    for batch in batches:
        for part, *counts in batch[["part", *COUNTS]].itertuples(index=False):
            left, good, toxic = map(np.asarray, counts)
            removed = left[before] - left[after]
            yield pd.DataFrame({
                "part": part, **table, "kept": left[after], "removed": removed,
                "redundant": left[0] - left[1 << which] - removed,
                "unique_fails": left[everything ^ 1 << which] - left[everything],
                "good_lost": good[before] - good[after], "toxic_lost": toxic[before] - toxic[after],
                "shapley": np.bincount(which, removed).astype(np.int64)[which]})


def audit(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What each filter removes from each part of ``docs``, for every order and step.

    ``docs`` has ``doc_id``, ``text`` and the column named by ``part``; ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``.  A NULL text counts as empty, a NULL part as the
    empty string, and a label counts if any row of the document has it.  Of equal texts all but one
    row with the smallest id are copies, repeated rows included; a NULL id is smaller than
    any other.  Without documents there are no parts and no rows.

    Returns ``part``, ``filter_order`` (letters of ``FILTERS``), ``step`` from 1, and of the
    step's filter: ``kept`` documents after it, ``removed`` by it, ``redundant`` (failing it,
    but gone before), ``unique_fails`` (failing it alone), ``good_lost`` and ``toxic_lost``
    of the removed, and ``shapley``, its removals summed over all orders.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    known = (labels.where("doc_id IS NOT NULL").groupBy("doc_id")
             .agg(F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
                  F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")))
    named = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    examined = named.mapInArrow(
        _examine, f"doc_id {id_type}, part string, failed int, digest binary")
    no_label = {"good": False, "toxic": False}
    rows = stored(examined.join(known, "doc_id", "left").fillna(no_label), "filter-failures")
    facts = ["part", "failed", "good", "toxic"]
    firsts = (rows.groupBy("digest").agg(F.min(F.struct("doc_id", *facts)).alias("one"))
              .select(*[f"one.{c}" for c in facts], F.lit(True).alias("first")))
    halves = rows.select(*facts, F.lit(False).alias("first")).unionByName(firsts)
    counts = (halves.mapInPandas(_survivors, "part string, subset int, "
                                 + ", ".join(f"{c} long" for c in COUNTS))
              .groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in COUNTS]))
    in_order = F.array_sort(F.collect_list(F.struct("subset", *COUNTS)))
    subsets = counts.groupBy("part").agg(in_order.alias("all")).select(
        "part", *[F.col(f"all.{c}").alias(c) for c in COUNTS])
    return subsets.mapInPandas(_tabulate, "part string, filter_order string, step int, "
                               + ", ".join(f"{m} long" for m in MEASURES))


def document_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`audit` of the whole table ``documents`` by language, with the table ``labels``."""
    return audit(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))


# The same counts, order by order: each document leaves at the first filter it fails.
DOCUMENT_FILTERS_SQL = r"""
WITH d AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
f AS (
    SELECT d.part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
           {'A': len(words) < 100, 'B': 100 * len(list_distinct(words)) < 80 * len(words),
            'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
            'D': regexp_matches(text, '[#$%&*|]'),
            'E': d.doc_id > min(d.doc_id) OVER (PARTITION BY text)} AS fails
    FROM d LEFT JOIN labels l USING (doc_id)),
c AS (SELECT part, good, toxic, count(*) AS n,
             CASE WHEN fails.A THEN 'A' ELSE '' END || CASE WHEN fails.B THEN 'B' ELSE '' END ||
             CASE WHEN fails.C THEN 'C' ELSE '' END || CASE WHEN fails.D THEN 'D' ELSE '' END ||
             CASE WHEN fails.E THEN 'E' ELSE '' END AS failed
      FROM f GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
steps AS (SELECT filter_order, unnest(range(1, 6)) AS step FROM orders),
seen AS (
    SELECT part, filter_order, CAST(step AS INTEGER) AS step, filter_order[step] AS x, n, good, toxic,
           failed, len(failed) > 0 AND len(translate(filter_order[:step - 1], failed, '')) < step - 1 AS gone
    FROM c CROSS JOIN steps),
sums AS (
    SELECT part, filter_order, step, x,
           coalesce(sum(n) FILTER (NOT gone AND NOT contains(failed, x)), 0) AS kept,
           coalesce(sum(n) FILTER (NOT gone AND contains(failed, x)), 0) AS removed,
           coalesce(sum(n) FILTER (gone AND contains(failed, x)), 0) AS redundant,
           coalesce(sum(n) FILTER (failed = x), 0) AS unique_fails,
           coalesce(sum(n) FILTER (NOT gone AND contains(failed, x) AND good), 0) AS good_lost,
           coalesce(sum(n) FILTER (NOT gone AND contains(failed, x) AND toxic), 0) AS toxic_lost
    FROM seen GROUP BY ALL)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, x) AS shapley
FROM sums"""
