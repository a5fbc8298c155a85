"""Stretches of a text that repeat with a fixed period, and the text without the repetitions.

A run is a stretch of words of which each equals the one a period further on, for at least
two periods, and which cannot be extended.  Two places of a text form a maximal pair if the
same words follow them and different words come before and after.  If the places are no
further apart than the words they share, the pair is a run: its period is their distance.

The pairs come from the tree of longest-common-prefix intervals, walked from the deepest
interval up.  When the places of two children meet, only neighbouring places of different
left-word classes can be such a pair: any other place within reach would lie nearer.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

#: Fewest words of a run.
LEAST_WORDS = 12
#: Words that one task examines at a time; a longer text is examined alone.
SLICE_WORDS = 500_000
MIXER = 0x9E3779B97F4A7C15
RUN_FIELDS = ("start", "length", "period")


def prefix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until no two are equal.

    One rank below all others follows the last, for the empty suffix.
    """
    ranks, step = [np.unique(words, return_inverse=True)[1]], 1
    while ranks[-1].max() < len(words) - 1:
        after = np.zeros(len(words), np.int64)
        after[:-step] = ranks[-1][step:] + 1
        ranks.append(np.unique(ranks[-1] * (len(words) + 1) + after, return_inverse=True)[1])
        step *= 2
    return [np.append(r, -1) for r in ranks]


def shared_words(ranks: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``first`` and ``second`` begin with in common."""
    first, second, shared = first.copy(), second.copy(), np.zeros(len(first), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        more = (ranks[level][first] == ranks[level][second]) << level
        first += more
        second += more
        shared += more
    return shared


def _join(one: list[int], other: list[int], shared: int, left: list[int],
          runs: list[tuple[int, int, int]]) -> list[int]:
    """Unite the sorted places of two children of an interval; note the runs between them."""
    small, large = (one, other) if len(one) < len(other) else (other, one)
    ends = [-1, *small, 1 << 62]
    for i, place in enumerate(small, 1):
        at = bisect(large, place)
        if at and large[at - 1] > ends[i - 1]:
            before = large[at - 1]
            if place - before <= shared and left[before] != left[place]:
                runs.append((before, shared + place - before, place - before))
        if at < len(large) and large[at] < ends[i + 1]:
            after = large[at]
            if after - place <= shared and left[after] != left[place]:
                runs.append((place, shared + after - place, after - place))
    for place in small:
        insort(large, place)
    return large


def find_in(words: np.ndarray, least_words: int = LEAST_WORDS) -> np.ndarray:
    """All runs of a sequence of word ids: rows of start, length and smallest period."""
    least = (least_words + 1) // 2
    runs: list[tuple[int, int, int]] = []
    if len(words) >= least_words:
        ranks = prefix_ranks(words)
        order = np.argsort(ranks[-1][:-1])
        shared = np.append(shared_words(ranks, order[:-1], order[1:]), 0)
        shared[shared < least] = 0
        inside = (shared > 0) | (np.append(0, shared[:-1]) > 0)
        left = np.append(-1, words[:-1]).tolist()
        waiting: list[tuple[int, list[int]]] = []
        for place, following in zip(order[inside].tolist(), shared[inside].tolist()):
            places = [place]
            while waiting and waiting[-1][0] >= following:
                depth, before = waiting.pop()
                places = _join(before, places, depth, left, runs)
            if following:
                waiting.append((following, places))
    found = np.array(runs, np.int64).reshape(-1, 3)
    found = found[found[:, 1] >= least_words]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _recurring(words: np.ndarray, text_of: np.ndarray, length: int) -> np.ndarray:
    """Which texts (by number) may hold some sequence of ``length`` words more than once."""
    if len(words) < length:
        return np.array([], np.int64)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(MIXER)
    mixed ^= mixed >> np.uint64(29)
    sums = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        sums = sums * np.uint64(MIXER) + mixed[i:i + len(sums)]
    order = np.argsort(sums)
    same = np.flatnonzero(sums[order][1:] == sums[order][:-1])
    return np.unique(text_of[order[same]])


def runs_and_rest(texts: list[str | None], least_words: int = LEAST_WORDS
                  ) -> Iterator[tuple[int, np.ndarray, str]]:
    """Per text: its number of words, its runs, and its words without the repetitions."""
    split = [(t or "").encode().split() for t in texts]
    sizes = np.array([len(s) for s in split], np.int64)
    text_of = np.repeat(np.arange(len(split)), sizes)
    ids = pd.factorize(np.array([w for s in split for w in s], object))[0].astype(np.int64)
    # Numbered for each text apart, so that nothing is shared across texts.
    ids += text_of * (ids.max(initial=0) + 1)
    chosen = np.isin(text_of, _recurring(ids, text_of, (least_words + 1) // 2))
    places = np.flatnonzero(chosen)
    found = find_in(ids[chosen], least_words)
    starts = places[found[:, 0]]
    owner, first = text_of[starts], np.cumsum(sizes) - sizes
    found[:, 0] = starts - first[owner]
    bounds = np.searchsorted(owner, np.arange(len(split) + 1))
    for number, words in enumerate(split):
        runs = found[bounds[number]:bounds[number + 1]]
        if len(runs):
            covered = np.zeros(len(words) + 1, np.int64)
            np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
            np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0)]
        yield int(sizes[number]), runs, b" ".join(words).decode()


def find_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The runs of every text of ``docs`` (``doc_id``, ``text``) and the text without them.

    Words are what ASCII white space separates.  Returns one row per row of ``docs``:
    ``doc_id``, ``n_words``, ``runs`` (structs of ``start``, ``length`` and smallest
    ``period`` in words, by start and period) and ``collapsed``, the words joined by single
    spaces without those that any run holds after its first period.  A NULL or empty text has
    no words and no runs; repeated rows are treated each by itself, other columns ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    run_type = pa.struct([(name, pa.int64()) for name in RUN_FIELDS])

    def examine(ids: list, texts: list, kind: pa.DataType) -> pa.RecordBatch:
        sizes, runs, rest = zip(*runs_and_rest(texts, least_words))
        ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
        columns = np.concatenate(runs).T
        fields = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(run_type))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, kind), pa.array(sizes, pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends), fields), pa.array(rest, pa.string())],
            ["doc_id", "n_words", "runs", "collapsed"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size, kind = [], [], 0, batch.schema.field("doc_id").type
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id.as_py())
                texts.append(text.as_py())
                size += len(texts[-1] or "") // 6
                if size > SLICE_WORDS:
                    yield examine(ids, texts, kind)
                    ids, texts, size = [], [], 0
            if ids:
                yield examine(ids, texts, kind)

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {id_type}, n_words long, "
                "runs array<struct<start: long, length: long, period: long>>, collapsed string")
