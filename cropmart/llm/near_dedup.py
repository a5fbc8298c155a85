"""Near duplicates: MinHash signatures joined under a distance threshold.

A document is the set of its distinct word shingles.  Its signature keeps 16 bits of
each of 32 minimum hashes.  Two documents whose signatures differ in at most 15 places
must, in one of 8 chunks of 4 places, differ in at most one (pigeonhole), so each chunk
is indexed 4 times with one place left out: 32 exact keys find every such pair.  Of pairs
with a similarity of just 0.8, about one in ten thousand is further apart; at 0.85 it is
about one in a million.

Documents that share a key are a bucket.  Comparing all pairs of a bucket would grow
with its square, so links are found in two steps that lose none:

1. Every member is compared with the member closest to the bucket's majority signature.
   Links are confirmed on the full sets, and linked documents form components.
2. Members of one bucket that are still in different components, and whose signatures allow
   a link, are compared with each other by what sets them apart from the typical member.
   Only links between components leave this step, never pairs that were merely compared.

Documents with equal sets count as one from the start.  Buckets larger than ``BLOCK``
are spread over tasks by blocks and pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from cropmart.llm.components import connected_components
from cropmart.llm.runs import starts_of, whole_runs
from cropmart.llm.tables import read, stored, with_text_ids

PLACES, CHUNK, MOST_DIFFERENT = 32, 4, 15
SIMILARITY = 80
BLOCK = 4096
WORD_MEMORY = 400_000
_ODD = np.random.default_rng(11).integers(1, 2**63, (2, PLACES), dtype=np.uint64) * 2 + 1
_LOW_BITS = np.uint64(0x1111111111111111)


class Shingler:
    """Sets of word shingles as sorted 64-bit hashes; remembers the hashes of words."""

    def __init__(self, words: int):
        self.words = words
        self.known: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "replace").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        if len(self.known) > WORD_MEMORY:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = xxh3_64_intdigest(word)
        hashes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        length = min(self.words, len(words))
        mixed = np.zeros(len(words) - length + 1, np.uint64)
        for i in range(length):
            mixed = (mixed ^ hashes[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the minimum of each of ``PLACES`` hash functions."""
    least = np.full(PLACES, ~np.uint64(0))
    for part in np.array_split(shingles, len(shingles) // 4096 + 1):
        if len(part):
            mixed = part[:, None] * _ODD[0]
            mixed = (mixed ^ (mixed >> np.uint64(32))) * _ODD[1]
            least = np.minimum(least, mixed.min(axis=0))
    return (least >> np.uint64(24)).astype(np.uint16)


def _sketches(shingle_words: int) -> Callable:
    def sketch(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles_of = Shingler(shingle_words)
        for batch in batches:
            sets = map(shingles_of, batch["text"])
            rows = [(len(s), xxh3_128_digest(s.tobytes()), signature(s).tobytes()) for s in sets]
            yield batch[["doc_id"]].assign(**dict(zip(
                ("n_shingles", "set_hash", "signature"), zip(*rows))))
    return sketch


def _keys(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bucket keys of each signature, and 4 bits of every place for quick comparison."""
    for batch in batches:
        if batch.empty:
            continue
        places = np.frombuffer(b"".join(batch["signature"]), np.uint16).reshape(-1, PLACES)
        wide, keys = places.astype(np.uint64), []
        for start in range(0, PLACES, CHUNK):
            for left_out in range(start, start + CHUNK):
                key = np.full(len(batch), left_out, np.uint64)
                for place in range(start, start + CHUNK):
                    if place != left_out:
                        key = key << np.uint64(16) | wide[:, place]
                keys.append(key.view(np.int64))
        nibbles = (places & 15).astype(np.uint8)
        quick = np.ascontiguousarray(nibbles[:, ::2] << 4 | nibbles[:, 1::2]).view(np.int64)
        every = lambda values: np.tile(values, PLACES)
        yield pd.DataFrame({"key": np.concatenate(keys), "id": every(batch["id"].to_numpy()),
                            "size": every(batch["size"].to_numpy()),
                            "quick1": every(quick[:, 0]), "quick2": every(quick[:, 1])})


def _different(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many places the quick forms (last axis: two integers) differ."""
    bits = a.view(np.uint64) ^ b.view(np.uint64)
    bits |= bits >> np.uint64(2)
    bits |= bits >> np.uint64(1)
    return np.bitwise_count(bits & _LOW_BITS).sum(axis=-1)


def _can_link(quick_a, quick_b, size_a, size_b) -> np.ndarray:
    return ((_different(quick_a, quick_b) <= MOST_DIFFERENT)
            & (100 * np.minimum(size_a, size_b) >= SIMILARITY * np.maximum(size_a, size_b)))


def _pivots(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of shared keys with their run's most typical member, and if both can be linked.

    The first and the last run of a partition may go on in the next one and are kept too, and so
    is what is left of a run that was cut for its length.
    """
    def typical(rows: pd.DataFrame, edge: bool, goes_on: bool) -> pd.DataFrame:
        starts = starts_of(rows, ["key"])
        sizes = np.diff(np.append(starts, len(rows)))
        kept = sizes > 1
        kept[[0, -1]] |= edge
        kept[0] |= goes_on
        rows = rows[np.repeat(kept, sizes)].reset_index(drop=True)
        sizes = sizes[kept]
        if rows.empty:
            return rows.assign(pivot=rows["id"], close=False)
        run, starts = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
        quick = np.ascontiguousarray(rows[["quick1", "quick2"]].to_numpy())
        bits = np.unpackbits(quick.view(np.uint8), axis=1)
        majority = np.add.reduceat(bits, starts, axis=0, dtype=np.int32) * 2 > sizes[:, None]
        off = (bits != majority[run]).sum(axis=1)
        pivot = np.lexsort((rows["id"], off, run))[starts][run]
        size = rows["size"].to_numpy()
        return rows.assign(pivot=rows["id"].to_numpy()[pivot],
                           close=_can_link(quick, quick[pivot], size, size[pivot]))

    previous, first, goes_on = None, True, False
    for rows in whole_runs(batches, ["key"], BLOCK):
        if previous is not None:
            yield typical(previous, first, goes_on)
            first, goes_on = False, previous["key"].iloc[-1] == rows["key"].iloc[0]
        previous = rows
    if previous is not None:
        yield typical(previous, True, goes_on)


def _in_blocks(rows: DataFrame, group: str, counts: DataFrame) -> DataFrame:
    """Spread groups of more than ``BLOCK`` rows over every pair of their blocks, sorted."""
    by = [group, "block_a", "block_b"]
    return (rows.join(counts, group)
            .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("block_a", F.least("block", "other"))
            .withColumn("block_b", F.greatest("block", "other")).drop("blocks", "other")
            .repartition(*by).sortWithinPartitions(*by))


def _apart(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Members of a bucket whose signature allows a link to another component in it."""
    by = ["key", "block_a", "block_b"]
    for rows in whole_runs(batches, by):
        quick = np.ascontiguousarray(rows[["quick1", "quick2"]].to_numpy())
        size, component = rows["size"].to_numpy(), rows["component"].to_numpy()
        starts, possible = starts_of(rows, by), np.zeros(len(rows), bool)
        for start, end in zip(starts, np.append(starts[1:], len(rows))):
            for at in range(start, end, 256):
                a, b = np.arange(at, min(at + 256, end))[:, None], np.arange(start, end)[None, :]
                possible[at:at + 256][:len(a)] |= (
                    (component[a] != component[b])
                    & _can_link(quick[a], quick[b], size[a], size[b])).any(axis=1)
        yield rows.loc[possible, ["pivot", "id", "component"]].drop_duplicates()


def _differences(pairs: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """What tells each ``id`` from its ``pivot``: the shingles that only one of them has."""
    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles_of = Shingler(shingle_words)
        last, one = None, None
        for batch in batches:
            rows = []
            for pivot, text, other in zip(batch["pivot"], batch["text_a"], batch["text_b"]):
                if pivot != last:
                    last, one = pivot, shingles_of(text)
                two = shingles_of(other)
                only = np.setxor1d(one, two, assume_unique=True).astype(np.uint32)
                rows.append((len(two), only.tobytes()))
            yield batch[["pivot", "id", "component"]].assign(
                **dict(zip(("size", "only"), zip(*rows))))

    return _with_texts(pairs, "pivot", "id", texts).mapInPandas(
        compare, "pivot long, id long, component long, size long, only binary")


def link_components(ids: np.ndarray, component: np.ndarray, size: np.ndarray,
                    only: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between different components of sets given by their difference from one set.

    Two sets differ in what exactly one of their differences holds.  An index of the
    differences gives these counts for one set and all others at once; elements of more than
    half of them are turned round first, which changes no count and keeps the index short.
    One link from a set to each other component is enough.
    """
    n = len(ids)
    owner = np.repeat(np.arange(n), [len(o) for o in only])
    _, element = np.unique(np.concatenate(only), return_inverse=True)
    often = np.bincount(element) > n / 2
    if often.any():
        row = np.cumsum(often) - 1
        missing = np.ones((often.sum(), n), bool)
        common = often[element]
        missing[row[element[common]], owner[common]] = False
        turned, lacking = np.nonzero(missing)
        element = np.append(element[~common], np.flatnonzero(often)[turned])
        owner = np.append(owner[~common], lacking)
    own = np.bincount(owner, minlength=n)
    element = element[np.argsort(owner, kind="stable")]
    ends, owner = np.cumsum(own), np.sort(owner)
    by_element = np.argsort(element, kind="stable")
    holders, listed = owner[by_element], np.bincount(element, minlength=1)
    until = np.cumsum(listed)
    labels, members = np.unique(component, return_counts=True)
    links = []
    for i in np.flatnonzero(component != labels[members.argmax()]):
        mine = element[ends[i] - own[i]:ends[i]]
        lengths = listed[mine]
        at = np.repeat(until[mine] - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
        both = np.bincount(holders[at], minlength=n)
        differ = own[i] + own - 2 * both
        total = size[i] + size
        near = np.flatnonzero((100 * (total - differ) >= SIMILARITY * (total + differ))
                              & (component != component[i]))
        _, first = np.unique(component[near], return_index=True)
        links += [(ids[i], ids[j]) for j in near[first]]
    return links


def _between(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    by = ["pivot", "block_a", "block_b"]
    for rows in whole_runs(batches, by):
        ids, component, size = (rows[c].to_numpy() for c in ("id", "component", "size"))
        only = [np.frombuffer(o, np.uint32) for o in rows["only"]]
        starts, links = starts_of(rows, by), []
        for start, end in zip(starts, np.append(starts[1:], len(rows))):
            part = slice(start, end)
            links += link_components(ids[part], component[part], size[part], only[part])
        if links:
            yield pd.DataFrame(links, columns=["a", "b"]).drop_duplicates()


def _with_texts(pairs: DataFrame, a: str, b: str, texts: DataFrame) -> DataFrame:
    return (pairs.join(texts.select(F.col("id").alias(a), F.col("text").alias("text_a")), a)
            .join(texts.select(F.col("id").alias(b), F.col("text").alias("text_b")), b))


def _confirm(pairs: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    def similar(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles_of = Shingler(shingle_words)
        last, one = None, None
        for batch in batches:
            links = []
            for a, text, other in zip(batch["a"], batch["text_a"], batch["text_b"]):
                if a != last:
                    last, one = a, shingles_of(text)
                two = shingles_of(other)
                shared = len(np.intersect1d(one, two, assume_unique=True))
                links.append(100 * shared >= SIMILARITY * (len(one) + len(two) - shared))
            yield batch.loc[links, ["a", "b"]]

    return _with_texts(pairs, "a", "b", texts).mapInPandas(similar, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Components of documents linked by a shingle-set similarity of 0.8 or more.

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are ignored.  Words
    are split at ASCII white space with A-Z in lower case.  A text with fewer words than
    ``shingle_words`` is one shingle; a NULL text, or one without words, is linked with
    nothing.  Rows that repeat a ``doc_id`` share a component.

    Returns ``doc_id, n_shingles, component_id`` (the smallest id reachable) and ``kept``
    (true for the document that stands for its component).
    """
    sketches = stored(with_text_ids(docs).mapInPandas(
        _sketches(shingle_words), "doc_id string, n_shingles long, set_hash binary, signature binary")
        .withColumn("doc_id", F.col("doc_id").cast("long")), "sketches")
    sets = stored(sketches.where("n_shingles > 0").groupBy("set_hash").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"),
        F.first("signature").alias("signature")), "sets")
    row = "key long, id long, size long, quick1 long, quick2 long"
    shared = stored(sets.where("id IS NOT NULL").select("id", "size", "signature")
                    .mapInPandas(_keys, row)
                    .repartitionByRange("key", "id").sortWithinPartitions("key", "id")
                    .mapInPandas(_pivots, f"{row}, pivot long, close boolean"), "shared")

    heads = (shared.groupBy("key").agg(F.min("pivot").alias("head"), F.max("pivot").alias("last"))
             .where("head != last").select("key", "head"))
    first = (shared.where("close AND id != pivot")
             .select(F.col("pivot").alias("a"), F.col("id").alias("b"))
             .union(shared.join(heads, "key").where("pivot != head")
                    .select(F.col("head").alias("a"), F.col("pivot").alias("b")))
             .distinct())
    texts = stored(docs.select(F.col("doc_id").alias("id"), "text").join(
        shared.select("id").distinct(), "id", "left_semi"), "texts")
    links = stored(_confirm(first, texts, shingle_words), "first-links")
    components = connected_components(links)

    labelled = stored(shared.drop("close").join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")), "labelled")
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")
    mixed = (labelled.groupBy("key").agg(F.min("component").alias("low"),
                                         F.max("component").alias("high"),
                                         F.min("pivot").alias("pivot"), blocks)
             .where("low != high").select("key", "pivot", "blocks"))
    apart = stored(_in_blocks(labelled.drop("pivot"), "key", mixed)
                   .mapInPandas(_apart, "pivot long, id long, component long").distinct(), "apart")
    rest = (_in_blocks(_differences(apart, texts, shingle_words), "pivot",
                       apart.groupBy("pivot").agg(blocks))
            .mapInPandas(_between, "a long, b long").distinct())
    more = stored(_confirm(rest, texts, shingle_words), "more-links")
    if not more.isEmpty():
        components = connected_components(links.union(more))

    sets = sets.select("set_hash", "id").join(components, "id", "left").select(
        "set_hash", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (sketches.join(sets, "set_hash", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`near_duplicates` over the whole ``documents`` table, by shingles of 4 words."""
    return near_duplicates(read(spark, source_dir, "documents"), shingle_words=4)
