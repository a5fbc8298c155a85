"""Removing passages that occur earlier in the corpus, by merging suffix orders.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier: in a
document with a smaller id, or earlier in the same one.

1. Every window of ``LENGTH`` bytes names its anchor, the gram with the least hash in it.
   Equal windows name equal anchors, so only windows whose anchor occurs twice can be
   repeated.  Neighbouring windows with one anchor form a segment; a segment equal to an
   earlier one of its anchor is repeated as a whole.
2. The different segments of an anchor are compared by their suffixes.  Shards of segments
   are sorted alone and give a Burrows-Wheeler transform each.  The transforms are merged by
   refining their interleaving: placing every row by the symbols before it, again and again,
   orders the rows by ever longer prefixes, without sorting the suffixes of all shards.
   Rows that never part within ``LENGTH`` symbols are the repeated intervals.
3. The repeated windows of each document are joined to its text and cut out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropmart.llm.runs import starts_of, whole_runs
from cropmart.llm.tables import read, stored

LENGTH = 100
GRAM = 32
#: Windows handled at a time in a long text, and bytes of segments in one merge and shard.
SLICE = 1 << 20
MERGE_BYTES, SHARD_BYTES, MOST_SHARDS = 1 << 19, 1 << 18, 8
RUN_ROWS = 100_000
#: An anchor with more segments than one in ``FREQUENT`` documents and than ``FEWEST``, judged by
#: one document in ``SAMPLED``, is dealt to ``PLACES`` places.  Few anchors can be that frequent.
SAMPLED, FREQUENT, FEWEST, PLACES = 50, 200, 20, 64
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64) * 2 + 1
_POWERS = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64, kept for texts of usual length."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 14), base)
        known[0] = 1
        _POWERS[base] = np.multiply.accumulate(known)
    return _POWERS[base][:n]


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the leftmost minimum of every ``width`` neighbours."""
    least, at, reach = values, np.arange(len(values), dtype=np.int32), 1
    while reach < width:
        step = min(reach, width - reach)
        right = least[step:] < least[:-step]
        least = np.where(right, least[step:], least[:-step])
        at = np.where(right, at[step:], at[:-step])
        reach += step
    return at


def segments(data: np.ndarray) -> list[np.ndarray]:
    """Anchor hash, content hash, first window and number of windows of each segment."""
    values = _BYTE[data]
    grams, size, power = values, 1, int(_BASE)
    while size < GRAM:
        grams = grams[:-size] * np.uint64(power) + grams[size:]
        size, power = size * 2, power * power % (1 << 64)
    grams = (grams ^ (grams >> np.uint64(31))) * _BYTE[7]
    grams ^= grams >> np.uint64(32)
    anchor = _least_in_windows(grams, LENGTH - GRAM + 1)
    start = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    windows = np.diff(np.append(start, len(anchor)))
    sums = np.append(np.uint64(0), np.cumsum(values * _powers(_BASE, len(data))))
    content = (sums[start + windows + LENGTH - 1] - sums[start]) * _powers(_INVERSE, len(data))[start]
    return [grams[anchor[start]].view(np.int64), content.view(np.int64), start, windows]


def _bytes_of(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def _all_segments(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found, size = [], 0
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            data = _bytes_of(text)
            for at in range(0, len(data) - LENGTH + 1, SLICE):
                anchor, content, start, windows = segments(data[at:at + SLICE + LENGTH - 1])
                found.append((np.full(len(start), doc_id), anchor, content, start + at, windows))
                size += len(start)
            if size > RUN_ROWS:
                yield _segment_rows(found)
                found, size = [], 0
        if found:
            yield _segment_rows(found)


def _segment_rows(found: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(("doc_id", "anchor", "content", "start", "windows"),
                                 map(np.concatenate, zip(*found)))))


def _shared_anchors(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Segments equal to an earlier one (``whole``), and first ones with a rival.

    Frequent anchors are dealt to several places, and very long runs are cut; the first
    segments of such a part are always passed on to be compared.  Several places of an anchor
    can meet in one task, each sorted for itself, so each has first segments of its own.
    """
    def compare(rows: pd.DataFrame, part: bool) -> pd.DataFrame:
        anchors, contents = starts_of(rows, ["anchor"]), starts_of(rows, ["anchor", "place", "content"])
        place = rows[["doc_id", "start"]].to_numpy()
        first = np.zeros(len(rows), bool)
        first[contents] = True
        # A row that repeats a document is the same place, not a later one.
        whole = (place != place[contents][np.cumsum(first) - 1]).any(axis=1)
        different = np.add.reduceat(first, anchors, dtype=np.int64)
        rivals = (different > 1) | (rows["place"].to_numpy()[anchors] >= 0) | part
        rivals = np.repeat(rivals, np.diff(np.append(anchors, len(rows))))
        kept = whole | (rivals & first)
        return rows.assign(whole=whole)[kept].drop(columns=["content", "place"])

    cut = False
    for rows in whole_runs(batches, ["anchor"], RUN_ROWS):
        one = len(rows) >= RUN_ROWS and rows["anchor"].iloc[0] == rows["anchor"].iloc[-1]
        yield compare(rows, one or cut)
        cut = one


def shard_order(data: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Rows of a shard ordered by at least ``LENGTH`` symbols, read along ``following``."""
    key, at = np.zeros(len(data), np.uint64), np.arange(len(data), dtype=np.int32)
    for _ in range(8):
        key = key << np.uint64(8) | data[at]
        at = following[at]
    depth, jump = 8, at
    while True:
        order = np.argsort(key, kind="stable")
        if depth >= LENGTH:
            return order
        ordered = key[order]
        rank = np.empty(len(data), np.uint64)
        rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
        key = rank << np.uint64(32) | rank[jump]
        jump, depth = jump[jump], depth * 2


def merge_transforms(transforms: list[np.ndarray], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several shards by what ``rounds`` symbols in a row tell.

    A transform holds the symbol before each row of its shard, in order.
    Returns the shard of every merged row, and the number of its repeated interval.
    """
    shard = np.repeat(np.arange(len(transforms), dtype=np.int32), [len(t) for t in transforms])
    interval = np.zeros(len(shard), np.int32 if len(shard) < 1 << 23 else np.int64)
    before = np.empty(len(shard), np.uint16)
    for _ in range(rounds):
        for number, symbols in enumerate(transforms):
            before[shard == number] = symbols
        placed = np.argsort(before, kind="stable")
        both, ordered = (interval << 8 | shard)[placed], before[placed]
        shard, interval = both & 255, both >> 8
        parts = (interval[1:] != interval[:-1]) | (ordered[1:] != ordered[:-1])
        interval = np.append(interval[:1] * 0, np.cumsum(parts, dtype=interval.dtype))
    return shard, interval


def symbols_of(data: np.ndarray, preceding: np.ndarray) -> tuple[np.ndarray, int]:
    """The bytes before each position as one 16-bit symbol in their order, and how many.

    Four bytes if the data has few enough different fours, which halves the rounds; else two.
    """
    one = preceding
    two = one[one]
    pair = data[two].astype(np.uint32) << 8 | data[one]
    used, symbol = np.unique(pair[two] << 16 | pair, return_inverse=True)
    return (symbol.astype(np.uint16), 4) if len(used) <= 1 << 16 else (pair.astype(np.uint16), 2)


def repeated_windows(pieces: list[np.ndarray], doc_ids: np.ndarray, starts: np.ndarray,
                     shard_bytes: int = SHARD_BYTES) -> np.ndarray:
    """For every byte of the joined ``pieces``: does a window start here that starts earlier?

    Pieces are read as circles; rows whose window would pass the end of its piece are
    ordered like others and then ignored.
    """
    sizes = np.array([len(p) for p in pieces])
    ends, data = np.cumsum(sizes), np.concatenate(pieces)
    first = np.repeat(ends - sizes, sizes)
    offset = np.arange(len(data)) - first
    following = np.arange(1, len(data) + 1, dtype=np.int32)
    following[ends - 1] = ends - sizes
    preceding = np.empty_like(following)
    preceding[following] = np.arange(len(data), dtype=np.int32)
    symbols, width = symbols_of(data, preceding)
    orders, transforms, begin = [], [], 0
    shard_bytes = max(shard_bytes, len(data) // MOST_SHARDS)
    while begin < len(data):
        end = int(ends[min(np.searchsorted(ends, begin + shard_bytes), len(ends) - 1)])
        order = shard_order(data[begin:end], following[begin:end] - begin) + begin
        orders.append(order)
        transforms.append(symbols[order])
        begin = end
    shard, interval = merge_transforms(transforms, LENGTH // width)
    row = np.empty(len(data), np.int64)
    row[np.argsort(shard, kind="stable")] = np.concatenate(orders)
    inside = offset[row] <= np.repeat(sizes, sizes)[row] - LENGTH
    row, interval = row[inside], interval[inside]
    piece = np.searchsorted(ends, row, side="right")
    at, doc = starts[piece] + offset[row], doc_ids[piece]
    by_age = np.lexsort((at, doc, interval))
    interval, at, doc, row = interval[by_age], at[by_age], doc[by_age], row[by_age]
    new = np.append(True, interval[1:] != interval[:-1])[:len(row)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    repeated = np.zeros(len(data), bool)
    repeated[row[(at != at[first]) | (doc != doc[first])]] = True
    return repeated


def _merged(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the different segments of each anchor; returns runs of repeated windows."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        pieces = [np.frombuffer(p, np.uint8) for p in rows["piece"]]
        doc_ids, starts = rows["doc_id"].to_numpy(), rows["start"].to_numpy()
        repeated = repeated_windows(pieces, doc_ids, starts)
        begin = np.cumsum([0] + [len(p) for p in pieces])
        change = np.flatnonzero(np.diff(np.concatenate([[0], repeated, [0]])))
        change = change.reshape(-1, 2)  # never across pieces: no window starts at their last bytes
        piece = np.searchsorted(begin, change[:, 0], side="right") - 1
        return pd.DataFrame({"doc_id": doc_ids[piece],
                             "start": starts[piece] + change[:, 0] - begin[piece],
                             "windows": change[:, 1] - change[:, 0]})

    waiting, size = [], 0
    for rows in whole_runs(batches, ["anchor"]):
        waiting.append(rows)
        size += int(rows["piece"].str.len().sum())
        if size > MERGE_BYTES:
            yield compare(pd.concat(waiting, ignore_index=True))
            waiting, size = [], 0
    if waiting:
        yield compare(pd.concat(waiting, ignore_index=True))


def _cut_pieces(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        pieces = []
        for text, starts, windows in zip(batch["text"], batch["starts"], batch["windows"]):
            data = (text or "").encode("utf-8", "replace")
            ends = starts + windows + LENGTH - 1
            pieces += [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        if pieces:
            yield pd.DataFrame({"anchor": np.concatenate(batch["anchors"].to_numpy()),
                                "doc_id": np.repeat(batch["doc_id"], batch["starts"].str.len()),
                                "start": np.concatenate(batch["starts"].to_numpy()),
                                "piece": pieces})


def _without_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the repeated windows out of each text; columns after the first four pass as they are."""
    for batch in batches:
        rows = []
        for text, starts, windows in zip(*[batch[c] for c in ("text", "starts", "windows")]):
            data = _bytes_of(text.as_py())
            if not starts.is_valid or not len(starts):
                rows.append((len(data), 0, 0, data.tobytes()))
                continue
            starts, windows = (x.values.to_numpy() for x in (starts, windows))
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + windows + LENGTH - 1, -1)
            removed = np.cumsum(change[:-1]) > 0
            spans = removed[0] + np.count_nonzero(removed[1:] & ~removed[:-1])
            rows.append((len(data), int(removed.sum()), int(spans), data[~removed].tobytes()))
        if rows:
            found = [pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.int64()] * 3, pa.binary()))]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *found, *batch.columns[4:]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", *batch.schema.names[4:]])


def remove_repeats(docs: DataFrame, carried: str | None = None) -> DataFrame:
    """Cut every byte out of ``docs`` that lies in a repeated string of ``LENGTH`` bytes.

    ``docs`` has an integer ``doc_id``, not NULL, and a ``text``, read as UTF-8 (NULL as empty);
    other columns are ignored.  Rows that repeat a document are cut like one.  Strings never cross documents, and whether
    they are repeated is judged on the input, not on what is left.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed runs) and ``kept``, the
    remaining bytes.  The column ``carried``, if named, follows with ``text``: what else a caller
    needs of a row comes along, and no text has to be shuffled again to be joined to it.
    """
    texts = docs.select("doc_id", "text")
    segment = "doc_id long, anchor long, content long, start long, windows long"
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)
    frequent = (sample.mapInPandas(_all_segments, segment).groupBy("anchor")
                .agg(F.count(F.lit(1)).alias("segments"))
                .where(F.col("segments") > max(FEWEST, sample.count() // FREQUENT)).select("anchor"))
    dealt = texts.mapInPandas(_all_segments, segment).join(
        F.broadcast(frequent.withColumn("spread", F.lit(True))), "anchor", "left").withColumn(
        "place", F.when(F.col("spread"), F.pmod(F.xxhash64("doc_id", "start"), F.lit(PLACES))).otherwise(-1))
    order = ["anchor", "place", "content", "doc_id", "start"]
    shared = stored(dealt.drop("spread").repartition("anchor", "place").sortWithinPartitions(*order)
                    .mapInPandas(_shared_anchors, "doc_id long, anchor long, start long, "
                                                  "windows long, whole boolean"), "shared")
    wanted = (shared.where("NOT whole").groupBy("doc_id")
              .agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("wanted"))
              .select("doc_id", F.col("wanted.anchor").alias("anchors"),
                      F.col("wanted.start").alias("starts"),
                      F.col("wanted.windows").alias("windows")))
    pieces = texts.join(wanted, "doc_id").mapInPandas(
        _cut_pieces, "anchor long, doc_id long, start long, piece binary")
    merged = (pieces.repartition("anchor").sortWithinPartitions("anchor")
              .mapInPandas(_merged, "doc_id long, start long, windows long"))
    repeats = (shared.where("whole").select("doc_id", "start", "windows").union(merged)
               .groupBy("doc_id").agg(F.collect_list("start").alias("starts"),
                                      F.collect_list("windows").alias("windows")))
    result = T.StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    rest = []
    if carried is not None:
        rest = [F.col("text").alias("original"), F.col(carried)]
        result = result.add("text", "string").add(docs.schema[carried])
    rows = docs.select(F.col("doc_id").cast("long"), "text", *([carried] if carried else []))
    return rows.join(repeats, "doc_id", "left").select("doc_id", "text", "starts", "windows", *rest).mapInArrow(
        _without_repeats, result)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`remove_repeats` over the whole ``documents`` table, texts given by a digest."""
    return remove_repeats(read(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
