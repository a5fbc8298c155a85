"""Sampling distinct segmentations of texts into the pieces of a SentencePiece model.

A text has very many segmentations; each is as likely as the product of its pieces' weights.
Gumbel top-k draws some of them without replacement: every segmentation gets a random key, and
those with the largest keys are the sample.  The keys are never listed.  A* search takes the set
of segmentations with the best possible key, draws its best member, and splits the others into
sets that first differ from it at one word, whose best keys are drawn below the key just used.

Pieces never reach over the end of a word, so the lattices of the words are independent.  Each
task builds those of many texts' distinct words together and draws all their words at once.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cropmart.llm.tables import read, with_own_ids, with_text_ids

SAMPLES = 2
SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Log-weight of one byte of a character that has no piece.
BYTE_WEIGHT = -15.0
#: Texts are segmented together until they have this many words.
WORDS_AT_ONCE = 250_000
#: A byte that UTF-8 never uses, put after each word.
END = 0xFF


class Pieces:
    """The pieces of a model, given as the bytes of its file, as a tree over their bytes."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self.normalised = processor.normalize
        size = processor.get_piece_size()
        self.weights = -np.log(np.arange(size) + 2.0)
        self.byte_ids, self.text, pieces = np.zeros(256, np.int64), {}, {}
        for i in range(size):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value], self.text[i] = i, bytes([value])
                self.weights[i] = BYTE_WEIGHT
            elif not (processor.is_control(i) or processor.is_unknown(i)):
                pieces[piece.encode()] = i
                self.text[i] = piece.replace(SPACE, " ").encode()
        spelt = [self.text.get(i, b"") for i in range(size)]
        self.spelling = np.frombuffer(b"".join(spelt), np.uint8)
        self.lengths = np.fromiter(map(len, spelt), np.int32, size)
        self.begins = np.cumsum(self.lengths, dtype=np.int32) - self.lengths
        # Beginnings that go on come first: only they need a row of next nodes.
        inner = sorted({piece[:n] for piece in pieces for n in range(len(piece))})
        nodes = {part: i for i, part in enumerate(inner)}
        for piece in pieces:
            nodes.setdefault(piece, len(nodes))
        self.inner = len(inner)
        self.next = np.full((self.inner, 256), -1, np.int32)
        self.piece_at = np.full(len(nodes), -1, np.int64)
        for part, node in nodes.items():
            if part:
                self.next[nodes[part[:-1]], part[-1]] = node
            self.piece_at[node] = pieces.get(part, -1)

    def words(self, text: str | None) -> list[str]:
        return WORD.findall(self.normalised(text)) if text else []

    def decode(self, ids: bytes) -> str:
        """The text that the pieces spell, without the space that encoding puts first."""
        ids = np.frombuffer(ids, "<u4")
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        places = np.repeat(self.begins[ids] - ends + lengths, lengths) + np.arange(lengths.sum())
        return self.spelling[places].tobytes().decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def known_pieces(model: bytes) -> Pieces:
    """The pieces of this Python process; later tasks use them again."""
    return Pieces(model)


def scrambled(x: np.ndarray) -> np.ndarray:
    """64 random-looking bits for each counter (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Lattices:
    """The lattices of many words side by side.

    A node is a place where a piece can start; nodes are numbered by their distance from the
    end of their word, so that all words are weighed together, from the end backwards.  The
    steps out of a node lie side by side, the longest piece first, since it is mostly the
    likeliest.  ``bounds`` holds their cumulative chances as multiples of 2**-32.
    """

    def __init__(self, pieces: Pieces, words: list[str]):
        data = np.frombuffer(b"".join(w.encode("utf-8", "replace") + b"\xff" for w in words), np.uint8)
        stops = np.flatnonzero(data == END)
        starts = np.flatnonzero((data & 0xC0) != 0x80)  # of characters, and the ends of words
        widths = np.diff(starts, append=len(data))
        inside = data[starts] != END
        starts, widths = starts[inside], widths[inside]

        found, single = [], np.zeros(len(data), bool)
        at, node, width, depth = starts, np.zeros(len(starts), np.int32), widths, 0
        while len(at):
            node = pieces.next[node, data[at + depth]]
            depth += 1
            piece = pieces.piece_at[node]
            ends = (node >= 0) & (piece >= 0)
            found.append((at[ends], depth, piece[ends]))
            single[at[ends & (width == depth)]] = True
            going = (node >= 0) & (node < pieces.inner)
            at, node, width = at[going], node[going], width[going]
        # A character without a piece of its own is spelt in bytes.
        spelt = ~single[starts]
        first, size = starts[spelt], widths[spelt]
        inner = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        found.append((inner, 1, pieces.byte_ids[data[inner]]))

        ways_on = np.zeros(len(data), np.int32)
        for at, _, _ in found:
            ways_on[at] += 1
        places = np.flatnonzero(ways_on)
        far = np.repeat(stops, np.diff(stops, prepend=-1))[places] - places
        order = np.argsort(far.astype(np.int16) if far.max(initial=0) < 32768 else far, kind="stable")
        places, far = places[order], far[order]
        number = np.full(len(data), -1, np.int64)
        number[places] = np.arange(len(places))
        self.start = np.concatenate([[0], np.cumsum(ways_on[places])])
        self.end, self.piece = np.empty((2, self.start[-1]), np.int64)            .astype(np.int64)
        free = self.start[:-1].copy()
        for at, length, piece in reversed(found):
            node = number[at]
            slot = free[node]
            self.end[slot], self.piece[slot] = number[at + length], piece
            free[node] += 1
        self.first = number[np.concatenate([[0], stops[:-1] + 1])] if len(words) else number
        self._weigh(pieces.weights[self.piece], np.flatnonzero(np.diff(far, prepend=-1, append=-1)))

    def _weigh(self, weights: np.ndarray, levels: np.ndarray) -> None:
        """Chances of all steps and numbers of ways, from the ends of the words backwards."""
        nodes = len(self.start) - 1
        after, ways = np.zeros(nodes + 1), np.ones(nodes + 1)  # the last one stands for the end
        self.log = np.empty(len(weights))
        for low, high in zip(levels[:-1], levels[1:]):
            steps = slice(self.start[low], self.start[high])
            own = self.start[low:high] - self.start[low]
            sizes = np.diff(self.start[low:high + 1])
            values, ends = weights[steps] + after[self.end[steps]], self.end[steps]
            most = np.maximum.reduceat(values, own)
            total = most + np.log(np.add.reduceat(np.exp(values - np.repeat(most, sizes)), own))
            after[low:high], ways[low:high] = total, np.add.reduceat(ways[ends], own)
            self.log[steps] = values - np.repeat(total, sizes)
        self.ways = ways
        chances, running = np.exp(self.log), np.zeros(nodes)
        node, sizes, k = np.arange(nodes), np.diff(self.start), 0
        self.bounds = np.empty(len(weights), np.int64)
        while len(node):
            step = self.start[node] + k
            running[node] += chances[step]
            k += 1
            last = sizes[node] == k
            self.bounds[step] = np.where(last, 2.0 ** 32, np.minimum(running[node] * 2.0 ** 32, 2.0 ** 32))
            node = node[~last]

    def draw(self, words: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random way through each of ``words``: all steps in order, and their number for each.

        The way depends only on the word and its 64-bit key.
        """
        node, at, taken = self.first[words], np.arange(len(words)), []
        sizes = np.zeros(len(words), np.int64)
        while len(at):
            if len(taken) % 2 == 0:
                keys = scrambled(keys + np.uint64(0x9E3779B97F4A7C15))
                chance = keys >> np.uint64(32)
            else:
                chance = keys & np.uint64(0xFFFFFFFF)
            chance, step = chance.astype(np.int64), self.start[node]
            beyond = np.flatnonzero(chance >= self.bounds[step])
            while len(beyond):
                step[beyond] += 1
                beyond = beyond[chance[beyond] >= self.bounds[step[beyond]]]
            taken.append((at, step))
            node = self.end[step]
            going = node >= 0
            sizes[at[~going]] = len(taken)
            at, node, keys = at[going], node[going], keys[going]
        begin = np.cumsum(sizes) - sizes
        steps = np.empty(sizes.sum(), np.int64)
        for i, (at, step) in enumerate(taken):
            steps[begin[at] + i] = step
        return steps, sizes

    def draw_other(self, word: int, known: frozenset[tuple[int, ...]], noise: np.random.Generator) -> list[int]:
        """A random way through ``word`` that is none of ``known``; there must be one."""
        node, way = int(self.first[word]), []
        rest = [(path, self.log[list(path)]) for path in known]
        while node >= 0:
            steps = range(self.start[node], self.start[node + 1])
            chances = []
            for step in steps:
                same = [math.exp(logs.sum()) for path, logs in rest if path[0] == step]
                left = self.ways[self.end[step]] > len(same)
                chances.append(max(math.exp(self.log[step]) - sum(same), 1e-17) if left else 0.0)
            total = np.cumsum(chances)
            i = int(np.searchsorted(total, noise.random() * total[-1], "right"))
            way.append(steps[i])
            rest = [(path[1:], logs[1:]) for path, logs in rest if path[0] == steps[i]]
            node = int(self.end[steps[i]])
        return way


class Search:
    """The search for the segmentations of one text with the largest keys."""

    def __init__(self, words: np.ndarray, ways: np.ndarray, seed: str, k: int):
        self.words, self.ways, self.k = words, ways, k
        self.seed = int.from_bytes(blake2b(seed.encode(), digest_size=8).digest(), "little")
        self.noise = np.random.default_rng(self.seed)
        nothing = np.empty(0, np.int64)
        self.found, self.made = [], 0
        #: Sets of segmentations: minus the best key, a number, a member, the first word that
        #: differs from it, and what that word must not be.
        self.open = [(-self.noise.gumbel(), 0, (nothing, nothing, np.empty(0)), 0, frozenset(), 0.0)]

    def wants(self) -> bool:
        return len(self.found) < self.k and bool(self.open)

    def begin(self, lattices: Lattices) -> tuple[np.ndarray, np.ndarray]:
        """Take the set with the best key; return the words to draw freely, and their keys."""
        key, _, (steps, sizes, values), at, known, spent = heapq.heappop(self.open)
        steps, sizes = steps[:sizes[:at].sum()], sizes[:at]
        free = at
        if known:
            way = lattices.draw_other(self.words[at], known, self.noise)
            steps, sizes, free = np.append(steps, way), np.append(sizes, len(way)), at + 1
        self.current = key, steps, sizes, at, known, spent
        places = np.arange(free, len(self.words), dtype=np.uint64) + np.uint64(len(self.found) << 40)
        return self.words[free:], scrambled(places + np.uint64(self.seed))

    def finish(self, lattices: Lattices, steps: np.ndarray, sizes: np.ndarray) -> None:
        """Complete the segmentation with the drawn words and split the rest of its set."""
        key, before, before_sizes, at, known, spent = self.current
        steps, sizes = np.concatenate([before, steps]), np.concatenate([before_sizes, sizes])
        begin = np.cumsum(sizes) - sizes
        values = np.minimum(np.add.reduceat(lattices.log[steps], begin), 0) if len(sizes) else np.empty(0)
        self.found.append((key, steps, values.sum()))
        if not len(values):
            return
        later = values[at:]
        left, others = -np.expm1(later), self.ways[at:] - 1
        left[0] -= spent
        others[0] -= len(known)
        sums = np.cumsum(values)[at:] - later
        mass = sums + np.log(np.maximum(left, 1e-17))
        bound = -np.logaddexp(key, np.log(self.noise.exponential(size=len(mass))) - mass)
        bound[others < 1] = -np.inf
        most = self.k + 1
        best = np.argpartition(-bound, most)[:most] if len(bound) > most else np.arange(len(bound))
        for i in best.tolist():
            if bound[i] > -np.inf:
                place, self.made = at + i, self.made + 1
                way = tuple(steps[begin[place]:begin[place] + sizes[place]].tolist())
                heapq.heappush(self.open, (
                    -bound[i], self.made, (steps, sizes, values), place,
                    (known if i == 0 else frozenset()) | {way},
                    (spent if i == 0 else 0.0) + math.exp(values[place])))

    def sample(self, lattices: Lattices) -> Iterator[tuple[bytes, float, float]]:
        threshold = -self.open[0][0] if self.open else -math.inf
        for _, steps, value in self.found:
            yield (lattices.piece[steps].astype("<u4").tobytes(), float(value),
                   -math.expm1(-math.exp(min(value - threshold, 700.0))))


def samples(pieces: Pieces, texts: list[list[str]], seeds: list[str], k: int) -> Iterator[list[tuple]]:
    """Up to ``k`` distinct segmentations of each text, given as its words.

    Each is its ids, log-probability and chance of inclusion.  All texts take their turns
    together, so that their words are drawn at once; the outcome for one does not depend on others.
    """
    numbers: dict[str, int] = defaultdict(count().__next__)
    coded = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in texts]
    lattices = Lattices(pieces, list(numbers))
    ways = lattices.ways[lattices.first]
    searches = [Search(words, ways[words], seed, k) for words, seed in zip(coded, seeds)]
    while turn := [s for s in searches if s.wants()]:
        words, keys = zip(*(s.begin(lattices) for s in turn))
        steps, sizes = lattices.draw(np.concatenate(words), np.concatenate(keys))
        last = np.cumsum([len(w) for w in words])
        last_step = np.concatenate([[0], np.cumsum(sizes)])[last]
        for search, own, own_sizes in zip(turn, np.split(steps, last_step[:-1]), np.split(sizes, last[:-1])):
            search.finish(lattices, own, own_sizes)
    for search in searches:
        yield list(search.sample(lattices))


def _groups(pieces: Pieces, batches: Iterable[pd.DataFrame]) -> Iterator[tuple[list, list[list[str]]]]:
    """Ids and words of texts that are segmented together."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids.append(doc_id)
            texts.append(pieces.words(text))
            size += len(texts[-1])
            if size >= WORDS_AT_ONCE:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def sample_segmentations(docs: DataFrame, model: bytes, k: int = SAMPLES, seed: int = 0,
                         with_text: bool = False) -> DataFrame:
    """``k`` distinct random segmentations of every whole text of ``docs`` (``doc_id``, ``text``).

    The randomness of a row depends on ``seed`` and its ``doc_id`` alone.  A NULL or empty text
    has one segmentation, without pieces; a text with fewer than ``k`` gives all of them.
    Returns ``doc_id, rank, ids`` (little-endian unsigned 32-bit), ``log_probability`` and
    ``inclusion``, the chance that the segmentation's key passes the first key not taken.
    ``with_text`` adds the ``text`` that ``ids`` decode to, as :func:`decoded` does for stored rows.
    """
    def segment(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = known_pieces(model)
        for ids, texts in _groups(pieces, batches):
            rows, size = [], 0
            for doc_id, found in zip(ids, samples(pieces, texts, [f"{seed} {i}" for i in ids], k)):
                for rank, one in enumerate(found, 1):
                    rows.append((doc_id, rank, *one, pieces.decode(one[0])) if with_text else (doc_id, rank, *one))
                    size += len(one[0])
                if size > 16_000_000:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=names)

    schema = "doc_id string, rank int, ids binary, log_probability double, inclusion double"
    if with_text:
        schema += ", text string"
    names = [field.split()[0] for field in schema.split(", ")]
    return with_own_ids(with_text_ids(docs).mapInPandas(segment, schema), docs)


def decoded(segmented: DataFrame, model: bytes) -> DataFrame:
    """The columns ``doc_id`` and ``rank`` of ``segmented`` and the ``text`` that ``ids`` spell."""
    def decode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = known_pieces(model)
        for batch in batches:
            if len(batch):
                yield batch[["doc_id", "rank"]].assign(text=[pieces.decode(i) for i in batch["ids"]])

    id_type = segmented.schema["doc_id"].dataType.simpleString()
    return segmented.select("doc_id", "rank", "ids").mapInPandas(
        decode, f"doc_id {id_type}, rank int, text string")


def document_segmentations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two segmentations of every text of ``documents`` and the texts that they decode to.

    Ids are given by their number and checksum, decoded texts by their length and checksum.
    Uses ``piece_bpe_32k.model`` of the folder ``TOKENIZER_DIR``.
    """
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return sample_segmentations(read(spark, source_dir, "documents"), model, with_text=True).select(
        "doc_id", "rank", (F.octet_length("ids") / 4).cast("int").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"), "log_probability", "inclusion",
        F.char_length("text").alias("n_chars"), F.crc32("text").alias("text_crc32"))
