"""Packing documents into training sequences of a fixed number of tokens.

Every partition packs its own documents, so nothing is shuffled and a lost task is
simply run again.  Documents longer than a window give whole windows; what remains
of each document waits in a pool.  A window is filled around the longest waiting
piece by minimum bin slack: a subset-sum over the pool's lengths, held as the bits of
one integer, finds the multiset of pieces that comes closest to the capacity, and
walking back through the saved bits gives how many pieces of each length it takes.
The same multiset then fills as many windows as the pool allows.  If the best
multiset still leaves a gap, one waiting piece is cut to fit.
"""

from __future__ import annotations

import os
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cropmart.llm.tables import read

WINDOW = 2048
END_OF_DOCUMENT = 1
ID_BYTES = 4
#: Tokens that wait in a partition's pool before windows are filled from it.
POOL_TOKENS = 4_000_000
#: Words whose ids one task remembers, and characters that it splits at a time.
WORD_MEMORY = 400_000
SLICE = 1_000_000
OUTPUT_BYTES = 8_000_000
#: Marks that the tokenizer splits from the letters before them.  An apostrophe may begin an ending.
PUNCTUATION = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
#: Up to here every lower-case letter is its own normal form.
LAST_LATIN = "\u024f"
#: Byte-level merges read a byte above 0x7F as a printable sign: itself, or one from U+0122 on.
BYTE_SIGNS = {b: 0x100 + 33 + i for i, b in enumerate([*range(0x7F, 0xA1), 0xAD])}

PIECES = ("doc_id {id}, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class WordEncoder:
    """Token ids of texts for a tokenizer that never joins what white space separates.

    The tokenizer must fold case and split letters from punctuation, as CLIP's does.
    Texts repeat their words, so the letters of each word are encoded once and
    remembered, whatever their case and the punctuation after them.  When the memory is
    half full its older half is forgotten, except for the words met since.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[bytes, bytes] = {}
        self.older_known: dict[bytes, bytes] = {}
        self.older_parts: dict[bytes, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        data, ids, at = text.encode(), bytearray(), 0
        while at < len(data):
            end = at + SLICE
            while end < len(data) and data[end] not in b" \t\n\r\x0b\x0c":
                end += 1
            words = data[at:end].split()
            if len(self.known) > WORD_MEMORY // 2:
                self.older_known, self.known = self.known, {}
            for word in set(words).difference(self.known):
                self.known[word] = self.older_known.get(word) or self._encode_word(word)
            ids += b"".join(map(self.known.__getitem__, words))
            at = end
        return bytes(ids)

    def _encode_word(self, word: bytes) -> bytes:
        letters = word.rstrip(PUNCTUATION)
        if letters.isalpha():
            lower = letters.lower()
        else:
            # In lower case first: that splits İ into a letter and a dot.
            text = letters.decode().lower()
            if not text.isalpha():
                return self._encode_part(word)
            # Beyond Latin, case can depend on the place in a word; the tokenizer has its own rule.
            lower = text.encode() if max(text) <= LAST_LATIN else letters.lower()
        ids = self.parts.get(lower) or self._encode_part(lower)
        return ids if len(letters) == len(word) else ids + self._encode_part(word[len(letters):])

    def _encode_part(self, part: bytes) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            if len(self.parts) > WORD_MEMORY // 2:
                self.older_parts, self.parts = self.parts, {}
            ids = self.parts[part] = self.older_parts.get(part) or self._new_part(part)
        return ids

    def _new_part(self, part: bytes) -> bytes:
        text = part.decode()
        if text.isalpha() and text.islower() and max(text) <= LAST_LATIN:  # no rule but the merges applies
            signs = text if text.isascii() else part.decode("latin-1").translate(BYTE_SIGNS)
            ids = [t.id for t in self.tokenizer.model.tokenize(signs)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python process; later tasks reuse the words it knows."""
    return WordEncoder(definition)


def fullest_multiset(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best; ``counts`` are available."""
    reach, saved = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        saved.append((length, reach))
        left, step = min(counts[length], room // length), 1
        while left:
            taken = min(step, left)
            reach |= reach << length * taken
            left, step = left - taken, step * 2
        reach &= (2 << room) - 1
        if reach >> room:
            break
    filled, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(saved):
        n = 0
        while not before >> filled & 1:
            filled, n = filled - length, n + 1
        if n:
            chosen[length] = n
    return chosen


class Packer:
    """Places the pieces of one partition; ``out`` collects finished rows."""

    def __init__(self, partition: int, window: int):
        self.window = window
        self.next_sequence = partition << 40
        self.pool: dict[int, list[tuple]] = defaultdict(list)
        self.waiting = 0
        self.out: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        total = len(ids) // ID_BYTES
        whole = total - total % self.window
        for start in range(0, whole, self.window):
            self._place([(doc_id, start, ids[start * ID_BYTES:(start + self.window) * ID_BYTES],
                          total)])
        if whole < total:
            self._wait((doc_id, whole, ids[whole * ID_BYTES:], total))

    def _wait(self, piece: tuple) -> None:
        length = len(piece[2]) // ID_BYTES
        self.pool[length].append(piece)
        self.waiting += length

    def _take(self, length: int) -> tuple:
        pieces = self.pool[length]
        piece = pieces.pop()
        if not pieces:
            del self.pool[length]
        self.waiting -= length
        return piece

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // ID_BYTES
            self.out.append((doc_id, start, length, ids, total, self.next_sequence, offset))
            offset += length
        self.next_sequence += 1

    def fill_windows(self, keep: int = 0) -> Iterator[None]:
        """Fill windows until at most ``keep`` tokens wait; yields after each multiset."""
        while self.waiting > keep:
            longest = max(self.pool)
            counts = {n: len(p) for n, p in self.pool.items()}
            counts[longest] -= 1
            chosen = fullest_multiset(counts, self.window - longest)
            chosen[longest] = chosen.get(longest, 0) + 1
            gap = self.window - sum(length * n for length, n in chosen.items())
            for _ in range(min(len(self.pool[length]) // n for length, n in chosen.items())):
                pieces = [self._take(length) for length, n in chosen.items() for _ in range(n)]
                if gap and self.pool:
                    doc_id, start, ids, total = self._take(max(self.pool))
                    pieces.append((doc_id, start, ids[:gap * ID_BYTES], total))
                    self._wait((doc_id, start + gap, ids[gap * ID_BYTES:], total))
                self._place(pieces)
                if gap:
                    break
            yield


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id``, ``text``) into windows of tokens.

    ``tokenizer`` is the definition (JSON text) of a tokenizer that drops white space.
    Each document is its token ids and one end mark; a NULL or empty text is the mark
    alone, and repeated rows are packed like any others.  Other columns are ignored.

    Returns one row per piece: ``doc_id, start, length, ids`` (little-endian unsigned
    32-bit), ``doc_tokens, sequence_id, offset``.  Pieces lie in a sequence without
    gaps; only the last window of a partition can be short.
    """
    schema = PIECES.format(id=docs.schema["doc_id"].dataType.simpleString())
    mark = END_OF_DOCUMENT.to_bytes(ID_BYTES, "little")

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        packer = Packer(TaskContext.get().partitionId(), window)
        names = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
        id_type = None

        def finished(least: int) -> Iterator[pa.RecordBatch]:
            if len(packer.out) * 64 + sum(len(r[3]) for r in packer.out) > least:
                rows, packer.out = packer.out, []
                types = (id_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                packer.add(doc_id, encoder.encode(text.as_py() or "") + mark)
                if packer.waiting > POOL_TOKENS:
                    for _ in packer.fill_windows(keep=POOL_TOKENS // 8):
                        pass
                    yield from finished(OUTPUT_BYTES)
            yield from finished(OUTPUT_BYTES)
        for _ in packer.fill_windows():
            pass
        yield from finished(0)

    return docs.select("doc_id", "text").mapInArrow(pack_partition, schema)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`pack` over the whole ``documents`` table, ids given by their checksum."""
    return packed_pieces(read(spark, source_dir, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack with the tokenizer ``word_bpe_49k.json`` of the folder ``TOKENIZER_DIR``."""
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    return pack(docs, definition).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
