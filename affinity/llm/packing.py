"""Packing token pieces into sequences of fixed capacity with as little empty room as possible.

Minimum bin slack: each sequence starts with the longest piece left, and a subset-sum search over the lengths
still available finds the pieces that fill it best. Which piece of a length is used makes no difference, so
the search works on the number of pieces per length, at most ``capacity`` numbers whatever the size of the
input, and repeats each combination for as long as its lengths last. Pieces then find their places by their
rank among the pieces of equal length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from affinity.llm.arrow import drop_clashing, map_arrow, slices
from affinity.llm.bpe import byte_symbols
from affinity.llm.ranks import RANK_BUCKETS, with_rank
from affinity.session import written

CAPACITY = 4096
CACHE_ENTRIES = 500_000
_LETTERS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
_CONTROL = re.compile(r"[\x1c-\x1f]")  # white space for str.split, but not for the tokenizer
_WORDS = re.compile(r"[^\x20\x09-\x0D]+")


class WordTokenizer(dict):
    """Token ids of the words of a lower-casing word-end BPE vocabulary, as bytes, computed on first use.

    White space separates tokens and leaves none, so words can be encoded one by one and kept.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.whole = Tokenizer.from_str(definition)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.symbols = dict(byte_symbols())
        self.marks = {m: self._ids(m) for m in (".", ",")} | {"": b""}

    def _ids(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        plain = _LETTERS.fullmatch(word)
        if plain and plain[1].lower() != word:
            ids = self[plain[1].lower()] + self.marks[plain[2]]
        elif plain:
            # A run of letters is one piece; the model alone is much faster than the whole pipeline.
            data = word.encode().decode("latin-1").translate(self.symbols)
            ids = np.array([t.id for t in self.whole.model.tokenize(data)], "<u4").tobytes()
        else:
            ids = self._ids(word)
        if len(word) <= 64:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        words = _WORDS.findall(text) if _CONTROL.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def token_pieces(df: DataFrame, definition: str, key: str = "doc_id", text: str = "text", end_id: int = 1,
                 capacity: int = CAPACITY) -> DataFrame:
    """The token ids of each whole text and ``end_id``, cut only where they exceed ``capacity``.

    One row per piece: the key, ``piece`` from 0, ``start`` (ids before it), ``length`` and ``ids`` (little-endian
    unsigned 32-bit integers). A null or empty text is one piece that holds only ``end_id``.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)
    schema = T.StructType([df.schema[key], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(shared.value).encode
        for batch in batches:
            for part in slices(batch, text):
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row, value in enumerate(part.column(text).to_pylist()):
                    whole = encode(value or "") + end
                    for n, at in enumerate(range(0, len(whole), 4 * capacity)):
                        cut = whole[at:at + 4 * capacity]
                        rows.append(row)
                        pieces.append(n)
                        starts.append(at // 4)
                        lengths.append(len(cut) // 4)
                        ids.append(cut)
                yield pa.RecordBatch.from_arrays(
                    [part.column(key).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    names=schema.names)

    return map_arrow(df.select(key, text), run, schema)


def fullest(room: int, available: dict[int, int]) -> dict[int, int]:
    """The lengths, at most as often as available, whose sum comes closest to ``room`` without exceeding it.

    Bit ``s`` of ``reachable`` says that some choice sums to ``s``; each choice adds one more block of copies.
    """
    steps, reachable, mask = [], 1, (1 << (room + 1)) - 1
    for length in sorted((n for n in available if n <= room), reverse=True):
        left, copies = min(available[length], room // length), 1
        while left:
            copies = min(copies, left)
            steps.append((length, copies, reachable))
            reachable |= (reachable << (length * copies)) & mask
            left -= copies
            copies *= 2
            if reachable >> room:
                break
        if reachable >> room:
            break
    chosen: dict[int, int] = {}
    total = reachable.bit_length() - 1
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + copies
            total -= length * copies
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Combinations of lengths that use up ``counts``, each with the number of sequences filled that way."""
    available = {n: c for n, c in counts.items() if c}
    plan = []
    while available:
        longest = max(available)
        available[longest] -= 1
        chosen = fullest(capacity - longest, {n: c for n, c in available.items() if c})
        available[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(available[n] // c for n, c in chosen.items())
        plan.append((times, chosen))
        for n, c in chosen.items():
            available[n] -= times * c
            if not available[n]:
                del available[n]
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Where runs of equally long pieces go: length, first rank, copies a sequence, first sequence, offset."""
    rows, used, sequence = [], {}, 0
    for times, chosen in plan:
        offset = 0
        for length, copies in sorted(chosen.items(), reverse=True):
            rows.append((length, used.get(length, 0), copies, sequence, offset))
            used[length] = used.get(length, 0) + times * copies
            offset += length * copies
        sequence += times
    table = np.array(rows, np.int64).reshape(-1, 5)
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length", order: tuple[str, ...] = ()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, filling as few sequences as the method can.

    Lengths lie between 1 and ``capacity``. Pieces in a sequence leave no gap. ``order`` names columns that make
    the choice among equally long pieces repeatable. Columns named like an output are replaced; an empty table
    gives an empty table. ``pieces`` is read three times, so pass a written table.
    """
    pieces = drop_clashing(pieces, ["sequence_id", "offset"])
    # One row per length: at most ``capacity`` rows, whatever the size of the input.
    counts = {r[length]: r["n"] for r in pieces.groupBy(length).agg(F.count(F.lit(1)).alias("n")).collect()}
    if counts and (min(counts) < 1 or max(counts) > capacity):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, capacity)))
    keys = [F.col(c) for c in order or pieces.columns]
    ranked = with_rank(pieces, [length], F.pmod(F.xxhash64(*keys), F.lit(RANK_BUCKETS)), keys, "_rank", "_equal").drop("_equal")
    schema = T.StructType([f for f in ranked.schema.fields if f.name != "_rank"]
                          + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        shift = np.int64(1) << 48
        starts = table[:, 0] * shift + table[:, 1]
        for batch in batches:
            rank, size = batch.column("_rank").to_numpy(), batch.column(length).to_numpy()
            at = table[np.searchsorted(starts, size * shift + rank, side="right") - 1]
            sequence, copy = np.divmod(rank - at[:, 1], at[:, 2])
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in schema.names[:-2]]
                + [pa.array(at[:, 3] + sequence), pa.array(at[:, 4] + copy * size)], names=schema.names)

    return map_arrow(ranked, run, schema)


def pack_texts(df: DataFrame, definition: str, key: str = "doc_id", text: str = "text", end_id: int = 1,
               capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole texts and pack their pieces: one row per piece with ``ids_crc32`` and its place."""
    pieces = token_pieces(df, definition, key, text, end_id, capacity)
    slim = pieces.select(key, "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(written(slim, "pieces"), capacity, order=(key, "piece", "ids_crc32"))
