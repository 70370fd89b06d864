"""Aligning two tokenizers' tokens of the same text, and which tokens of one correspond to which of the other.

Both tokenizers cover a text's bytes without gaps. All tokens of both, sorted by where they start, are coalesced like
intervals: as long as a token starts before the furthest end so far, it belongs to the same group. Groups are therefore
the shortest stretches that both tokenizers cut alike. Inside a group, tokens that overlap are paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.llm.arrow import add_columns, map_arrow, slices
from affinity.llm.bpe import codec
from affinity.session import written

#: Counts of so many pairs are sent to the tasks at a time, at most 40 MB; a larger table is looked up in parts.
MAX_PAIRS = 2_000_000
#: Texts are aligned by so many bytes at a time, each of which takes some hundred bytes of memory.
SLICE_BYTES = 400_000

COLUMNS = {"n_a": T.LongType(), "n_b": T.LongType(), "n_groups": T.LongType(), "n_overlaps": T.LongType(),
           "groups": T.StringType(), "linked": T.ArrayType(T.LongType()), "times": T.ArrayType(T.IntegerType())}


class Pieces:
    """The bytes that each id stands for, joined for whole arrays of ids at once."""

    def __init__(self, pieces: list[bytes]):
        self.lengths = np.array([len(p) for p in pieces], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(pieces), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        return self.data[np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class PieceModel:
    """A SentencePiece model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.processor.get_piece_size()
        names = [self.processor.id_to_piece(i) for i in range(n)]
        self.pieces = Pieces([bytes([int(name[3:5], 16)]) if self.processor.is_byte(i) else name.replace("▁", " ").encode()
                              for i, name in enumerate(names)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.processor.encode(texts, num_threads=1)]


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    return PieceModel(model)


@lru_cache(maxsize=2)
def byte_pieces(definition: str) -> Pieces:
    token_bytes = codec(definition).token_bytes
    return Pieces([token_bytes.get(i, b"") for i in range(max(token_bytes) + 1)])


@lru_cache(maxsize=1)
def _decimals(n: int) -> Pieces:
    """Each number's digits and one more byte for what follows it."""
    return Pieces([b"%d," % i for i in range(n)])


def coalesce(starts: np.ndarray, ends: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the intervals by start, and each one's group in that order."""
    order = np.lexsort((side, starts))
    furthest = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(order), bool)
    breaks[1:] = starts[order][1:] >= furthest[:-1]
    return order, np.cumsum(breaks) - 1


def overlapping(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an A and a B token that share a byte, as positions in the two lists."""
    starts_a, starts_b = np.append(0, ends_a[:-1]), np.append(0, ends_b[:-1])
    first = np.searchsorted(ends_a, starts_b, side="right")
    n = np.searchsorted(starts_a, ends_b, side="left") - first
    b = np.repeat(np.arange(len(ends_b)), n)
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(len(b)), b


def align(texts: list[str | None], definition: str, model: bytes) -> dict[str, list | np.ndarray]:
    """The columns in ``COLUMNS`` for some texts; a link is a pair ``id of A * size of B + id of B``."""
    n = len(texts)
    encoder, pieces_a, other = codec(definition), byte_pieces(definition), piece_model(model)
    rows = [i for i, t in enumerate(texts) if t]
    tokens_a = [np.frombuffer(encoder.encode_ordinary(" " + texts[i]), np.int32) for i in rows]
    tokens_b = other.encode([texts[i] for i in rows])
    kept = []
    for at, i in enumerate(rows):
        expected = (" " + texts[i]).encode()
        if other.pieces.join(tokens_b[at]).tobytes() == expected and pieces_a.join(tokens_a[at]).tobytes() == expected:
            kept.append(at)
    owner = np.array([rows[at] for at in kept], np.int64)
    counts_a, counts_b = (np.array([len(tokens[at]) for at in kept], np.int64) for tokens in (tokens_a, tokens_b))
    a, b = (np.concatenate([np.zeros(0, np.int64), *(tokens[at] for at in kept)]).astype(np.int64) for tokens in (tokens_a, tokens_b))
    found = {name: np.zeros(n, np.int64) for name in ("n_a", "n_b", "n_groups", "n_overlaps")}
    found |= {"groups": [""] * n, "linked": [[]] * n, "times": [[]] * n}
    if not len(a):
        return found
    # One text follows the other, so that a text's end is a common end as well.
    lengths_a, lengths_b = pieces_a.lengths[a], other.pieces.lengths[b]
    ends_a, ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
    side = np.repeat([0, 1], [len(a), len(b)])
    order, group = coalesce(np.concatenate([ends_a - lengths_a, ends_b - lengths_b]), np.concatenate([ends_a, ends_b]), side)
    text_a, text_b = (np.repeat(np.arange(len(kept)), counts) for counts in (counts_a, counts_b))

    # Written out: the A ids of a group, then its B ids.
    listed = np.argsort(2 * group + side[order], kind="stable")
    ids, sides, group = np.concatenate([a, b])[order][listed], side[order][listed], group[listed]
    text = np.concatenate([text_a, text_b])[order][listed]
    numbers = _decimals(max(len(pieces_a.lengths), len(other.pieces.lengths)))
    written_out, marks = numbers.join(ids), np.cumsum(numbers.lengths[ids]) - 1
    last = np.append((sides[1:] != sides[:-1]) | (group[1:] != group[:-1]), True)
    written_out[marks[last]] = np.where(sides[last] == 0, ord("|"), ord(";"))
    stops = marks[np.append(text[1:] != text[:-1], True)]
    for i, start, stop in zip(owner, np.append(0, stops[:-1] + 1), stops):
        found["groups"][i] = written_out[start:stop].tobytes().decode("ascii")

    left, right = overlapping(ends_a, ends_b)
    together = ends_a[left] == ends_b[right]
    codes = a[left[together]] * len(other.pieces.lengths) + b[right[together]]
    linked_text = text_a[left[together]]
    by_text = np.lexsort((codes, linked_text))
    codes, linked_text = codes[by_text], linked_text[by_text]
    fresh = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (linked_text[1:] != linked_text[:-1])))
    times = np.diff(np.append(fresh, len(codes))).astype(np.int32)
    cuts = np.searchsorted(linked_text[fresh], np.arange(1, len(kept)))
    for i, pairs, number in zip(owner, np.split(codes[fresh], cuts), np.split(times, cuts)):
        found["linked"][i], found["times"][i] = pairs, number
    found["n_a"][owner], found["n_b"][owner] = counts_a, counts_b
    found["n_groups"][owner] = np.bincount(text[np.append(True, group[1:] != group[:-1])], minlength=len(kept))
    found["n_overlaps"][owner] = np.bincount(text_a[left], minlength=len(kept))
    return found


def align_texts(df: DataFrame, definition: str, model: bytes, text: str = "text") -> DataFrame:
    """Add the alignment of each whole text's tokens by a byte-level vocabulary (A) and a SentencePiece model (B).

    ``groups`` lists the ids of every group, like ``a1,a2|b1;a3|b2,b3``. ``linked`` holds the different pairs of tokens
    that end at the same byte, each as ``id of A * size of B + id of B``, and ``times`` how often the text has them.
    ``n_overlaps`` counts all pairs of tokens that share a byte. A space is put before each text, as B does itself.

    Null and empty texts, and those that a tokenizer doesn't keep byte by byte, have no tokens. Repeated rows repeat
    their result, columns named like an output are replaced, and an empty table gives an empty table.
    """
    shared = df.sparkSession.sparkContext.broadcast((definition, model))

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = align(texts.to_pylist(), *shared.value)
        kinds = (*(pa.int64(),) * 4, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32()))
        return [pa.array(found[name], kind) for name, kind in zip(COLUMNS, kinds)]

    return add_columns(df, text, COLUMNS, compute, limit=SLICE_BYTES)


def link_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """How often each pair of tokens is linked in the whole table, and whether no other A token has more with its B token."""
    links = aligned.select(F.explode(F.arrays_zip("linked", "times")).alias("link"))
    counts = links.groupBy(F.col("link.linked").alias("pair")).agg(F.sum("link.times").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("pair") % size_b))  # at most one row for each id of A
    return counts.withColumn("best", F.col("n") == most)


def add_link_counts(aligned: DataFrame, size_b: int, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Add to a stored table from :func:`align_texts` what the whole table says about each row's links.

    ``n_links`` counts the links, ``n_best`` those whose pair is the most frequent one of its B token (or as frequent),
    and ``count_sum`` adds up how often their pairs are linked in the table. ``linked`` and ``times`` are left out.
    """
    counts = written(link_counts(aligned, size_b), "link-counts")
    parts = max(1, -(-counts.count() // max_pairs))
    rows = aligned.withColumns({"n_links": F.aggregate("times", F.lit(0).cast("long"), lambda total, x: total + x),
                                "n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(parts):
        table = counts.filter(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).orderBy("pair").toArrow()
        rows = _looked_up(written(rows, "links") if part else rows, *(table.column(c).to_numpy() for c in ("pair", "n", "best")))
    return rows.drop("linked", "times")


def _looked_up(rows: DataFrame, pairs: np.ndarray, counts: np.ndarray, best: np.ndarray) -> DataFrame:
    """Add what these pairs contribute to ``n_best`` and ``count_sum``."""
    shared = rows.sparkSession.sparkContext.broadcast((pairs, counts, best))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, numbers, top = shared.value
        for batch in batches:
            for part in slices(batch, "linked"):
                linked, times = part.column("linked"), part.column("times").flatten().to_numpy().astype(np.int64)
                codes, ends = linked.flatten().to_numpy(), np.cumsum(np.diff(linked.offsets.to_numpy()))
                at = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
                hits = times * (known[at] == codes) if len(known) else times * 0
                for name, worth in (("n_best", top), ("count_sum", numbers)):
                    total = np.concatenate([[0], np.cumsum(hits * worth[at] if len(known) else hits)])
                    found = part.column(name).to_numpy() + np.diff(total[np.append(0, ends)])
                    part = part.set_column(part.schema.get_field_index(name), name, pa.array(found))
                yield part

    return map_arrow(rows, run, rows.schema)
