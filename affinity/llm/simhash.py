"""Near-duplicates by SimHash: every pair of fingerprints within a few bits, and the groups they form.

Fingerprints are split by their Hamming distance from vantage points: those nearer than the median go to one
side, the others to the other. By the triangle inequality a fingerprint's partners can only be on the other
side if its own distance is within the search radius of the border, so it visits that side as a guest too.
The top of the tree deals fingerprints to shards, each shard continues the same tree in memory. A shard that gets too
many, because they are alike, is first split further, as seen from one of its own fingerprints.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.llm.arrow import add_columns, map_arrow
from affinity.session import written

SHINGLE_WORDS = 3
MAX_BITS = 2
SHARD_ROWS = 20_000
LEAF_ROWS = 96
_WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.uint64)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """The SimHash of the text's word shingles: a bit is set if more than half of their XXH64 hashes have it."""
    words = _WORDS.findall(text.encode().translate(_LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle_words + 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[:n].tolist()
    ends = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, map(slice, starts, ends)), repeat(seed)),
                         np.uint64, n)
    # Count each bit: add up the eight bits of a byte value as eight counters.
    counts = np.concatenate([np.bincount(column, minlength=256) @ _BITS.astype(np.int64)
                             for column in hashes.astype(">u8").view(np.uint8).reshape(n, 8).T])
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def add_fingerprints(df: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS,
                     fingerprint_column: str = "simhash") -> DataFrame:
    """Add the 64-bit fingerprint of each whole text as a signed long; null, empty and wordless texts have 0."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        prints = np.array([fingerprint(t, shingle_words) if t else 0 for t in texts.to_pylist()], np.uint64)
        return [pa.array(prints.view(np.int64))]

    return add_columns(df, text, {fingerprint_column: T.LongType()}, compute)


class VantageTree:
    """The top of the tree, for dealing fingerprints to shards: one vantage point for each inner node, in heap order.

    Seen from a random point, half of all fingerprints lie within 32 of 64 bits whatever they are, so that is
    every node's border.
    """

    def __init__(self, depth: int, seed: int = 1):
        self.depth = depth
        self.points = np.frombuffer(np.random.default_rng(seed).bytes(8 << depth), np.uint64)

    def visits(self, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each visit of a fingerprint to a shard: its row, the shard, and whether the shard is its own."""
        rows, nodes, own = np.arange(len(prints)), np.zeros(len(prints), np.int64), np.ones(len(prints), bool)
        for _ in range(self.depth):
            away = np.bitwise_count(prints[rows] ^ self.points[nodes]).astype(np.int64) - 32
            inner = away <= 0
            # Of two partners on either side, it is enough that the inner one visits; a guest looks on both sides.
            also = np.where(inner, away > -radius, ~own & (away <= radius))
            rows, nodes, own = (np.concatenate([rows, rows[also]]),
                                np.concatenate([2 * nodes + 2 - inner, 2 * nodes[also] + 1 + inner[also]]),
                                np.concatenate([own, np.zeros(int(also.sum()), bool)]))
        return rows, nodes - ((1 << self.depth) - 1), own


def close_pairs(queries: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of a query and a fingerprint within ``radius`` bits, as positions in the two arrays."""
    todo = [(np.arange(len(queries)), np.arange(len(prints)))]
    while todo:
        q, p = todo.pop()
        if not len(q) or not len(p):
            continue
        point = prints[p[len(p) // 2]]
        away = np.bitwise_count(prints[p] ^ point)
        border = int(np.median(away))
        inner = away <= border
        if len(p) <= LEAF_ROWS or inner.all():
            for at in range(0, len(q), 8192):
                found = np.bitwise_count(queries[q[at:at + 8192], None] ^ prints[p]) <= radius
                i, j = np.nonzero(found)
                yield q[at:at + 8192][i], p[j]
            continue
        distance = np.bitwise_count(queries[q] ^ point).astype(np.int64)
        todo.append((q[distance <= border + radius], p[inner]))
        todo.append((q[distance > border - radius], p[~inner]))


def smallest_linked(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the pairs lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        label = label[label]
        if np.array_equal(label, before):
            return label


def _link_shard(shard: pa.Table, radius: int) -> pa.Table:
    """Links among one shard's fingerprints, reduced to one link from each to the smallest one it reaches."""
    prints = shard.column("print").to_numpy()
    prints, first = np.unique(prints, return_index=True)
    home = np.flatnonzero(shard.column("own").to_numpy(zero_copy_only=False)[first])
    codes = prints.view(np.uint64)
    label = np.arange(len(prints))
    waiting: list[np.ndarray] = []
    size = 0
    for i, j in close_pairs(codes, codes[home], radius):
        pairs = np.stack([label[i], label[home[j]]])
        waiting.append(pairs[:, pairs[0] != pairs[1]])
        size += waiting[-1].shape[1]
        if size > 1 << 20:  # fold the links found so far, so that a dense group takes no more memory
            label, waiting, size = smallest_linked(*np.concatenate(waiting, 1), len(prints))[label], [], 0
    if waiting:
        label = smallest_linked(*np.concatenate(waiting, 1), len(prints))[label]
    linked = np.flatnonzero(label != np.arange(len(prints)))
    return pa.table({"a": prints[linked], "b": prints[label[linked]]})


def connected(links: DataFrame) -> DataFrame:
    """For each node of the links ``(a, b)`` other than a group's smallest: ``node`` and the group's smallest node, ``root``.

    Every round hangs all neighbours of a node on its smallest neighbour, first the larger ones, then the rest;
    groups turn into stars in a number of rounds that grows with the logarithm of their extent. Each round's
    links are written to the shared folder, so a lost executor costs no more than the round.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("n", "m").alias("m"))
        hung = both.join(lowest, F.col("a") == F.col("n"))
        moved = hung.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if larger else (
            hung.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(lowest.select(F.col("n").alias("a"), F.col("m").alias("b"))))
        return moved.filter("a <> b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    now = state(edges)
    while True:
        edges, before = written(star(star(edges, True), False), "links"), now
        now = state(edges)
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def split_crowded(visits: DataFrame, radius: int, shard_rows: int) -> DataFrame:
    """Split shards with more than ``shard_rows`` fingerprints of their own until none is left.

    Half of a shard's fingerprints lie within some distance of one of them. As in :class:`VantageTree` they form one new
    shard, the others another, and those near the border visit both.
    """
    while True:
        visits = written(visits, "visits")
        sizes = visits.groupBy("shard").agg(F.count_if("own").alias("n"), F.min_by("print", F.when(F.col("own"), F.xxhash64("print"))).alias("point"))
        crowded = written(sizes.filter(F.col("n") > shard_rows).select(F.col("shard").alias("_shard"), "n", "point"), "crowded-shards")
        if crowded.isEmpty():
            return visits
        rows = visits.join(crowded, F.col("shard") == F.col("_shard"), "left").withColumn(
            "away", F.bit_count(F.col("print").bitwiseXOR(F.col("point"))))
        # The distance within which half of the shard lies, but not all of it.
        up_to = Window.partitionBy("shard").orderBy("away")
        at = rows.filter("own and point is not null").groupBy("shard", "n", "away").agg(F.count(F.lit(1)).alias("here"))
        borders = at.withColumn("within", F.sum("here").over(up_to)).filter("within < n").groupBy(F.col("shard").alias("_split")).agg(
            F.min_by("away", F.abs(F.col("within") * 2 - F.col("n"))).alias("border"))
        beyond = F.col("away") - F.col("border")
        near = F.when(beyond <= 0, beyond > -radius).otherwise(~F.col("own") & (beyond <= radius))
        home = F.struct((beyond <= 0).alias("inner"), F.col("own").alias("own"))
        visit = F.struct((beyond > 0).alias("inner"), F.lit(False).alias("own"))
        sides = F.when(near, F.array(home, visit)).otherwise(F.array(home))
        parted = rows.join(borders, F.col("shard") == F.col("_split"), "left")
        visits = parted.filter("border is null").select("print", "shard", "own").unionByName(
            parted.filter("border is not null").withColumn("_to", F.explode(sides)).select(
                "print", F.xxhash64("shard", "_to.inner").alias("shard"), "_to.own"))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per input row: ``key``, ``simhash``, ``group_simhash`` and ``component_id``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked; ``component_id`` is the smallest key
    that links lead to, itself included, and ``group_simhash`` identifies the group even where keys repeat.
    Null, empty and wordless texts have fingerprint 0 and are linked like any other. Null keys are never the
    smallest unless a group has no other. An empty table gives an empty table.
    """
    rows = written(add_fingerprints(df.select(key, text), text, shingle_words).select(
        F.col(key).alias("key"), "simhash"), "fingerprints")
    prints = written(rows.groupBy("simhash").agg(F.min("key").alias("lowest")), "prints")
    tree = VantageTree(max(6, int(np.ceil(np.log2(max(prints.count() / shard_rows, 1))))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                values = batch.column(0).slice(at, 4096).to_numpy()
                row, shard, own = tree.visits(values.view(np.uint64), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(values[row]), pa.array(shard), pa.array(own)], names=["print", "shard", "own"])

    visits = map_arrow(prints.select("simhash"), deal, "print long, shard long, own boolean")
    links = split_crowded(visits, max_bits, 2 * shard_rows).groupBy("shard").applyInArrow(lambda shard: _link_shard(shard, max_bits), "a long, b long")
    group = connected(links)
    grouped = prints.join(group, F.col("simhash") == F.col("node"), "left").select(
        "simhash", "lowest", F.coalesce("root", "simhash").alias("group_simhash"))
    lowest = grouped.groupBy("group_simhash").agg(F.min("lowest").alias("component_id"))
    named = grouped.join(lowest, "group_simhash").select(F.col("simhash").alias("_print"), "group_simhash", "component_id")
    return rows.join(named, F.col("simhash") == F.col("_print")).select(
        F.col("key").alias(key), "simhash", "group_simhash", "component_id")
