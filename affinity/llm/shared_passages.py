"""Removing passages that occur more than once in a corpus, wherever they start.

A window is a number of consecutive words of one text. Counting every window exactly would cost many times the
corpus, so a first pass only sketches the counts: each task folds its windows into hashed cells, and the merged cells
say which windows may repeat. A cell never counts too few, so no repeated window is missed. A second pass groups
exactly, by 128 bits of hashes, just the windows that the sketch lets through.

Both passes handle neighbouring windows together. Each window is filed under the smallest hash among the short word
sequences inside it, its anchor. Equal windows have equal anchors, and a run of about a dozen windows shares one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.llm.arrow import drop_clashing, map_arrow, slices
from affinity.llm.words import FACTOR, Words, mix, sequence_hashes, span_hashes
from affinity.session import written

WINDOW_WORDS = 35
ANCHOR_WORDS = 12
#: The sketch has two rows of 2**27 cells, whatever the input: 32 MB when it is sent to the tasks.
SKETCH_ROWS = 2
CELL_BITS = 27
SEGMENT_BITS = 21
#: A task hands over its part of the sketch whenever so many windows' anchors have gathered.
FOLD_ANCHORS = 2_000_000
OUTPUTS = ("n_words", "n_removed", "kept_text")


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:])


class Runs:
    """The windows of some texts, in runs that share an anchor at one place.

    ``starts`` and ``ends`` are numbers of windows (a window has the number of its first word), ``anchors`` one hash
    for each run. Two equal windows never lie in the same run, even if a text repeats itself word by word.
    """

    def __init__(self, found: Words, window: int, anchor: int):
        self.words = found.hashes()
        n = max(len(self.words) - window + 1, 0)
        if not n:
            self.starts = self.ends = np.zeros(0, np.int64)
            self.anchors = np.zeros(0, np.uint64)
            return
        short = sequence_hashes(self.words, anchor)
        least = _smallest(short, window - anchor + 1)
        whole = found.owner[:n] == found.owner[window - 1:]
        fresh = np.ones(n, bool)
        # A run ends where its text does, where the smallest hash changes, and where its first place is left behind.
        fresh[1:] = ~whole[:-1] | (least[1:] != least[:-1]) | (short[:n - 1] == least[:-1])
        self.starts = np.flatnonzero(fresh & whole)
        stops = np.append(np.flatnonzero(fresh | ~whole), n)
        self.ends = stops[np.searchsorted(stops, self.starts, side="right")]
        self.anchors = least[self.starts]


def cells_of(anchors: np.ndarray, row: int) -> np.ndarray:
    return mix(anchors + np.uint64(row) * FACTOR) >> np.uint64(64 - CELL_BITS)


class Sketch:
    """For every cell one bit: whether two or more windows' anchors have fallen into it."""

    def __init__(self, segments: dict[int, bytes]):
        self.bits = np.zeros(SKETCH_ROWS << (CELL_BITS - 3), np.uint8)
        size = 1 << (SEGMENT_BITS - 3)
        for segment, bits in segments.items():
            self.bits[segment * size:(segment + 1) * size] = np.frombuffer(bits, np.uint8)

    def may_repeat(self, anchors: np.ndarray) -> np.ndarray:
        found = np.ones(len(anchors), bool)
        for row in range(SKETCH_ROWS):
            cells = cells_of(anchors, row) + np.uint64(row << CELL_BITS)
            found &= self.bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1 == 1
        return found


def _merge_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up one segment of all tasks' sketches; a count stops at two."""
    counts, segment = np.zeros(1 << SEGMENT_BITS, np.uint8), 0
    for batch in batches:
        for segment, packed in zip(batch.column("segment").to_pylist(), batch.column("cells").to_pylist()):
            cells, times = np.unique(np.frombuffer(packed, np.uint32), return_counts=True)
            counts[cells] = np.minimum(counts[cells] + times, 2)
    full = np.packbits(counts > 1, bitorder="little").tobytes()
    yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([full], pa.binary())], names=["segment", "bits"])


def sketch_windows(df: DataFrame, text: str = "text", window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> Sketch:
    """The merged sketch of all tasks' windows."""
    def fold(anchors: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        both = np.concatenate(anchors)
        cells = np.concatenate([cells_of(both, row) + np.uint64(row << CELL_BITS) for row in range(SKETCH_ROWS)])
        cells, times = np.unique(cells, return_counts=True)
        cells = np.repeat(cells, np.minimum(times, 2))
        segments = cells >> np.uint64(SEGMENT_BITS)
        edges = np.flatnonzero(np.diff(segments)) + 1
        parts = np.split((cells & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.uint32), edges)
        numbers = segments[np.append(0, edges)] if len(cells) else segments
        yield pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int32)), pa.array([p.tobytes() for p in parts[:len(numbers)]], pa.binary())],
                                         names=["segment", "cells"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch, text):
                waiting.append(Runs(Words(part.column(text)), window, anchor).anchors)
                if sum(map(len, waiting)) >= FOLD_ANCHORS:
                    yield from fold(waiting)
                    waiting = []
        if waiting:
            yield from fold(waiting)

    parts = map_arrow(df.select(text), partial, "segment int, cells binary")
    merged = parts.groupBy("segment").applyInArrow(_merge_cells, "segment int, bits binary")
    return Sketch({r["segment"]: r["bits"] for r in merged.toLocalIterator()})


def _candidate_runs(df: DataFrame, key: str, text: str, sketch: Sketch, window: int, anchor: int) -> DataFrame:
    """The runs that may repeat: their row's ``key`` and ``hash``, first word, anchor, hash of the run and of its windows."""
    shared = df.sparkSession.sparkContext.broadcast(sketch.bits)
    schema = T.StructType([T.StructField("key", df.schema[key].dataType), T.StructField("hash", T.LongType()),
                           T.StructField("first", T.IntegerType()), T.StructField("anchor", T.LongType()),
                           T.StructField("run", T.LongType()), T.StructField("windows", T.ArrayType(T.LongType()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Sketch({})
        known.bits = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                found = Words(part.column("text"))
                runs = Runs(found, window, anchor)
                chosen = np.flatnonzero(known.may_repeat(runs.anchors))
                starts, ends = runs.starts[chosen], runs.ends[chosen]
                sizes = ends - starts
                whole = sequence_hashes(runs.words, window) if len(chosen) else np.zeros(0, np.uint64)
                into = np.concatenate([[0], np.cumsum(sizes)])
                within = np.repeat(starts - into[:-1], sizes) + np.arange(into[-1])
                owner = found.owner[starts]
                first = starts - np.searchsorted(found.owner, owner)
                yield pa.RecordBatch.from_arrays([
                    part.column("key").take(pa.array(owner)), part.column("hash").take(pa.array(owner)), pa.array(first.astype(np.int32)),
                    pa.array(runs.anchors[chosen].view(np.int64)), pa.array(span_hashes(runs.words, starts, ends + window - 1).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(into.astype(np.int32)), pa.array(whole[within].view(np.int64)))], names=schema.names)

    return map_arrow(df.select(F.col(key).alias("key"), F.xxhash64(text).alias("hash"), F.col(text).alias("text")), find, schema)


def repeated_ranges(df: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS,
                    anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Where texts hold windows that also start anywhere else: ``key``, ``hash`` of the text, and ``ranges`` of words.

    Runs that are the same from end to end are counted first. Only one example of each then takes part in the
    comparison window by window, so that a passage with any number of copies stays small.
    """
    runs = written(_candidate_runs(df, key, text, sketch_windows(df, text, window, anchor), window, anchor), "runs")
    same = ["anchor", "run"]
    kinds = written(runs.groupBy(*same).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("key", "hash", "first", "windows")).alias("example")), "run-kinds")
    copied = kinds.filter("n > 1").select(F.col("anchor").alias("_anchor"), F.col("run").alias("_run"))
    # The windows' hashes stay behind: only how many there are goes into the join.
    places = runs.select(*same, "key", "hash", F.struct("first", F.size("windows").alias("length")).alias("range"))
    in_copied = places.join(copied, (F.col("anchor") == F.col("_anchor")) & (F.col("run") == F.col("_run")), "left_semi").select(
        "key", "hash", "range")
    # An anchor with a single kind of run has nothing left to compare.
    several = kinds.groupBy(F.col("anchor").alias("_anchor")).agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
    windows = kinds.join(several, F.col("anchor") == F.col("_anchor"), "left_semi").select(
        "anchor", "n", "example.key", "example.hash", "example.first", F.posexplode("example.windows").alias("at", "window"))
    again = windows.groupBy(F.col("anchor").alias("_anchor"), F.col("window").alias("_window")).agg(
        F.sum("n").alias("times")).filter("times > 1")
    in_part = windows.filter("n = 1").join(again, (F.col("anchor") == F.col("_anchor")) & (F.col("window") == F.col("_window")), "left_semi").select(
        "key", "hash", F.struct((F.col("first") + F.col("at")).alias("first"), F.lit(1).alias("length")).alias("range"))
    return in_copied.union(in_part).groupBy("key", "hash").agg(F.collect_list("range").alias("ranges"))


def _cut(texts: pa.Array, ranges: pa.Array, window: int) -> list[pa.Array]:
    """Words of each text, how many of them lie in its ranges, and the other words joined by one space."""
    found, n = Words(texts), len(texts)
    first_word = np.searchsorted(found.owner, np.arange(n))
    flat, counts = ranges.flatten(), np.diff(ranges.offsets.to_numpy()) if n else np.zeros(0, int)
    counts = np.where(ranges.is_valid().to_numpy(zero_copy_only=False), counts, 0)
    begins = flat.field("first").to_numpy() + np.repeat(first_word, counts)
    marks = np.zeros(len(found.starts) + 1, np.int64)
    np.add.at(marks, begins, 1)
    np.add.at(marks, begins + flat.field("length").to_numpy() + window - 1, -1)
    kept = np.cumsum(marks[:-1]) == 0
    # Keep the bytes of these words, and make the one after each a space unless it is the text's last.
    change = np.zeros(len(found.data) + 1, np.int8)
    change[found.starts[kept]] += 1
    change[found.ends[kept]] -= 1
    shown = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    owner = found.owner[kept]
    inner = found.ends[kept][:-1][owner[1:] == owner[:-1]]
    data = found.data.copy()
    data[inner], shown[inner] = 32, True
    sizes = np.concatenate([[0], np.cumsum(shown)])[found.offsets]
    strings = pa.LargeStringArray.from_buffers(n, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[shown]))
    total = np.bincount(found.owner, minlength=n)
    return [pa.array(total), pa.array(total - np.bincount(owner, minlength=n)), strings.cast(pa.string())]


def remove_repeated(df: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS,
                    anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text``: the text without the words of windows that also start elsewhere.

    All occurrences go, the first included, and windows are judged on the input, not on what is left. The kept words
    are joined by one space. Null, empty and short texts lose nothing; a null text has no words. Every row counts, so
    rows that repeat text and key lose all windows too. Columns named like an output are replaced; an empty table gives
    an empty table.

    Beyond some ten GB of text the sketch fills up and lets windows through that don't repeat. The second pass then
    compares those as well, which costs time and shuffled data in proportion to the text but changes no result.
    """
    found = repeated_ranges(df, key, text, window, anchor).select(F.col("key").alias("_key"), F.col("hash").alias("_hash"), F.col("ranges").alias("_ranges"))
    rows = drop_clashing(df, OUTPUTS) if text not in OUTPUTS else df
    matches = F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_hash"))
    joined = rows.join(found, matches, "left").drop("_key", "_hash")
    carried = rows.columns
    schema = T.StructType([*(rows.schema[c] for c in carried), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in carried), *_cut(part.column(text), part.column("_ranges"), window)],
                                                 names=schema.names)

    return map_arrow(joined, cut, schema)
