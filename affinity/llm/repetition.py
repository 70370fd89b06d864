"""Repetition rules: how much of a text lies inside word sequences and lines that it repeats.

Words are hashed with a rolling hash over the bytes, windows of several lengths with a rolling hash over
the words, for all texts of a slice at once in NumPy. A character counts once however many repeated
windows cover it.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.llm.arrow import add_columns
from affinity.llm.words import FACTOR, Words, byte_span_hashes, mix

BASE_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_WORDS = 0.2
#: Largest share of a text's word characters that may lie in repeated windows of so many words. Longer windows than
#: the base rule's would add nothing to it.
WINDOW_LIMITS = {2: 0.45, 3: 0.43, 4: 0.41}
#: Largest share of a text's word characters that may lie in lines equal to an earlier line.
LINE_LIMIT = 0.30

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

COLUMNS = {
    "n_words": T.LongType(), "word_chars": T.LongType(), "n_symbols": T.LongType(), "n_dup_lines": T.LongType(),
    "n_repeat_words": T.LongType(), "line_share": T.DoubleType(), "window_shares": T.ArrayType(T.DoubleType()),
}


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, before


def _per_text(owner: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(owner, weights, n).astype(np.int64)


def measure(texts: pa.Array, lengths: tuple[int, ...] = tuple(WINDOW_LIMITS)) -> dict[str, np.ndarray]:
    """The measures in ``COLUMNS`` for each text; ``window_shares`` has one column per window length."""
    found, n = Words(texts), len(texts)
    data, offsets, starts, ends, owner = found.data, found.offsets, found.starts, found.ends, found.owner
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
    chars = characters[ends] - characters[starts]
    word_chars = _per_text(owner, n, chars)

    line_ends = np.flatnonzero(data == 10)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1]).astype(np.int64)
    first, last = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    spoken = last > first
    line_starts, line_ends, first, last = line_starts[spoken], line_ends[spoken], first[spoken], last[spoken]

    both = byte_span_hashes(data, np.concatenate([starts, line_starts]), np.concatenate([ends, line_ends]))
    words, lines = both[:len(starts)], both[len(starts):]
    line_owner = owner[first] if len(first) else first
    _, seen = _repeats(mix(lines + line_owner.astype(np.uint64) * FACTOR))
    summed = np.concatenate([[0], np.cumsum(chars)])
    line_chars = _per_text(line_owner[seen], n, (summed[last] - summed[first])[seen])

    shares, repeated_words = np.zeros((n, len(lengths))), np.zeros(n, np.int64)
    window = words + mix(owner.astype(np.uint64) + FACTOR)
    at = np.arange(len(words))  # where a window starts that may still repeat: its shorter windows do
    size = 1
    for length in sorted({BASE_WINDOW, *lengths}):
        at, window = at[at + length <= len(words)], window[:len(at[at + length <= len(words)])]
        for extra in range(size, length):
            window = mix(window * FACTOR + words[at + extra])
        size = length
        inside = owner[at] == owner[at + length - 1] if len(at) else np.zeros(0, bool)
        at, window = at[inside], window[inside]
        again, _ = _repeats(window)
        at, window = at[again], window[again]
        marks = np.zeros(len(words) + 1, np.int64)
        np.add.at(marks, at, 1)
        np.add.at(marks, at + length, -1)
        covered = np.cumsum(marks[:-1]) > 0
        if length == BASE_WINDOW:
            repeated_words = _per_text(owner[covered], n)
        if length in lengths:
            shares[:, lengths.index(length)] = _per_text(owner[covered], n, chars[covered]) / np.maximum(word_chars, 1)
    return {
        "n_words": _per_text(owner, n), "word_chars": word_chars, "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]],
        "n_dup_lines": _per_text(line_owner[seen], n), "n_repeat_words": repeated_words,
        "line_share": line_chars / np.maximum(word_chars, 1), "window_shares": shares,
    }


def repetition_measures(df: DataFrame, text: str = "text", window_limits: Mapping[int, float] = WINDOW_LIMITS) -> DataFrame:
    """Add the columns in ``COLUMNS`` for each whole text.

    Words are runs of characters other than ASCII white space. ``n_repeat_words`` counts the words in
    five-word windows that occur twice or more in the text, the first occurrence included; ``line_share`` and
    ``window_shares`` are shares of the word characters. Null, empty and wordless texts measure zero. Input
    columns named like an output are replaced; each row is measured alone, so repeated rows repeat their result.
    """
    lengths = tuple(window_limits)

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = measure(texts, lengths)
        shares = found.pop("window_shares")
        ends = np.arange(len(texts) + 1, dtype=np.int32) * len(lengths)
        return [*map(pa.array, found.values()), pa.ListArray.from_arrays(pa.array(ends), pa.array(shares.ravel()))]

    return add_columns(df, text, COLUMNS, compute)


def apply_rules(df: DataFrame, text: str = "text", window_limits: Mapping[int, float] = WINDOW_LIMITS,
                line_limit: float = LINE_LIMIT) -> DataFrame:
    """Add the measures, ``base_failed`` (too short or too many repeated words) and ``kept``.

    A text is kept if it passes the base rule, no window length's share is over its limit, and the share of
    repeated lines isn't either. A null, empty or very short text fails the base rule.
    """
    measured = repetition_measures(df, text, window_limits)
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * round(MAX_REPEATED_WORDS * 100))
    fits = F.col("line_share") <= line_limit
    for i, limit in enumerate(window_limits.values()):
        fits &= F.col("window_shares")[i] <= limit
    return measured.withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & fits)
