"""Words of many texts at once, and hashes of them and of word sequences, in NumPy.

Words are runs of bytes other than ASCII white space.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from affinity.llm.arrow import text_bytes

FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that sums of them don't cancel out."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(factor: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, factor)
    powers[:1] = 1
    return np.multiply.accumulate(powers, out=powers)


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``codes``, from one rolling pass over all of them."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(FACTOR, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(codes) + 1)[starts] + (ends - starts).astype(np.uint64))


def byte_span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(_BYTE_CODE[data], starts, ends)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words, given the words' hashes."""
    starts = np.arange(max(len(words) - length + 1, 0))
    return span_hashes(words, starts, starts + length)


class Words:
    """All words of an array of texts: where they start and end in ``data``, and the text that each belongs to."""

    def __init__(self, texts: pa.Array):
        # Every text ends in a line break, so each word has a byte after it.
        self.data, self.offsets = text_bytes(texts, "\n")
        space = np.concatenate([[True], _SPACE[self.data]])
        edges = np.flatnonzero(space[1:] != space[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.owner = np.searchsorted(self.offsets, self.starts, side="right") - 1

    def hashes(self) -> np.ndarray:
        return byte_span_hashes(self.data, self.starts, self.ends)
