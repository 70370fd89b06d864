"""Byte-level BPE: exact token ids of whole texts, and texts back from ids.

Merging a piece of text bottom-up in merge order has a property that allows a single left-to-right
pass: the encoding of every prefix ends in one particular token, and a token can follow another only if
the pair, encoded on its own, stays that pair. So for each prefix the encoder looks at the vocabulary
tokens that are suffixes of it (an automaton lists them), keeps the one that is compatible with the last
token of the prefix before it, and reads the ids off by following those links back from the end.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from affinity.llm.arrow import add_columns

PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
SPACES = re.compile(r"\s\s")
CACHE_ENTRIES = 400_000


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder for one byte-level vocabulary, given as the text of its JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        byte_of = {symbol: byte for byte, symbol in byte_symbols().items()}
        vocabulary = model["vocab"]
        self.token_bytes = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        self.length = {i: len(data) for i, data in self.token_bytes.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {i: text.encode() for text, i in self.special.items()}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

        # Merge order of each token (single bytes come before all merges) and the two parts it is merged from.
        self.order = {i: -1 for i in vocabulary.values()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.merged[pair] = rank
            if token not in self.parts:
                self.parts[token], self.order[token] = pair, rank
        # A token that merging never builds from its own text can't end any prefix.
        self.suffixes = ahocorasick.Automaton()
        built = set()
        for token in sorted(self.order, key=self.order.get):
            pair = self.parts.get(token)
            if pair is None or built.issuperset(pair) and self._stay_apart(*pair, self.order[token]):
                built.add(token)
                self.suffixes.add_word(self.token_bytes[token].decode("latin-1"), (self.length[token], token))
        self.suffixes.make_automaton()
        self.joined: dict[tuple[int, int], bool] = {}
        self.pieces = _Cache(self._encode_piece)
        self.first = _Cache(self._encode_chunk)
        self.after_space = _Cache(lambda chunk: self._encode_chunk(" " + chunk))

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens, side by side, stay as they are."""
        known = self.joined.get((left, right))
        if known is None:
            if len(self.joined) >= CACHE_ENTRIES:
                self.joined.clear()
            known = self.joined[(left, right)] = self._stay_apart(left, right, len(self.order))
        return known

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge before merge number ``until`` joins the two tokens where they touch.

        Undo the merges of both tokens, the latest first, watching the two parts that touch. If at any time
        they have a merge of their own that comes before the merge just undone, that merge would have happened
        instead. Of equal merges the one further left happens first.
        """
        order, parts, merged = self.order, self.parts, self.merged
        undone, in_right = until, False
        while True:
            rank = merged.get((left, right))
            if rank is not None and (rank < undone or rank == undone and in_right):
                return False
            if order[left] < 0 and order[right] < 0:
                return True
            if order[left] > order[right]:
                undone, in_right, left = order[left], False, parts[left][1]
            else:
                undone, in_right, right = order[right], True, parts[right][0]

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        last = [-1] * len(data)  # the last token of the prefix that ends with each byte
        joined, compatible = self.joined, self.compatible
        for end, (length, token) in self.suffixes.iter(data):
            if last[end] < 0:
                if length <= end:
                    pair = last[end - length], token
                    if not (joined[pair] if pair in joined else compatible(*pair)):
                        continue
                last[end] = token
        ids, end = [], len(data) - 1
        while end >= 0:
            ids.append(token := last[end])
            end -= self.length[token]
        ids.reverse()
        return array("i", ids).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(chunk)))

    def encode_ordinary(self, text: str) -> bytes:
        """The ids of a text in which the strings of special tokens are text like any other."""
        # A single space between two visible characters always starts a piece, so texts are cut there and
        # repeated words are encoded once.
        chunks = text.split(" ") if not SPACES.search(text) else LONE_SPACE.split(text)
        head = self.first[chunks[0]]
        return head + b"".join(map(self.after_space.__getitem__, chunks[1:])) if len(chunks) > 1 else head

    def encode(self, text: str) -> bytes:
        """The ids of the whole text as little-endian 32-bit integers."""
        if not text:
            return b""
        if self.special_split is None or not any(s in text for s in self.special):
            return self.encode_ordinary(text)
        return b"".join(np.int32(self.special[part]).tobytes() if part in self.special else self.encode_ordinary(part)
                        for part in self.special_split.split(text) if part)

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


class _Cache(dict):
    """Results by text, computed on first use; emptied when full so that memory stays bounded."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, text: str) -> bytes:
        value = self.compute(text)
        if len(text) <= 64:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[text] = value
        return value


@lru_cache(maxsize=2)
def codec(definition: str) -> BytePairCodec:
    """One codec per vocabulary and worker process."""
    return BytePairCodec(definition)


def read_definition(path: str) -> str:
    """The vocabulary file's text, read once where the job starts and sent along with the tasks (1 to 3 MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(df: DataFrame, definition: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an ``array<int>`` column.

    Null and empty texts give an empty array, repeated rows repeat their result, and an input column named
    like the output is replaced. An empty table gives an empty table.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def compute(texts: pa.Array) -> list[pa.Array]:
        encode = codec(shared.value).encode
        encoded = [encode(t) if t else b"" for t in texts.to_pylist()]
        ends = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
        values = pa.array(np.frombuffer(b"".join(encoded), np.int32))
        return [pa.ListArray.from_arrays(pa.array(ends), values)]

    return add_columns(df, text, {ids: T.ArrayType(T.IntegerType())}, compute)


def decode_ids(df: DataFrame, definition: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that each array of token ids stands for; null and empty arrays give an empty text.

    An id outside the vocabulary is an error, as it means that another vocabulary made the ids.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def compute(arrays: pa.Array) -> list[pa.Array]:
        decode = codec(shared.value).decode
        return [pa.array([decode(a) if a else "" for a in arrays.to_pylist()], pa.string())]

    return add_columns(df, ids, {text: T.StringType()}, compute)
