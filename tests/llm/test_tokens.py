import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from affinity.llm import bpe, packing


def test_ids_equal_the_tokenizers_library_and_decode_exactly(spark, documents, vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.json"
    definition, library = bpe.read_definition(path), Tokenizer.from_file(path)
    out = bpe.decode_ids(bpe.encode_texts(documents, definition, ids="score"), definition, ids="score").collect()
    assert len(out) == documents.count()
    for row in out:
        assert row["score"] == library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")


def test_random_strings_encode_like_the_library(vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.json"
    codec, library = bpe.codec(bpe.read_definition(path)), Tokenizer.from_file(path)
    rng = random.Random(5)
    for _ in range(2000):
        text = "".join(rng.choice("aaabbc thent  \n'.s1é日\x1c\xa0") for _ in range(rng.randint(1, 50)))
        assert np.frombuffer(codec.encode(text), np.int32).tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_complete_and_tight(spark, documents, vocabularies):
    path = f"{vocabularies}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    definition = bpe.read_definition(path)
    capacity = 512
    pieces = packing.token_pieces(documents, definition, capacity=capacity).collect()
    ids: dict = {}
    for row in sorted(pieces, key=lambda r: (r["doc_id"] or 0, r["piece"])):
        if row["doc_id"] not in (2, 9):
            ids.setdefault(row["doc_id"], []).extend(np.frombuffer(row["ids"], "<u4").tolist())
    for row in documents.filter("doc_id is null or doc_id not in (2, 9)").collect():
        assert ids[row["doc_id"]] == library.encode(row["text"] or "", add_special_tokens=False).ids + [1]

    placed = packing.pack_texts(documents, definition, capacity=capacity).collect()
    assert len(placed) == len(pieces)
    sequences: dict = {}
    for row in placed:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) == -(-sum(r["length"] for r in placed) // capacity)
    assert packing.pack_texts(documents.filter("false"), definition).count() == 0


def test_fullest_choice_equals_exhaustive_search():
    rng = random.Random(3)
    for _ in range(200):
        available = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(4)}
        room = rng.randint(1, 60)
        sums = {0}
        for length, copies in available.items():
            sums = {s + length * n for s in sums for n in range(copies + 1)}
        chosen = packing.fullest(room, available)
        assert all(chosen[n] <= available[n] for n in chosen)
        assert sum(n * c for n, c in chosen.items()) == max(s for s in sums if s <= room)
