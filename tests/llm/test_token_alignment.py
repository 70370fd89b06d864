import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from affinity.llm import queries, token_alignment

BYTES = {chr(c): c for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}
BYTES |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in BYTES)}


def plain_alignment(texts, folder):
    """Every text's tokens, groups and links by the tokenizer libraries and comparison of all ends."""
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    results = []
    for text in texts:
        a, b, groups, links = [], [], [], []
        if text:
            a = [(i, bytes(BYTES[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
                 for i in second.encode(text) for p in [second.id_to_piece(i)]]
            if any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
                a, b = [], []
        ends = [list(accumulate(len(data) for _, data in side)) for side in (a, b)]
        common, at = set(ends[0]) & set(ends[1]), [0, 0]
        for end in sorted(common):
            until = [side.index(end, start) + 1 for side, start in zip(ends, at)]
            parts = [[i for i, _ in side[start:stop]] for side, start, stop in zip((a, b), at, until)]
            groups.append("|".join(",".join(map(str, ids)) for ids in parts))
            links.append((parts[0][-1], parts[1][-1]))
            at = until
        results.append((len(a), len(b), ";".join(groups), links))
    counts, highest = Counter(link for r in results for link in r[3]), defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(a, b, groups.count(";") + bool(groups), len(links), sum(counts[x] == highest[x[1]] for x in links),
             sum(counts[x] for x in links), groups) for a, b, groups, links in results]


@pytest.mark.parametrize("max_pairs", [token_alignment.MAX_PAIRS, 4000])
def test_alignment_equals_plain_comparison(spark, documents, vocabularies, max_pairs):
    # Texts made up for the test, with characters that the tokenizers cut differently or don't keep.
    odd = ["<|endoftext|> <s> </s> <unk>", "tab\there", "  two  spaces ", "▁lower", "ﬁ ligature ①", "ééé 😀😀 नमस्ते", "x" * 300, " ", "\n\n", "\0a", "a"]
    rows = spark.createDataFrame([(1000 + i, t, "s", 0) for i, t in enumerate(odd)], documents.schema).union(documents)
    definition = queries.vocabulary("byte_bpe_50k.json")
    with open(os.path.join(vocabularies, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    aligned = token_alignment.align_texts(rows.withColumnRenamed("score", "N_a"), definition, model)
    assert aligned.columns == ["doc_id", "text", "source", *token_alignment.COLUMNS]
    found = token_alignment.add_link_counts(token_alignment.written(aligned, "aligned"), 32000, max_pairs).collect()
    assert len(found) == rows.count()
    expected = plain_alignment([r["text"] for r in found], vocabularies)
    for r, e in zip(found, expected):
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups"]) == e, r["text"]
        assert r["n_overlaps"] == r["n_a"] + r["n_b"] - r["n_groups"]


def test_registered_form(spark, small_dir, vocabularies):
    rows = queries.aligned_tokens(spark, small_dir).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for r, e in zip(rows, plain_alignment([texts[r["doc_id"]] for r in rows], vocabularies)):
        assert tuple(r)[1:7] == e[:6]
        assert r["groups_sha256"] == (hashlib.sha256(e[6].encode()).hexdigest() if e[6] else "")


def test_empty_table(spark, documents, vocabularies):
    with open(os.path.join(vocabularies, "piece_bpe_32k.model"), "rb") as file:
        aligned = token_alignment.align_texts(documents.filter("false"), queries.vocabulary("byte_bpe_50k.json"), file.read())
    assert token_alignment.add_link_counts(aligned, 32000).count() == 0
