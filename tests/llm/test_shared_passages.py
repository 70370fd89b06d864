import random
import re
from collections import Counter

import numpy as np
import pytest

from affinity.llm import shared_passages
from affinity.llm.words import Words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_removal(texts, window):
    """Every word in a window that starts at two places or more, found by listing all windows."""
    words = [WORD.findall(t or "") for t in texts]
    counts = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    results = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if counts[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        results.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return results


def odd_texts():
    """Texts made up for the test: shared passages, texts that repeat themselves, nulls, copies and few different words."""
    draw = random.Random(5)
    vocabulary = ["ä", "b", "c,", "日本", "e", "longer-word", "g"]
    passage = [f"p{i}" for i in range(60)]
    texts = [None, "", " \n\t", "one", "x " * 34, "x " * 35, "x " * 36, "x y " * 40, "x y z " * 30]
    for i in range(40):
        own = [f"{draw.choice(vocabulary)}{draw.randrange(50)}" for _ in range(draw.randrange(0, 90))]
        a, b = sorted(draw.sample(range(61), 2))
        at = draw.randrange(len(own) + 1)
        texts.append(draw.choice([" ", "\n", "  "]).join(own[:at] + passage[a:b] + own[at:]))
    return texts + texts[10:14] + [" ".join(draw.choice(vocabulary[:2]) for _ in range(300)) for _ in range(5)]


@pytest.mark.parametrize(("window", "anchor"), [(35, 12), (8, 3)])
def test_removed_words_equal_plain_counting(spark, window, anchor):
    texts = odd_texts()
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, N_words string").repartition(4)
    found = shared_passages.remove_repeated(rows, window=window, anchor=anchor)
    assert found.columns == ["doc_id", "text", "n_words", "n_removed", "kept_text"]
    by_id = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in found.collect()}
    assert [by_id[i] for i in range(len(texts))] == plain_removal(texts, window)


def test_repeated_rows_and_null_keys(spark, documents):
    rows = shared_passages.remove_repeated(documents, window=8, anchor=3).collect()
    assert len(rows) == documents.count()
    texts = [r["text"] for r in rows]
    assert [(r["n_words"], r["n_removed"], r["kept_text"]) for r in rows] == plain_removal(texts, 8)
    assert shared_passages.remove_repeated(documents.filter("false")).count() == 0


def test_equal_windows_never_share_a_run():
    import pyarrow as pa

    words = Words(pa.array(["a b " * 50, "a " * 70]))
    runs = shared_passages.Runs(words, 10, 4)
    whole = shared_passages.sequence_hashes(runs.words, 10)
    for start, end in zip(runs.starts, runs.ends):
        assert len(np.unique(whole[start:end])) == end - start
    assert (runs.ends - runs.starts).sum() == 91 + 61
