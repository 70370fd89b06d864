from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from affinity.llm import exact_dedup, simhash


def check_marks(documents, **options):
    rows = exact_dedup.mark_duplicates(documents.withColumnRenamed("score", "kept"), **options).collect()
    largest, sizes = defaultdict(lambda: -1), Counter()
    for r in documents.collect():
        largest[r["text"] or ""] = max(largest[r["text"] or ""], r["doc_id"] or -1)
        sizes[r["text"] or ""] += 1
    assert len(rows) == sum(sizes.values())
    for r in rows:
        text = r["text"] or ""
        assert (r["keep_id"] if r["keep_id"] is not None else -1, r["group_size"]) == (largest[text], sizes[text])
        assert r["kept"] == (r["doc_id"] == r["keep_id"])


def test_exact_copies_by_digest(documents):
    check_marks(documents)
    assert exact_dedup.mark_duplicates(documents.filter("false")).count() == 0


def test_texts_that_share_a_digest_stay_apart(documents):
    check_marks(documents, digest=lambda text: (F.length(text) % 3).cast("string"))


def test_one_row_stays_of_each_text(documents):
    kept = exact_dedup.distinct_texts(documents)
    assert kept.columns == documents.columns
    texts = [r["text"] or "" for r in kept.collect()]
    assert sorted(texts) == sorted({r["text"] or "" for r in documents.collect()})


def plain_groups(prints, keys, bits):
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i in range(len(prints)):
            for j in range(len(prints)):
                if (int(prints[i]) ^ int(prints[j])).bit_count() <= bits and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return {k: min(keys[j] for j in range(len(keys)) if label[j] == label[i]) for i, k in enumerate(keys)}


def test_near_duplicate_groups_equal_comparing_all_pairs(spark, documents):
    known = documents.filter("doc_id is not null and doc_id not in (2, 9)")
    rows = simhash.near_duplicates(known).collect()
    assert len(rows) == known.count()
    keys, prints = [r["doc_id"] for r in rows], [r["simhash"] % (1 << 64) for r in rows]
    assert {r["doc_id"]: r["component_id"] for r in rows} == plain_groups(prints, keys, 2)
    assert simhash.near_duplicates(documents).count() == documents.count()
    assert simhash.near_duplicates(documents.filter("false")).count() == 0


def test_fingerprint_bits_are_majorities_of_spark_hashes(spark):
    text = "Alpha beta\tGAMMA delta  alpha Beta gamma É"
    words = "alpha beta gamma delta alpha beta gamma É".split()
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)]
    hashes = [r[0] % (1 << 64) for r in spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint(" \n") == 0


def test_sharded_search_finds_every_close_pair():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    # Chains of fingerprints one or two bits apart, so that groups cross many borders.
    chain = [prints[0]]
    for _ in range(600):
        chain.append(chain[-1] ^ np.uint64(1 << int(rng.integers(64))) ^ np.uint64(1 << int(rng.integers(64))))
    prints = np.unique(np.concatenate([prints, np.array(chain)]))
    rows, shards, own = simhash.VantageTree(6).visits(prints, 2)
    assert np.array_equal(np.sort(rows[own]), np.arange(len(prints)))
    signed = prints.view(np.int64)
    links = [simhash._link_shard(pa.table({"print": signed[rows[shards == s]], "own": own[shards == s]}), 2) for s in range(64)]
    at = {int(p): i for i, p in enumerate(signed)}
    left, right = ([at[v] for t in links for v in t.column(c).to_pylist()] for c in "ab")
    close = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 2)
    found = simhash.smallest_linked(np.array(left), np.array(right), len(prints))
    assert np.array_equal(found, simhash.smallest_linked(*close, len(prints)))


def test_connected_groups_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(102, 101), (103, 101)], "a long, b long")
    found = {r["node"]: r["root"] for r in simhash.connected(links).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {102: 101, 103: 101}


def test_alike_fingerprints_are_spread_over_many_shards(spark):
    draw = np.random.default_rng(6)
    centre = int(draw.integers(0, 1 << 63))
    prints = sorted({centre ^ sum(1 << int(b) for b in draw.choice(63, draw.integers(0, 7), replace=False)) for _ in range(3000)})
    visits = spark.createDataFrame([(p, 5, True) for p in prints], "print long, shard long, own boolean")
    split = simhash.split_crowded(visits, 2, 400)
    own = split.filter("own").groupBy("shard").count().collect()
    assert sum(r["count"] for r in own) == len(prints) and max(r["count"] for r in own) <= 400
    # Every close pair meets in a shard that one of the two belongs to.
    met = set()
    shards = {}
    for r in split.collect():
        shards.setdefault(r["shard"], []).append((r["print"], r["own"]))
    for members in shards.values():
        codes = np.array([p for p, _ in members])
        for p, is_own in members:
            if is_own:
                met.update((min(p, int(q)), max(p, int(q))) for q in codes[np.bitwise_count(codes ^ p) <= 2])
    codes = np.array(prints)
    assert met == {(p, int(q)) for p in prints for q in codes[np.bitwise_count(codes ^ p) <= 2] if p <= q}
