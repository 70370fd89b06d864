from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from affinity.llm.ranks import RANK_BUCKETS
from affinity.llm.sharding import interleave


@pytest.mark.parametrize("shards", [4, 7])
def test_placement_matches_a_plain_sort(spark, documents, shards):
    rows = documents.select("doc_id", "source", F.xxhash64(F.lit(5), "doc_id").alias("draw"),
                            F.xxhash64(F.col("source")).alias("source_hash")).collect()
    sources = defaultdict(list)
    for row in rows:
        sources[row.source].append(row)

    def nulls_first(value):
        return value is not None, value or 0

    order = []
    for source, members in sources.items():
        members.sort(key=lambda r: (r.draw % RANK_BUCKETS, r.draw, nulls_first(r.doc_id)))
        order += [((rank + 0.5) / len(members), r.source_hash, nulls_first(source), rank, r.doc_id) for rank, r in enumerate(members)]
    order.sort(key=lambda entry: entry[:4])
    expected, sizes = Counter(), Counter()
    for position, entry in enumerate(order):
        shard = position * shards // len(order)
        expected[entry[-1], shard, sizes[shard]] += 1
        sizes[shard] += 1
    got = Counter((r.doc_id, r.shard, r.slot) for r in interleave(documents, shards=shards, seed=5).collect())
    assert got == expected and max(sizes.values()) - min(sizes.values()) <= 1
