import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from affinity.operators import similarity as sim

HAND = [("a", [1.0, 0.0]), ("b", [2.0, 0.0]), ("c", [1.0, 1.0]), ("d", [0.0, 1.0]), ("e", [-1.0, 0.0]),
        ("z", [0.0, 0.0])]


def vectors_df(spark, rows):
    return spark.createDataFrame(rows, "id string, vector array<double>")


def test_round_then_rank(spark):
    # p and q both round to 0.9 against the query; rounded ranking breaks the tie on id.
    cos_p, cos_q = 0.90001, 0.90004
    rows = [("o", [1.0, 0.0]), ("p", [cos_p, math.sqrt(1 - cos_p ** 2)]), ("q", [cos_q, math.sqrt(1 - cos_q ** 2)])]
    df = vectors_df(spark, rows)
    rounded = sim.top_k_similar(df, k=1).filter("id = 'o'").first()
    raw = sim.top_k_similar(df, k=1, decimals=None).filter("id = 'o'").first()
    assert (rounded.neighbor_id, rounded.score) == ("p", 0.9)
    assert raw.neighbor_id == "q"


def brute_force(ids, mat, k, decimals=4):
    norms = np.linalg.norm(mat, axis=1)
    out = {}
    for i, a in enumerate(ids):
        if norms[i] == 0:
            continue
        cand = []
        for j, b in enumerate(ids):
            if i == j or norms[j] == 0:
                continue
            s = float(mat[i] @ mat[j] / (norms[i] * norms[j]))
            s = math.copysign(math.floor(abs(s) * 10 ** decimals + 0.5) / 10 ** decimals, s) + 0.0
            cand.append((-s, b))
        cand.sort()
        out[a] = [(b, -s) for s, b in cand[:k]]
    return out


@pytest.mark.parametrize("blocks,chunks", [(1, (2048, 8192)), (2, (2048, 8192)), (4, (2048, 8192)),
                                           (1, (7, 5)), (3, (4, 9))])
def test_tiles_equal_brute_force_with_ties(spark, blocks, chunks):
    rng = np.random.default_rng(7)
    base = rng.integers(-2, 3, size=(12, 4)).astype(float)
    mat = np.vstack([base[rng.integers(0, 12, size=60)], np.zeros((2, 4))])  # many identical vectors
    ids = [f"i{n:03d}" for n in range(len(mat))]
    df = vectors_df(spark, [(i, m.tolist()) for i, m in zip(ids, mat)])
    got = {}
    for r in sim.top_k_similar(df, k=5, n_blocks=blocks, chunks=chunks).orderBy("id", "rank").collect():
        got.setdefault(r.id, []).append((r.neighbor_id, r.score))
    assert got == brute_force(ids, mat, 5)


def test_invariants(spark):
    rng = np.random.default_rng(3)
    mat = rng.normal(size=(40, 6))
    df = vectors_df(spark, [(f"v{i}", m.tolist()) for i, m in enumerate(mat)])
    rows = sim.top_k_similar(df, k=7, n_blocks=3).collect()
    by_id = {}
    for r in rows:
        assert r.id != r.neighbor_id and -1.0 <= r.score <= 1.0
        by_id.setdefault(r.id, []).append(r)
    assert len(by_id) == 40 and all(len(v) == 7 for v in by_id.values())
    for v in by_id.values():
        scores = [r.score for r in sorted(v, key=lambda r: r.rank)]
        assert scores == sorted(scores, reverse=True)
    score = {(r.id, r.neighbor_id): r.score for r in rows}
    for (a, b), s in score.items():
        if (b, a) in score:
            assert score[(b, a)] == s


def test_all_pairs(spark):
    rng = np.random.default_rng(5)
    mat = rng.normal(size=(25, 3))
    df = vectors_df(spark, [(f"p{i:02d}", m.tolist()) for i, m in enumerate(mat)])
    pairs = sim.similarity_pairs(df, n_blocks=3).collect()
    assert len(pairs) == 25 * 24 // 2 and all(r.id_a < r.id_b for r in pairs)
    assert len({(r.id_a, r.id_b) for r in pairs}) == len(pairs)
    both = sim.symmetric_pair_scores(df, n_blocks=2).collect()
    assert len(both) == 25 * 24
    lookup = {(r.id, r.neighbor_id): r.score for r in both}
    assert all(lookup[(r.id_a, r.id_b)] == lookup[(r.id_b, r.id_a)] == r.score for r in pairs)


def test_cross_top_k_chunks_and_self_exclusion(spark):
    rng = np.random.default_rng(11)
    mat = rng.integers(-2, 3, size=(30, 3)).astype(float)
    ids = [f"x{i:02d}" for i in range(30)]
    df = vectors_df(spark, [(i, m.tolist()) for i, m in zip(ids, mat)])
    got = {}
    ranked = sim.top_k_cross(df, df, k=4, metric="cosine", decimals=4, vector_col="vector", exclude_self=True,
                             chunks=(4, 6))
    for r in ranked.orderBy("id", "rank").collect():
        got.setdefault(r.id, []).append((r.neighbor_id, r.score))
    assert got == brute_force(ids, mat, 4)


def test_cross_top_k_by_dot(spark):
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 2.0])], "id bigint, features array<float>")
    items = spark.createDataFrame([(10, [3.0, 1.0]), (20, [1.0, 2.0]), (30, [2.0, 0.0])], "id bigint, features array<float>")
    out = sorted((r.id, r.rank, r.neighbor_id, r.score) for r in sim.top_k_cross(users, items, k=2).collect())
    assert out == [(1, 1, 10, 3.0), (1, 2, 30, 2.0), (2, 1, 20, 4.0), (2, 2, 10, 2.0)]


def test_plan_is_tiled_and_limited(spark, capsys):
    rng = np.random.default_rng(1)
    df = vectors_df(spark, [(f"v{i}", rng.normal(size=4).tolist()) for i in range(50)])
    sim.top_k_similar(df, k=3, n_blocks=2).explain("formatted")
    plan = capsys.readouterr().out
    assert "FlatMapGroupsInArrow" in plan and "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_every_tile_has_a_partition_of_its_own_and_blocks_are_bounded_in_bytes(spark):
    rows = spark.range(900).select("id", F.array(F.rand(1), F.rand(2)).alias("vector"))
    for n_blocks in (1, 2, 5):
        tiles = sim._self_tiles(rows, n_blocks).select("_tile", F.spark_partition_id().alias("at")).distinct().collect()
        assert sorted(r["at"] for r in tiles) == sorted(r["_tile"] for r in tiles) == list(range(n_blocks * (n_blocks + 1) // 2))
    assert sim.rows_per_block(300) * 300 * 8 <= sim.TOPK_BLOCK_BYTES
    plan = sim.top_k_similar(rows, k=3, stored=True)._jdf.queryExecution().executedPlan().toString()
    assert "shufflepartitionidpassthrough" in plan and plan.count("Exchange") == 2  # the tiles, and the merge by item


def test_a_tile_is_ranked_in_bounded_memory_also_with_many_vectors_of_one_direction():
    rng = np.random.default_rng(2)
    n = 9000
    mat = rng.normal(size=(n, 4))
    mat[::3] = np.outer(rng.integers(1, 9, size=n // 3), mat[0])
    ids = np.array([f"t{i:05d}" for i in range(n)])
    tile = pa.table({"id": ids, "vector": pa.FixedSizeListArray.from_arrays(mat.ravel(), 4).cast(pa.list_(pa.float64())),
                     "_blk": np.zeros(n, np.int32), "_lo": np.zeros(n, np.int32), "_hi": np.zeros(n, np.int32)})
    tracemalloc.start()
    ranked = sim._make_top_k_kernel(5, 4, "cosine")(tile).to_pandas()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150 << 20
    assert (ranked.groupby("id").size() == 5).all() and ranked["id"].nunique() == n
    assert list(ranked[ranked["id"] == ids[0]]["neighbor_id"]) == list(ids[3:18:3])
    assert list(ranked[ranked["id"] == ids[-3]]["neighbor_id"]) == list(ids[0:15:3])


def cross_tile(queries, candidates):
    mat = np.concatenate([queries, candidates])
    side = np.repeat(np.array([0, 1], np.int32), [len(queries), len(candidates)])
    ids = np.concatenate([np.arange(len(queries)), np.arange(len(candidates))])
    return pa.table({"_side": side, "id": ids, "vector": pa.FixedSizeListArray.from_arrays(mat.ravel(), mat.shape[1]).cast(pa.list_(pa.float64()))})


def test_a_tile_passes_over_candidates_too_short_to_be_listed(monkeypatch):
    rng = np.random.default_rng(5)
    queries, candidates = rng.normal(size=(300, 6)), rng.normal(size=(20_000, 6)) * rng.gamma(2.0, size=(20_000, 1))
    queries[0], candidates[7], candidates[100:140] = 0.0, np.nan, candidates[50]
    scored, product = [], np.matmul
    monkeypatch.setattr(np, "matmul", lambda a, b, **kw: scored.append(len(a) * b.shape[1]) or product(a, b, **kw))
    got = sim._make_top_k_kernel(10, None, "dot", chunk_rows=64, chunk_cols=512)(cross_tile(queries, candidates)).to_pandas()
    assert 0 < sum(scored) < len(queries) * len(candidates) / 4
    lists = got.sort_values(["id", "rank"]).groupby("id")["neighbor_id"].agg(list)
    for i, q in enumerate(queries):
        scores = np.einsum("j,ij->i", q, candidates)
        assert lists[i] == list(np.lexsort((np.arange(len(scores)), -np.nan_to_num(scores, nan=-np.inf)))[:10])


def test_only_pairs_that_may_be_listed_are_scored_in_double_precision(monkeypatch):
    rng = np.random.default_rng(6)
    scored, einsum = [], np.einsum
    monkeypatch.setattr(np, "einsum", lambda how, a, b: scored.append(len(a)) or einsum(how, a, b))
    queries, candidates = rng.normal(size=(500, 20)), rng.normal(size=(30_000, 20))
    got = sim._make_top_k_kernel(10, 4, "cosine")(cross_tile(queries, candidates))
    assert got.num_rows == 5000
    assert sum(scored) - len(queries) - len(candidates) < 2 * got.num_rows


def test_long_lists_split_the_queries_but_not_the_candidates():
    queries, candidates = sim._cross_blocks(100_000, 400_000, sim.rows_per_block(10), 4, k=4100)
    assert candidates == 1 and 100_000 / queries * 4100 <= sim.TILE_ENTRIES


def test_the_vectors_of_a_tile_leave_room_for_its_lists():
    # A worker takes some 15 times the bytes of a block; four of them share an executor.
    assert 4 * 15 * 8 * 100 * sim.rows_per_block(100) < 3 << 30


@pytest.mark.parametrize("decimals", [2, None])
def test_lower_bounds_leave_the_lists_as_they_are_and_tiles_return_less(spark, monkeypatch, decimals):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    x = centres[np.arange(1500) % 12] + 0.3 * rng.normal(size=(1500, 16))
    x[200:240] = x[200]
    v = spark.createDataFrame([(f"i{i:04d}", [float(e) for e in row]) for i, row in enumerate(x)], "id string, vector array<double>")
    v = sim.written(v.unionByName(spark.createDataFrame([("nan", [float("nan")] * 16)], v.schema)), "rows")
    plain = sim.top_k_similar(v, k=5, decimals=decimals, n_blocks=6).collect()
    monkeypatch.setattr(sim, "BOUNDED_ROWS", 100)
    assert sorted(sim.top_k_similar(v, k=5, decimals=decimals, block_rows=260).collect()) == sorted(plain)
    bounded = sim.with_lower_bounds(v, 5, 1501, 16)
    assert bounded.filter("_floor IS NULL").count() == 1
    tiles = sim._self_tiles(bounded, 6).groupBy("_tile").applyInArrow(
        sim._make_top_k_kernel(5, None, "cosine"), "id string, neighbor_id string, score double, rank int")
    assert tiles.count() < 6 * 5 * 1500 / 2


def test_a_list_leaves_out_the_candidates_that_its_row_names():
    rng = np.random.default_rng(8)
    queries, candidates = rng.normal(size=(150, 5)), rng.normal(size=(900, 5)) * rng.gamma(2.0, size=(900, 1))
    candidates[100:160] = candidates[np.linalg.norm(candidates, axis=1).argmax()]
    scores = np.einsum("id,jd->ij", queries, candidates)
    without = [np.lexsort((np.arange(900), -s))[:n].tolist() + [5000] for s, n in zip(scores, np.arange(150) % 75)]
    tile = cross_tile(queries, candidates).append_column("_without", pa.array([*without, *[None] * 900], pa.list_(pa.int64())))
    got = sim._make_top_k_kernel(5, None, "dot", chunk_rows=64, chunk_cols=128)(tile).to_pandas()
    lists = got.sort_values(["id", "rank"]).groupby("id")["neighbor_id"].agg(list)
    for i, s in enumerate(scores):
        s[without[i][:-1]] = -np.inf
        assert lists[i] == np.lexsort((np.arange(900), -s))[:5].tolist()


def test_tiles_read_in_batches_rank_alike_and_allow_larger_blocks():
    rng = np.random.default_rng(9)
    n = 700
    tile = pa.table({"id": [f"t{i:03d}" for i in rng.permutation(n)], "_blk": np.arange(n, dtype=np.int32) % 2 + 3,
                     "vector": pa.FixedSizeListArray.from_arrays(rng.normal(size=n * 6), 6).cast(pa.list_(pa.float64())),
                     "_lo": np.full(n, 3, np.int32), "_hi": np.full(n, 4, np.int32)})
    order = [("id", "ascending"), ("rank", "ascending")]
    batches = sim._make_top_k_kernel(5, 4, "cosine", streamed=True)(iter(tile.to_batches(max_chunksize=90)))
    assert pa.Table.from_batches(batches).sort_by(order).equals(sim._make_top_k_kernel(5, 4, "cosine")(tile).sort_by(order))
    # Each of 700,000 vectors with 300 dimensions is copied once a block.
    assert sim._self_blocks(700_000, sim.rows_per_block(300, sim.BOUNDED_BLOCK_BYTES), 12) <= 13
