import numpy as np
from pyspark.sql import functions as F

from affinity.llm import whitening


def test_rank_one_updates_equal_a_full_decomposition():
    draw = np.random.default_rng(2)
    values, vectors, total = np.zeros(12), np.eye(12), np.zeros((12, 12))
    changes = [*draw.normal(0, 5, (8, 12)), np.eye(12)[3], np.zeros(12), np.eye(12)[3] * 2, np.ones(12) * 1e-9, *draw.normal(0, 1e4, (5, 12))]
    changes += [changes[0], np.r_[np.ones(6), np.zeros(6)], np.r_[np.zeros(6), np.ones(6)]]
    for change in changes:
        total += np.outer(change, change)
        values, vectors = whitening.rank_one_update(values, vectors, change)
        scale = max(np.abs(total).max(), 1)
        assert np.allclose(values, np.linalg.eigvalsh(total), atol=1e-12 * scale)
        assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12)
        assert np.allclose(vectors * values @ vectors.T, total, atol=1e-12 * scale)


def check(spark, rows, components, partitions=5):
    df = spark.createDataFrame([(i, r.tolist(), "old") for i, r in enumerate(rows)], "id int, vector array<long>, Whitened string").repartition(partitions)
    whitener = whitening.fit_whitening(df, components=components)
    centred = rows - rows.mean(0)
    expected = np.linalg.eigvalsh(centred.T @ centred / len(rows))[::-1]
    rank = min(components, int((expected > expected.sum() * 1e-12).sum()))
    assert len(whitener.values) == rank
    assert np.allclose(whitener.values, expected[:rank], rtol=1e-9)
    found = {r["id"]: r for r in whitening.whiten(df, whitener).collect()}
    white = np.array([found[i]["whitened"] for i in range(len(rows))]).reshape(len(rows), rank)
    assert np.allclose(white.T @ white / len(rows), np.eye(rank), atol=1e-8)
    assert whitening.identity_error(df, whitener) < 1e-8
    n, sums = len(rows), rows.sum(0)
    assert [found[i]["deviation"] for i in range(n)] == [sum(int(d) ** 2 for d in n * r - sums) for r in rows]


def test_components_equal_a_decomposition_of_all_rows(spark):
    draw = np.random.default_rng(4)
    wide = np.floor(draw.normal(0, 9, (900, 10)) @ draw.normal(0, 1, (10, 10))).astype(np.int64) + 1_000_000
    check(spark, wide, 4)
    check(spark, np.hstack([wide[:50, :3], wide[:50, :3], np.full((50, 1), 7)]), 8)  # repeated and constant columns
    check(spark, wide[:3], 8)


def test_tables_without_variance_and_unusable_vectors(spark):
    equal = spark.createDataFrame([([1, 2],)] * 4, "vector array<long>")
    whitener = whitening.fit_whitening(equal)
    assert [(r["whitened"], r["deviation"]) for r in whitening.whiten(equal, whitener).collect()] == [([], 0)] * 4
    empty = equal.filter("false")
    assert whitening.whiten(empty, whitening.fit_whitening(empty)).count() == 0
    assert whitening.identity_error(empty, whitening.fit_whitening(empty)) == 0
    odd = spark.createDataFrame([(1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("-inf"), 1.0]), (5, [1.0, -2.0])],
                                "id int, vector array<float>")
    assert [r["id"] for r in whitening.usable_vectors(odd, "vector").collect()] == [5]


def test_registered_form(spark, small_dir):
    from affinity.llm import queries

    rows = queries.whitened_embeddings(spark, small_dir)
    assert rows.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    stats = rows.groupBy("component").agg(F.avg("whitened"), F.var_pop("whitened"), F.max("identity_error")).collect()
    assert len(stats) == 32 and all(abs(r[1]) < 1e-8 and abs(r[2] - 1) < 1e-6 and r[3] < 1e-4 for r in stats)
