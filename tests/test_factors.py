import numpy as np
import pytest

from affinity.operators import factors as fx
from affinity.plans.ratings import attach_titles, title_lists


@pytest.fixture()
def model_tables(spark):
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 2.0])], "id bigint, features array<float>")
    items = spark.createDataFrame([(10, [3.0, 1.0]), (20, [1.0, 2.0]), (30, [2.0, 0.0])], "id bigint, features array<float>")
    titles = spark.createDataFrame([(10, "A"), (20, "B")], "item_id bigint, title string")
    return users, items, titles


def test_rankings_and_title_lists(spark, model_tables):
    users, items, titles = model_tables
    top = fx.top_items_for(users, items, k=2)
    assert sorted((r.user_id, r.rank, r.item_id, r.score) for r in top.collect()) == [
        (1, 1, 10, 3.0), (1, 2, 30, 2.0), (2, 1, 20, 4.0), (2, 2, 10, 2.0)]
    lists = {r.user_id: r.titles for r in title_lists(attach_titles(top, titles)).collect()}
    assert lists == {1: "A,30", 2: "B,A"}
    best_users = {(r.item_id, r.rank): r.user_id for r in fx.top_users_for(items, users, k=1).collect()}
    assert best_users == {(10, 1): 1, (20, 1): 2, (30, 1): 1}


def test_predictions_rmse_and_cold_start(spark, model_tables):
    users, items, _ = model_tables
    ratings = spark.createDataFrame([(1, 10, 4.0), (2, 20, 3.0), (9, 10, 5.0), (9, 99, 1.0), (1, 99, 2.0)],
                                    "user_id bigint, item_id bigint, rating double")
    preds = fx.predict_with_factors(ratings, users, items)
    assert sorted((r.user_id, r.item_id, r.prediction) for r in preds.collect()) == [(1, 10, 3.0), (2, 20, 4.0)]
    e = fx.rmse(preds).first()
    assert e.n == 2 and e.rmse == pytest.approx(1.0)
    cold = {r.reason: r.n for r in fx.cold_start_counts(ratings, users, items).collect()}
    assert cold == {"user": 1, "both": 1, "item": 1}


def test_least_squares_step_matches_numpy(spark):
    rng = np.random.default_rng(0)
    y = rng.normal(size=(6, 3))
    rows = [(u, i, float(rng.integers(1, 10)) / 2) for u in range(4) for i in range(6) if (u + i) % 3 != 0]
    rows.append(rows[0])  # a repeated row counts twice
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    items = spark.createDataFrame([(i, y[i].tolist()) for i in range(6)], "id bigint, features array<double>")
    got = {r.user_id: r.features for r in fx.least_squares_step(ratings, items, "user_id", "item_id", 0.01).collect()}
    for u in range(4):
        mine = [(i, r) for uu, i, r in rows if uu == u]
        Y = np.array([y[i] for i, _ in mine])
        b = np.array([r for _, r in mine])
        x = np.linalg.solve(Y.T @ Y + 0.01 * len(mine) * np.eye(3), Y.T @ b)
        assert got[u] == pytest.approx(x.tolist(), rel=1e-9, abs=1e-9)


def test_ids_beyond_32_bits_are_rejected(spark):
    ratings = spark.createDataFrame([(2 ** 40, 1, 1.0), (1, 1, 2.0)], "user_id bigint, item_id bigint, rating double")
    with pytest.raises(Exception):
        fx.fit_als(ratings)


def test_models_do_not_depend_on_how_ratings_are_partitioned(spark):
    rng = np.random.default_rng(7)
    rows = [(u, i, float(rng.integers(1, 11)) / 2) for u in range(60) for i in range(25) if rng.random() < 0.6]
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    first, again = ({(r.side, r.id): r.features for r in fx.model_factors(fx.fit_als(ratings.repartition(n), rank=3)).collect()} for n in (2, 11))
    assert first.keys() == again.keys()
    assert all(first[k] == pytest.approx(again[k], abs=1e-2) for k in first)


def test_lookup_tables_are_measured_before_they_are_broadcast(spark):
    from affinity.operators.joins import broadcast_if_bounded, measured_bytes

    titles = spark.createDataFrame([(1, "x" * 1000, [1.0] * 50), (2, None, None)], "id bigint, title string, features array<double>")
    size = measured_bytes(titles)
    assert 1400 <= size <= 1700 and measured_bytes(titles.filter("false")) == 0
    plans = [broadcast_if_bounded(titles, budget)._jdf.queryExecution().analyzed().toString() for budget in (size, size - 1)]
    assert ["Hint" in p for p in plans] == [True, False]


def test_more_ratings_are_trained_in_more_blocks():
    assert fx.als_blocks(0) == fx.als_blocks(40_000_000) == 16
    for n in (240_000_000, 2_000_000_000):
        assert n / fx.als_blocks(n) <= fx.ALS_BLOCK_RATINGS


def test_gathered_ratings_are_solved_without_a_shuffle(spark):
    rng = np.random.default_rng(8)
    items = spark.createDataFrame([(i, rng.normal(size=3).tolist()) for i in range(12)], "id long, features array<double>")
    rows = [(u, int(i), float(rng.integers(1, 6))) for u in range(40) for i in rng.choice(12, 5)]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating double").repartition(4, "user_id").localCheckpoint()
    solved = [fx.least_squares_step(ratings, items, "user_id", "item_id", 0.1, broadcast_fixed=True, gathered=g) for g in (False, True)]
    shuffles = ["Exchange hashpartitioning" in s._jdf.queryExecution().executedPlan().toString() for s in solved]
    assert shuffles == [True, False]
    shuffled, direct = ({r.user_id: r.features for r in s.collect()} for s in solved)
    assert len(direct) == 40 and all(np.allclose(direct[u], shuffled[u]) for u in range(40))
