import datetime as dt

import numpy as np
import pytest
from affinity.operators import factors as fx
from affinity.plans import ratings as plans
from affinity.sources import ratings as rs


def day(n):
    return dt.datetime(2026, 10, n)


def test_current_rating_is_the_latest_of_both_sources(spark):
    rows = [(1, 10, 4.0, day(1)), (1, 10, 2.5, day(2)), (1, 10, 5.0, None), (2, 10, 1.0, None), (2, 10, 2.0, None),
            (3, 10, 3.0, day(1)), (3, 10, 3.5, day(1)), (3, 10, 3.5, day(1))]
    got = rs.current_ratings(spark.createDataFrame(rows, "user_id long, item_id long, rating double, rated_at timestamp"))
    assert sorted(map(tuple, got.collect())) == [(1, 10, 2.5, day(2)), (2, 10, 2.0, None), (3, 10, 3.5, day(1))]


@pytest.mark.parametrize("field, seconds", [('"ts":60', 60), ('"ts":"60"', None), ('"ts":60.5', None), ('"ts":null', None),
                                            ('"ts":999999999999999', None), ('"other":1', None)])
def test_time_of_a_rating_document(spark, field, seconds):
    body = f'{{{field},"userId":1,"movieId":2,"rating":4.2}}'  # made up for the test
    docs = spark.createDataFrame([("d", body)], "doc_id string, body string")
    row = rs.tag_rating_documents(docs).selectExpr("*", "unix_seconds(rated_at) AS at").first()
    assert (row.reason, row.user_id, row["at"]) == (None, 1, seconds)
    assert rs.tag_rating_documents(docs, half_stars=True).first().reason == "bad_rating"


def test_unknown_users_are_served_from_their_own_ratings(spark, small_dir):
    served = plans.als_new_users_job(spark, small_dir).collect()
    read = {t: spark.read.parquet(f"{small_dir}/{t}.parquet").toPandas() for t in ("ratings", "user_factors", "item_factors", "serve_requests")}
    items = {i: np.array(f, float) for i, f in zip(read["item_factors"].id, read["item_factors"].features)}
    rated = read["ratings"].dropna(subset=["rating"])
    rated = rated[rated.item_id.isin(items) & rated.user_id.isin(set(read["serve_requests"].user_id) - set(read["user_factors"].id))]
    expected = {}
    for user, mine in rated.groupby("user_id"):
        y = np.array([items[i] for i in mine.item_id])
        x = np.linalg.solve(y.T @ y + 0.01 * len(mine) * np.eye(y.shape[1]), y.T @ mine.rating.to_numpy())
        expected |= {(user, n + 1): s for n, s in enumerate(sorted((float(x @ f) for f in items.values()), reverse=True)[:5])}
    assert {(r.user_id, r["rank"]): r.score for r in served} == pytest.approx(expected, rel=1e-6)


def test_refined_factors_match_a_plain_loop(spark):
    rng = np.random.default_rng(5)
    users, items = rng.normal(size=(5, 2)), rng.normal(size=(4, 2))
    rows = [(u, i, float(rng.integers(1, 11)) / 2) for u in range(5) for i in range(4) if (u + i) % 4]
    frames = [spark.createDataFrame([(n, f.tolist()) for n, f in enumerate(side)], "id long, features array<double>") for side in (users, items)]
    got = fx.refine_factors(spark.createDataFrame(rows, "user_id long, item_id long, rating double"), *frames, iterations=2, reg_param=0.1)

    def solve(fixed, solved, other):
        out = []
        for key in sorted({r[solved] for r in rows}):
            mine = [r for r in rows if r[solved] == key]
            y = np.array([fixed[r[other]] for r in mine])
            out.append(np.linalg.solve(y.T @ y + 0.1 * len(mine) * np.eye(2), y.T @ np.array([r[2] for r in mine])))
        return np.array(out)

    for _ in range(2):
        items = solve(users, 1, 0)
        users = solve(items, 0, 1)
    found = {(r.side, r.id): r.features for r in got.collect()}
    for side, expected in (("user", users), ("item", items)):
        for n, features in enumerate(expected):
            assert found[side, n] == pytest.approx(features.tolist(), rel=1e-6, abs=1e-9)
