import datetime as dt

import numpy as np

from affinity.operators.unseen import most_rated_unseen, top_unseen
from affinity.plans import ratings as rating_plans
from affinity.plans.serving import first_outcomes, serve_new_titles_job


def test_unseen_titles_match_brute_force(spark):
    rng = np.random.default_rng(3)
    users = {u: rng.normal(size=3) for u in range(6)}
    items = {i: rng.normal(size=3) for i in range(100, 190)}
    items[189] = items[188]
    # Histories of 0 to 89 titles, user 5 with a single title left; a title that isn't ranked changes nothing.
    seen = {u: set(rng.permutation(list(items))[:n].tolist()) | {7} for u, n in enumerate((0, 6, 7, 8, 70, 89))}
    schema = "features array<double>"
    got = top_unseen(spark.createDataFrame([(u, f.tolist()) for u, f in users.items()], f"user_id long, {schema}"),
                     spark.createDataFrame([(i, f.tolist()) for i, f in items.items()], f"id long, {schema}"),
                     spark.createDataFrame([(u, i) for u, titles in seen.items() for i in titles], "user_id long, item_id long"), k=4)
    expected = []
    for u, f in users.items():
        best = sorted((-round(float(f @ v), 9), i) for i, v in items.items() if i not in seen[u])[:4]
        expected += [(u, n + 1, i) for n, (_, i) in enumerate(best)]
    assert sorted((r.user_id, r["rank"], r.item_id) for r in got.collect()) == expected


def test_most_rated_titles_leave_out_what_a_user_has_seen(spark):
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    popularity = spark.createDataFrame([(10, 5), (11, 9), (12, 5), (13, 0)], "item_id long, score long")
    seen = spark.createDataFrame([(1, 11), (1, 99), (2, 10), (2, 11), (2, 12)], "user_id long, item_id long")
    got = sorted((r.user_id, r["rank"], r.item_id, r.score) for r in most_rated_unseen(users, popularity, seen, k=2).collect())
    assert got == [(1, 1, 10, 5.0), (1, 2, 12, 5.0), (2, 1, 13, 0.0), (3, 1, 11, 9.0), (3, 2, 10, 5.0)]


def write_tables(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_every_requested_user_gets_new_titles(spark, scratch):
    at = dt.datetime(2026, 10, 1)
    write_tables(
        spark, scratch,
        serve_requests=([(1, 1, at), (2, 1, at), (3, 2, at), (4, 3, at), (5, 4, at)], "request_id long, user_id long, requested_at timestamp"),
        # User 2 isn't in the model, user 3 rated only a title without factors, user 4 nothing.
        ratings=([(1, 10, None, at), (2, 11, 4.0, at), (2, 11, 4.0, at), (3, 13, 5.0, at), (9, 13, 5.0, at), (9, 12, 5.0, at)],
                 "user_id long, item_id long, rating double, rated_at timestamp"),
        user_factors=([(1, [1.0, 0.0]), (9, [1.0, 1.0])], "id long, features array<float>"),
        item_factors=([(10, [3.0, 0.0]), (11, [2.0, 1.0]), (12, [1.0, 2.0])], "id long, features array<float>"),
        title_lines=([(1, "movieId,title,genres"), (2, '11,"A, b",x')], "line_id long, line string"))
    got = serve_new_titles_job(spark, scratch, k=2, quarantine_dir=f"{scratch}/rejected").orderBy("user_id", "rank").collect()
    assert [(r.user_id, r["rank"], r.item_id, r.title, r.source) for r in got] == [
        (1, 1, 11, "A, b", "model"), (1, 2, 12, None, "model"),
        (2, 1, 10, None, "own_ratings"), (2, 2, 12, None, "own_ratings"),
        (3, 1, 10, None, "popular"), (3, 2, 11, "A, b", "popular"),
        (4, 1, 13, None, "popular"), (4, 2, 10, None, "popular")]
    assert [r.score for r in got if r.source == "popular"] == [1.0, 1.0, 2.0, 1.0]
    assert spark.read.parquet(f"{scratch}/rejected").count() == 1


def test_new_titles_were_never_rated(spark, small_dir):
    served = serve_new_titles_job(spark, small_dir)
    rated = spark.read.parquet(f"{small_dir}/ratings.parquet")
    assert served.join(rated, ["user_id", "item_id"], "left_semi").isEmpty()
    requested = spark.read.parquet(f"{small_dir}/serve_requests.parquet").select("user_id").distinct().count()
    assert served.select("user_id").distinct().count() == requested
    # Lists of users without a rated title among their best are those of the ordinary serving job.
    ordinary = rating_plans.top_items_for_users(spark, small_dir, k=5)
    untouched = ordinary.join(ordinary.join(rated, ["user_id", "item_id"], "left_semi").select("user_id"), "user_id", "left_anti")
    assert untouched.select("user_id", "rank", "item_id").exceptAll(served.select("user_id", "rank", "item_id")).isEmpty()


def test_outcome_is_the_first_rating_after_the_request(spark):
    def at(hour):
        return dt.datetime(2026, 10, 1, hour)

    served = spark.createDataFrame([(1, 1, 5, 10, at(12)), (1, 2, 5, 11, at(12)), (2, 1, 5, 10, at(13))],
                                   "request_id long, rank int, user_id long, item_id long, requested_at timestamp")
    ratings = spark.createDataFrame([(5, 10, 3.0, at(11)), (5, 10, 2.0, at(13)), (5, 10, 4.5, at(13)), (5, 10, 1.0, at(14)),
                                     (5, 11, 3.0, at(12)), (5, 11, 3.0, None)], "user_id long, item_id long, rating double, rated_at timestamp")
    got = {(r.request_id, r["rank"]): (r.rated_at, r.rating) for r in first_outcomes(served, ratings.union(ratings)).collect()}
    assert got == {(1, 1): (at(13), 4.5), (1, 2): (None, None), (2, 1): (at(14), 1.0)}
