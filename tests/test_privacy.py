import datetime as dt

import pytest

from affinity.plans.privacy import erase_users

# Made up for the test: rating documents that name user 7 or 8, nobody, or can't be read.
BODIES = {'{"userId":7,"rating":4}': "erased", ' {"userId":"7"}\n': "erased", '{"userId":8}': "kept", '{"userId":"07"}': "kept",
          '{"userId":7.5}': "kept", '{"userId":null}': "kept", '{"rating":7}': "kept", '{"userId":[7]}': "kept", '{"userId":7': "unread",
          '[{"userId":7}]': "unread", '{"userId":8} {"userId":7}': "unread", '{"userId":8},{"userId":7}': "unread", "": "unread", None: "unread"}


@pytest.fixture()
def stored(spark, scratch):
    at = dt.datetime(2026, 10, 1)
    tables = {"ratings": ([(7, 1), (8, 1), (8, 1), (9, 2)], "user_id long, item_id long"),
              "user_factors": ([(7, [1.0]), (8, [2.0])], "id long, features array<float>"),
              "serve_requests": ([(1, 8, at)], "request_id long, user_id long, requested_at timestamp"),
              "rating_docs": ([(str(n), body) for n, body in enumerate(BODIES)], "doc_id string, body string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_users_are_erased_from_every_table(spark, stored):
    users = spark.createDataFrame([(7,), (7,), (None,), (1000,)], "user_id long")
    report = {r[0]: tuple(r[1:]) for r in erase_users(spark, stored, users, f"{stored}/first").collect()}
    outcomes = list(BODIES.values())
    assert report == {"ratings": (4, 1, 0, 3), "user_factors": (2, 1, 0, 1), "serve_requests": (1, 0, 0, 1),
                      "rating_docs": (14, outcomes.count("erased"), outcomes.count("unread"), outcomes.count("kept"))}
    kept = {r.body for r in spark.read.parquet(f"{stored}/first/rating_docs.parquet").collect()}
    assert kept == {body for body, outcome in BODIES.items() if outcome == "kept"}
    again = erase_users(spark, f"{stored}/first", users, f"{stored}/second").collect()
    assert all(r.n_erased == r.n_quarantined == 0 and r.n_before == r.n_after for r in again)
