"""Jobs called twice in one session see rows that arrived in between, and leave nothing cached."""

import datetime as dt

import pytest

from affinity.operators import catalog as cat
from affinity.plans import catalog, publish, ratings
from affinity.sources import ratings as rs

VIDEOS = ("item_id string, title string, tags array<string>, watch long, save_date date, spider_name string, "
          "created_time timestamp, description string")


def add_videos(spark, folder, *items):
    # Made-up crawls, one part file for each call.
    rows = [(i, i, ["x"], 1, dt.date(2026, 12, 1), "s", dt.datetime(2026, 12, 1), "long text") for i in items]
    spark.createDataFrame(rows, VIDEOS).coalesce(1).write.mode("append").parquet(f"{folder}/videos.parquet")


def test_related_items_publish_new_crawls(spark, scratch):
    spark.createDataFrame([("x", [1.0, 0.5])], "word string, vector array<float>").write.parquet(f"{scratch}/tag_vectors.parquet")
    spark.createDataFrame([], "id string, title string, sim array<string>").write.parquet(f"{scratch}/index_docs.parquet")
    cached = set(spark.sparkContext._jsc.getPersistentRDDs())
    add_videos(spark, scratch, "a", "b")
    assert publish.related_items_fixed_job(spark, scratch).count() == 2
    add_videos(spark, scratch, "c")
    assert publish.related_items_fixed_job(spark, scratch).count() == 3
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached


def test_rankings_and_ingest_see_new_rows(spark, scratch):
    def add(user):
        spark.createDataFrame([(user, [1.0, 2.0])], "id long, features array<float>").write.mode("append").parquet(f"{scratch}/user_factors.parquet")
        body = f'{{"userId":{user},"movieId":7,"rating":4}}'
        spark.createDataFrame([(str(user), body)], "doc_id string, body string").write.mode("append").parquet(f"{scratch}/rating_docs.parquet")

    spark.createDataFrame([(7, [0.5, 0.5])], "id long, features array<float>").write.parquet(f"{scratch}/item_factors.parquet")
    for n in (1, 2):
        add(n)
        assert ratings.top_items_per_user(spark, scratch).count() == n
        assert ratings.rating_docs_ingest(spark, scratch).count() == n


def test_vocabulary_does_not_read_descriptions(spark, scratch):
    add_videos(spark, scratch, "a")
    plan = catalog.tag_vocabulary(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "tags" in plan and "description" not in plan


def test_documents_carry_map_columns(spark):
    rows = [("a", ["x"], {"k": 1}, dt.date(2026, 12, 1)), ("a", ["x"], {"k": 2}, dt.date(2026, 12, 2))]
    docs = cat.to_documents(cat.clean_catalog(spark.createDataFrame(rows, "item_id string, tags array<string>, extra map<string,int>, save_date date")))
    assert [r["extra"] for r in docs.collect()] == [{"k": 2}]


@pytest.mark.parametrize("body, reason", [
    ('{"userId":1,"movieId":2,"rating":4}', None), (' {"rating":3.5,"movieId":2,"userId":1}\n', None),
    ('{"userId":1,"movieId":2,"rating":"NaN"}', "wrong_type"), ('{"userId":1,"movieId":2,"rating":4} junk', "unparsable"),
    ('{"userId":1,"movieId":2,"rating":4}{}', "unparsable"), ('{"userId":1,"movieId":2,"rating":4},{}', "unparsable"),
    ('{"userId":1,"movieId":2}', "missing_field"), ('{"userId":"1","movieId":2,"rating":4}', "wrong_type"), (None, "unparsable")])
def test_only_single_typed_objects_are_ratings(spark, body, reason):
    # Made-up bodies, some broken on purpose.
    row = rs.tag_rating_documents(spark.createDataFrame([("d", body)], "doc_id string, body string")).first()
    assert row["reason"] == reason and (row["user_id"] == 1) == (reason is None)
