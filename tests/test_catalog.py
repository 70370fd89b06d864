import datetime as dt

import pytest
from pyspark.sql import functions as F

from affinity.operators import catalog as cat
from affinity.sources.catalog import SchemaError, check_catalog

SCHEMA = ("item_id string, title string, tags array<string>, watch bigint, save_date date, "
          "spider_name string, created_time timestamp, extra string")


def day(n):
    return dt.date(2026, 12, n)


def ts(n, h=0):
    return dt.datetime(2026, 12, n, h)


def rows():
    return [
        # x: day 2 is the latest tagged crawl, day 3 lost its tags.
        ("x", "X1", ["a"], 10, day(1), "s1", ts(1), "e1"),
        ("x", "X2", ["b"], 20, day(2), "s1", ts(2), "e2"),
        ("x", "X3", [], 30, day(3), "s1", ts(3), "e3"),
        # y: null tag elements are removed, repeats kept; a null save_date ranks lowest.
        ("y", "Y1", [None, "a", "a"], 5, day(2), "s2", ts(2), None),
        ("y", "Y0", ["c"], 99, None, "s2", ts(5), None),
        # z: same day, the later fetch time wins.
        ("z", "Z1", ["c"], 1, day(2), "s1", ts(2, 1), None),
        ("z", "Z2", ["d"], 2, day(2), "s1", ts(2, 5), None),
        # ids compare exactly.
        ("z ", "Z3", ["e"], 3, day(2), "s1", ts(2), None),
        (None, "N", ["a"], 1, day(2), "s1", ts(2), None),
        ("u", "U", None, 1, day(2), "s1", ts(2), None),
    ]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(rows(), SCHEMA)


def test_clean_keeps_latest_tagged_crawl(raw):
    clean = {r.item_id: r for r in cat.clean_catalog(raw).collect()}
    assert set(clean) == {"x", "y", "z", "z "}
    assert clean["x"].title == "X2"
    assert clean["y"].title == "Y1" and clean["y"].tags == ["a", "a"]
    assert clean["z"].title == "Z2"
    assert clean["x"].extra == "e2"  # unknown columns pass through


def test_dedupe_without_tag_filter(raw):
    latest = {r.item_id: r.title for r in cat.dedupe_items(raw).collect()}
    assert latest["x"] == "X3" and latest["y"] == "Y1" and None not in latest


def test_quality_counts(raw):
    q = cat.catalog_quality(raw).first()
    assert (q.n_rows, q.n_null_id, q.n_untagged, q.n_items) == (10, 1, 2, 4)
    assert q.n_superseded == 10 - 1 - 2 - 4


def test_vocabulary_counts_repeats_and_items(raw):
    vocab = {r.tag: (r.n_occurrences, r.n_items) for r in cat.tag_vocabulary(cat.clean_catalog(raw)).collect()}
    assert vocab == {"a": (2, 1), "b": (1, 1), "d": (1, 1), "e": (1, 1)}


def test_documents_drop_crawl_metadata(raw):
    docs = cat.to_documents(cat.clean_catalog(raw))
    assert docs.columns == ["id", "title", "tags", "watch", "extra"]
    assert cat.limit_items(docs, 2).select("id").collect()[0].id == "x"


def test_schema_check_rejects_missing_or_mistyped(spark):
    good = spark.createDataFrame([], SCHEMA)
    check_catalog(good)
    with pytest.raises(SchemaError):
        check_catalog(good.drop("tags"))
    with pytest.raises(SchemaError):
        check_catalog(good.withColumn("watch", F.col("watch").cast("string")))


def test_history_has_one_row_per_unchanged_period(spark):
    at, saved = ts, day(9)
    rows = [("v", "A", ["x"], at(1), saved), ("v", "A", ["x"], at(2), None), ("v", "B", ["x"], at(3), saved), ("v", "A", ["x"], at(4), saved),
            ("v", "late", ["x"], at(4), None), ("v", "A", ["x"], at(4), saved), ("v", "no time", ["x"], None, saved), (None, "A", ["x"], at(1), saved),
            ("w", None, None, at(1), saved), ("w", None, [], at(2), saved), ("w", None, [None], at(3), saved), ("w", None, [None], at(5), saved)]
    videos = spark.createDataFrame(rows, "item_id string, title string, tags array<string>, created_time timestamp, save_date date")
    got = sorted((tuple(r) for r in cat.item_history(videos).collect()), key=lambda r: r[:2])
    assert got == [("v", at(1), at(3), "A", ["x"], 2), ("v", at(3), at(4), "B", ["x"], 1), ("v", at(4), None, "A", ["x"], 1),
                   ("w", at(1), at(2), None, None, 1), ("w", at(2), at(3), None, [], 1), ("w", at(3), None, None, [None], 2)]
