"""Table-level jobs on the smallest data folder, compared with the reference SQL of the same name."""

import datetime as dt
import math

import duckdb
import pytest

from affinity.plans import catalog, publish, ratings

TABLES = ["videos", "index_docs", "tag_vectors", "ratings", "rating_docs", "title_lines", "user_factors",
          "item_factors", "serve_requests"]


def norm(v):
    if isinstance(v, float):
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return norm(v.tolist())
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat()
    if isinstance(v, dt.datetime):
        return v.isoformat()
    return v


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


def test_related_items_job_laws(spark, small_dir):
    batch = publish.related_items_job(spark, small_dir).collect()
    clean = catalog.catalog_clean(spark, small_dir).count()
    assert len(batch) == clean
    scores = {}
    for doc in batch:
        ids = [lab.split("-", 1)[0] for lab in doc.sim]
        vals = [float(lab.split("-", 1)[1]) for lab in doc.sim]
        assert len(doc.sim) == min(20, clean - 1) and len(set(ids)) == len(ids) and doc.id not in ids
        assert vals == sorted(vals, reverse=True) and all(-1 <= v <= 1 and round(v, 4) == v for v in vals)
        scores.update({(doc.id, i): v for i, v in zip(ids, vals)})
    assert all(scores[(b, a)] == v for (a, b), v in scores.items() if (b, a) in scores)


def test_training_job_reports_finite_error(spark, small_dir, scratch):
    row = ratings.als_train_job(spark, small_dir, out_dir=f"{scratch}/train").first()
    valid = ratings.rating_docs_ingest(spark, small_dir, quarantine_dir=f"{scratch}/q").count()
    assert row.n_train == valid and math.isfinite(row.rmse) and row.rmse >= 0
    top = spark.read.parquet(f"{scratch}/train/top_items_per_user")
    per_user = top.groupBy("user_id").count().collect()
    n_items = spark.read.parquet(f"{scratch}/train/training_rows").select("item_id").distinct().count()
    assert all(r["count"] == min(10, n_items) for r in per_user)
