"""Catalog jobs over a data folder: reading, cleaning, documents, trending and the tag vocabulary.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir`` holds the input tables
as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import catalog as cat
from affinity.operators import digest
from affinity.operators import reports
from affinity.plans.tables import read_table, read_videos


def catalog_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog row and column as stored, after checking the columns the jobs need."""
    return read_videos(spark, data_dir)


def clean_videos(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The clean catalog: one row per item, its latest tagged crawl.

    With ``columns`` only these, the id, the tags and the crawl's times are read and shuffled.
    """
    videos = read_videos(spark, data_dir)
    if columns:
        wanted = {"item_id", "tags", *cat.LATEST_ORDER, *columns}
        videos = videos.select(*[c for c in videos.columns if c in wanted])
    return cat.clean_catalog(videos)


def catalog_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of what cleaning removes: null ids, untagged rows and superseded crawls."""
    return cat.catalog_quality(read_videos(spark, data_dir))


def tagged_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows with at least one non-null tag, tag lists cleaned of nulls."""
    return cat.filter_tagged(read_videos(spark, data_dir))


def dedupe_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's latest crawl, without the tag filter."""
    return cat.dedupe_items(read_videos(spark, data_dir))


def catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalog used by every downstream job."""
    return clean_videos(spark, data_dir)


def item_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index documents keyed by ``id``, without crawl metadata."""
    return cat.to_documents(clean_videos(spark, data_dir))


def trial_items(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The ``n`` documents with the smallest ids, for a trial run."""
    return cat.limit_items(item_documents(spark, data_dir), n)


def latest_save_date(spark: SparkSession, data_dir: str):
    """The most recent save date in the clean catalog: the day a daily run would report on.

    An item's latest tagged crawl stays in the clean catalog, so the latest of all tagged crawls does; no need to clean.
    """
    tagged = cat.filter_tagged(read_videos(spark, data_dir).select("item_id", "tags", "save_date")).filter("item_id is not null")
    return tagged.agg(F.max("save_date")).first()[0]


def trending(spark: SparkSession, data_dir: str, run_date=None, n: int = 3) -> DataFrame:
    """The day's ``n`` most-watched clean items; ``run_date`` defaults to the latest save date."""
    clean = clean_videos(spark, data_dir, "title", "watch")
    day = run_date if run_date is not None else latest_save_date(spark, data_dir)
    return digest.trending(clean, day, n)


def trending_window(spark: SparkSession, data_dir: str, run_date=None, days: int = 7, n: int = 3) -> DataFrame:
    """The ``n`` most-watched clean items over the latest ``days`` save dates, for a weekly digest."""
    return digest.trending_window(clean_videos(spark, data_dir, "title", "watch"), run_date, days, n)


def trending_by_day(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The top ``n`` most-watched clean items of every save date."""
    return digest.trending_by_day(clean_videos(spark, data_dir, "title", "watch"), n)


def stale_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published documents whose item has left the clean catalog."""
    return cat.stale_documents(read_table(spark, data_dir, "index_docs"), cat.live_items(read_videos(spark, data_dir)))


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clean-catalog tags with occurrence and item counts."""
    return cat.tag_vocabulary(clean_videos(spark, data_dir, "tags"))


def unknown_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-catalog tags that have no saved tag vector."""
    return cat.unknown_tags(tag_vocabulary(spark, data_dir), read_table(spark, data_dir, "tag_vectors"))


def watch_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each item's view count grew between its first and latest crawl."""
    return reports.watch_growth(read_videos(spark, data_dir))


def crawl_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per spider by days between fetch and save, to size how late a stream must accept rows."""
    return reports.crawl_lateness(read_videos(spark, data_dir))


def catalog_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item's history: one row per period in which its title and tags stayed the same."""
    return cat.item_history(read_videos(spark, data_dir))
