"""Catalog cleaning and the document view of the catalog.

Cleaning order matters and is kept as the live job does it: drop rows without an id, remove null tag
elements, drop rows left without tags, and only then keep each item's latest crawl. An item whose newest
crawl lost its tags therefore keeps its newest *tagged* crawl.

Deduplication is an aggregation (``max_by`` over an ordering struct), not a window: the aggregation is
combined map-side, so an item crawled millions of times costs one partial row per map task instead of
one sorted group in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CRAWL_METADATA = ("spider_name", "created_time", "save_date")
LATEST_ORDER = ("save_date", "created_time")


def strip_null_tags(df: DataFrame, tags_col: str = "tags") -> DataFrame:
    """Remove null elements from the tag lists, keeping order and repeats; a null list stays null."""
    return df.withColumn(tags_col, F.filter(F.col(tags_col), lambda x: x.isNotNull()))


def has_tags(tags_col: str = "tags") -> Column:
    """True when the list holds at least one element (false for null and empty lists)."""
    return F.coalesce(F.size(F.col(tags_col)) > 0, F.lit(False))


def filter_tagged(df: DataFrame, tags_col: str = "tags") -> DataFrame:
    """Keep rows that carry at least one non-null tag, with the tag lists cleaned of nulls."""
    return strip_null_tags(df, tags_col).filter(has_tags(tags_col))


def _hashable(df: DataFrame, name: str) -> Column:
    """The column, or its sorted entries if it is a map, which Spark doesn't hash."""
    column = F.col(name)
    return F.array_sort(F.map_entries(column)) if isinstance(df.schema[name].dataType, T.MapType) else column


def latest_per_key(df: DataFrame, key: str | list[str] = "item_id", order_by: tuple[str, ...] = LATEST_ORDER) -> DataFrame:
    """One row per ``key``, a column or several: the greatest by ``order_by`` (nulls lowest), ties broken by a row hash.

    Every column is kept unchanged and in place; select the ones that are needed first, as the others would be read,
    hashed and shuffled too. Rows with a null key are treated as one group, so callers
    drop them first when they are not wanted.
    """
    cols = df.columns
    parts = []
    for i, name in enumerate(c for c in order_by if c in cols):
        parts.append(F.col(name).isNotNull().alias(f"_has{i}"))
        parts.append(F.col(name).alias(f"_val{i}"))
    parts.append(F.xxhash64(*[_hashable(df, c) for c in cols]).alias("_tie"))
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*parts))
    return df.groupBy(key).agg(best.alias("_row")).select("_row.*")


def dedupe_items(df: DataFrame, key: str = "item_id") -> DataFrame:
    """Latest crawl per item among rows with a non-null id, without any tag filter."""
    return latest_per_key(df.filter(F.col(key).isNotNull()), key)


def clean_catalog(df: DataFrame, key: str = "item_id", tags_col: str = "tags") -> DataFrame:
    """The clean catalog: non-null ids, null tags removed, tagged rows only, then the latest crawl per item."""
    tagged = filter_tagged(df.filter(F.col(key).isNotNull()), tags_col)
    return latest_per_key(tagged, key)


def to_documents(df: DataFrame, key: str = "item_id", id_col: str = "id",
                 drop: tuple[str, ...] = CRAWL_METADATA) -> DataFrame:
    """Index documents: ``item_id`` becomes ``id`` (first column), crawl metadata goes, the rest passes."""
    rest = [c for c in df.columns if c != key and c not in drop]
    return df.select(F.col(key).alias(id_col), *rest)


def limit_items(docs: DataFrame, n: int = 1000, id_col: str = "id") -> DataFrame:
    """The ``n`` documents with the smallest ids, for a trial run."""
    return docs.orderBy(F.col(id_col).asc()).limit(n)


def catalog_quality(raw: DataFrame, key: str = "item_id", tags_col: str = "tags") -> DataFrame:
    """What cleaning removes: null ids, untagged rows and superseded crawls, in one aggregation pass."""
    tagged = has_tags(tags_col)
    cleaned = strip_null_tags(raw.select(key, tags_col), tags_col)
    per_key = cleaned.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~tagged).alias("n_untagged"),
        F.max(tagged.cast("int")).alias("any_tagged"),
    )
    null_key = F.col(key).isNull()
    totals = per_key.agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(null_key, F.col("n"))), F.lit(0)).cast("bigint").alias("n_null_id"),
        F.coalesce(F.sum(F.when(~null_key, F.col("n_untagged"))), F.lit(0)).cast("bigint").alias("n_untagged"),
        F.count_if(~null_key & (F.col("any_tagged") == 1)).cast("bigint").alias("n_items"),
    )
    return totals.withColumn(
        "n_superseded", F.col("n_rows") - F.col("n_null_id") - F.col("n_untagged") - F.col("n_items")
    ).select(
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "n_null_id", "n_untagged", "n_items",
        F.coalesce("n_superseded", F.lit(0)).cast("bigint").alias("n_superseded"),
    )


def tag_vocabulary(clean: DataFrame, key: str = "item_id", tags_col: str = "tags") -> DataFrame:
    """Distinct tags with their occurrence count and the number of items holding them.

    One explode: an element counts towards ``n_items`` only at its first position in its list, so no
    distinct aggregate and no second pass are needed, and a tag on half of all items is combined map-side.
    """
    exploded = clean.select(key, tags_col, F.posexplode(F.col(tags_col)).alias("pos", "tag"))
    first_here = F.array_position(F.col(tags_col), F.col("tag")) == F.col("pos") + 1
    return exploded.groupBy("tag").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_occurrences"),
        F.count_if(first_here).cast("bigint").alias("n_items"),
    )


def unknown_tags(vocabulary: DataFrame, tag_vectors: DataFrame, word_col: str = "word") -> DataFrame:
    """Vocabulary tags that have no vector (they dilute item vectors)."""
    words = tag_vectors.select(F.col(word_col).alias("tag"))
    return vocabulary.join(words, "tag", "left_anti").select("tag", "n_items")


def live_items(df: DataFrame, key: str = "item_id", tags_col: str = "tags") -> DataFrame:
    """The ids of the clean catalog: every id that was crawled with tags at least once."""
    return filter_tagged(df.select(key, tags_col).filter(F.col(key).isNotNull()), tags_col).select(key).distinct()


def stale_documents(index_docs: DataFrame, live: DataFrame, key: str = "item_id", id_col: str = "id") -> DataFrame:
    """Published documents whose id is no longer among the ``live`` items."""
    live = live.select(F.col(key).alias(id_col))
    return index_docs.join(live, id_col, "left_anti").select(id_col, "title")


def item_history(raw: DataFrame, key: str = "item_id") -> DataFrame:
    """Each item's periods of unchanged title and tags: ``(item_id, valid_from, valid_to, title, tags, n_crawls)``.

    Crawls are in order of their fetch time; of several at the same time the one saved last counts. A period ends where
    the next one starts, and an item's last period is open. Rows without an id or a fetch time are left out. Copies and
    repeated fetches are combined before the shuffle.
    """
    rows = raw.filter(F.col(key).isNotNull() & F.col("created_time").isNotNull())
    latest = F.struct("save_date", F.xxhash64("title", "tags"))
    crawls = rows.groupBy(key, "created_time").agg(F.max_by(F.struct("title", "tags"), latest).alias("_content"))
    item = Window.partitionBy(key)
    in_order = item.orderBy("created_time")
    placed = crawls.select("*", F.lag("_content").over(in_order).alias("_before"), F.row_number().over(in_order).alias("_place"),
                           F.count(F.lit(1)).over(item).alias("_crawls"))
    starts = placed.filter(~F.col("_content").eqNullSafe(F.col("_before")))
    next_place = F.coalesce(F.lead("_place").over(in_order), F.col("_crawls") + 1)
    return starts.select(key, F.col("created_time").alias("valid_from"), F.lead("created_time").over(in_order).alias("valid_to"),
                         "_content.title", "_content.tags", (next_place - F.col("_place")).cast("bigint").alias("n_crawls"))
