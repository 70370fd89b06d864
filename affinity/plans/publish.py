"""Publishing jobs: related-item documents, the index upsert, its growth, JSON export and the digest.

The related-items job is the product's main job: clean the catalog, make documents, embed items from
tag vectors (saved, or trained in the same run), rank each item's nearest items exactly, render the
neighbour labels and upsert the documents into the versioned index. The batch is written once and
read back, so the expensive ranking runs a single time even though both the index write and the
caller use it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions import labels
from affinity.operators import catalog as cat
from affinity.operators import digest
from affinity.operators import similarity as sim
from affinity.operators.embedding import embed_items, fit_tag_model, tag_vectors_from_model
from affinity.plans.catalog import clean_videos, latest_save_date
from affinity.plans.similarity import unpack_labels
from affinity.plans.tables import read_table, read_videos
from affinity.session import new_run_dir, written
from affinity.sources import index as idx



def related_items_batch(docs: DataFrame, tag_vectors: DataFrame, k: int = 20, keep_unranked: bool = False) -> DataFrame:
    """Documents with ``sim``, their neighbours' labels in rank order.

    By default an item without neighbours (a zero vector, or a one-item catalog) is left out, as an
    inner join drops it; with ``keep_unranked`` it is kept with an empty list.
    """
    docs = written(docs, "documents")
    ranked = sim.top_k_similar(embed_items(docs, tag_vectors), k=k, decimals=4)
    lists = sim.neighbor_lists(ranked).select("id", labels.neighbor_labels("neighbors").alias("sim"))
    if keep_unranked:
        return docs.join(lists, "id", "left").withColumn("sim", F.coalesce("sim", F.array().cast("array<string>")))
    return docs.join(lists, "id", "inner")


def publish(batch: DataFrame, index_root: str, base_index: DataFrame | None) -> tuple[DataFrame, DataFrame, str]:
    """Write ``batch`` once, upsert it into the current index version and commit a new version.

    Returns ``(batch read back, previous index, new version path)``.
    """
    spark = batch.sparkSession
    batch_path = f"{index_root}/batches/{uuid.uuid4().hex}"
    batch.write.mode("errorifexists").parquet(batch_path)
    stored = spark.read.parquet(batch_path)
    previous, path = idx.update_version(
        spark, index_root, lambda current: stored if current is None else idx.upsert_documents(current, stored), base_index)
    return stored, previous, path


def _run_related_items(spark: SparkSession, data_dir: str, tag_vectors: DataFrame | None, k: int,
                       keep_unranked: bool, name: str, index_root: str | None = None) -> tuple[DataFrame, DataFrame, str]:
    docs = cat.to_documents(clean_videos(spark, data_dir))
    if tag_vectors is None:
        docs = written(docs, "documents")
        tag_vectors = tag_vectors_from_model(fit_tag_model(docs))
    batch = related_items_batch(docs, tag_vectors, k=k, keep_unranked=keep_unranked)
    root = index_root or f"{new_run_dir(spark, name)}/index"
    return publish(batch, root, read_table(spark, data_dir, "index_docs"))


def related_items_fixed_job(spark: SparkSession, data_dir: str, k: int = 20, index_root: str | None = None) -> DataFrame:
    """Publish documents with their ``k`` related items from the saved tag vectors; returns the batch."""
    batch, _, _ = _run_related_items(spark, data_dir, read_table(spark, data_dir, "tag_vectors"), k, False,
                                     "related-items-fixed", index_root)
    return batch


def related_items_job(spark: SparkSession, data_dir: str, k: int = 20, index_root: str | None = None) -> DataFrame:
    """The live job: train tag vectors on the clean catalog with a fixed seed, then publish as above."""
    batch, _, _ = _run_related_items(spark, data_dir, None, k, False, "related-items", index_root)
    return batch


def related_items_all_documents(spark: SparkSession, data_dir: str, k: int = 20, index_root: str | None = None) -> DataFrame:
    """Publish every clean item's document, an empty ``sim`` for items without neighbours."""
    batch, _, _ = _run_related_items(spark, data_dir, read_table(spark, data_dir, "tag_vectors"), k, True,
                                     "related-items-all", index_root)
    return batch


def publish_changes(videos: DataFrame, tag_vectors: DataFrame, index_root: str, k: int = 20) -> DataFrame:
    """Publish the related items of a crawled catalog, upserting only documents that the index lacks or holds otherwise.

    Returns these documents with ``change``, ``new`` or ``changed``. The index is then the same as after an upsert of the
    whole batch. If another writer commits first, the changes are found again.
    """
    spark = videos.sparkSession
    batch = written(related_items_batch(cat.to_documents(cat.clean_catalog(videos)), tag_vectors, k=k), "documents-with-neighbors")
    changes = []

    def upsert(current: DataFrame | None) -> DataFrame:
        changes.append(written(idx.changed_documents(current, batch), "changed-documents"))
        documents = changes[-1].drop("change")
        return documents if current is None else idx.upsert_documents(current, documents)

    idx.update_version(spark, index_root, upsert)
    return changes[-1]


def index_upsert(spark: SparkSession, data_dir: str, index_root: str | None = None) -> DataFrame:
    """Upsert the clean documents (without neighbours) into the index; returns the new index version."""
    docs = cat.to_documents(clean_videos(spark, data_dir))
    root = index_root or f"{new_run_dir(spark, 'index-upsert')}/index"
    _, _, path = publish(docs, root, read_table(spark, data_dir, "index_docs"))
    return spark.read.parquet(path)


def index_prune_job(spark: SparkSession, data_dir: str, index_root: str | None = None) -> DataFrame:
    """Drop documents whose item has left the clean catalog, and labels that lead nowhere, as a new index version."""
    root = index_root or f"{new_run_dir(spark, 'index-prune')}/index"
    live = cat.live_items(read_videos(spark, data_dir)).withColumnRenamed("item_id", "id")
    _, path = idx.update_version(spark, root, lambda current: idx.prune_documents(current, live, labels.label_neighbor_id),
                                 read_table(spark, data_dir, "index_docs"))
    return spark.read.parquet(path)


def compact_index(spark: SparkSession, index_root: str, base_index: DataFrame | None = None) -> DataFrame:
    """Fold the batches that streams have committed to an index's log into one new version; returns the index.

    Every run adds a row to ``<index_root>/folds``: when it ran, and how many batches and files it folded.
    """
    folded = idx.fold_batches(spark, index_root, base_index)
    report = spark.range(1).select(F.current_timestamp().alias("folded_at"), F.lit(folded.batches).alias("batches"), F.lit(folded.files).alias("files"))
    report.write.mode("append").parquet(f"{index_root}/folds")
    return idx.read_version(spark, index_root, base_index)


def index_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index documents before and after upserting the clean documents, and the growth."""
    docs = cat.live_items(read_videos(spark, data_dir)).withColumnRenamed("item_id", "id")
    return idx.index_growth(read_table(spark, data_dir, "index_docs"), docs)


def index_json_export(spark: SparkSession, data_dir: str, num_files: int = 6, out_dir: str | None = None) -> DataFrame:
    """Every index document as one JSON document per line in ``num_files`` files; returns ``(id, json)``."""
    path = out_dir or f"{new_run_dir(spark, 'index-export')}/documents"
    return idx.export_documents(read_table(spark, data_dir, "index_docs"), path, num_files=num_files)


def neighbor_sets_churn(old_docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """``(id, n_kept, n_added, n_dropped)`` between the stored and new neighbour sets of shared ids."""
    both = old_docs.select("id").join(new_docs.select("id"), "id", "left_semi").distinct()
    old = unpack_labels(old_docs).select("id", "neighbor_id").distinct().withColumn("_o", F.lit(1))
    new = unpack_labels(new_docs).select("id", "neighbor_id").distinct().withColumn("_n", F.lit(1))
    pairs = old.join(new, ["id", "neighbor_id"], "full_outer")
    o, n = F.col("_o").isNotNull(), F.col("_n").isNotNull()
    counts = pairs.groupBy("id").agg(
        F.count_if(o & n).cast("int").alias("n_kept"),
        F.count_if(n & ~o).cast("int").alias("n_added"),
        F.count_if(o & ~n).cast("int").alias("n_dropped"),
    )
    zero = F.lit(0).cast("int")
    return both.join(counts, "id", "left").select(
        "id", F.coalesce("n_kept", zero).alias("n_kept"), F.coalesce("n_added", zero).alias("n_added"),
        F.coalesce("n_dropped", zero).alias("n_dropped"))


def neighbor_churn(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """How each published item's neighbours change with the newly computed lists."""
    docs = cat.to_documents(clean_videos(spark, data_dir, "tags"))
    batch = written(related_items_batch(docs, read_table(spark, data_dir, "tag_vectors"), k=k), "neighbors")
    return neighbor_sets_churn(read_table(spark, data_dir, "index_docs"), batch)


def daily_digest_job(spark: SparkSession, data_dir: str, run_date=None, elapsed_minutes: int | None = None,
                     base_url: str = digest.DEFAULT_BASE_URL, templates: dict | None = None,
                     index_root: str | None = None) -> DataFrame:
    """Publish related items, then report growth and the day's trending items as two chat payloads.

    ``run_date`` defaults to the latest save date in the clean catalog; ``elapsed_minutes`` defaults to
    the publish time measured in whole minutes.
    """
    started = time.monotonic()
    batch, previous, path = _run_related_items(spark, data_dir, read_table(spark, data_dir, "tag_vectors"), 20,
                                               False, "daily-digest", index_root)
    if elapsed_minutes is None:
        elapsed_minutes = int((time.monotonic() - started) // 60)
    growth = idx.index_growth(previous, batch)
    clean = clean_videos(spark, data_dir, "title", "watch")
    day = run_date if run_date is not None else latest_save_date(spark, data_dir)
    top = digest.trending(clean, day)
    return digest.digest_messages(growth, top, elapsed_minutes, base_url, templates)
