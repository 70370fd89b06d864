"""Structured Streaming jobs. Each runs a stream to the end of its available input and returns the result.

Every job keeps its checkpoint and outputs under one ``root`` folder; calling it again with the same
``root`` resumes from the checkpoint. The catalog streams clean crawled rows with the batch definition of
the clean catalog: as a streaming aggregation it keeps each item's latest tagged crawl in Spark's state
store, and a late, older crawl can't replace a newer one. For a large catalog use the RocksDB state store.
Each micro-batch writes only the items that it changed, to the log of a versioned table, which is folded now and then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import catalog as cat
from affinity.operators import digest
from affinity.operators import factors as fx
from affinity.operators.joins import broadcast_if_bounded
from affinity.session import written
from affinity.sources import index as idx
from affinity.sources import ratings as rs
from affinity.streaming.log import append_batch, latest_rows, run_to_end


def _upsert_stream(rows: DataFrame, table: str, base: DataFrame, key: str, checkpoint: str) -> DataFrame:
    """Upsert each micro-batch of ``rows`` into a versioned table; returns the table.

    A repeated micro-batch has the same id and is found in the table's log, so it isn't added again.
    """
    spark = rows.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        idx.append_batch(batch, table, f"{checkpoint}/{batch_id}")
        idx.fold_batches(spark, table, base, key, at_least=idx.FOLD_BATCHES)

    run_to_end(rows, sink, checkpoint, "update")
    return idx.read_version(spark, table, base, key)


def stream_latest_catalog(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Keep the clean catalog current: one row per item, its latest tagged crawl."""
    clean = cat.clean_catalog(source)
    return _upsert_stream(clean, f"{root}/catalog", spark.createDataFrame([], clean.schema), "item_id", f"{root}/checkpoint")


def stream_trending(spark: SparkSession, source: DataFrame, root: str, n: int = 3) -> DataFrame:
    """Each save date's top ``n`` most-watched clean items; a newer crawl moves its item to another day."""
    needed = source.select("item_id", "title", "tags", "watch", *cat.LATEST_ORDER)
    return digest.trending_by_day(stream_latest_catalog(spark, needed, root), n)


def stream_tag_vocabulary(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Tag counts of the clean catalog; a newer crawl replaces the old one's tags."""
    needed = source.select("item_id", "tags", *cat.LATEST_ORDER)
    return cat.tag_vocabulary(stream_latest_catalog(spark, needed, root))


def stream_index_upsert(spark: SparkSession, source: DataFrame, base_index: DataFrame, root: str) -> DataFrame:
    """Upsert clean documents into the index as crawled rows arrive; readers see every batch once it is committed."""
    return _upsert_stream(cat.to_documents(cat.clean_catalog(source)), f"{root}/index", base_index, "id", f"{root}/checkpoint")


def stream_rating_docs(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Typed ratings from documents as they arrive; ``<root>/documents`` holds the invalid ones too, with a reason."""
    tagged = rs.tag_rating_documents(source)
    query = (tagged.writeStream.format("parquet").option("path", f"{root}/documents")
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    valid, _ = rs.split_rating_documents(spark.read.schema(tagged.schema).parquet(f"{root}/documents"))
    return valid


def stream_rating_error(spark: SparkSession, source: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                        root: str) -> DataFrame:
    """Daily RMSE of the saved model as ratings arrive; late rows count in their own UTC day.

    Per-day counts and squared-error sums live in the state store of a streaming aggregation without a
    watermark, so no day is ever closed.
    """
    preds = fx.predict_with_factors(source, user_factors, item_factors)
    day = F.date_from_unix_date(F.floor(F.unix_micros("rated_at") / F.lit(86_400_000_000)).cast("int"))
    err = F.col("prediction").cast("double") - F.col("rating").cast("double")
    per_day = (preds.filter(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
               .select(day.alias("day"), (err * err).alias("se"))
               .groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.sum("se").alias("sse")))
    log = f"{root}/days"
    run_to_end(per_day, lambda batch, batch_id: append_batch(batch, batch_id, log), f"{root}/checkpoint", "update")
    return latest_rows(spark, log, per_day.schema, "day").select("day", "n", F.sqrt(F.col("sse") / F.col("n")).alias("rmse"))


def stream_serve_requests(spark: SparkSession, source: DataFrame, ratings: DataFrame, user_factors: DataFrame,
                          item_factors: DataFrame, titles: DataFrame, root: str, k: int = 5) -> DataFrame:
    """Answer each request with its user's ``k`` best titles; unknown users get no answer.

    The users who can be served and the titles are prepared once, before the stream starts. Each micro-batch
    then ranks only the users it contains.
    """
    rated = ratings.select(F.col("user_id").alias("id")).distinct()
    servable = written(user_factors.join(rated, "id", "left_semi"), "servable-users")
    named = written(titles.select("item_id", "title"), "titles")
    log = f"{root}/answers"

    def sink(batch: DataFrame, batch_id: int) -> None:
        requests = written(batch.select("request_id", "user_id"), "requests")
        users = requests.select(F.col("user_id").alias("id")).distinct()
        ranked = fx.top_items_for(servable.join(broadcast_if_bounded(users), "id", "left_semi"), item_factors, k)
        label = F.coalesce(F.col("title"), F.col("item_id").cast("string"))
        lists = (ranked.join(named, "item_id", "left")
                 .groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("rank", label.alias("t")))).alias("_l"))
                 .select("user_id", F.array_join(F.transform("_l", lambda x: x["t"]), ",").alias("titles")))
        append_batch(requests.join(lists, "user_id").select("request_id", "user_id", "titles"), batch_id, log)

    run_to_end(source, sink, f"{root}/checkpoint")
    schema = source.select("request_id", "user_id", F.lit("").alias("titles")).schema
    return latest_rows(spark, log, schema, "request_id")
