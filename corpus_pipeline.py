"""Documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the rows that it keeps with the columns of ``documents``;
the last returns the packed pieces. ``run`` writes every stage's result to the shared work folder and hands it to
the next one, so a stage never repeats the work of those before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm import exact_dedup, packing, quality_net, repetition, simhash
from affinity.llm.labels import labelled_sample
from affinity.llm.queries import GOOD_FROM, vocabulary
from affinity.session import written


def _chosen(docs: DataFrame, choose: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``choose`` leaves, whatever its columns are called.

    ``choose`` sees the columns under neutral names, which no column of its own can replace, and the text's name.
    """
    neutral = [f"_{i}" for i in range(len(docs.columns))]
    return choose(docs.toDF(*neutral), neutral[docs.columns.index("text")]).select(*neutral).toDF(*docs.columns)


def drop_repetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are very short or repeat themselves too much."""
    return _chosen(docs, lambda rows, text: repetition.apply_rules(rows, text).filter("kept"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that the network takes for junk. It learns from all labelled documents, junk included."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    net = quality_net.fit_quality(labelled_sample(documents, labels, "quality", quality_net.MAX_TRAINING_TEXTS))
    return _chosen(docs, lambda rows, text: quality_net.score_quality(rows, net, text).filter(F.col("score") >= GOOD_FROM))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id."""
    return exact_dedup.distinct_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    # Ids may repeat; together with its text's hash each names one row, as every text occurs once by now.
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    groups = simhash.near_duplicates(docs.select(key.alias("key"), "text"), key="key")
    dropped = written(groups.filter("key <> component_id").select("key.*"), "near-copies")
    return docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("hash")), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the remaining texts and pack them into training sequences."""
    return packing.pack_texts(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_repetitive),
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder: one row per packed piece."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
