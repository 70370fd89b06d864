"""The operators applied to a data folder: each function takes ``(spark, data_dir)`` and returns one table.

The folder holds ``documents`` (doc_id, text, source, ...), ``pages`` (page_id, url, html) and ``labels`` (doc_id,
quality, toxic) as ``<name>.parquet``. Vocabularies come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm import bpe, exact_dedup, packing, quality_net, repetition, shared_passages, sharding, simhash, site_style, token_alignment, toxicity, url_templates, whitening
from affinity.llm.labels import held_out, labelled_sample
from affinity.session import written

TOXIC_FROM = 0.3
GOOD_FROM = 0.7
ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    return bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text to token ids and back; digests of both show whether the ids and the texts are exact."""
    definition = vocabulary("byte_bpe_50k.json")
    encoded = bpe.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), definition).drop("text")
    decoded = bpe.decode_ids(encoded, definition)
    listed = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return site_style.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document repeats itself, and whether it stays."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return repetition.apply_rules(documents).drop("text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, placed in as few training sequences as possible."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack_texts(documents, vocabulary("word_bpe_49k.json"))


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place in it; all shards have the same mixture of sources."""
    content = F.coalesce(F.col("text"), F.lit(""))
    documents = _table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"))
    return sharding.interleave(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, from a classifier fitted to labels outside the held-out part."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(labelled_sample(documents, _table(spark, data_dir, "labels"), "toxic", toxicity.MAX_TRAINING_TEXTS))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one with the same text that stays."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_dedup.mark_duplicates(documents).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the labels of the URLs that share its path template.

    A page's path ends in the number of the document that it shows; that document's quality label is the URL's.
    """
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(url_templates.url_path(F.col("url")), r"([0-9]{1,18})[^0-9]*$", 1)
    quality = _table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("_doc")).agg((F.max("quality") == 1).alias("good"))
    labelled = pages.withColumn("_number", number.try_cast("long"))
    labelled = labelled.join(quality, F.col("_number") == F.col("_doc"), "left").select("page_id", "url", "good")
    return url_templates.judge_urls(labelled, ALLOWED_URLS, BLOCKED_URLS, good="good").select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good, from a network fitted to labels outside the held-out part."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    net = quality_net.fit_quality(labelled_sample(documents, _table(spark, data_dir, "labels"), "quality", quality_net.MAX_TRAINING_TEXTS))
    return quality_net.score_quality(documents, net).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document that its near-duplicates lead to."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicates(documents).select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages that also occur elsewhere, and a digest of the others."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return shared_passages.remove_repeated(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding's strongest components, uncorrelated and of unit variance.

    Entries are first put on a grid of 1/64, as whole numbers, so that sums over the table are exact.
    """
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("long") + 1_000_000)
    vectors = whitening.usable_vectors(_table(spark, data_dir, "embeddings"), "embedding").select("vec_id", grid.alias("vector"))
    whitener = whitening.fit_whitening(vectors)
    error = whitening.identity_error(vectors, whitener)
    explained = F.array(*map(F.lit, whitener.explained.tolist())).cast("array<double>")
    return whitening.whiten(vectors, whitener).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(whitener.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens of every document correspond, and how usual its links are in the whole corpus."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    aligned = written(token_alignment.align_texts(documents, vocabulary("byte_bpe_50k.json"), model).select(
        "doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "linked", "times"), "alignments")
    return token_alignment.add_link_counts(aligned, len(token_alignment.piece_model(model).pieces.lengths)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
