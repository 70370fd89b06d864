"""Exact duplicates, found by comparing full texts without bringing all copies of one text together.

Equal texts are merged three times: by each task among its own rows (Spark's partial aggregation), then among
the tasks of one salt, then among salts. Every merge groups by the text itself beside its digest. A text with
any number of copies therefore reaches a single task at most once per salt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.llm.arrow import drop_clashing
from affinity.session import written

SALTS = 16
OUTPUTS = ("keep_id", "group_size", "kept", "text_sha256")


def text_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def text_groups(df: DataFrame, key: str = "doc_id", text: str = "text", digest: Callable[[Column], Column] = text_digest,
                salts: int = SALTS) -> DataFrame:
    """One row per distinct text: ``digest``, ``content``, ``keep_id`` (its largest key) and ``group_size``."""
    content = F.coalesce(F.col(text), F.lit(""))
    rows = df.select(F.col(key).alias("keep_id"), content.alias("content"), digest(content).alias("digest"),
                     F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"))
    merged = rows.groupBy("salt", "digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return merged.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def distinct_texts(df: DataFrame, key: str = "doc_id", text: str = "text", salts: int = SALTS) -> DataFrame:
    """One whole row of ``df`` per distinct text, the one with the largest key, merged like :func:`text_groups`.

    Null counts as empty. Of rows that repeat text and key, one stays.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    others = F.struct(F.col(text).isNull().alias("_blank"), *(F.col(f"`{c}`") for c in df.columns if c != text))
    rows = df.select(F.struct(F.col(key)).alias("order"), others.alias("row"), content.alias("content"),
                     text_digest(content).alias("digest"), F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"))
    for level in (["salt", "digest", "content"], ["digest", "content"]):
        rows = rows.groupBy(*level).agg(F.max_by("row", "order").alias("row"), F.max("order").alias("order"))
    stored = F.when(~F.col("row._blank"), F.col("content"))
    return rows.select(*(stored.alias(c) if c == text else F.col("row")[c].alias(c) for c in df.columns))


def mark_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text",
                    digest: Callable[[Column], Column] = text_digest, salts: int = SALTS) -> DataFrame:
    """Add to every row ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of its text.

    Texts are equal when identical without any change; null counts as empty. Of equal texts the row with the
    largest key stays; null keys are the smallest. Rows that repeat both text and key count one by one and are
    all marked alike. Columns named like an output are replaced; an empty table gives an empty table.

    Rows find their group by digest. Should two different texts share a digest, their rows are matched by the
    text as well, so the result doesn't rest on the digest.
    """
    groups = text_groups(df, key, text, digest, salts)
    per_digest = written(groups.groupBy("digest").agg(
        F.count(F.lit(1)).alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")), "digests")
    content = F.coalesce(F.col(text), F.lit(""))
    rows = drop_clashing(df, OUTPUTS).withColumn("_digest", digest(content)).withColumn("_sha256", text_digest(content))
    carried = [F.col(f"`{c}`") for c in rows.columns if c not in ("_digest", "_sha256")]

    def marked(joined: DataFrame) -> DataFrame:
        return joined.select(*carried, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"),
                             F.col("_sha256").alias("text_sha256"))

    alone = per_digest.filter("texts = 1").select(F.col("digest").alias("_key"), "keep_id", "group_size")
    result = marked(rows.join(alone, F.col("_digest") == F.col("_key")))
    shared = per_digest.filter("texts > 1").select("digest")
    if shared.isEmpty():
        return result
    clashing = written(groups.join(shared, "digest", "left_semi"), "clashing").select(
        F.col("digest").alias("_key"), F.col("content").alias("_content"), "keep_id", "group_size")
    return result.unionByName(marked(rows.join(clashing, (F.col("_digest") == F.col("_key")) & (content == F.col("_content")))))
