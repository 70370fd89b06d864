"""Labelled texts for fitting classifiers, and the part of the labels that is kept out of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT_FOLD = 2
#: Longer texts are left out of a training sample, which has to fit in the memory of one process.
MAX_TRAINING_BYTES = 100_000


def held_out(key: Column) -> Column:
    """Whether a row belongs to the quarter of all rows that no classifier learns from; false for a null key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_texts: int, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """At most ``max_texts`` labelled texts outside the held-out part, always the same ones: ``text`` and the label."""
    known = labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull() & ~held_out(F.col(key)))
    chosen = known.select(F.col(key).alias("_key"), F.col(label)).orderBy(F.xxhash64("_key"), "_key", label).limit(max_texts)
    return (documents.select(key, text).filter(F.octet_length(text) <= MAX_TRAINING_BYTES)
            .join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(text, label).limit(max_texts))
