"""Tag embeddings: train a Word2Vec tag model and embed items as the mean of their tag vectors.

Mean pooling divides the sum of an item's tag vectors by its full tag count, so repeated tags count
twice and tags without a vector dilute the mean, exactly as Word2Vec's own transform does. With a
vocabulary of checked size it is one narrow Arrow stage per partition; otherwise a join and a
map-side-combined aggregation.
"""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions.vectors import as_double_array
from affinity.operators.joins import BROADCAST_BUDGET_BYTES, measured_bytes

#: MLlib trains one copy of the model in each partition and adds up what they learn, so another number learns other vectors.
TRAINING_PARTITIONS = 8


def fit_tag_model(docs: DataFrame, tags_col: str = "tags", order_col: str = "id", vector_size: int = 300,
                  max_iter: int = 5, min_count: int = 1, window_size: int = 5, step_size: float = 0.025,
                  seed: int = 42, num_partitions: int = TRAINING_PARTITIONS):
    """Train Word2Vec with each tag list as one sentence, in ``order_col`` order, with a fixed seed.

    Word2Vec's result depends on the order of the sentences and on how many partitions they are trained in, so the
    input is sorted and the number of partitions is a parameter that follows neither the data nor the cluster. The same
    seed then gives the same vectors up to the order in which the partitions' results are added (about the third
    decimal); with one partition they are equal to the last bit.
    """
    sentences = docs.select(order_col, tags_col).orderBy(order_col)
    w2v = Word2Vec(vectorSize=vector_size, minCount=min_count, maxIter=max_iter, windowSize=window_size,
                   stepSize=step_size, seed=seed, numPartitions=num_partitions,
                   inputCol=tags_col, outputCol="_features")
    return w2v.fit(sentences)


def tag_vectors_from_model(model) -> DataFrame:
    """A trained tag model as a ``(word, vector array<double>)`` table."""
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def embed_with_model(model, docs: DataFrame, id_col: str = "id") -> DataFrame:
    """``(id, vector)`` from the trained model's own transform (the mean of known tag vectors per item)."""
    return model.transform(docs).select(F.col(id_col).alias("id"), vector_to_array("_features").alias("vector"))


def vector_dims(vectors: DataFrame, vector_col: str = "vector") -> int:
    """The common length of a vector column; raises if lengths differ."""
    row = vectors.agg(F.min(F.size(vector_col)).alias("lo"), F.max(F.size(vector_col)).alias("hi")).first()
    if row["lo"] is None:
        return 0
    if row["lo"] != row["hi"]:
        raise ValueError(f"vectors have lengths from {row['lo']} to {row['hi']}")
    return int(row["lo"])


def _make_pooler(vocabulary):
    """Mean pooling of each row's tag list against a broadcast ``(words, matrix)`` vocabulary."""

    def pool(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        words, matrix = vocabulary.value
        unknown = matrix.shape[0] - 1
        for batch in batches:
            m = batch.num_rows
            if m == 0:
                continue
            tags = batch.column("tags")
            lengths = pc.list_value_length(tags).to_numpy(zero_copy_only=False).astype(np.int64)
            flat = pc.list_flatten(tags)
            idx = pc.index_in(flat, value_set=words).fill_null(unknown).to_numpy(zero_copy_only=False)
            gathered = matrix[idx]
            starts = np.r_[0, np.cumsum(lengths)[:-1]]
            sums = np.add.reduceat(gathered, starts, axis=0) if len(idx) else np.zeros((m, matrix.shape[1]))
            means = sums / lengths[:, None]
            d = matrix.shape[1]
            offsets = pa.array(np.arange(0, m * d + 1, d, dtype=np.int32), pa.int32())
            vectors = pa.ListArray.from_arrays(offsets, pa.array(means.reshape(-1), pa.float64()))
            yield pa.record_batch([batch.column("id"), vectors], names=["id", "vector"])

    return pool


def embed_items(items: DataFrame, tag_vectors: DataFrame, id_col: str = "id", tags_col: str = "tags",
                word_col: str = "word", vector_col: str = "vector") -> DataFrame:
    """``(id, vector)``: each item's tag vectors (exact string match) summed and divided by its tag count.

    Items with only unknown tags get a zero vector of the model's dimension. Items with an empty or
    null tag list are not embedded (the clean catalog has none).

    A vocabulary that fits the broadcast budget is shipped to every task once and the pooling is one
    narrow Arrow stage over the items (no explode, join or shuffle). A larger vocabulary is joined
    instead: tags are exploded, matched by a shuffle join (adaptive execution splits a hot tag) and
    summed per item with a map-side-combined aggregate.
    """
    words = tag_vectors.select(F.col(word_col).alias("_tag"), as_double_array(vector_col).alias("_vec"))
    dims = vector_dims(words, "_vec")
    rows = items.select(F.col(id_col).alias("id"), F.col(tags_col).alias("tags")).filter(F.size("tags") > 0)
    if measured_bytes(words) <= BROADCAST_BUDGET_BYTES:
        import numpy as np
        import pyarrow as pa

        # The last row of the matrix stands for tags without a vector.
        table = words.toArrow().combine_chunks()
        matrix = np.zeros((table.num_rows + 1, dims))
        matrix[:-1] = table.column("_vec").combine_chunks().flatten().to_numpy().reshape(table.num_rows, dims)
        tags = table.column("_tag").combine_chunks().cast(pa.string())
        vocabulary = rows.sparkSession.sparkContext.broadcast((tags, matrix))
        id_type = rows.schema["id"].dataType.simpleString()
        return rows.mapInArrow(_make_pooler(vocabulary), f"id {id_type}, vector array<double>")
    exploded = rows.select("id", F.size("tags").alias("_n"), F.explode("tags").alias("_tag"))
    zeros = F.array_repeat(F.lit(0.0).cast("double"), dims)
    joined = exploded.join(words, "_tag", "left").withColumn("_vec", F.coalesce("_vec", zeros))
    sums = joined.groupBy("id", "_n").agg(Summarizer.sum(array_to_vector("_vec")).alias("_sum"))
    return sums.select("id", F.transform(vector_to_array("_sum"), lambda x: x / F.col("_n")).alias("vector"))
