"""Ranks over any number of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK_BUCKETS = 4096


def with_rank(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column], rank: str = "rank",
              total: str = "total") -> DataFrame:
    """Number the rows of each key from 0 and add the key's number of rows, without bringing a key together.

    Rows are ordered by ``bucket`` (a whole number from 0 to ``RANK_BUCKETS``), then by ``order``. Each bucket of
    a key is numbered alone; the sizes of the key's earlier buckets are then added. ``df`` is read twice.
    """
    marked = df.withColumn("_bucket", bucket.cast("int"))
    sizes = marked.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    of_key = Window.partitionBy(*keys) if keys else Window.partitionBy()
    earlier = of_key.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("_bucket").alias("_at"),
                          F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"),
                          F.sum("_size").over(of_key).alias(total))
    place = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order))
    matches = F.col("_bucket") == F.col("_at")
    for k in keys:
        matches &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    return (marked.withColumn("_place", place).join(starts, matches)
            .withColumn(rank, F.col("_start") + F.col("_place") - 1)
            .drop("_bucket", "_place", "_at", "_start", *(f"_{k}" for k in keys)))

