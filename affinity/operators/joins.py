"""Lookup joins whose broadcast side has a checked size.

A dimension table (tag vectors, item factors, titles) is broadcast only after its size has been measured
and found to be within a memory budget. Beyond the bound the join is a plain shuffle join, and adaptive
execution splits any hot key (a tag on half of all items, an item with a tenth of all ratings) across
several tasks instead of sending it to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Memory a broadcast side may take on every executor.
BROADCAST_BUDGET_BYTES = 256 * 1024 * 1024
# What a row of a hash table takes besides its values.
ROW_BYTES = 32


def row_bytes(df: DataFrame) -> Column:
    """The size of a row in memory: 8 bytes for a value, more for what is as long as its content."""
    total = F.lit(ROW_BYTES)
    for field in df.schema.fields:
        column, kind = F.col(f"`{field.name}`"), field.dataType
        if isinstance(kind, (T.StringType, T.BinaryType)):
            size = F.octet_length(column)
        elif isinstance(kind, T.ArrayType) and isinstance(kind.elementType, (T.NumericType, T.BooleanType)):
            size = F.size(column) * 8
        elif isinstance(kind, (T.ArrayType, T.MapType, T.StructType)):
            size = F.octet_length(F.to_json(column)) * 2
        else:
            size = F.lit(0)
        total = total + 8 + F.greatest(F.coalesce(size, F.lit(0)), F.lit(0))
    return total.cast("long")


def measured_bytes(df: DataFrame) -> int:
    return df.agg(F.coalesce(F.sum(row_bytes(df)), F.lit(0))).first()[0]


def broadcast_if_bounded(df: DataFrame, budget_bytes: int = BROADCAST_BUDGET_BYTES) -> DataFrame:
    """``broadcast(df)`` when its measured size fits the budget, otherwise ``df`` unchanged."""
    return F.broadcast(df) if measured_bytes(df) <= budget_bytes else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks (default: the cluster's cores).

    Only an input with fewer partitions than that is repartitioned, so CPU-heavy steps never run in a
    handful of tasks; a large input that already has enough splits, or a stream, is left alone.
    """
    if df.isStreaming:
        return df
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df
