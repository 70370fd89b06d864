"""Adding columns with Arrow-batched NumPy code, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from affinity.llm.shipping import ship_library

SLICE_BYTES = 2 << 20


def drop_clashing(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` without the columns that ``names`` would repeat; Spark compares names without case."""
    taken = {n.lower() for n in names}
    return df.select([df[f"`{c.replace('`', '``')}`"] for c in df.columns if c.lower() not in taken])


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: T.StructType | str) -> DataFrame:
    """``df.mapInArrow`` for a function that uses this library."""
    ship_library(df.sparkSession)
    return df.mapInArrow(function, schema)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds at most ``limit`` bytes of one column, or a single row."""
    values = batch.column(column)
    if pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
        sizes = pc.multiply(pc.list_value_length(values), 4)
    else:
        sizes = pc.binary_length(values)
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64) + 16)
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def add_columns(df: DataFrame, column: str, outputs: dict[str, T.DataType],
                compute: Callable[[pa.Array], Sequence[pa.Array]], keep: Sequence[str] | None = None,
                limit: int = SLICE_BYTES) -> DataFrame:
    """Append the columns that ``compute`` derives from one text, binary or list column.

    ``keep`` names the input columns to pass through (all by default). An input column whose name an
    output repeats is replaced by it. ``compute`` sees slices of at most ``limit`` bytes, never a whole partition.
    """
    kept = [f for f in df.schema.fields
            if f.name.lower() not in {n.lower() for n in outputs} and (keep is None or f.name in keep)]
    schema = T.StructType(kept + [T.StructField(n, t) for n, t in outputs.items()])
    names, carried = schema.names, [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column, limit):
                made = compute(part.column(column))
                yield pa.RecordBatch.from_arrays([part.column(n) for n in carried] + list(made), names=names)

    needed = carried + [column] * (column not in carried)
    return map_arrow(df.select([df[f"`{n}`"] for n in needed]), run, schema)


def text_bytes(texts: pa.Array, ending: str = "") -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, each followed by ``ending``, and the ``n + 1`` row offsets.

    A null text counts as empty.
    """
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    if ending:
        filled = pc.binary_join_element_wise(filled, pa.scalar("", pa.large_string()),
                                             pa.scalar(ending, pa.large_string()))
    if not len(filled):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = filled.buffers()
    at = np.frombuffer(offsets, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return values[at[0]:at[-1]], at - at[0]
