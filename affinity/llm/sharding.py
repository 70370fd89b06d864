"""Shards that each hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A row's rank divided by its source's size
says how far along its source it is; sorted by that fraction, all sources run out at the same pace, so any
stretch of the order has the mixture of the whole, and the order is cut into shards of equal length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.arrow import drop_clashing
from affinity.llm.ranks import RANK_BUCKETS, with_rank
from affinity.session import written

SHARDS = 16


def interleave(df: DataFrame, key: str = "doc_id", source: str = "source", shards: int = SHARDS,
               seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (0 upwards within the shard) to every row.

    Shard sizes differ by one row at most, and so does the number of rows of one source in two shards, up to
    rounding. A null source is a source of its own; null and repeated keys are shuffled like any other;
    columns named ``shard`` or ``slot`` are replaced. An empty table gives an empty table.
    """
    rows = drop_clashing(df, ["shard", "slot"])
    carried = rows.columns
    shuffled = written(rows.select(F.struct("*").alias("row"), F.col(source).cast("string").alias("stratum"),
                                   F.xxhash64(F.lit(seed), F.col(key)).alias("draw"), F.col(key).alias("tie")), "shuffled")
    total = shuffled.count()
    ranked = with_rank(shuffled, ["stratum"], F.pmod("draw", F.lit(RANK_BUCKETS)), [F.col("draw"), F.col("tie")],
                       "rank", "source_rows")
    along = ranked.select("row", "stratum", "rank", ((F.col("rank") + 0.5) / F.col("source_rows")).alias("along"))
    placed = with_rank(written(along, "fractions"), [], F.floor(F.col("along") * RANK_BUCKETS),
                       [F.col("along"), F.xxhash64("stratum"), F.col("stratum"), F.col("rank")], "position", "rows")
    shard = F.expr(f"int(position * {shards} div {max(total, 1)})")
    return placed.withColumn("shard", shard).select(
        *(F.col("row")[c].alias(c) for c in carried), "shard",
        F.expr(f"position - (shard * bigint({total}) + {shards - 1}) div {shards}").alias("slot"))
