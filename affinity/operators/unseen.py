"""The best titles that a user hasn't seen, by a factor model or by how many users rated them.

Each user carries the titles that they have seen, and these are left out while the user's list is made. So no more than
``k`` titles a user are kept or shuffled, however long the histories are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators.joins import broadcast_if_bounded
from affinity.operators.similarity import top_k_cross
from affinity.session import written


def _with_seen(users: DataFrame, seen: DataFrame) -> DataFrame:
    """``users`` with ``_seen``, the ids of the titles that each has seen."""
    histories = seen.groupBy("user_id").agg(F.collect_list("item_id").alias("_seen"))
    return users.join(histories, "user_id", "left").withColumn("_seen", F.coalesce("_seen", F.array().cast(histories.schema["_seen"].dataType)))


def top_unseen(users: DataFrame, item_factors: DataFrame, seen: DataFrame, k: int = 5) -> DataFrame:
    """Each user's ``k`` best items by dot product that they haven't seen, ties by item id.

    ``users`` is ``(user_id, features)``, ``seen`` holds each ``(user_id, item_id)`` once.
    Returns ``(user_id, rank, item_id, score double)``; fewer than ``k`` rows where fewer items are left.
    """
    ranked = top_k_cross(_with_seen(users.select("user_id", "features"), seen), item_factors.withColumnRenamed("id", "user_id"), k=k,
                         id_col="user_id", without_col="_seen")
    return ranked.select(F.col("id").alias("user_id"), "rank", F.col("neighbor_id").alias("item_id"), "score")


def most_rated_unseen(users: DataFrame, popularity: DataFrame, seen: DataFrame, k: int = 5) -> DataFrame:
    """Each user's ``k`` titles of the highest ``score`` in ``popularity`` that they haven't seen, ties by item id.

    ``users`` is ``(user_id)``, ``popularity`` is ``(item_id, score)``. One common list, as long as the longest history
    needs it, serves all users: a user who has seen ``n`` titles finds ``k`` others among its first ``n + k``. Returns the
    columns of :func:`top_unseen`.
    """
    histories = written(_with_seen(users.select("user_id"), seen), "users-with-history")
    longest = histories.agg(F.coalesce(F.max(F.size("_seen")), F.lit(0))).first()[0] + k
    order = [F.col("score").desc(), F.col("item_id").asc()]
    best = popularity.orderBy(*order).limit(longest)
    listed = written(best.select("item_id", F.col("score").cast("double").alias("score"),
                                 F.row_number().over(Window.orderBy(*order)).alias("_place")), "most-rated")
    common = listed.agg(F.transform(F.array_sort(F.collect_list(F.struct("_place", "item_id"))), lambda x: x["item_id"]).alias("_common"))
    unseen = F.slice(F.array_except(F.slice("_common", 1, F.size("_seen") + k), "_seen"), 1, k)
    ranked = (histories.crossJoin(F.broadcast(common)).select("user_id", unseen.alias("_unseen"))
              .select("user_id", F.posexplode("_unseen").alias("_at", "item_id")))
    return (ranked.join(broadcast_if_bounded(listed.select("item_id", "score")), "item_id")
            .select("user_id", (F.col("_at") + 1).cast("int").alias("rank"), "item_id", "score"))
