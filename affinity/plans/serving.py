"""Serving jobs that look at what users did: titles they haven't rated yet, and what became of served titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import factors as fx
from affinity.operators.joins import broadcast_if_bounded
from affinity.operators.unseen import most_rated_unseen, top_unseen
from affinity.plans.ratings import attach_titles, title_lines_ingest, top_items_for_users
from affinity.plans.tables import read_table
from affinity.session import written
from affinity.sources import ratings as rs


def serve_new_titles_job(spark: SparkSession, data_dir: str, k: int = 5, reg_param: float = 0.01,
                         quarantine_dir: str | None = None) -> DataFrame:
    """Serve every requested user ``k`` titles that they haven't rated, whatever is known about them.

    ``source`` tells where a user's list comes from: ``model`` (the saved factors), ``own_ratings`` (factors solved from
    the ratings of a user whom the model doesn't know) or ``popular`` (the titles that most users rated). Any rating of a
    title counts as having rated it, also an invalid one. Invalid title lines are quarantined.
    """
    ratings = read_table(spark, data_dir, "ratings").select("user_id", "item_id", "rating")
    user_factors, item_factors = read_table(spark, data_dir, "user_factors"), read_table(spark, data_dir, "item_factors")
    requested = written(read_table(spark, data_dir, "serve_requests").select("user_id").distinct(), "requested-users")
    theirs = written(ratings.join(broadcast_if_bounded(requested), "user_id", "left_semi"), "ratings-of-requested-users")
    seen = written(theirs.select("user_id", "item_id").distinct(), "rated-titles")

    saved = user_factors.select(F.col("id").alias("user_id"), F.col("features").cast("array<double>").alias("features"))
    known = saved.join(broadcast_if_bounded(requested), "user_id", "left_semi")
    unknown = fx.training_rows(theirs).join(saved.select("user_id"), "user_id", "left_anti")
    solved = fx.least_squares_step(unknown, item_factors, "user_id", "item_id", reg_param, broadcast_fixed=True)
    users = written(known.withColumn("source", F.lit("model")).unionByName(solved.withColumn("source", F.lit("own_ratings"))),
                    "users-with-factors")
    others = requested.join(users, "user_id", "left_anti")

    raters = ratings.select("user_id", "item_id").distinct().groupBy("item_id").agg(F.count(F.lit(1)).alias("score"))
    ranked = (top_unseen(users.select("user_id", "features"), item_factors, seen, k)
              .unionByName(most_rated_unseen(others, raters, seen, k)))
    titled = attach_titles(ranked, rs.current_titles(title_lines_ingest(spark, data_dir, quarantine_dir)))
    return titled.join(users.select("user_id", "source"), "user_id", "left").select(
        *titled.columns, F.coalesce("source", F.lit("popular")).alias("source"))


def first_outcomes(served: DataFrame, ratings: DataFrame) -> DataFrame:
    """Served titles with ``rated_at`` and ``rating`` of the user's first rating after the request, or nulls.

    ``served`` is ``(request_id, rank, user_id, item_id, requested_at)``. Of ratings at the same time the higher one counts.
    """
    later = (ratings.select("user_id", "item_id", "rated_at", "rating")
             .join(broadcast_if_bounded(served), ["user_id", "item_id"]).filter(F.col("rated_at") > F.col("requested_at")))
    first = later.groupBy("request_id", "rank").agg(F.min(F.struct("rated_at", (-F.col("rating")).alias("lowered"))).alias("_first"))
    return served.join(first, ["request_id", "rank"], "left").select(
        "request_id", "rank", "user_id", "item_id", F.col("_first.rated_at").alias("rated_at"), (-F.col("_first.lowered")).alias("rating"))


def serve_outcomes_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every request, which of the ``k`` served titles the user rated afterwards, and how."""
    requests = read_table(spark, data_dir, "serve_requests").select("request_id", "user_id", "requested_at")
    titles = top_items_for_users(spark, data_dir, k).select("user_id", "rank", "item_id")
    usable, _ = rs.validate_ratings(read_table(spark, data_dir, "ratings"))
    return first_outcomes(written(requests.join(titles, "user_id"), "served-titles"), usable)
