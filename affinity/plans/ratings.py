"""Rating, title and factor-model jobs over a data folder.

Ingest jobs parse exported documents and the raw titles file and write what they reject to a
quarantine table. Scoring jobs use the saved factor tables (``user_factors``, ``item_factors``);
training jobs fit MLlib ALS. Rankings use the exact tiled top-k kernel with a dot-product metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import factors as fx
from affinity.operators import reports
from affinity.operators.approx import ivf_top_k
from affinity.operators.joins import broadcast_if_bounded
from affinity.plans.tables import read_table
from affinity.session import new_run_dir, written
from affinity.sources import models
from affinity.sources import ratings as rs


def _write_quarantine(spark: SparkSession, quarantine: DataFrame, name: str, out_dir: str | None) -> str:
    path = out_dir or f"{new_run_dir(spark, name)}/quarantine"
    quarantine.write.mode("errorifexists").parquet(path)
    return path


def rating_docs_ingest(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed ratings from the exported rating documents; invalid documents go to a quarantine table."""
    valid, quarantine = rs.parse_rating_documents(read_table(spark, data_dir, "rating_docs"))
    _write_quarantine(spark, quarantine, "rating-docs-quarantine", quarantine_dir)
    return valid


def title_lines_ingest(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """``(line_id, item_id, title)`` from the raw titles file; the header and bad lines are quarantined."""
    valid, quarantine = rs.parse_title_lines(read_table(spark, data_dir, "title_lines"))
    _write_quarantine(spark, quarantine, "title-lines-quarantine", quarantine_dir)
    return valid


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One title per item id, the last valid line of the titles file winning."""
    valid, _ = rs.parse_title_lines(read_table(spark, data_dir, "title_lines"))
    return rs.current_titles(valid)


def titles_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current title of every item with a valid line."""
    return titles(spark, data_dir)


def ratings_validate(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Usable ratings (a half star from 0.5 to 5.0); null and invalid ratings are quarantined."""
    usable, quarantine = rs.validate_ratings(read_table(spark, data_dir, "ratings"))
    _write_quarantine(spark, quarantine, "ratings-quarantine", quarantine_dir)
    return usable


def current_ratings_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each user's current rating of each title, from the ratings table and the exported rating documents together.

    What either source rejects goes to ``rating_quarantine`` and ``document_quarantine`` under ``out_dir``.
    """
    out = out_dir or new_run_dir(spark, "current-ratings")
    usable = ratings_validate(spark, data_dir, f"{out}/rating_quarantine")
    tagged = written(rs.tag_rating_documents(read_table(spark, data_dir, "rating_docs"), half_stars=True), "rating-documents")
    _, rejected = rs.split_rating_documents(tagged)
    _write_quarantine(spark, rejected, "document-quarantine", f"{out}/document_quarantine")
    columns = ["user_id", "item_id", F.col("rating").cast("double").alias("rating"), F.col("rated_at").cast("timestamp").alias("rated_at")]
    return rs.current_ratings(usable.select(*columns).unionByName(tagged.filter("reason is null").select(*columns)))


def _factors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "user_factors"), read_table(spark, data_dir, "item_factors")


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating row the saved model can score, with its predicted rating."""
    uf, itf = _factors(spark, data_dir)
    return fx.predict_with_factors(read_table(spark, data_dir, "ratings"), uf, itf)


def training_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n, rmse)`` of the saved model over the rating rows it scores (training error)."""
    return fx.rmse(predict_ratings(spark, data_dir))


def cold_start_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows the saved model cannot score, counted by the missing side."""
    uf, itf = _factors(spark, data_dir)
    return fx.cold_start_counts(read_table(spark, data_dir, "ratings"), uf, itf)


def top_items_per_user(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each saved user's ``k`` best items by dot product, ties by item id."""
    uf, itf = _factors(spark, data_dir)
    return fx.top_items_for(uf, itf, k)


def top_users_per_item(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each saved item's ``k`` best users by dot product, ties by user id."""
    uf, itf = _factors(spark, data_dir)
    return fx.top_users_for(itf, uf, k)


def requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requested users that appear in the ratings (a user requested twice is served once).

    The request list is the small side: it is broadcast (after a size check) and the ratings are
    streamed past it, so the large table is never shuffled for this lookup.
    """
    requests = read_table(spark, data_dir, "serve_requests").select("user_id").distinct()
    rated = read_table(spark, data_dir, "ratings").select("user_id").join(
        broadcast_if_bounded(requests), "user_id", "left_semi")
    return rated.distinct()


def top_items_for_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best items for each requested user who has ratings and factors."""
    uf, itf = _factors(spark, data_dir)
    users = uf.join(requested_users(spark, data_dir).withColumnRenamed("user_id", "id"), "id", "left_semi")
    return fx.top_items_for(users, itf, k)


def attach_titles(ranked: DataFrame, titles_df: DataFrame) -> DataFrame:
    """Add each ranked item's title (null when it has none), keeping every ranked row."""
    t = broadcast_if_bounded(titles_df.select("item_id", "title"))
    return ranked.join(t, "item_id", "left").select("user_id", "rank", "item_id", "score", "title")


def title_lists(titled: DataFrame, sep: str = ",") -> DataFrame:
    """``(user_id, titles)``: the ranked titles joined by ``sep``; an untitled item gives its id."""
    label = F.coalesce(F.col("title"), F.col("item_id").cast("string"))
    grouped = titled.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("rank", label.alias("t")))).alias("_l"))
    return grouped.select("user_id", F.array_join(F.transform("_l", lambda x: x["t"]), sep).alias("titles"))


def ranked_titles(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each requested user's ``k`` best items with their titles, in rank order."""
    return attach_titles(top_items_for_users(spark, data_dir, k), titles(spark, data_dir))


def title_lists_all_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every saved user, the titles of its ``k`` best items joined by commas."""
    return title_lists(attach_titles(top_items_per_user(spark, data_dir, k), titles(spark, data_dir)))


def als_serve_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Serve each requested user the comma-joined titles of its ``k`` best items from the saved model."""
    valid, quarantine = rs.parse_title_lines(read_table(spark, data_dir, "title_lines"))
    _write_quarantine(spark, quarantine, "serve-title-quarantine", None)
    titled = attach_titles(top_items_for_users(spark, data_dir, k), rs.current_titles(valid))
    return title_lists(titled)


def fit_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-10 ALS factors of the ratings: ``(side, id, features)`` for every user and item."""
    return fx.model_factors(fx.fit_als(read_table(spark, data_dir, "ratings")))


def als_model_roundtrip(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit, save and reload an ALS model; predictions of the reloaded model, checked equal to the originals."""
    ratings = fx.training_rows(read_table(spark, data_dir, "ratings"))
    model = fx.fit_als(ratings)
    path = model_dir or f"{new_run_dir(spark, 'als-model')}/model"
    models.save_model(model, path)
    loaded = models.load_model(path)
    pairs = ratings.select("user_id", "item_id").distinct()
    before = model.transform(pairs).withColumnRenamed("prediction", "_before")
    after = loaded.transform(pairs).withColumnRenamed("prediction", "_after")
    changed = before.join(after, ["user_id", "item_id"], "full_outer").filter(
        ~F.col("_before").eqNullSafe(F.col("_after"))).limit(1).count()
    if changed:
        raise AssertionError("the reloaded model predicts differently from the saved one")
    return loaded.transform(ratings).select("user_id", "item_id", "rating", F.col("prediction").cast("float"))


def als_train_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """Train on the valid rating documents, save the model, report training RMSE and write rankings.

    Writes under ``out_dir``: ``quarantine``, ``model``, ``top_items_per_user``, ``top_users_per_item``
    and ``top_items_for_requested_users``. Returns one row ``(n_train, rmse)``.
    """
    out = out_dir or new_run_dir(spark, "als-train")
    valid, quarantine = rs.parse_rating_documents(read_table(spark, data_dir, "rating_docs"))
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    valid.select("user_id", "item_id", "rating").write.mode("errorifexists").parquet(f"{out}/training_rows")
    rows = spark.read.parquet(f"{out}/training_rows")
    model = fx.fit_als(rows)
    models.save_model(model, f"{out}/model")
    uf = model.userFactors.select(F.col("id").cast("bigint").alias("id"), "features")
    itf = model.itemFactors.select(F.col("id").cast("bigint").alias("id"), "features")
    fx.top_items_for(uf, itf, k).write.mode("errorifexists").parquet(f"{out}/top_items_per_user")
    fx.top_users_for(itf, uf, k).write.mode("errorifexists").parquet(f"{out}/top_users_per_item")
    requests = read_table(spark, data_dir, "serve_requests").select(F.col("user_id").alias("id")).distinct()
    requested = uf.join(broadcast_if_bounded(requests), "id", "left_semi")
    fx.top_items_for(requested, itf, k).write.mode("errorifexists").parquet(f"{out}/top_items_for_requested_users")
    error = fx.rmse(model.transform(rows)).first()
    n_train = spark.read.parquet(f"{out}/training_rows").count()
    return spark.createDataFrame([(n_train, float(error["rmse"]))], "n_train bigint, rmse double")


def als_user_step(spark: SparkSession, data_dir: str, reg_param: float = 0.01) -> DataFrame:
    """One exact regularised least-squares update of every user against the saved item factors."""
    _, itf = _factors(spark, data_dir)
    rows = fx.training_rows(read_table(spark, data_dir, "ratings"))
    return fx.least_squares_step(rows, itf, "user_id", "item_id", reg_param, broadcast_fixed=True)


def als_new_users_job(spark: SparkSession, data_dir: str, k: int = 5, reg_param: float = 0.01,
                      quarantine_dir: str | None = None) -> DataFrame:
    """The ``k`` best titles of requested users whom the saved model doesn't know, from their own ratings.

    Only these users' ratings are kept before the least-squares update, which finds their factors against the
    saved items. Titles that a user has rated may appear. Invalid title lines are quarantined.
    """
    uf, itf = _factors(spark, data_dir)
    unknown = (read_table(spark, data_dir, "serve_requests").select("user_id").distinct()
               .join(uf.select(F.col("id").alias("user_id")), "user_id", "left_anti"))
    rows = fx.training_rows(read_table(spark, data_dir, "ratings")).join(
        broadcast_if_bounded(unknown), "user_id", "left_semi")
    users = written(fx.least_squares_step(rows, itf, "user_id", "item_id", reg_param, broadcast_fixed=True), "new-users")
    ranked = fx.top_k_cross(users.withColumnRenamed("user_id", "id"), itf, k=k, metric="dot", vector_col="features")
    named = title_lines_ingest(spark, data_dir, quarantine_dir)
    return attach_titles(ranked.select(F.col("id").alias("user_id"), "rank", F.col("neighbor_id").alias("item_id"), "score"),
                         rs.current_titles(named))


def als_refine(spark: SparkSession, data_dir: str, iterations: int = 5, reg_param: float = 0.01) -> DataFrame:
    """Five more ALS iterations from the saved factors: ``(side, id, features)``."""
    uf, itf = _factors(spark, data_dir)
    return fx.refine_factors(read_table(spark, data_dir, "ratings"), uf, itf, iterations, reg_param)


def titled_items_for_user(factors: DataFrame, titles_df: DataFrame, user_id: int, n: int = 20) -> DataFrame:
    """``(rank, item_id, title, score double)``: one user's ``n`` best items from a two-table factor model.

    ``factors`` is ``(side, id, features)`` with sides ``user`` and ``product``, as the older model layout
    stores them. An unknown user gives no rows.
    """
    user = factors.filter((F.col("side") == "user") & (F.col("id") == F.lit(user_id))).select("id", "features")
    products = factors.filter(F.col("side") == "product").select("id", "features")
    ranked = fx.top_k_cross(user, products, k=n, metric="dot", vector_col="features")
    t = broadcast_if_bounded(titles_df.select(F.col("item_id").cast("bigint").alias("item_id"), "title"))
    out = ranked.select("rank", F.col("neighbor_id").cast("bigint").alias("item_id"), "score").join(t, "item_id", "left")
    return out.select("rank", "item_id", "title", F.col("score").cast("double").alias("score"))


def approx_top_items_per_user(spark: SparkSession, data_dir: str, k: int = 10, target_recall: float = 0.9) -> DataFrame:
    """Each saved user's ``k`` best items by dot product from an IVF index over the items, with measured recall."""
    uf, itf = _factors(spark, data_dir)
    ranked, _, _ = ivf_top_k(uf, itf, k=k, metric="dot", decimals=None, vector_col="features",
                             target_recall=target_recall)
    return ranked.select(F.col("id").alias("user_id"), "rank", F.col("neighbor_id").alias("item_id"),
                         F.col("score").cast("float").alias("score"))


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: usable ratings, distinct raters and mean rating."""
    return reports.item_rating_summary(read_table(spark, data_dir, "ratings"))
