"""Erasing users from every stored table that names them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators.joins import broadcast_if_bounded
from affinity.plans.tables import read_table, table_path
from affinity.session import new_run_dir
from affinity.sources.ratings import document_user

# Tables with one user per row, and the column that names the user.
USER_COLUMNS = {"ratings": "user_id", "user_factors": "id", "serve_requests": "user_id"}


def erase_users(spark: SparkSession, data_dir: str, users: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write the tables of ``data_dir`` that name users without those in ``users`` (``user_id``), and count what went.

    The new tables lie in ``out_dir`` under their old names; all other rows are unchanged, repeats included. A rating
    document that can't be read may name anyone, so it moves to ``rating_docs_quarantine.parquet`` there. The old tables stay
    until their owner removes them. Returns one row per table:
    ``(table_name, n_before, n_erased, n_quarantined, n_after)``.
    """
    out = out_dir or new_run_dir(spark, "erased-users")
    erased = broadcast_if_bounded(users.select("user_id").filter("user_id is not null").distinct())
    report = []

    def write(kept: DataFrame, name: str) -> int:
        kept.write.mode("errorifexists").parquet(table_path(out, name))
        return read_table(spark, out, name).count()

    for name, column in USER_COLUMNS.items():
        table = read_table(spark, data_dir, name)
        kept = table.join(erased, table[column] == erased["user_id"], "left_anti")
        before, after = table.count(), write(kept, name)
        report.append((name, before, before - after, 0, after))

    documents = read_table(spark, data_dir, "rating_docs")
    readable, user = document_user("body")
    named = documents.withColumn("_readable", readable).withColumn("_user", user)
    unread = write(named.filter("not _readable").select(*documents.columns), "rating_docs_quarantine")
    texts = erased.select(F.col("user_id").cast("string").alias("_user"))
    after = write(named.filter("_readable").join(texts, "_user", "left_anti").select(*documents.columns), "rating_docs")
    before = documents.count()
    report.append(("rating_docs", before, before - unread - after, unread, after))
    return spark.createDataFrame(report, "table_name string, n_before bigint, n_erased bigint, n_quarantined bigint, n_after bigint")
