"""Reading the input tables of a data folder: ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affinity.sources.catalog import read_catalog


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of the data folder, with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawled catalog, with its required columns checked."""
    return read_catalog(spark, table_path(data_dir, "videos"))
