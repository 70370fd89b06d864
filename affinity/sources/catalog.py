"""The crawled catalog: a Parquet folder whose schema comes from its files.

Only the columns the jobs use are checked; every other column passes through untouched, so a catalog
that gains columns keeps working and its new fields reach the published documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaError(ValueError):
    """A required column is missing or has the wrong type."""


def _integral(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


# Columns every catalog job relies on, with the check applied to each type.
CATALOG_REQUIRED = {
    "item_id": (lambda dt: isinstance(dt, T.StringType), "string"),
    "tags": (lambda dt: isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StringType), "array<string>"),
    "title": (lambda dt: isinstance(dt, T.StringType), "string"),
    "watch": (_integral, "integer"),
    "save_date": (lambda dt: isinstance(dt, T.DateType), "date"),
}


def check_columns(df: DataFrame, required: dict) -> DataFrame:
    """Raise ``SchemaError`` unless every required column exists with an accepted type."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, (accepts, wanted) in required.items():
        if name not in fields:
            problems.append(f"missing column {name} ({wanted})")
        elif not accepts(fields[name]):
            problems.append(f"column {name} is {fields[name].simpleString()}, expected {wanted}")
    if problems:
        raise SchemaError("; ".join(problems))
    return df


def check_catalog(df: DataFrame) -> DataFrame:
    """Validate the columns the catalog jobs need; values are not checked."""
    return check_columns(df, CATALOG_REQUIRED)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog folder with its own schema, keeping unknown columns, and check the required ones."""
    return check_catalog(spark.read.parquet(path))
