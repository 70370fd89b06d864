"""Rating and title inputs: exported rating documents, the raw titles file and positional CSV files.

Every parser returns the good rows and a quarantine of the rejected ones with a reason, so nothing is
lost silently and a bad input row never fails the whole job. All parsing is Spark's own JSON and CSV
readers applied as column expressions, so it runs in the JVM on every partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.session import written

RATING_DOC_FIELDS = ("userId", "movieId", "rating")
# JSON types of numbers, as schema_of_variant names them.
INTEGER_TYPE, NUMBER_TYPES = "BIGINT", "^(BIGINT|DOUBLE|DECIMAL)"
# Seconds since 1970 that a timestamp can hold, years 1 to 9999.
EPOCH_SECONDS = (-62135596800, 253402300799)
RATINGS_CSV_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("item_id", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
])

TITLES_CSV_SCHEMA = T.StructType([
    T.StructField("item_id", T.IntegerType()),
    T.StructField("title", T.StringType()),
])

# The valid ratings: half stars from 0.5 to 5.0.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def tag_rating_documents(docs: DataFrame, body_col: str = "body", doc_id_col: str = "doc_id",
                         half_stars: bool = False) -> DataFrame:
    """Every document as ``(doc_id, user_id, item_id, rating, rated_at, reason, body)``; works on streams too.

    A document is valid when its body (surrounding white space allowed) is one JSON object and nothing else, with
    JSON integers in ``userId`` and ``movieId`` and a JSON number in ``rating``; ``reason`` and ``body`` are then null.
    Other reasons are ``unparsable``, ``missing_field`` (absent or null), ``wrong_type`` and, with ``half_stars``,
    ``bad_rating`` for a number that isn't a half star from 0.5 to 5.0. ``rated_at`` is the optional field ``ts``, a JSON
    integer of seconds since 1970; anything else there leaves it null and the document valid.
    """
    body = F.col(body_col)

    def value(path: str, kind: str = "variant") -> Column:
        return F.try_variant_get("_parsed", f"$[{path}", kind)

    # A parser stops after the first value; inside a list, anything that follows the object is an error or a second item.
    parsed = docs.select(F.col(doc_id_col).alias("doc_id"), body.alias("body"),
                         F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).alias("_parsed"))
    names = {"_document": "0]", "ts": "0].ts", **{f: f"0].{f}" for f in RATING_DOC_FIELDS}}
    typed = parsed.withColumn("_type", F.struct(*(F.schema_of_variant(value(path)).alias(name) for name, path in names.items())))
    kind = F.col("_type")
    alone = kind["_document"].startswith("OBJECT") & value("1]").isNull()
    missing, mistyped = F.lit(False), ~kind["rating"].rlike(NUMBER_TYPES)
    for field in RATING_DOC_FIELDS:
        missing |= F.coalesce(kind[field], F.lit("VOID")) == "VOID"
    for field in ("userId", "movieId"):
        mistyped |= kind[field] != INTEGER_TYPE
    rating = value("0].rating", "double")
    reason = F.when(~F.coalesce(alone, F.lit(False)), "unparsable").when(missing, "missing_field").when(mistyped, "wrong_type")
    if half_stars:
        reason = reason.when(~rating.isin(VALID_RATINGS), "bad_rating")
    seconds = F.when(kind["ts"] == INTEGER_TYPE, value("0].ts", "bigint"))
    good = F.col("reason").isNull()
    return typed.withColumn("reason", reason).select(
        "doc_id", F.when(good, value("0].userId", "bigint")).alias("user_id"), F.when(good, value("0].movieId", "bigint")).alias("item_id"),
        F.when(good, rating.cast("float")).alias("rating"),
        F.when(good & seconds.between(*EPOCH_SECONDS), F.timestamp_seconds(seconds)).alias("rated_at"), "reason",
        F.when(~good, F.col("body")).alias("body"))


def document_user(body_col: str = "body") -> tuple[Column, Column]:
    """Whether a body is one JSON object and nothing else, and the digits of its ``userId``.

    The id may be an integer or a string; other types, and an absent or null id, give null.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col(body_col), F.lit("]")))
    kind = F.schema_of_variant(F.try_variant_get(parsed, "$[0]", "variant"))
    alone = kind.startswith("OBJECT") & F.try_variant_get(parsed, "$[1]", "variant").isNull()
    user = F.try_variant_get(parsed, "$[0].userId", "variant")
    named = F.schema_of_variant(user).isin(INTEGER_TYPE, "STRING")
    return F.coalesce(alone, F.lit(False)), F.when(named, F.try_variant_get(parsed, "$[0].userId", "string"))


def split_rating_documents(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tagged documents as typed ratings ``(doc_id, user_id, item_id, rating)`` and a quarantine ``(doc_id, reason, body)``."""
    return (tagged.filter("reason is null").select("doc_id", "user_id", "item_id", "rating"),
            tagged.filter("reason is not null").select("doc_id", "reason", "body"))


def parse_rating_documents(docs: DataFrame, body_col: str = "body", doc_id_col: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Typed ratings and quarantine of a batch of documents, each body parsed once."""
    return split_rating_documents(written(tag_rating_documents(docs, body_col, doc_id_col), "rating-documents"))


# CSV options for one record per line: RFC 4180 quoting with doubled quotes, nothing trimmed, and a
# null marker that never occurs so that an empty field stays an empty string.
_LINE_CSV_OPTIONS = {"escape": '"', "quote": '"', "nullValue": "\u0000", "emptyValue": "", "mode": "PERMISSIVE"}


def parse_title_lines(lines: DataFrame, line_col: str = "line", line_id_col: str = "line_id") -> tuple[DataFrame, DataFrame]:
    """Parse raw titles-file lines into ``(line_id, item_id, title)`` and a quarantine.

    A line is one CSV record whose field 0 is a base-10 integer of digits only and whose field 1 exists;
    later fields are ignored. A trailing carriage return is a line terminator, not data. Blank lines are
    skipped; the header and other invalid lines go to the quarantine ``(line_id, reason, line)``.
    """
    text = F.regexp_replace(F.col(line_col), "\r$", "")
    parsed = lines.select(
        F.col(line_id_col).alias("line_id"), F.col(line_col).alias("line"), text.alias("_text"),
    ).withColumn("_rec", F.from_csv(F.col("_text"), "f0 string, f1 string", _LINE_CSV_OPTIONS))
    id_ok = F.coalesce(F.col("_rec.f0").rlike("^[0-9]+$"), F.lit(False))
    item_id = F.col("_rec.f0").try_cast("bigint")
    has_title = F.instr(F.col("_text"), ",") > 0
    blank = F.coalesce(F.length(F.col("_text")) == 0, F.lit(True))
    reason = (F.when(~id_ok, F.lit("bad_id"))
              .when(item_id.isNull(), F.lit("bad_id"))
              .when(~has_title, F.lit("no_title")))
    parsed = parsed.filter(~blank).withColumn("reason", reason)
    valid = parsed.filter(F.col("reason").isNull()).select(
        "line_id", item_id.alias("item_id"), F.coalesce(F.col("_rec.f1"), F.lit("")).alias("title"))
    quarantine = parsed.filter(F.col("reason").isNotNull()).select("line_id", "reason", "line")
    return valid, quarantine


def current_titles(valid_lines: DataFrame) -> DataFrame:
    """One title per item: the valid line latest in the file (greatest ``line_id``) wins."""
    best = F.max_by(F.struct("title"), F.col("line_id"))
    return valid_lines.groupBy("item_id").agg(best.alias("_t")).select("item_id", F.col("_t.title").alias("title"))


def write_ratings_csv(ratings: DataFrame, path: str, columns: tuple[str, ...] = ("user_id", "item_id", "rating", "rated_at")) -> str:
    """Write ratings as headerless positional CSV; a null is an empty field."""
    out = ratings.select(*[F.col(c).cast("string").alias(c) for c in columns])
    out.write.mode("errorifexists").option("header", "false").option("nullValue", "").csv(path)
    return path


def read_positional_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False,
                        mode: str = "FAILFAST") -> DataFrame:
    """Read the first ``len(schema)`` columns of a CSV file by position, ignoring any later columns.

    Every row is parsed once, as text; its first fields are then converted. Missing fields are null, and so is an empty
    one. A value that isn't of its type fails the read in ``FAILFAST`` mode and is null in ``PERMISSIVE`` mode. Doubled
    quotes unescape.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.schema(as_text).option("header", str(header).lower()).option("escape", '"').csv(path)
    columns = []
    for field in schema.fields:
        text = F.col(f"`{field.name}`")
        # Conversion alone would accept white space around a number.
        value = text if isinstance(field.dataType, T.StringType) else F.when(~text.rlike(r"\s"), text.try_cast(field.dataType))
        if mode.upper() == "FAILFAST":
            malformed = F.raise_error(F.concat(F.lit(f"malformed CSV field {field.name}: "), text)).cast(field.dataType)
            value = F.when(text.isNotNull() & value.isNull(), malformed).otherwise(value)
        columns.append(value.alias(field.name))
    return raw.select(*columns)


def read_ratings_csv(spark: SparkSession, path: str, header: bool = False, mode: str = "FAILFAST") -> DataFrame:
    """Read a positional ratings CSV: columns 0-2 as ``(user_id int, item_id int, rating double)``.

    Later columns are ignored; an empty rating reads as null. Malformed values fail the read by default.
    """
    return read_positional_csv(spark, path, RATINGS_CSV_SCHEMA, header, mode)


def read_titles_csv(spark: SparkSession, path: str, header: bool = False, mode: str = "FAILFAST") -> DataFrame:
    """Read a positional titles CSV: columns 0-1 as ``(item_id int, title string)``; doubled quotes unescape."""
    return read_positional_csv(spark, path, TITLES_CSV_SCHEMA, header, mode)


def validate_ratings(ratings: DataFrame, rating_col: str = "rating") -> tuple[DataFrame, DataFrame]:
    """Split ratings into usable rows (a half star from 0.5 to 5.0) and a quarantine with a reason."""
    r = F.col(rating_col)
    reason = (F.when(r.isNull(), F.lit("null_rating"))
              .when(~r.isin(VALID_RATINGS), F.lit("bad_rating")))
    tagged = ratings.withColumn("_reason", reason)
    usable = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    quarantine = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return usable, quarantine


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One ``(user_id, item_id, rating, rated_at)`` per user and title: the latest rating, undated ones last.

    Of ratings given at the same time the higher one counts, so the result depends on neither row order nor repeats.
    """
    latest = ratings.groupBy("user_id", "item_id").agg(F.max(F.struct("rated_at", "rating")).alias("_latest"))
    return latest.select("user_id", "item_id", "_latest.rating", "_latest.rated_at")
