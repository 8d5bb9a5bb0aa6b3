"""Reading the raw collections with declared schemas, and typed loads with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.text import is_whole_number_text, whole_number
from verdant.operators.rows import append_batches
from verdant.sources import schemas

RAW_TABLES = tuple(schemas.RAW)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw collection stored as Parquet, read with its declared schema."""
    return spark.read.schema(schemas.RAW[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, folder, name) for name in RAW_TABLES}


# The raw table, and the batch of it, that each JSON collection holds.
JSON_COLLECTIONS = {
    "products": ("products", None),
    "partners": ("partners", None),
    "users": ("users", None),
    "orders": ("order_batches", 1),
    "orders_random": ("order_batches", 2),
    "support_requests": ("request_batches", 1),
    "support_requests_random": ("request_batches", 2),
}


def read_json_collection(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A raw collection stored as JSON, with the declared columns of table ``name``.

    The objects stand one to a line, or all in one array in each file, which the first sign tells. An absent field is
    NULL, and the order of fields doesn't matter. Lines can be read in parallel, an array only by one task.
    """
    first = spark.read.text(path).where("trim(value) != ''").limit(1).select(F.ltrim("value").startswith("[").alias("array")).first()
    return spark.read.schema(schemas.RAW[name]).option("multiLine", bool(first and first.array)).json(path)


def read_json_collections(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The raw tables from a folder of generated JSON collections, named ``<collection>.json``.

    Orders and tickets come in a main and a later collection, which are appended as batches 1 and 2.
    """
    parts: dict[str, list[DataFrame]] = {}
    for collection, (name, batch) in JSON_COLLECTIONS.items():
        rows = read_json_collection(spark, f"{folder.rstrip('/')}/{collection}.json", name)
        parts.setdefault(name, []).append(rows.drop("batch") if batch else rows)
    return {name: append_batches(*found).select(schemas.RAW[name].names) if len(found) > 1 else found[0] for name, found in parts.items()}


def write_json_collections(tables: dict[str, DataFrame], folder: str, compression: str = "none") -> None:
    """Store raw tables as the seven JSON collections, one object to a line, in a new folder."""
    for collection, (name, batch) in JSON_COLLECTIONS.items():
        rows = tables[name]
        write_json_collection(rows.where(F.col("batch") == batch).drop("batch") if batch else rows, f"{folder.rstrip('/')}/{collection}.json", compression)


def write_json_collection(df: DataFrame, path: str, compression: str = "none") -> None:
    """Store a generated collection as JSON Lines in a new folder; Spark reads ``gzip`` files like plain ones."""
    df.write.mode("errorifexists").json(path, compression=compression)


def distinct_rows(df: DataFrame, key: list[str]) -> DataFrame:
    """Drop repeated deliveries: exact copies of a row count once.

    Rows sharing ``key`` are promised to be identical copies, so this equals
    keeping one row per key. Whole-row ``distinct`` is used because it plans
    as a hash aggregate with a map-side combine (copies collapse before the
    shuffle), where keeping one row per key of rows holding arrays would plan
    as a sort-based aggregate of ``first`` values.
    """
    return df.distinct()


def typed_order_batches(order_batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct raw order rows into typed rows and quarantined rows.

    A row is quarantined when its partner id is present but is not a whole
    number once trimmed. Nothing else is judged here.
    """
    rows = distinct_rows(order_batches, ["batch", "order_id"])
    bad = F.coalesce(~is_whole_number_text(F.col("partner_id")), F.lit(False))
    valid = rows.filter(~bad).withColumn("partner_id", whole_number(F.col("partner_id")))
    quarantine = rows.filter(bad).withColumn("reason", F.lit("partner_id is not a whole number"))
    cols = ["order_id", "batch", "user_id", "order_date", "ordered_product_skus", "currency", "partner_id", "referrer"]
    return valid.select(*cols), quarantine


def typed_request_batches(request_batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct raw ticket rows into typed rows and rows whose rating is not a number."""
    rows = distinct_rows(request_batches, ["batch", "request_id"])
    bad = F.coalesce(~is_whole_number_text(F.col("feedback_rating")), F.lit(False))
    valid = rows.filter(~bad).withColumn("feedback_rating", whole_number(F.col("feedback_rating")))
    quarantine = rows.filter(bad).withColumn("reason", F.lit("feedback_rating is not a whole number"))
    cols = ["request_id", "batch", "order_id", "request_date", "reason", "feedback_rating"]
    return valid.select(*cols), quarantine


def typed_users(users: DataFrame) -> DataFrame:
    """One row per account; copies sharing a user id are identical."""
    return distinct_rows(users, ["user_id"])
