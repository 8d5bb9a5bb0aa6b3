"""Base tables as CSV files with headers, and typed loads of them.

Fields holding commas, quotes, apostrophes or JSON survive because quotes are
escaped by doubling them (RFC 4180) and whitespace is never trimmed. NULL is
written as a backslash and N so that it stays apart from the empty string. SKU lists
become JSON array text; the users file quotes every field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.sources import schemas
from verdant.sources.schemas import ADDRESS

CSV_TABLES = ("orders", "baskets", "products", "partners", "users", "support_requests")

# NULL is written as \N: with every field quoted, an empty string and NULL
# would otherwise both come out as "".
_COMMON = {
    "header": "true",
    "nullValue": "\\N",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_schema(name: str) -> T.StructType:
    """The declared CSV schema: the base schema with arrays held as text."""
    fields = []
    for f in schemas.BASE[name].fields:
        dtype = T.StringType() if isinstance(f.dataType, T.ArrayType) else f.dataType
        fields.append(T.StructField(f.name, dtype))
    return T.StructType(fields)


def to_csv_columns(df: DataFrame, name: str) -> DataFrame:
    cols = []
    for f in schemas.BASE[name].fields:
        c = F.col(f.name)
        cols.append(F.to_json(c).alias(f.name) if isinstance(f.dataType, T.ArrayType) else c)
    return df.select(*cols)


def write_csv_table(df: DataFrame, path: str, quote_all: bool = False) -> None:
    """Write a header row and the rows into a new folder (an existing one is an error, never replaced)."""
    writer = df.write.mode("errorifexists").options(**_COMMON)
    if quote_all:
        writer = writer.option("quoteAll", "true")
    writer.csv(path)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one exported table with its declared types; SKU lists parsed back from JSON."""
    raw = spark.read.options(**_COMMON).schema(csv_schema(name)).csv(path)
    cols = []
    for f in schemas.BASE[name].fields:
        c = F.col(f.name)
        cols.append(F.from_json(c, f.dataType).alias(f.name) if isinstance(f.dataType, T.ArrayType) else c)
    return raw.select(*cols)


def export_base_tables_csv(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the six base tables as CSV; one row per table with the data rows written."""
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name in CSV_TABLES:
        path = f"{folder.rstrip('/')}/{name}"
        write_csv_table(to_csv_columns(tables[name], name), path, quote_all=(name == "users"))
        written = read_csv_table(spark, path, name)
        counts.append(written.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(name).alias("table_name"), "rows_written"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def export_csv_in_order(df: DataFrame, name: str, id_col: str, time_col: str, folder: str, rows_per_file: int = 10_000) -> DataFrame:
    """Write a base table whose ids run from 1 in time order as CSV files that follow that order.

    The first file by name holds the first ``rows_per_file`` rows, and so on; only the last may hold fewer. A row's id
    tells its file, so one shuffle deals out the rows, and each task sorts and writes one file. The folder must be new:
    files of two runs never mix. Names sort as text up to 100,000 files; a table that needs more is refused, so ask for
    longer files then. An empty table gives no row here.

    One row per file, read back: ``file_number``, ``file_name``, ``rows_written`` and the times of its first and last row.
    """
    files = max(1, -(-df.count() // rows_per_file))
    if files > 100_000:
        raise ValueError(f"{files} files are too many for names in order; write more than {rows_per_file} rows per file")
    number = F.floor((F.col(id_col) - 1) / rows_per_file).cast("int")
    write_csv_table(to_csv_columns(df, name).repartitionById(files, number).sortWithinPartitions(id_col), folder)
    written = df.sparkSession.read.options(**_COMMON).schema(csv_schema(name)).csv(folder)
    return written.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.ceil(F.min(id_col) / rows_per_file).cast("int").alias("file_number"),
        F.count(F.lit(1)).alias("rows_written"),
        F.min_by(time_col, id_col).alias(f"first_{time_col}"),
        F.max_by(time_col, id_col).alias(f"last_{time_col}"),
    ).select("file_number", "file_name", "rows_written", f"first_{time_col}", f"last_{time_col}")


def _comparable(df: DataFrame, name: str) -> DataFrame:
    """Compare JSON address text by value."""
    if name == "users":
        return df.withColumn("shipping_address", F.from_json("shipping_address", ADDRESS))
    return df


def fingerprint(df: DataFrame) -> DataFrame:
    """One row with the number of rows and two sums of 64-bit hashes of them.

    Every value of every row counts, copies count as often as they occur, and the order doesn't matter.
    """
    def text(field: T.StructField):
        value = F.col(f"`{field.name}`")
        return F.to_json(value, {"ignoreNullFields": "false"}) if isinstance(field.dataType, T.StructType) else value.cast("string")

    row = F.to_json(F.array(*(text(f) for f in df.schema.fields)))  # quoted, so that no two different rows read alike
    sums = (F.sum(F.xxhash64(F.lit(key), row).cast("decimal(20,0)")) for key in (1, 2))
    return df.agg(F.struct(F.count(F.lit(1)).alias("rows"), *(total.alias(f"sum_{i}") for i, total in enumerate(sums))).alias("fingerprint"))


def same_bag(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row with ``equal``: true when both hold the same rows with the same multiplicities.

    Fingerprints of 128 bits are compared, so that no row is shuffled however large the tables are. Different tables
    would pass for equal with a chance of about 1e-38.
    """
    other = fingerprint(b).withColumnRenamed("fingerprint", "other")
    return fingerprint(a).crossJoin(other).select(F.col("fingerprint").eqNullSafe(F.col("other")).alias("equal"))


def load_base_tables_csv(
    spark: SparkSession, folder: str, sources: dict[str, DataFrame], store=None
) -> DataFrame:
    """Load each exported CSV table with declared types, store it typed, and compare with its source.

    Returns one row per table: table_name, row_count and equal.
    """
    out = None
    for name in CSV_TABLES:
        loaded = read_csv_table(spark, f"{folder.rstrip('/')}/{name}", name)
        if store is not None:
            loaded = store.replace(loaded, f"csv_{name}")
        eq = same_bag(_comparable(loaded, name), _comparable(sources[name].select(*loaded.columns), name))
        part = loaded.agg(F.count(F.lit(1)).alias("row_count")).withColumn("_one", F.lit(1)).join(
            eq.withColumn("_one", F.lit(1)), "_one"
        ).select(F.lit(name).alias("table_name"), "row_count", "equal")
        out = part if out is None else out.unionByName(part)
    return out
