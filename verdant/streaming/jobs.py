"""Streaming ingestion of raw orders and tickets.

Both jobs read Parquet files as they land, keep their progress and
de-duplication state in a checkpoint folder, and write each micro-batch
(epoch) to its own table exactly once. An interrupted write leaves no committed
version; a micro-batch replayed after a success finds one and writes nothing, and a restart resumes from the
committed offsets: nothing is lost or counted twice, and nothing is deleted.

State lives in the RocksDB state store when the session has not chosen one,
so large de-duplication state spills to local disk instead of the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from verdant.functions.text import whole_number
from verdant.plans import prepare as P
from verdant.sources import schemas
from verdant.sources.raw import typed_request_batches
from verdant.sources.tables import TableStore

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def _prefer_rocksdb(spark: SparkSession) -> None:
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if spark.conf.get(STATE_STORE_CONF, default) == default:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB)


def read_order_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.RAW_ORDER_BATCHES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def read_ticket_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.RAW_REQUEST_BATCHES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _epoch(epoch_id: int) -> str:
    return f"epoch-{epoch_id:012d}"


def order_partials(batch: DataFrame, users: DataFrame, products: DataFrame, partners: DataFrame, cutoff) -> DataFrame:
    """Daily orders and revenue per partner for one micro-batch of distinct raw orders."""
    kept = P.orders_after_signup(P.before_cutoff(batch, "order_date", cutoff), users)
    kept = kept.withColumn("partner_id", whole_number(F.col("partner_id")))
    priced = P.finish_orders(kept, products, partners, thin=False)
    return priced.groupBy(F.to_date("order_date").alias("day"), "partner_id").agg(
        F.count(F.lit(1)).alias("count_of_order_id"), F.sum("basket_total").alias("sum_of_basket_total")
    )


def running_orders_partner_daily(partials: DataFrame) -> DataFrame:
    return partials.groupBy("day", "partner_id").agg(
        F.sum("count_of_order_id").cast("long").alias("count_of_order_id"),
        F.sum("sum_of_basket_total").cast("decimal(28,2)").alias("sum_of_basket_total"),
    )


def start_orders_partner_daily(
    spark: SparkSession,
    source: str,
    users: DataFrame,
    products: DataFrame,
    partners: DataFrame,
    folder: str,
    cutoff=P.DEFAULT_CUTOFF,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep daily order counts and revenue per partner current as raw order files arrive.

    Every order counts in its own day however late it comes: the checkpointed
    state holds each (batch, order_id) seen, so it grows with the distinct
    orders. Each epoch adds its sums to the result of the one before and
    commits that as a table of its own under ``folder/results``; a replayed
    epoch finds its table there and adds nothing.
    """
    _prefer_rocksdb(spark)
    distinct = read_order_stream(spark, source, files_per_trigger).dropDuplicates(["batch", "order_id"])
    results = TableStore(spark, f"{folder}/results")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        name = _epoch(epoch_id)
        if results.exists(name):
            return
        batch = batch.persist()  # used more than once, and costly to take from the state again
        sums = order_partials(batch, users, products, partners, cutoff)
        before = [n for n in results.names() if n < name]
        if before:
            sums = sums.unionByName(results.read(before[-1]))
        results.write(running_orders_partner_daily(sums), name)
        batch.unpersist()

    writer = distinct.writeStream.foreachBatch(handle).option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def orders_partner_daily_result(spark: SparkSession, folder: str) -> DataFrame:
    """The running result after the last committed epoch."""
    results = TableStore(spark, f"{folder}/results")
    return results.read(results.names()[-1])


def start_ticket_ingest(
    spark: SparkSession, source: str, folder: str, available_now: bool = True, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append typed ticket rows to ``folder/typed`` and invalid ones to ``folder/quarantine``.

    De-duplication keeps every (batch, request_id) seen in checkpointed state,
    so a copy arriving after any number of restarts is still dropped.
    """
    _prefer_rocksdb(spark)
    distinct = read_ticket_stream(spark, source, files_per_trigger).dropDuplicates(["batch", "request_id"])

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        valid, bad = typed_request_batches(batch)
        TableStore(spark, f"{folder}/typed").write_once(valid, _epoch(epoch_id))
        TableStore(spark, f"{folder}/quarantine").write_once(bad, _epoch(epoch_id))
        batch.unpersist()

    writer = distinct.writeStream.foreachBatch(handle).option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_tickets(spark: SparkSession, folder: str) -> DataFrame:
    cols = [f.name for f in schemas.RAW_REQUEST_BATCHES.fields]
    return TableStore(spark, f"{folder}/typed").read_all().select(*cols)


def quarantined_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return TableStore(spark, f"{folder}/quarantine").read_all()
