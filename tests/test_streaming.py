"""Streams read in several sittings, with repeated rows in later files, end where the batch jobs do."""

import datetime as dt

from pyspark.sql import functions as F

from comparison import bag_difference
from verdant.plans import prepare as P
from verdant.sources.raw import read_raw_tables, typed_request_batches
from verdant.streaming import jobs as S


def _write(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def test_ticket_ingest_survives_restarts(spark, small_dir, tmp_path):
    raw = read_raw_tables(spark, small_dir)["request_batches"]
    source = str(tmp_path / "tickets")
    files = f"{source}/*/*.parquet"
    out = str(tmp_path / "ingest")
    _write(raw.filter(F.col("batch") == 1), source, "part1")
    S.start_ticket_ingest(spark, files, out, files_per_trigger=1).awaitTermination()
    # Second sitting: the other batch plus copies of rows already ingested.
    _write(raw.filter(F.col("batch") == 2), source, "part2")
    _write(raw.filter(F.col("batch") == 1).limit(50), source, "part3")
    S.start_ticket_ingest(spark, files, out, files_per_trigger=1).awaitTermination()
    got = S.ingested_tickets(spark, out)
    want, bad = typed_request_batches(raw)
    a, b = bag_difference([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert not a and not b
    assert S.quarantined_tickets(spark, out).count() == bad.count()


def test_orders_stream_counts_each_order_once(spark, small_dir, tmp_path):
    raw = read_raw_tables(spark, small_dir)
    orders = raw["order_batches"]
    source = str(tmp_path / "orders")
    files = f"{source}/*/*.parquet"
    folder = str(tmp_path / "daily")
    split = dt.datetime(2026, 1, 1)
    early = orders.filter(F.col("order_date") < F.lit("2026-01-01").cast("timestamp_ntz"))
    late = orders.filter(F.col("order_date") >= F.lit("2026-01-01").cast("timestamp_ntz"))
    _write(early, source, "part1")
    S.start_orders_partner_daily(spark, files, raw["users"], raw["products"], raw["partners"], folder, files_per_trigger=1).awaitTermination()
    # Second sitting: later rows, rows up to two days out of time order, and copies of old rows.
    near = early.filter(F.col("order_date") >= F.lit(split - dt.timedelta(days=2)).cast("timestamp_ntz"))
    _write(late, source, "part2")
    _write(near, source, "part3")
    _write(early.limit(30), source, "part4")
    S.start_orders_partner_daily(spark, files, raw["users"], raw["products"], raw["partners"], folder, files_per_trigger=1).awaitTermination()
    got = S.orders_partner_daily_result(spark, folder)
    batch = P.prepare_orders(orders, raw["users"], raw["products"], raw["partners"], P.DEFAULT_CUTOFF, thin=False)
    want = batch.groupBy(F.to_date("order_date").alias("day"), "partner_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("basket_total").cast("decimal(28,2)").alias("s")
    )
    a, b = bag_difference([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert not a and not b


def test_orders_stream_is_complete_whatever_the_order_of_files(spark, small_dir, tmp_path):
    raw = read_raw_tables(spark, small_dir)
    orders = raw["order_batches"]
    source, folder = str(tmp_path / "orders"), str(tmp_path / "daily")
    split = F.lit("2026-01-01").cast("timestamp_ntz")
    for part in range(4):  # batch after batch, later times first
        rows = orders.filter((F.col("batch") == part // 2 + 1) & ((F.col("order_date") >= split) == (part % 2 == 0)))
        _write(rows, source, f"part{part}")
        if part != 1:
            S.start_orders_partner_daily(spark, f"{source}/*/*.parquet", raw["users"], raw["products"], raw["partners"], folder, files_per_trigger=1).awaitTermination()
    got = S.orders_partner_daily_result(spark, folder).agg(F.sum("count_of_order_id")).first()[0]
    assert got == P.prepare_orders(orders, raw["users"], raw["products"], raw["partners"], P.DEFAULT_CUTOFF, thin=False).count()
