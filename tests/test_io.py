"""CSV round trips and versioned table replacement."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from verdant.sources import csv_tables
from verdant.sources.tables import TableStore


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up rows with commas, quotes, apostrophes, JSON text and padded values.
    users = spark.createDataFrame(
        [
            (1, "  a@x ", dt.datetime(2025, 1, 1, 1, 2, 3), "chrome", '{"city":"O Fallon, \\"Big\\"","street_number":3}'),
            (2, None, dt.datetime(2025, 1, 2), None, None),
            (3, "", dt.datetime(2025, 1, 3), "lynx", "{}"),
        ],
        "user_id long, email string, created_date timestamp_ntz, browser string, shipping_address string",
    )
    orders = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1), 1, 4, [1, 2, 2], "USD", Decimal("12.50"), 1.5, "ppc"), (2, dt.datetime(2025, 1, 1), 1, None, [], None, Decimal("0"), None, None)],
        "order_id long, order_date timestamp_ntz, user_id long, partner_id long, ordered_product_skus array<bigint>, currency string, basket_total decimal(18,2), profit double, referrer string",
    )
    folder = str(tmp_path / "csv")
    csv_tables.write_csv_table(csv_tables.to_csv_columns(users, "users"), f"{folder}/users", quote_all=True)
    csv_tables.write_csv_table(csv_tables.to_csv_columns(orders, "orders"), f"{folder}/orders")
    back_users = csv_tables.read_csv_table(spark, f"{folder}/users", "users")
    back_orders = csv_tables.read_csv_table(spark, f"{folder}/orders", "orders")
    assert csv_tables.same_bag(back_users, users).collect()[0].equal
    assert csv_tables.same_bag(back_orders, orders).collect()[0].equal
    line = spark.read.text(f"{folder}/users").filter(F.col("value").startswith('"1"')).collect()[0].value
    assert line.startswith('"1","  a@x "')


def test_store_reads_only_committed_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.write(spark.range(3), "t")
    first = store.location("t")
    store.write(spark.range(5), "t")
    assert store.location("t") != first and store.read("t").count() == 5
    # A folder without the commit marker (an interrupted write) is ignored.
    (tmp_path / "store" / "t" / "v=99999999999999999999-broken").mkdir()
    assert store.read("t").count() == 5


def test_write_once_ignores_interrupted_writes_and_skips_committed_ones(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    spark.range(10).write.parquet(f"{tmp_path}/epoch-1/v=1-stopped")
    (tmp_path / "epoch-1" / "v=1-stopped" / "_SUCCESS").unlink()  # part files without the marker, as a stop leaves them
    for _ in range(2):
        store.write_once(spark.range(3), "epoch-1")
    store.write_once(spark.range(3, 5), "epoch-2")
    assert store.names() == ["epoch-1", "epoch-2"]
    assert sorted(r.id for r in store.read_all().collect()) == [0, 1, 2, 3, 4]


def test_tables_are_compared_by_every_value_and_copy_without_a_shuffle(spark):
    schema = "a string, b string, c array<long>, d struct<x: string, y: string>, e timestamp_ntz"
    at = dt.datetime(2026, 1, 1, 0, 0, 0, 1)
    rows = [("a,b", None, [1, 2], ("u", None), at), ("a", "b", None, None, None), ("a", "b", None, None, None)]
    table = spark.createDataFrame(rows, schema)
    assert csv_tables.same_bag(table, spark.createDataFrame(rows[::-1], schema)).first().equal
    assert csv_tables.same_bag(table.limit(0), table.limit(0)).first().equal
    changed = [(None, "a,b", *rows[0][2:]), (*rows[0][:3], (None, "u"), at), (*rows[0][:4], at.replace(microsecond=2)), (*rows[0][:2], [2, 1], *rows[0][3:])]
    for other in ([rows[0], rows[0], rows[1]], rows[:2], *([row, *rows[1:]] for row in changed)):
        assert not csv_tables.same_bag(table, spark.createDataFrame(other, schema)).first().equal
    plan = csv_tables.same_bag(table, table)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
