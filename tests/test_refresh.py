"""Stored tables follow changed raw data after a refresh, and later sessions find them."""

import shutil

from pyspark.sql import functions as F

from verdant.plans import jobs, warehouse
from verdant.plans.prepare import basket_items
from verdant.plans.warehouse import Warehouse
from verdant.sources.raw import read_raw_tables


def test_refresh_renews_all_that_is_made_from_the_marts(spark, small_dir, tmp_path, monkeypatch):
    raw = tmp_path / "raw"
    shutil.copytree(small_dir, raw, copy_function=shutil.copyfile)
    raw.chmod(0o755)
    monkeypatch.setattr(warehouse, "_OPEN", {})
    spark.conf.set("spark.verdant.warehouse.dir", str(tmp_path / "warehouse"))
    try:
        def orders_in(df):
            return df.agg(F.sum("count_of_order_id")).first()[0]

        before = orders_in(jobs.orders_monthly_from_rollup(spark, str(raw)))
        assert before == jobs.prepare_orders(spark, str(raw)).count() == jobs.mart_orders(spark, str(raw)).count()
        fewer = read_raw_tables(spark, small_dir)["order_batches"].where("batch = 1")
        (raw / "order_batches.parquet").rename(tmp_path / "old.parquet")
        fewer.write.parquet(str(raw / "order_batches.parquet"))
        jobs.refresh_marts(spark, str(raw)).collect()
        after = jobs.mart_orders(spark, str(raw)).count()
        assert 0 < after < before
        assert orders_in(jobs.orders_monthly_from_rollup(spark, str(raw))) == after
        assert jobs.prepare_orders(spark, str(raw)).count() == after
        stored = jobs._wh(spark, str(raw)).store.version("mart_orders")
        monkeypatch.setattr(warehouse, "_OPEN", {})  # as in another session
        assert jobs.mart_orders(spark, str(raw)).count() == after
        assert jobs._wh(spark, str(raw)).store.version("mart_orders") == stored
    finally:
        spark.conf.unset("spark.verdant.warehouse.dir")


def test_only_the_tables_that_a_report_needs_are_made(spark, small_dir, tmp_path):
    wh = Warehouse(spark, small_dir, str(tmp_path / "store"))
    assert wh.mart("mart_users").count() > 0
    assert set(wh.store.names()) == {"users", "mart_users"}
    assert wh.mart("mart_orders").count() > 0
    assert set(wh.store.names()) == {"users", "mart_users", "hot_users", "orders", "partners", "mart_orders"}


def test_tables_made_later_never_mix_old_and_new_raw_data(spark, small_dir, tmp_path):
    raw = tmp_path / "raw"
    shutil.copytree(small_dir, raw, copy_function=shutil.copyfile)
    raw.chmod(0o755)
    wh = Warehouse(spark, str(raw), str(tmp_path / "store"))
    before = wh.mart("mart_users").count()
    (raw / "users.parquet").rename(tmp_path / "old.parquet")
    read_raw_tables(spark, small_dir)["users"].where("user_id % 2 = 0").write.parquet(str(raw / "users.parquet"))
    assert wh.mart("mart_users").count() == before  # stored tables stay until something new has to be made from raw data
    orders = wh.mart("mart_orders")
    assert wh.mart("mart_users").count() < before
    assert orders.join(wh.mart("mart_users"), "user_id", "left_anti").isEmpty()


def test_basket_items_are_taken_from_their_mart(spark, small_dir, tmp_path):
    wh = Warehouse(spark, small_dir, str(tmp_path / "warehouse"))
    wh.ensure("baskets", "mart_baskets")
    assert wh.version("mart_baskets") < wh.version("baskets")  # versions sort by time
    found, expected = wh.base("baskets"), basket_items(wh.base("orders"), wh.raw["products"])
    assert found.dtypes == expected.dtypes and found.count() == expected.count()
    assert found.exceptAll(expected).isEmpty()
