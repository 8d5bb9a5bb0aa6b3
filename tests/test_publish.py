"""One consistent set of tables at any time: stopped refreshes, publishing, and JSON collections."""

import json

import pytest
from pyspark.sql import functions as F

from verdant.plans import jobs
from verdant.plans.warehouse import Warehouse
from verdant.sources.csv_tables import read_csv_table
from verdant.sources.raw import read_json_collections, read_raw_tables, write_json_collections
from verdant.sources.tables import TableStore

ANCHOR, AS_OF = jobs.ANCHOR, jobs.AS_OF


class Stopped(Exception):
    pass


def _counts(wh):
    orders, tickets = wh.base("orders"), wh.base("support_requests")
    lost = tickets.join(orders, "order_id", "left_anti").count()
    return wh.mart("mart_orders").count(), orders.count(), wh.base("baskets").select("order_id").distinct().count(), lost


def test_readers_keep_the_previous_set_wherever_a_refresh_stops(spark, small_dir, tmp_path, monkeypatch):
    def raw(batches):
        tables = read_raw_tables(spark, small_dir)
        return lambda *_: tables | {"order_batches": tables["order_batches"].where(F.col("batch") <= batches)}

    root = str(tmp_path / "store")
    first = Warehouse(spark, "raw", root, read_raw=raw(1))
    first.refresh(rollups=True)
    before = _counts(first)
    assert before[0] == before[1] == before[2] > 0 and before[3] == 0
    write, left = TableStore.write, []

    def stopping(self, df, name, *args, **kwargs):
        if not left:
            raise Stopped
        left.pop()
        return write(self, df, name, *args, **kwargs)

    monkeypatch.setattr(TableStore, "write", stopping)
    for written in (2, 7, 12):
        left = [0] * written
        with pytest.raises(Stopped):
            Warehouse(spark, "raw", root, read_raw=raw(2)).refresh(rollups=True)
        left = []
        # Nothing is built on reading either: another write would stop this reader.
        assert _counts(Warehouse(spark, "raw", root, read_raw=raw(2))) == before
    monkeypatch.setattr(TableStore, "write", write)
    later = Warehouse(spark, "raw", root, read_raw=raw(2))
    later.refresh()
    after = _counts(later)
    assert after[0] == after[1] == after[2] > before[0] and after[3] == 0


def test_tables_added_to_a_replaced_set_are_given_up(spark, tmp_path):
    from verdant.sources.tables import TableSet

    tables = TableSet(TableStore(spark, str(tmp_path)))
    draft = tables.draft()
    draft.write(spark.range(3), "a")
    assert draft.commit()
    more = tables.draft(keep=True)
    more.write(more.read("a"), "b")
    newer = tables.draft()
    newer.write(spark.range(5), "a")
    assert newer.commit()
    assert not more.commit()
    assert set(tables.versions()) == {"a"} and tables.read("a").count() == 5


def test_rollups_follow_a_new_day_without_being_rebuilt(spark, small_dir, tmp_path):
    import datetime as dt

    from verdant.operators import rollups as R

    wh = Warehouse(spark, small_dir, str(tmp_path / "store"))
    wh.refresh(rollups=True)
    stored = wh.tables.versions()
    for as_of in (AS_OF, AS_OF + dt.timedelta(days=40), ANCHOR - dt.timedelta(days=3), AS_OF + dt.timedelta(hours=5)):
        found = wh.rollup("baskets_product_partner_daily", ANCHOR, as_of)
        keys = ["day", "product_name", "partner_name", "count_of_product_name", "sum_of_basket_total"]
        expected = R.baskets_product_partner_daily(wh.mart("mart_baskets"), ANCHOR, as_of)
        assert found.select(keys).exceptAll(expected.select(keys)).isEmpty() and found.count() == expected.count()
    assert wh.tables.versions() == stored


def test_compressed_json_collections_hold_the_same_rows(spark, small_dir, tmp_path):
    raw = read_raw_tables(spark, small_dir)
    write_json_collections(raw, str(tmp_path / "json"), "gzip")
    assert list((tmp_path / "json" / "orders.json").glob("part-*.json.gz"))
    for name, found in read_json_collections(spark, str(tmp_path / "json")).items():
        assert found.count() == raw[name].count() and found.exceptAll(raw[name]).isEmpty()
