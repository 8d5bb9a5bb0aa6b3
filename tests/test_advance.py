"""Adding days to stored tables gives what a full rebuild for the later cut-off gives."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from verdant.plans.warehouse import ROLLUPS, Warehouse
from verdant.sources.tables import TableStore

START, END = dt.datetime(2026, 12, 25), dt.datetime(2027, 1, 1)
TABLES = (
    "orders", "baskets", "support_requests", "users",
    "mart_orders", "mart_orders_no_preagg", "mart_baskets", "mart_support_requests", "mart_users",
    "users_daily_by_browser", "support_requests_daily", "orders_partner_daily", "baskets_product_partner_daily",
)


def _rows(wh, name):
    df = wh.rollup(name, END, END) if name in ROLLUPS else wh.tables.read(name)
    return df.select(*(F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes))


def _same(a, b):
    for name in TABLES:
        left, right = _rows(a, name), _rows(b, name)
        assert left.count() == right.count() and left.exceptAll(right).isEmpty(), name


def test_advanced_tables_equal_a_full_rebuild(spark, small_dir, tmp_path):
    full = Warehouse(spark, small_dir, str(tmp_path / "full"), END)
    full.refresh(rollups=True)
    grown = Warehouse(spark, small_dir, str(tmp_path / "grown"), START)
    grown.refresh(rollups=True)
    before = {name: grown.tables.read(name).count() for name in ("mart_orders", "mart_baskets", "orders_partner_daily")}
    history = grown.tables.versions()["mart_orders"]

    gained = grown.advance(dt.datetime(2026, 12, 26)).collect() + grown.advance(END).collect()
    assert grown.tables.versions()["mart_orders"][0] == history  # earlier days were not written again
    assert len({(r.table_name, r.day) for r in gained}) == len(gained)
    assert all(START.date() <= r.day < END.date() and r.rows_added > 0 for r in gained)
    for name, rows in before.items():
        assert rows + sum(r.rows_added for r in gained if r.table_name == name) == full.tables.read(name).count()
    _same(grown, full)

    stored = grown.tables.versions()
    assert grown.advance(END).isEmpty() and grown.tables.versions() == stored
    reopened = Warehouse(spark, small_dir, str(tmp_path / "grown"), START)
    assert reopened.reached == END and reopened.advance(END).isEmpty()


def test_a_stopped_advance_changes_nothing_and_can_be_repeated(spark, small_dir, tmp_path, monkeypatch):
    wh = Warehouse(spark, small_dir, str(tmp_path / "store"), START)
    wh.refresh()
    stored, write = wh.tables.versions(), TableStore.write

    def stopping(self, df, name, *args, **kwargs):
        if name == "mart_baskets":
            raise InterruptedError
        return write(self, df, name, *args, **kwargs)

    monkeypatch.setattr(TableStore, "write", stopping)
    with pytest.raises(InterruptedError):
        wh.advance(END)
    assert wh.tables.versions() == stored and wh.reached == START
    monkeypatch.setattr(TableStore, "write", write)
    wh.advance(END)
    ids = wh.base("orders").agg(F.min("order_id"), F.max("order_id"), F.count_distinct("order_id"), F.count("order_id")).first()
    assert ids[0] == 1 and ids[1] == ids[2] == ids[3]
    with pytest.raises(ValueError, match="midnights"):
        wh.advance(END + dt.timedelta(days=1, hours=3))
