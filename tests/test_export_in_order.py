"""Orders exported in time order: files by name hold every row once, oldest first."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from verdant.plans import jobs
from verdant.sources.csv_tables import export_csv_in_order


def test_files_by_name_hold_all_orders_in_order(spark, small_dir, tmp_path):
    folder = tmp_path / "out"
    report = jobs.export_orders_in_time_order(spark, small_dir, str(folder), 700).orderBy("file_number").collect()
    files = sorted(f.name for f in folder.glob("*.csv"))
    assert [r.file_name for r in report] == files and [r.file_number for r in report] == list(range(1, len(files) + 1))
    rows = []
    for r in report:
        with Path(folder, r.file_name).open(newline="") as f:
            part = list(csv.DictReader(f))
        assert len(part) == r.rows_written and (len(part) == 700 or r is report[-1])
        assert [part[i]["order_date"][:19] for i in (0, -1)] == [t.isoformat()[:19] for t in (r.first_order_date, r.last_order_date)]
        rows += part
    total = jobs._wh(spark, small_dir).base("orders").count()
    assert [int(r["order_id"]) for r in rows] == list(range(1, total + 1))
    dates = [r["order_date"] for r in rows]
    assert dates == sorted(dates)
    with pytest.raises(AnalysisException):
        jobs.export_orders_in_time_order(spark, small_dir, str(folder), 700)


def test_empty_tables_and_too_many_files(spark, small_dir, tmp_path):
    orders = jobs._wh(spark, small_dir).base("orders")
    assert export_csv_in_order(orders.where("false"), "orders", "order_id", "order_date", str(tmp_path / "none")).isEmpty()
    many = orders.sparkSession.range(100_001)
    with pytest.raises(ValueError, match="too many"):
        export_csv_in_order(many, "orders", "id", "id", str(tmp_path / "many"), 1)
