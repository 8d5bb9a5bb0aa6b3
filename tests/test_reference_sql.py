"""Every report with reference SQL equals DuckDB's answer on the smallest data set."""

import pytest

from comparison import bag_difference, duckdb_rows
from verdant.plans import jobs
from verdant.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference_sql(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    names, expected = duckdb_rows(small_dir, SQL[name])
    assert df.columns == names
    only_spark, only_sql = bag_difference([tuple(r) for r in df.collect()], expected)
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])
