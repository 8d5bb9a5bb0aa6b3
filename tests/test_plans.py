"""Plan shape: no Python in the hot path, and period filters reach the scan."""

import datetime as dt

from verdant.plans import jobs
from verdant.plans import reports as rep
from verdant.plans.marts import mart_orders
from verdant.plans.warehouse import warehouse_for


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, small_dir):
    for fn in (jobs.orders_kpis_by_partner, jobs.partner_period_scorecard, jobs.support_monthly_from_rollup, jobs.prepare_orders):
        plan = _plan(fn(spark, small_dir))
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_period_filter_is_pushed_to_parquet(spark, small_dir):
    mart = warehouse_for(spark, small_dir).mart("mart_orders")
    plan = _plan(rep.period_comparison(mart, "last 30 days", dt.datetime(2027, 1, 1), dt.datetime(2027, 1, 8)))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan


def test_orders_are_shuffled_without_partner_details(spark, small_dir):
    wh = warehouse_for(spark, small_dir)
    orders, users, partners, hot = (wh.base(name) for name in ("orders", "users", "partners", "hot_users"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = _plan(mart_orders(orders, users, partners, hot)).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(user_id" in line]
    assert shuffles
    for i in shuffles:
        depth = lines[i].index("Exchange")
        below = next((k for k in range(i + 1, len(lines)) if len(lines[k]) - len(lines[k].lstrip(" :+-")) <= depth), len(lines))
        assert "partner_name" not in "".join(lines[i:below])
