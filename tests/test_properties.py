"""Laws of the prepared tables, and independence from the partition count."""

import datetime as dt

from pyspark.sql import functions as F

from verdant.plans import jobs
from verdant.plans import prepare as P
from verdant.sources.raw import read_raw_tables


def test_prepared_tables_keep_their_laws(spark, small_dir):
    result = jobs.validate_prepared_tables(spark, small_dir).collect()
    assert len(result) == 7 and all(r.passed for r in result)


def test_mart_metric_twins_agree(spark, small_dir):
    k = jobs.orders_kpis_by_partner(spark, small_dir).collect()
    for r in k:
        assert r.count_distinct_order_id == r.count_of_order_id
        assert r.sum_distinct_basket_total == r.sum_of_basket_total


def test_rollups_answer_like_the_mart(spark, small_dir):
    monthly = {(r.month, r.reason): r for r in jobs.support_monthly_from_rollup(spark, small_dir).collect()}
    mart = jobs.mart_support_requests(spark, small_dir)
    direct = mart.groupBy(
        F.trunc(F.to_date(F.timestamp_add("SECOND", F.lit(604800), F.col("request_date"))), "month").alias("month"), "reason"
    ).agg(F.count("request_id").alias("n"), F.avg("feedback_rating").alias("a"), F.count_distinct("user_id").alias("u"))
    for r in direct.collect():
        m = monthly[(r.month, r.reason)]
        assert m.count_of_request_id == r.n and m.count_distinct_user_id == r.u
        assert (m.average_of_feedback_rating is None and r.a is None) or abs(m.average_of_feedback_rating - r.a) < 1e-9


def test_orders_do_not_depend_on_partitioning(spark, small_dir):
    raw = read_raw_tables(spark, small_dir)
    cut = dt.datetime(2027, 1, 1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            df = P.prepare_orders(raw["order_batches"], raw["users"], raw["products"], raw["partners"], cut, thin=True, seed=5)
            results.append(sorted(tuple(r) for r in df.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_thinning_only_removes_unpopular_first_copies(spark, small_dir):
    from verdant.plans.warehouse import warehouse_for

    plain = {r.order_id: r.ordered_product_skus for r in warehouse_for(spark, small_dir).base("orders").collect()}
    thinned = {r.order_id: r.ordered_product_skus for r in jobs.thin_unpopular_products(spark, small_dir).collect()}
    assert plain.keys() == thinned.keys()
    changed = 0
    for oid, before in plain.items():
        after = thinned[oid]
        if before is None or not before:
            assert after == before
            continue
        assert 1 <= len(after) <= len(before)
        changed += after != before
    assert changed > 0


def test_traced_orders_carry_the_numbers_of_the_prepared_ones(spark, small_dir):
    traced = jobs.trace_raw_orders(spark, small_dir).filter("outcome = 'kept'").select("prepared_order_id")
    prepared = jobs.prepare_orders(spark, small_dir).select("order_id")
    assert traced.exceptAll(prepared).isEmpty() and prepared.exceptAll(traced).isEmpty()


def test_causality_report_counts_are_consistent(spark, small_dir):
    rules = {r.rule: r.violations for r in jobs.raw_causality_report(spark, small_dir).collect()}
    assert set(rules) == {
        "order_repeated", "order_unknown_user", "order_not_after_signup", "order_at_or_after_cutoff", "order_bad_partner_id",
        "ticket_repeated", "ticket_unknown_order", "ticket_not_after_order", "ticket_at_or_after_cutoff", "ticket_bad_rating",
    }
    assert all(v >= 0 for v in rules.values())
