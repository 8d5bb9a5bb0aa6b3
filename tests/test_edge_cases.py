"""Hand-made rows for the boundary cases of preparation, dimensions and metrics.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from verdant.functions import calendar as cal
from verdant.functions import measures as ms
from verdant.operators.baskets import basket_total, thin_skus
from verdant.operators.metrics import KeyedSum, metric_query
from verdant.operators.profiling import histogram
from verdant.plans import prepare as P
from verdant.sources import schemas

T0 = dt.datetime(2025, 2, 13, 12, 0, 0)


def test_children_must_follow_their_parent(spark):
    users = spark.createDataFrame([(1, "a@x", T0, "chrome", None)], schemas.RAW_USERS)
    orders = spark.createDataFrame(
        [
            (10, 1, 1, T0 - dt.timedelta(seconds=1), [1], "USD", "1", "ppc"),
            (11, 1, 1, T0, [1], "USD", "1", "ppc"),
            (12, 1, 1, T0 + dt.timedelta(seconds=1), [1], "USD", "1", "ppc"),
            (13, 1, 2, T0 + dt.timedelta(seconds=1), [1], "USD", "1", "ppc"),
        ],
        schemas.RAW_ORDER_BATCHES,
    )
    kept = P.orders_after_signup(orders, users).select("order_id").collect()
    assert [r.order_id for r in kept] == [12]


def test_cutoff_is_strict(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 2, 12, 23, 59, 59),), (dt.datetime(2025, 2, 13),)], "ts timestamp_ntz")
    out = P.before_cutoff(df, "ts", dt.datetime(2025, 2, 13)).collect()
    assert out == [Row(ts=dt.datetime(2025, 2, 12, 23, 59, 59))]


def test_equal_ids_in_two_batches_are_two_orders(spark):
    users = spark.createDataFrame([(1, "a@x", T0, "chrome", None)], schemas.RAW_USERS)
    t = T0 + dt.timedelta(hours=1)
    orders = spark.createDataFrame(
        [(1, 2, 1, t, [1], "USD", "1", "ppc"), (1, 1, 1, t, [2], "USD", "1", "ppc"), (1, 1, 1, t, [2], "USD", "1", "ppc")],
        schemas.RAW_ORDER_BATCHES,
    )
    out = P.renumbered_orders(orders, users, dt.datetime(2030, 1, 1)).orderBy("order_id").collect()
    assert [(r.order_id, r.batch) for r in out] == [(1, 1), (2, 2)]


def test_thinning_keeps_one_item_when_every_draw_hits(spark):
    df = spark.createDataFrame([(1, [3, 5, 3]), (2, [5, 2]), (3, [7]), (4, []), (5, None)], "id long, skus array<bigint>")
    # An unpopular set holding every SKU and a seed whose removal draws all hit is not
    # guaranteed, so check the laws that hold for any draws instead.
    out = df.withColumn("_u", F.array(*[F.lit(i) for i in range(1, 10)]).cast("array<bigint>")).select(
        "id", "skus", thin_skus(F.col("skus"), F.col("id"), F.col("_u"), 5).alias("t")
    )
    for r in out.collect():
        if r.skus is None:
            assert r.t is None
        elif not r.skus:
            assert r.t == []
        else:
            assert 1 <= len(r.t) <= len(r.skus)
            rest = list(r.skus)
            for x in r.t:
                assert x in rest
                rest.remove(x)
            assert len(rest) == len(set(rest))


def test_empty_and_unknown_baskets_total_zero(spark):
    prices = F.create_map(F.lit(1).cast("long"), F.lit(10).cast(schemas.MONEY), F.lit(2).cast("long"), F.lit(None).cast(schemas.MONEY))
    df = spark.createDataFrame([([],), ([99],), (None,), ([1, 1, 2],)], "skus array<bigint>")
    out = [r.t for r in df.select(basket_total(F.col("skus"), prices).alias("t")).collect()]
    assert out == [Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("20.00")]


def test_item_profit_and_basket_revenue(spark):
    rows = [("o1", "i1", Decimal("10"), Decimal("50"), 0.18), ("o1", "i2", Decimal("10"), Decimal("50"), 0.18), ("o1", "i3", Decimal("30"), Decimal("50"), 0.18)]
    df = spark.createDataFrame(rows, "order_id string, item_id string, item_price decimal(18,2), basket_total decimal(18,2), rate double")
    df = df.withColumn("item_profit", F.col("item_price").cast("double") * F.col("rate"))
    profits = sorted(round(r.item_profit, 6) for r in df.collect())
    assert profits == [1.8, 1.8, 5.4]
    sums = df.agg(F.sum("basket_total").alias("per_item")).collect()[0]
    assert sums.per_item == Decimal("150.00")
    once = metric_query(df, [], {"revenue": KeyedSum("basket_total", "order_id")}).collect()[0]
    assert once.revenue == Decimal("50.00")


def test_keyed_sum_counts_each_order_once(spark):
    rows = [("r", "a", Decimal("50"))] * 3 + [("r", "b", Decimal("50"))]
    df = spark.createDataFrame(rows, "reason string, order_id string, basket_total decimal(18,2)")
    out = metric_query(df, ["reason"], {"s": KeyedSum("basket_total", "order_id")}).collect()[0]
    assert out.s == Decimal("100.00")


def test_margin_tier_boundaries_are_exact(spark):
    rates = [0.07, 0.08, 0.12, 0.14, None]
    df = spark.createDataFrame([(Decimal("29"), r) for r in rates], "price decimal(18,2), rate double")
    tiers = [r.t for r in df.select(ms.item_profit_margin_tier(F.col("price"), F.col("rate")).alias("t")).collect()]
    assert tiers == ["Low profit margin", "Mid profit margin", "Mid profit margin", "High profit margin", "Mid profit margin"]


def test_zero_denominators_give_null(spark):
    df = spark.createDataFrame([(0.0, Decimal("0")), (5.0, Decimal("0"))], "p double, r decimal(18,2)")
    assert [r.m for r in df.select(ms.profit_margin(F.col("p"), F.col("r")).alias("m")).collect()] == [None, None]


def test_shared_emails_give_negative_difference(spark):
    df = spark.createDataFrame([("1", "a"), ("2", "a"), ("3", "b")], "user_id string, email string")
    out = df.agg((F.count_distinct("email") - F.count_distinct("user_id")).alias("d")).collect()[0]
    assert out.d == -1


def test_shift_drops_fractional_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 2, 12, 18, 0),)], "ts timestamp_ntz")
    out = df.select(cal.shift_to_now("ts", dt.datetime(2025, 2, 13), dt.datetime(2025, 3, 1, 12, 0, 0, 900000)).alias("s")).collect()
    assert out[0].s == dt.datetime(2025, 3, 1, 6, 0)


def test_grains_of_a_sunday(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1, 9, 30),)], "ts timestamp_ntz")
    g = df.select(*[v.alias(k) for k, v in cal.time_grains(F.col("ts")).items()]).collect()[0]
    assert g.day_of_week_name == "Sunday" and g.day_of_week_index == 1
    assert g.week == dt.date(2023, 1, 1) and g.week_num == 1 and g.quarter_name == "Q1"


def test_period_labels(spark):
    days = [dt.date(2025, 3, 15), dt.date(2025, 3, 8), dt.date(2025, 3, 7), dt.date(2025, 2, 28), dt.date(2024, 3, 14)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    labels = [r.p for r in df.select(cal.order_date_period(F.col("d"), "last 7 days", dt.date(2025, 3, 15)).alias("p")).collect()]
    assert labels == ["out of range", "current period", "previous period", "out of range", "previous year"]
    leap = spark.createDataFrame([(dt.date(2024, 2, 29),)], "d date")
    assert leap.select(cal.order_date_period(F.col("d"), "yesterday", dt.date(2025, 3, 1)).alias("p")).collect()[0].p == "previous year"


def test_invalid_custom_range_labels_every_row(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1),)], "d date")
    assert df.select(cal.order_date_custom_period(F.col("d"), None, "2025-01-31").alias("p")).collect()[0].p == "invalid date range"
    assert df.select(cal.order_date_custom_period(F.col("d"), "2025-02-01", "2025-01-31").alias("p")).collect()[0].p == "invalid date range"


def test_address_quotes_and_malformed_json(spark):
    users = spark.createDataFrame([(1, "a", T0, "x", ("Miller's Row", 1, "00001", "Côte d'Ivoire", "O'Fallon"))], schemas.RAW_USERS)
    out = P.prepare_users(users).select(F.get_json_object("shipping_address", "$.city").alias("c")).collect()[0]
    assert out.c == "OFallon"
    bad = spark.createDataFrame([("{not json",)], "a string")
    assert bad.select(F.get_json_object("a", "$.city").alias("c")).collect()[0].c is None


def test_histogram_places_values_in_equal_width_bins(spark):
    df = spark.createDataFrame([(0,), (5,), (10,)], "v int")
    out = histogram(df, "v", 5, "n").collect()
    assert [r.n for r in out] == [1, 0, 1, 0, 1]
    same = spark.createDataFrame([(3,), (3,)], "v int")
    assert [r.n for r in histogram(same, "v", 4, "n").collect()] == [2, 0, 0, 0]


def test_text_numbers(spark):
    from verdant.functions.text import whole_number

    df = spark.createDataFrame([(" 8",), ("10 ",), ("7.0",), ("07",), ("",), ("n/a",), ("7.5",), (None,)], "t string")
    assert [r.n for r in df.select(whole_number(F.col("t")).alias("n")).collect()] == [8, 10, 7, 7, None, None, None, None]


def test_hot_key_split_join_equals_plain_join(spark):
    from verdant.operators.skew import join_splitting_hot_keys

    # Made-up facts where key 1 holds most rows and key 9 has no match.
    facts = spark.createDataFrame([(i, 1 if i % 3 else (i % 7) + 2) for i in range(300)] + [(1000, 9), (1001, None)], "id long, k long")
    dim = spark.createDataFrame([(k, f"v{k}") for k in range(1, 8)], "dk long, v string")
    for how in ("left", "inner"):
        got = join_splitting_hot_keys(facts, dim, "k", "dk", how, max_hot_keys=10).select("id", "k", "v")
        want = facts.join(dim, facts["k"] == dim["dk"], how).select("id", "k", "v")
        assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_hot_keys_are_found_without_shuffling_rare_ones(spark):
    from verdant.operators.skew import hot_keys

    # Made-up facts: keys 1 and 2 hold a tenth of the rows each, 3 exactly a hundredth, and all others are rare.
    keys = [1] * 2000 + [2] * 2000 + [3] * 200 + [None] * 500 + list(range(10, 15810))
    facts = spark.createDataFrame([(k,) for k in keys], "k long").repartition(3)
    found = hot_keys(facts, "k", max_hot_keys=100)
    assert sorted(r[0] for r in found.collect()) == [1, 2]
    assert "hashpartitioning(_hot" not in found._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[-1]


def test_rows_referred_to(spark):
    from verdant.operators.lookups import rows_referred_to

    # Made-up tickets: repeated, at the borders of blocks, without an order, and about orders that don't exist.
    wanted = [1, 1, 63, 64, 4095, 4096, 9999, 10_000]
    tickets = spark.createDataFrame([(k,) for k in [*wanted, None, 0, -5, 10_001, 900_000_000_000_000_001]], "order_id long")
    orders = spark.range(1, 10_001).select(F.col("id").alias("o"), (F.col("id") * 2).alias("v"))
    found = rows_referred_to(orders, "o", tickets, "order_id")
    assert sorted((r.o, r.v) for r in found.collect()) == [(k, 2 * k) for k in sorted(set(wanted))]
    assert rows_referred_to(orders, "o", tickets.limit(0), "order_id").isEmpty()
    assert rows_referred_to(orders, "o", tickets, "order_id", limit=2).count() == 10_000


def test_daily_orders_keep_sums_and_averages(spark):
    from verdant.operators.rollups import orders_partner_daily

    # Made-up orders: two alike, one without a profit, one without a total.
    day = dt.datetime(2026, 5, 1, 12)
    rows = [("1", day, "p", 0.1, "10.10", 1.0, "r"), ("2", day, "p", 0.1, "10.10", None, "r"), ("3", day, "p", None, None, None, "r")]
    orders = spark.createDataFrame(rows, "order_id string, order_date timestamp_ntz, partner_name string, partner_commission double, basket_total string, profit double, referrer string")
    daily = orders_partner_daily(orders.withColumn("basket_total", F.col("basket_total").cast("decimal(18,2)")), day, day)
    assert dict(daily.dtypes)["sum_of_basket_total"] == "decimal(28,2)"
    found = {r.basket_total and str(r.basket_total): r[4:] for r in daily.collect()}
    assert found == {"10.10": (2, 0.2, Decimal("20.20"), 10.1, 1.0, 1.0), None: (1, None, None, None, None, None)}
    # Every order may be a group of its own, so a group holds five numbers and no decimal sums.
    assert "sum(basket_total" not in daily._jdf.queryExecution().executedPlan().toString()


def test_keyed_counts_repeat_no_rows(spark):
    from verdant.operators.metrics import orders_metrics

    rows = [("a", "1", "2.00", "7"), ("a", "1", "2.00", "7"), ("a", None, "5.00", None), (None, "2", "3.00", "8")]
    df = spark.createDataFrame(rows, "g string, order_id string, basket_total string, user_id string").withColumn("basket_total", F.col("basket_total").cast("decimal(18,2)"))
    names = ["count_distinct_order_id", "sum_distinct_basket_total", "count_distinct_user_id"]
    out = metric_query(df, ["g"], {k: orders_metrics()[k] for k in names})
    assert {r.g: r[1:] for r in out.collect()} == {"a": (1, Decimal("7.00"), 1), None: (1, Decimal("3.00"), 1)}
    assert "Expand" not in out._jdf.queryExecution().executedPlan().toString()
    assert metric_query(df, [], {"n": orders_metrics()["count_distinct_order_id"]}).first().n == 2


def test_row_helpers(spark):
    from verdant.operators.rows import append_batches, first_row_per_key, sort_by_time

    # Made-up batches: the second lacks the rating column and repeats id 1.
    a = spark.createDataFrame([(1, "x", "5"), (2, "y", "7")], "request_id long, reason string, feedback_rating string")
    b = spark.createDataFrame([(1, "z")], "request_id long, reason string")
    both = append_batches(a, b).orderBy("batch", "request_id").collect()
    assert [(r.request_id, r.batch, r.feedback_rating) for r in both] == [(1, 1, "5"), (2, 1, "7"), (1, 2, None)]
    items = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (2, 5, "e"), (1, 2, "b")], "order_id long, item long, sku string")
    first = first_row_per_key(items, "order_id", "item").orderBy("order_id").collect()
    assert [(r.order_id, r.item, r.sku) for r in first] == [(1, 1, "a"), (2, 5, "e")]
    times = spark.createDataFrame([(2, dt.datetime(2025, 1, 2)), (1, dt.datetime(2025, 1, 2)), (3, dt.datetime(2025, 1, 1))], "id long, ts timestamp_ntz")
    assert [r.id for r in sort_by_time(times, "ts", "id").collect()] == [3, 1, 2]


def test_exact_median_interpolates_and_spans_partitions(spark):
    from verdant.operators.metrics import ExactMedian, metric_query

    # Made-up groups: an even count, an odd count, a group of NULLs and a NULL group key.
    rows = [("a", 10.0), ("a", 10.0), ("a", 20.0), ("a", 30.0), ("b", 5.0), ("b", 1.0), ("b", 3.0), ("c", None), (None, 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r.g: r.m for r in metric_query(df, ["g"], {"m": ExactMedian("v")}).collect()}
    assert out == {"a": 15.0, "b": 3.0, "c": None, None: 7.0}
    # A permutation of 0..996 (997 is prime), spread over several range partitions.
    many = spark.range(0, 997).select(F.lit("x").alias("g"), (F.col("id") * 7 % 997).cast("double").alias("v"))
    assert metric_query(many, ["g"], {"m": ExactMedian("v")}).collect()[0].m == 498.0


def test_whole_numbers_from_text(spark):
    from verdant.functions.text import whole_number

    texts = [" 8", "07", "7.0", "-3", "12345678901234567890", "7.00000000001", "7.5", "n/a", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(whole_number(F.col("t")).alias("n")).collect()
    assert [r.n for r in rows] == [8, 7, 7, -3, None, None, None, None, None, None]


def test_averages_keep_double_precision(spark):
    from verdant.operators.metrics import avg_double

    money = spark.createDataFrame([("10.00",), ("10.00",), ("11.00",)], "v string").select(F.col("v").cast("decimal(18,2)").alias("v"))
    assert money.agg(avg_double("v")).first()[0] == 31 / 3
