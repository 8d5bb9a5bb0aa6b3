"""Daily rollups and answering coarser grains from them.

Rollups keep mergeable partial states only: counts and sums add up, an
average is stored as its sum and count, and distinct users are stored as
exact bitmaps per (day, group, id bucket): ``bitmap_or_agg`` merges any set of
days and ``bitmap_count`` gives the exact distinct count, bucket by bucket.
Exact medians cannot be rebuilt from such states and are always answered from
detail rows. Where a small error will do, quantile sketches of the order values
and theta sketches of the customers are stored per day and partner. They merge
over any days, and theta sketches also intersect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions import calendar as cal


def shifted_day(ts: str, anchor, as_of) -> Column:
    return F.to_date(cal.shift_to_now(F.col(ts), anchor, as_of))


def users_daily_by_browser(mart_users: DataFrame, anchor, as_of) -> DataFrame:
    return mart_users.groupBy(shifted_day("created_date", anchor, as_of).alias("day"), "browser").agg(
        F.count("user_id").alias("count_of_user_id")
    )


def support_requests_daily(mart_support: DataFrame, anchor, as_of) -> DataFrame:
    """Per (shifted day, reason): tickets, rating sum and count, average rating, distinct users."""
    return mart_support.groupBy(shifted_day("request_date", anchor, as_of).alias("day"), "reason").agg(
        F.count("request_id").alias("count_of_request_id"),
        F.sum("feedback_rating").cast("long").alias("sum_feedback_rating"),
        F.count("feedback_rating").alias("count_feedback_rating"),
        F.avg("feedback_rating").alias("average_of_feedback_rating"),
        F.count_distinct("user_id").alias("count_distinct_user_id"),
    )


def support_daily_user_bitmaps(mart_support: DataFrame, anchor, as_of) -> DataFrame:
    """Exact, mergeable distinct users: one bitmap per (shifted day, reason, id bucket)."""
    uid = F.col("user_id").cast("long")
    return (
        mart_support.filter(uid.isNotNull())
        .groupBy(
            shifted_day("request_date", anchor, as_of).alias("day"),
            "reason",
            F.bitmap_bucket_number(uid).alias("user_bucket"),
        )
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(uid)).alias("user_bitmap"))
    )


def orders_partner_daily(mart_orders: DataFrame, anchor, as_of) -> DataFrame:
    """Per (shifted day, partner, basket total, referrer): orders, commission rates, revenue and profit.

    Nearly every order is a group of its own, so each carries no more than it needs: the total is the same for all
    orders of a group, and averages follow from sums and counts.
    """
    groups = mart_orders.groupBy(
        shifted_day("order_date", anchor, as_of).alias("day"), "partner_name", "basket_total", "referrer"
    ).agg(
        F.count("order_id").alias("count_of_order_id"),
        F.sum("partner_commission").alias("sum_of_partner_commission"),
        F.sum("profit").alias("sum_of_profit"),
        F.count("profit").alias("_profits"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return groups.select(
        "day",
        "partner_name",
        "basket_total",
        "referrer",
        "count_of_order_id",
        "sum_of_partner_commission",
        (F.col("basket_total") * F.col("_rows")).cast("decimal(28,2)").alias("sum_of_basket_total"),
        F.col("basket_total").cast("double").alias("average_of_basket_total"),
        "sum_of_profit",
        F.try_divide("sum_of_profit", "_profits").alias("avg_profit"),
    )


def baskets_product_partner_daily(mart_baskets: DataFrame, anchor, as_of) -> DataFrame:
    return mart_baskets.groupBy(
        shifted_day("order_date", anchor, as_of).alias("day"), "product_name", "partner_name"
    ).agg(
        F.count("product_name").alias("count_of_product_name"),
        F.sum("item_profit").alias("sum_of_item_profit"),
        F.avg("item_profit").alias("average_of_item_profit"),
        F.sum("basket_total").alias("sum_of_basket_total"),
    )


# Sizes of the sketches. Ranks are off by less than a hundredth, numbers of customers by a few hundredths at most.
_QUANTILE_K = 1000
_CUSTOMERS_LG_K = 14


def order_value_sketches(mart_orders: DataFrame, anchor, as_of) -> DataFrame:
    """Per (shifted day, partner): orders and a mergeable sketch of their values."""
    return mart_orders.groupBy(shifted_day("order_date", anchor, as_of).alias("day"), "partner_name").agg(
        F.count("order_id").alias("count_of_order_id"),
        F.kll_sketch_agg_double(F.col("basket_total").cast("double"), _QUANTILE_K).alias("value_sketch"),
    )


def customer_sketches(mart_orders: DataFrame, anchor, as_of) -> DataFrame:
    """Per (shifted day, partner): a mergeable sketch of the customers who ordered."""
    named = mart_orders.where("partner_name is not null")
    return named.groupBy(shifted_day("order_date", anchor, as_of).alias("day"), "partner_name").agg(
        F.theta_sketch_agg("user_id", _CUSTOMERS_LG_K).alias("customer_sketch")
    )


def order_value_percentiles(daily: DataFrame) -> DataFrame:
    """Median and ninth decile of the order values per month and partner, from the daily sketches alone."""
    merged = daily.groupBy(F.trunc(F.col("day"), "month").alias("month"), "partner_name").agg(
        F.sum("count_of_order_id").cast("long").alias("count_of_order_id"), F.kll_merge_agg_double("value_sketch", _QUANTILE_K).alias("_sketch")
    )

    def below(share: float) -> Column:
        return F.kll_sketch_get_quantile_double("_sketch", F.lit(share)).cast("decimal(18,2)")

    return merged.select("month", "partner_name", "count_of_order_id", below(0.5).alias("median_basket_total"), below(0.9).alias("p90_basket_total"))


def partner_customer_overlap(daily: DataFrame) -> DataFrame:
    """Customers whom two partners share in each quarter, estimated from the daily sketches alone.

    Partners are a small fixed catalogue, so each quarter has few of them to pair up.
    """
    merged = daily.groupBy(F.trunc(F.col("day"), "quarter").alias("quarter"), "partner_name").agg(F.theta_union_agg("customer_sketch", _CUSTOMERS_LG_K).alias("customers"))
    a, b = (merged.select("quarter", F.col("partner_name").alias(f"partner_{x}"), F.col("customers").alias(f"_{x}")) for x in "ab")
    pairs = a.join(b, "quarter").where("partner_a < partner_b")
    size = F.theta_sketch_estimate
    return pairs.select("quarter", "partner_a", "partner_b", size("_a").alias("customers_a"), size("_b").alias("customers_b"), size(F.theta_intersection("_a", "_b")).alias("shared_customers"))


def support_monthly_from_rollup(daily: DataFrame, user_bitmaps: DataFrame) -> DataFrame:
    """Monthly ticket metrics per reason, merged exactly from the daily states."""
    month = F.trunc(F.col("day"), "month").alias("month")
    sums = daily.groupBy(month, "reason").agg(
        F.sum("count_of_request_id").cast("long").alias("count_of_request_id"),
        F.sum("sum_feedback_rating").alias("_rating_sum"),
        F.sum("count_feedback_rating").alias("_rating_count"),
    )
    users = (
        user_bitmaps.groupBy(F.trunc(F.col("day"), "month").alias("month"), "reason", "user_bucket")
        .agg(F.bitmap_count(F.bitmap_or_agg("user_bitmap")).alias("_n"))
        .groupBy("month", "reason")
        .agg(F.sum("_n").cast("long").alias("count_distinct_user_id"))
    )
    users = users.select(F.col("month").alias("_m"), F.col("reason").alias("_r"), "count_distinct_user_id")
    cond = sums["month"].eqNullSafe(users["_m"]) & sums["reason"].eqNullSafe(users["_r"])
    joined = sums.join(users, cond, "left")
    avg = F.try_divide(F.col("_rating_sum").cast("double"), F.col("_rating_count").cast("double"))
    return joined.select(
        "month",
        "reason",
        "count_of_request_id",
        F.when(F.col("_rating_count") > 0, avg).alias("average_of_feedback_rating"),
        F.coalesce(F.col("count_distinct_user_id"), F.lit(0)).cast("long").alias("count_distinct_user_id"),
    )


def weekly_signups_from_rollup(daily: DataFrame) -> DataFrame:
    """Weekly (Sunday-start) sign-ups per browser as sums of the daily counts."""
    return daily.groupBy(cal.week_start(F.col("day")).alias("week"), "browser").agg(
        F.sum("count_of_user_id").cast("long").alias("count_of_user_id")
    )


def orders_monthly_from_rollup(daily: DataFrame) -> DataFrame:
    """Monthly orders, revenue, profit and margin per partner, merged from the daily orders rollup.

    Counts and sums add up across days; the margin is rebuilt from the merged
    sums, never averaged from daily margins.
    """
    from verdant.functions.measures import profit_margin

    merged = daily.groupBy(F.trunc(F.col("day"), "month").alias("month"), "partner_name").agg(
        F.sum("count_of_order_id").cast("long").alias("count_of_order_id"),
        F.sum("sum_of_basket_total").cast("decimal(28,2)").alias("sum_of_basket_total"),
        F.sum("sum_of_profit").alias("sum_of_profit"),
    )
    return merged.withColumn("profit_margin", profit_margin(F.col("sum_of_profit"), F.col("sum_of_basket_total")))


def baskets_monthly_from_rollup(daily: DataFrame) -> DataFrame:
    """Monthly units, item profit and per-item order-total sums per product and partner, merged from the daily rollup."""
    return daily.groupBy(F.trunc(F.col("day"), "month").alias("month"), "product_name", "partner_name").agg(
        F.sum("count_of_product_name").cast("long").alias("count_of_product_name"),
        F.sum("sum_of_item_profit").alias("sum_of_item_profit"),
        F.sum("sum_of_basket_total").cast("decimal(28,2)").alias("sum_of_basket_total"),
    )
