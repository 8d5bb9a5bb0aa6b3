"""Reports over the marts: metrics by dimension, calendar grains, period labels
and comparisons, and export columns.

Every function takes mart DataFrames and parameters and returns a DataFrame;
nothing is collected. Time-based reports shift timestamps by the whole
seconds from ``anchor`` to ``as_of`` so static history reads as current.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions import calendar as cal
from verdant.functions import measures as ms
from verdant.operators.metrics import metric_query, orders_metrics, related_metric_query, support_metrics, users_metrics, baskets_metrics

DEFAULT_ANCHOR = dt.datetime(2027, 1, 1)
DEFAULT_AS_OF = dt.datetime(2027, 1, 8)
DIM_TOGGLES = ("partner_name", "browser", "referrer")
PERIOD_SPANS = {"last 30 days": 30, "last 90 days": 90, "last 180 days": 180, "last 12 months": None}


def _pick(metrics: dict, names: list[str]) -> dict:
    return {n: metrics[n] for n in names}


# --- row-level dimensions ---------------------------------------------------


def item_margin_tiers(mart_baskets: DataFrame) -> DataFrame:
    """Per basket item, profit margin and its tier, boundaries decided exactly."""
    return mart_baskets.select(
        "item_id",
        ms.item_profit_margin(F.col("item_profit"), F.col("item_price")).alias("item_profit_margin"),
        ms.item_profit_margin_tier(F.col("item_price"), F.col("partner_commission")).alias("item_profit_margin_tier"),
    )


def with_shifted_grains(df: DataFrame, ts: str, anchor=DEFAULT_ANCHOR, as_of=DEFAULT_AS_OF, prefix: str = "") -> DataFrame:
    """Add ``shifted`` and the seventeen grains of the shifted timestamp."""
    shifted = cal.shift_to_now(F.col(ts), anchor, as_of)
    grains = cal.time_grains(F.col(f"{prefix}shifted"))
    out = df.withColumn(f"{prefix}shifted", shifted)
    return out.withColumns({f"{prefix}{k}": v for k, v in grains.items()})


def shifted_time_grains(mart_orders: DataFrame, anchor=DEFAULT_ANCHOR, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per order: the shifted order time, its seventeen grains and the Sunday flag."""
    g = with_shifted_grains(mart_orders.select("order_id", "order_date"), "order_date", anchor, as_of)
    return g.select(
        "order_id", "shifted", *cal.GRAIN_NAMES, (F.col("day_of_week_index") == F.lit(1)).alias("is_sunday")
    )


def shifted_day(ts: str, anchor=DEFAULT_ANCHOR, as_of=DEFAULT_AS_OF):
    return F.to_date(cal.shift_to_now(F.col(ts), anchor, as_of))


def order_date_period_labels(
    mart_orders: DataFrame, date_range: str = "last 7 days", anchor=DEFAULT_ANCHOR, as_of=DEFAULT_AS_OF
) -> DataFrame:
    label = cal.order_date_period(shifted_day("order_date", anchor, as_of), date_range, as_of)
    return mart_orders.select("order_id", label.alias("period"))


def order_date_custom_period_labels(
    mart_orders: DataFrame, start="2026-12-01", end="2026-12-31", anchor=DEFAULT_ANCHOR, as_of=DEFAULT_AS_OF
) -> DataFrame:
    label = cal.order_date_custom_period(shifted_day("order_date", anchor, as_of), start, end)
    return mart_orders.select("order_id", label.alias("period"))


def future_dated_items(mart_baskets: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Items whose raw, unshifted order time is after the start of today."""
    return mart_baskets.select(
        "item_id", cal.is_after_start_of_day(F.col("order_date"), as_of).alias("order_date_is_in_future")
    )


# --- orders mart --------------------------------------------------------------


def orders_kpis_by_partner(mart_orders: DataFrame) -> DataFrame:
    names = [
        "count_distinct_order_id",
        "count_of_order_id",
        "sum_of_partner_commission",
        "sum_of_basket_total",
        "sum_distinct_basket_total",
        "average_of_basket_total",
        "sum_of_profit",
        "avg_profit",
        "count_distinct_user_id",
    ]
    return metric_query(mart_orders, ["partner_name"], _pick(orders_metrics(), names))


def orders_by_selected_dimension(mart_orders: DataFrame, orders_dim_toggle: str = "partner_name") -> DataFrame:
    """Orders and revenue by a caller-chosen column, the choice echoed as ``selected_dim``."""
    if orders_dim_toggle not in DIM_TOGGLES:
        raise ValueError(f"orders_dim_toggle must be one of {DIM_TOGGLES}, got {orders_dim_toggle!r}")
    out = metric_query(
        mart_orders,
        [("dim_value", F.col(orders_dim_toggle))],
        _pick(orders_metrics(), ["count_of_order_id", "sum_of_basket_total"]),
    )
    return out.select(F.lit(orders_dim_toggle).alias("selected_dim"), "dim_value", "count_of_order_id", "sum_of_basket_total")


def orders_median_profit_by_partner(mart_orders: DataFrame) -> DataFrame:
    return metric_query(mart_orders, ["partner_name"], _pick(orders_metrics(), ["median_profit"]))


def approx_median_profit_by_partner(mart_orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per partner, an actual profit value within ~1/accuracy of the middle rank (no interpolation)."""
    return mart_orders.groupBy("partner_name").agg(
        F.count("profit").alias("orders"),
        F.percentile_approx("profit", 0.5, accuracy).alias("approx_median_profit"),
    )


def orders_profit_margin_by_referrer(mart_orders: DataFrame) -> DataFrame:
    return metric_query(
        mart_orders, ["referrer"], _pick(orders_metrics(), ["sum_of_basket_total", "sum_of_profit", "profit_margin"])
    )


def approx_daily_customers(mart_orders: DataFrame, anchor=DEFAULT_ANCHOR, as_of=DEFAULT_AS_OF, rsd: float = 0.01) -> DataFrame:
    """Per shifted day, exact orders and a HyperLogLog++ estimate of distinct customers."""
    out = mart_orders.groupBy(shifted_day("order_date", anchor, as_of).alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.approx_count_distinct("user_id", rsd).alias("_est")
    )
    return out.select("day", "orders", F.least(F.col("_est"), F.col("orders")).cast("long").alias("approx_customers"))


def partner_period_scorecard(
    mart_orders: DataFrame, date_range: str = "last 30 days", anchor=DEFAULT_ANCHOR, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Orders, customers, revenue, profit and margin per partner and labelled period."""
    period = ("period", cal.order_date_period(shifted_day("order_date", anchor, as_of), date_range, as_of))
    names = ["count_of_order_id", "count_distinct_user_id", "sum_of_basket_total", "sum_of_profit", "profit_margin"]
    return metric_query(mart_orders, ["partner_name", period], _pick(orders_metrics(), names))


def monthly_revenue_by_partner(mart_orders: DataFrame, anchor=DEFAULT_ANCHOR, as_of=DEFAULT_AS_OF) -> DataFrame:
    month = ("month", F.trunc(shifted_day("order_date", anchor, as_of), "month"))
    names = ["count_of_order_id", "sum_of_basket_total", "sum_of_profit", "profit_margin"]
    return metric_query(mart_orders, [month, "partner_name"], _pick(orders_metrics(), names))


def weekly_orders_by_referrer(mart_orders: DataFrame, anchor=DEFAULT_ANCHOR, as_of=DEFAULT_AS_OF) -> DataFrame:
    day = shifted_day("order_date", anchor, as_of)
    week = cal.week_start(day)
    out = metric_query(
        mart_orders,
        [("week", week), "referrer"],
        _pick(orders_metrics(), ["count_of_order_id", "count_distinct_user_id"]),
    )
    return out.select("week", "referrer", cal.week_number(F.col("week")).alias("week_num"), "count_of_order_id", "count_distinct_user_id")


def hourly_order_profile(mart_orders: DataFrame, anchor=DEFAULT_ANCHOR, as_of=DEFAULT_AS_OF) -> DataFrame:
    shifted = cal.shift_to_now(F.col("order_date"), anchor, as_of)
    out = metric_query(
        mart_orders,
        [("day_of_week_index", F.dayofweek(shifted)), ("hour_of_day", F.hour(shifted))],
        _pick(orders_metrics(), ["count_of_order_id", "sum_of_basket_total"]),
    )
    # Day names follow from the index; any date with that weekday gives the name.
    name = F.date_format(F.date_add(F.lit(dt.date(2023, 1, 1)), F.col("day_of_week_index") - F.lit(1)), "EEEE")
    return out.select("day_of_week_index", "hour_of_day", name.alias("day_of_week_name"), "count_of_order_id", "sum_of_basket_total")


def sunday_order_share(mart_orders: DataFrame, anchor=DEFAULT_ANCHOR, as_of=DEFAULT_AS_OF) -> DataFrame:
    sunday = cal.is_sunday(cal.shift_to_now(F.col("order_date"), anchor, as_of))
    out = mart_orders.groupBy("partner_name").agg(
        F.count_if(sunday).alias("sunday_orders"), F.count(F.lit(1)).alias("all_orders")
    )
    return out.withColumn("sunday_share", ms.safe_ratio(F.col("sunday_orders"), F.col("all_orders"), 4))


def report_export_columns(
    mart_orders: DataFrame, base_url: str = "https://shop.example/partners?name="
) -> DataFrame:
    """Partner report with display text: whole-dollar revenue, percentage margin and a partner link."""
    sums = mart_orders.groupBy("partner_name").agg(
        F.sum("basket_total").alias("revenue"), F.sum("profit").alias("profit")
    )
    return sums.select(
        "partner_name",
        ms.whole_dollars_text(F.col("revenue")).alias("revenue_text"),
        ms.percent_text(ms.profit_margin(F.col("profit"), F.col("revenue"))).alias("margin_text"),
        ms.link_with_name(base_url, F.col("partner_name")).alias("partner_link"),
    )


def custom_period_revenue_by_referrer(
    mart_orders: DataFrame, start="2026-12-01", end="2026-12-31", anchor=DEFAULT_ANCHOR, as_of=DEFAULT_AS_OF
) -> DataFrame:
    period = ("period", cal.order_date_custom_period(shifted_day("order_date", anchor, as_of), start, end))
    names = ["count_of_order_id", "sum_of_basket_total", "count_distinct_user_id"]
    return metric_query(mart_orders, [period, "referrer"], _pick(orders_metrics(), names))


def period_comparison(
    mart_orders: DataFrame, span: str = "last 30 days", anchor=DEFAULT_ANCHOR, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Revenue and orders per partner in the latest period against the one before it.

    Only rows inside the two periods are read: the date bounds are shifted back
    onto the raw ``order_date`` so the filter reaches the Parquet scan.
    """
    if span not in PERIOD_SPANS:
        raise ValueError(f"span must be one of {sorted(PERIOD_SPANS)}, got {span!r}")
    today = cal.as_date(as_of)
    one = dt.timedelta(days=1)
    n = PERIOD_SPANS[span]
    if n is None:
        cur = (cal.add_months(today, -12), today - one)
        prev = (cal.add_months(today, -24), cal.add_months(today, -12) - one)
    else:
        cur = (today - n * one, today - one)
        prev = (today - 2 * n * one, today - (n + 1) * one)
    lo = cal.unshift(dt.datetime.combine(prev[0], dt.time()), anchor, as_of)
    hi = cal.unshift(dt.datetime.combine(cur[1] + one, dt.time()), anchor, as_of)
    rows = mart_orders.filter((F.col("order_date") >= cal.ntz(lo)) & (F.col("order_date") < cal.ntz(hi)))
    day = shifted_day("order_date", anchor, as_of)
    in_cur = day.between(F.lit(cur[0]), F.lit(cur[1]))
    in_prev = day.between(F.lit(prev[0]), F.lit(prev[1]))
    zero = F.lit(0).cast("decimal(28,2)")
    out = (
        rows.filter(in_cur | in_prev)
        .groupBy("partner_name")
        .agg(
            F.coalesce(F.sum(F.when(in_cur, F.col("basket_total"))), zero).alias("current_revenue"),
            F.coalesce(F.sum(F.when(in_prev, F.col("basket_total"))), zero).alias("previous_revenue"),
            F.count_if(in_cur).alias("current_orders"),
            F.count_if(in_prev).alias("previous_orders"),
        )
    )
    return out.select(
        "partner_name",
        "current_revenue",
        "previous_revenue",
        (F.col("current_revenue") - F.col("previous_revenue")).alias("revenue_change"),
        "current_orders",
        "previous_orders",
    )


# --- baskets mart ---------------------------------------------------------------


def baskets_kpis_by_product(mart_baskets: DataFrame) -> DataFrame:
    return metric_query(mart_baskets, ["product_name"], baskets_metrics())


def product_revenue_by_month(mart_baskets: DataFrame, anchor=DEFAULT_ANCHOR, as_of=DEFAULT_AS_OF) -> DataFrame:
    month = F.trunc(shifted_day("order_date", anchor, as_of), "month")
    return mart_baskets.groupBy(month.alias("month"), "product_name").agg(
        F.count("sku").alias("units"),
        F.sum("item_price").alias("item_revenue"),
        F.sum("item_profit").alias("sum_of_item_profit"),
    )


# --- support mart -----------------------------------------------------------------


def support_kpis_by_reason(mart_support: DataFrame) -> DataFrame:
    names = [
        "count_distinct_request_id",
        "count_of_request_id",
        "count_of_reason",
        "average_of_feedback_rating",
        "count_distinct_user_id",
        "support_tickets_per_customer",
    ]
    return metric_query(mart_support, ["reason"], _pick(support_metrics(), names))


def support_order_revenue_by_reason(mart_support: DataFrame) -> DataFrame:
    """Revenue of ticketed orders per reason, each order once per group however many tickets it drew."""
    names = ["count_of_request_id", "count_distinct_order_id", "sum_distinct_basket_total"]
    return metric_query(mart_support, ["reason"], _pick(support_metrics(), names))


def ticket_rate_by_browser(mart_support: DataFrame) -> DataFrame:
    names = ["count_of_request_id", "count_distinct_user_id", "support_tickets_per_customer", "average_of_feedback_rating"]
    return metric_query(mart_support, ["browser"], _pick(support_metrics(), names))


def rating_by_partner_month(mart_support: DataFrame, anchor=DEFAULT_ANCHOR, as_of=DEFAULT_AS_OF) -> DataFrame:
    month = F.trunc(shifted_day("request_date", anchor, as_of), "month")
    return mart_support.groupBy(month.alias("month"), "partner_name").agg(
        F.count("request_id").alias("count_of_request_id"),
        F.avg("feedback_rating").alias("average_of_feedback_rating"),
        F.count_if(F.col("feedback_rating").between(1, 3)).alias("low_ratings"),
    )


def partner_scorecard_with_support(mart_orders: DataFrame, mart_support: DataFrame) -> DataFrame:
    """Per partner, orders and revenue next to ticket measures.

    Each side is aggregated at its own grain (orders once each, tickets once
    each) and the two one-row-per-partner results are joined on the name.
    """
    orders = mart_orders.groupBy("partner_name").agg(
        F.count("order_id").alias("count_of_order_id"), F.sum("basket_total").alias("sum_of_basket_total")
    )
    tickets = mart_support.groupBy(F.col("partner_name").alias("_pn")).agg(
        F.count("request_id").alias("_tickets"),
        F.count_distinct("order_id").alias("_ticketed"),
        F.avg("feedback_rating").alias("average_of_feedback_rating"),
    )
    joined = orders.join(tickets, orders["partner_name"].eqNullSafe(tickets["_pn"]), "left")
    count_req = F.coalesce(F.col("_tickets"), F.lit(0)).cast("long")
    return joined.select(
        "partner_name",
        "count_of_order_id",
        "sum_of_basket_total",
        count_req.alias("count_of_request_id"),
        F.coalesce(F.col("_ticketed"), F.lit(0)).cast("long").alias("ticketed_orders"),
        ms.safe_ratio(count_req, F.col("count_of_order_id"), 2, 1000.0).alias("tickets_per_1000_orders"),
        "average_of_feedback_rating",
    )


def support_drivers(mart_orders: DataFrame, mart_baskets: DataFrame, mart_support: DataFrame) -> DataFrame:
    """Tickets per order and satisfaction for each product, partner, referrer, browser and shipping country.

    An order belongs to every different product in it. The other fields have one value an order, so that they are
    counted together, by their combinations, and then added up for each field.
    """
    fields = ["partner_name", "referrer", "browser", "shipping_country"]
    orders = {"_orders": F.count("order_id")}
    tickets = {
        "_ticketed": F.count_distinct("order_id"),
        "_tickets": F.count("request_id"),
        "_stars": F.sum("feedback_rating"),
        "_rated": F.count("feedback_rating"),
    }
    sums = [F.sum(c).alias(c) for c in (*orders, *tickets)]
    combined = related_metric_query(mart_orders, mart_support, "order_id", fields, orders, tickets)
    named = F.inline(F.array(*(F.struct(F.lit(f).alias("dimension"), F.col(f).alias("value")) for f in fields)))
    single = combined.select(*orders, *tickets, named).groupBy("dimension", "value").agg(*sums)
    contents = mart_baskets.select("order_id", "product_name").distinct()
    products = related_metric_query(contents, mart_support, "order_id", ["product_name"], orders, tickets)
    products = products.select(F.lit("product_name").alias("dimension"), F.col("product_name").alias("value"), *orders, *tickets)
    count = F.coalesce("_tickets", F.lit(0)).cast("long")
    return single.unionByName(products).select(
        "dimension",
        "value",
        F.col("_orders").alias("count_of_order_id"),
        F.coalesce("_ticketed", F.lit(0)).cast("long").alias("ticketed_orders"),
        count.alias("count_of_request_id"),
        ms.safe_ratio(count, F.col("_orders"), 2, 1000.0).alias("tickets_per_1000_orders"),
        (F.col("_stars") / F.nullif("_rated", F.lit(0))).alias("average_of_feedback_rating"),
    )


# --- users mart -------------------------------------------------------------------


def users_email_quality(mart_users: DataFrame) -> DataFrame:
    return metric_query(mart_users, ["browser"], users_metrics())


def _orders_per_user(mart_orders: DataFrame) -> DataFrame:
    """One row per ordering user. Order ids are unique, so plain counts, which combine before the shuffle, are enough."""
    return mart_orders.groupBy(F.col("user_id").alias("_uid")).agg(
        F.count("order_id").alias("_orders"), F.sum("basket_total").alias("_revenue")
    )


def users_with_order_counts(mart_users: DataFrame, mart_orders: DataFrame) -> DataFrame:
    """Accounts and their orders per browser, keeping accounts that never ordered."""
    per_user = _orders_per_user(mart_orders)
    joined = mart_users.join(per_user, mart_users["user_id"] == per_user["_uid"], "left")
    return joined.groupBy("browser").agg(
        F.count_distinct("user_id").alias("count_distinct_of_user_id"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("count_distinct_order_id"),
        F.count_if(F.col("_uid").isNull()).alias("users_without_orders"),
    )


def signup_cohort_orders(
    mart_users: DataFrame, mart_orders: DataFrame, anchor=DEFAULT_ANCHOR, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Per shifted sign-up month: accounts, buyers, their orders and revenue."""
    per_user = _orders_per_user(mart_orders)
    joined = mart_users.join(per_user, mart_users["user_id"] == per_user["_uid"], "left")
    cohort = F.trunc(shifted_day("created_date", anchor, as_of), "month")
    return joined.groupBy(cohort.alias("cohort")).agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("_uid").alias("buyers"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("count_distinct_order_id"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(28,2)").alias("sum_of_basket_total"),
    )


def user_contact_links(mart_users: DataFrame) -> DataFrame:
    return mart_users.select("user_id", ms.mailto_link(F.col("email")).alias("email_link"))


# --- customers ----------------------------------------------------------------------


def repeat_buyer_rate_by_referrer(mart_orders: DataFrame) -> DataFrame:
    """Share of customers with two or more orders, per referrer of their first order."""
    first = F.min(F.struct("order_date", F.col("order_id").cast("long").alias("id"), "referrer"))
    customers = mart_orders.groupBy("user_id").agg(first["referrer"].alias("referrer"), F.count("order_id").alias("orders"))
    repeat = F.count_if(F.col("orders") > 1)
    return customers.groupBy("referrer").agg(
        F.count(F.lit(1)).alias("customers"), repeat.alias("repeat_buyers"), (repeat / F.count(F.lit(1))).alias("repeat_buyer_rate")
    )


def partner_revenue_share_by_quarter(mart_orders: DataFrame, anchor=DEFAULT_ANCHOR, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each partner's revenue per shifted quarter and its share of the quarter's revenue."""
    quarter = F.trunc(shifted_day("order_date", anchor, as_of), "quarter")
    revenue = mart_orders.groupBy(quarter.alias("quarter"), "partner_name").agg(F.sum("basket_total").cast("decimal(28,2)").alias("sum_of_basket_total"))
    total = F.sum("sum_of_basket_total").over(Window.partitionBy("quarter")).cast("double")
    return revenue.withColumn("revenue_share", F.col("sum_of_basket_total").cast("double") / F.nullif(total, F.lit(0.0)))


def customer_profiles(mart_users: DataFrame, mart_orders: DataFrame, mart_support: DataFrame) -> DataFrame:
    """One row per account with its orders, money and tickets, each side summed on its own before the join."""
    orders = mart_orders.groupBy("user_id").agg(
        F.count("order_id").alias("_orders"),
        F.sum("basket_total").alias("_revenue"),
        F.sum("profit").alias("sum_of_profit"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    tickets = mart_support.groupBy("user_id").agg(F.count("request_id").alias("_tickets"), F.avg("feedback_rating").alias("average_of_feedback_rating"))
    return (
        mart_users.select("user_id", "email")
        .join(orders, "user_id", "left")
        .join(tickets, "user_id", "left")
        .select(
            "user_id",
            "email",
            F.coalesce("_orders", F.lit(0)).cast("long").alias("count_of_order_id"),
            F.coalesce("_revenue", F.lit(0)).cast("decimal(28,2)").alias("sum_of_basket_total"),
            "sum_of_profit",
            "first_order_date",
            "last_order_date",
            F.coalesce("_tickets", F.lit(0)).cast("long").alias("count_of_request_id"),
            "average_of_feedback_rating",
        )
    )


def customer_retention(mart_orders: DataFrame, anchor=DEFAULT_ANCHOR, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per month of first order, the customers who order again in each later month."""
    month = F.trunc(shifted_day("order_date", anchor, as_of), "month")
    active = mart_orders.select("user_id", month.alias("month")).distinct()
    cohort = active.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    since = F.months_between("month", "cohort").cast("int")
    counts = cohort.groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "months_since", size.alias("cohort_size"), "active_customers", (F.col("active_customers") / size).alias("retention_rate"))


def resolve_shared_accounts(users: DataFrame) -> DataFrame:
    """Every account with the smallest account of its email, ignoring case and outer spaces."""
    email = F.lower(F.trim("email"))
    named = users.select("user_id", F.when(email != "", email).alias("email"))
    customers = named.where("email is not null").groupBy("email").agg(F.min("user_id").alias("first"), F.count(F.lit(1)).alias("n"))
    return named.join(customers, "email", "left").select(
        "user_id", F.coalesce("first", "user_id").alias("customer_id"), F.coalesce("n", F.lit(1)).cast("long").alias("accounts")
    )


def products_bought_together(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products in one basket, and how much more often than chance they meet there.

    Equal baskets are counted first, so the pairs come from distinct sets of products only.
    """
    skus = F.array_sort(F.array_distinct(F.array_compact("ordered_product_skus")))
    baskets = orders.select(skus.alias("skus")).where(F.size("skus") > 0).groupBy("skus").agg(F.count(F.lit(1)).alias("n"))
    single = baskets.select(F.explode("skus").alias("sku"), "n").groupBy("sku").agg(F.sum("n").alias("orders"))
    first = baskets.select("skus", "n", F.posexplode("skus").alias("at", "sku_a"))
    pairs = first.select("sku_a", "n", F.explode(F.expr("slice(skus, at + 2, size(skus))")).alias("sku_b"))
    together = pairs.groupBy("sku_a", "sku_b").agg(F.sum("n").alias("orders_together"))
    total = baskets.agg(F.sum("n").cast("double")).scalar()
    for side in ("a", "b"):
        names = products.select(F.col("sku").alias(f"sku_{side}"), F.col("product_name").alias(f"product_{side}"))
        counts = single.select(F.col("sku").alias(f"sku_{side}"), F.col("orders").alias(f"orders_{side}"))
        together = together.join(counts, f"sku_{side}").join(names, f"sku_{side}", "left")
    lift = F.col("orders_together") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.select("sku_a", "sku_b", "product_a", "product_b", "orders_a", "orders_b", "orders_together", lift.alias("lift"))
