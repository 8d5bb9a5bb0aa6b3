"""Named metrics of each mart and a metric query: filter, group and aggregate.

A metric is an aggregate ``Column``, a :class:`KeyedSum`, which adds a value
once per distinct key (revenue once per order even when rows repeat an
order), a :class:`KeyedCount` of the keys themselves, or an
:class:`ExactMedian`, computed without gathering a group in one task. Keyed
metrics of one key are pre-aggregated together at (dimensions, key) grain, and
joined back to the other metrics on the dimensions with NULL-safe equality, so
NULL groups survive. Both sides of that join hold one row per group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.measures import profit_margin, safe_ratio
from verdant.operators.skew import join_splitting_hot_keys


@dataclass(frozen=True)
class KeyedSum:
    """Sum of ``value`` counting each distinct ``key`` once per group."""

    value: str
    key: str


@dataclass(frozen=True)
class KeyedCount:
    """Number of distinct non-NULL ``key``s of each group.

    Beside other distinct counts it takes less memory than ``count_distinct``, for which every row is repeated.
    """

    key: str


@dataclass(frozen=True)
class ExactMedian:
    """Exact median of the non-NULL ``value``s of each group, the two middle values averaged."""

    value: str


Metric = Column | KeyedSum | KeyedCount | ExactMedian


def avg_double(col: str) -> Column:
    """Mean as a double; decimals are summed exactly before the division."""
    return F.sum(col).cast("double") / F.nullif(F.count(col), F.lit(0))


def orders_metrics() -> dict[str, Metric]:
    return {
        "count_distinct_order_id": KeyedCount("order_id"),
        "count_of_order_id": F.count("order_id"),
        "sum_of_partner_commission": F.sum("partner_commission"),
        "sum_of_basket_total": F.sum("basket_total"),
        "sum_distinct_basket_total": KeyedSum("basket_total", "order_id"),
        "average_of_basket_total": avg_double("basket_total"),
        "sum_of_profit": F.sum("profit"),
        "avg_profit": F.avg("profit"),
        "median_profit": ExactMedian("profit"),
        "profit_margin": profit_margin(F.sum("profit"), F.sum("basket_total")),
        "count_distinct_user_id": F.count_distinct("user_id"),
    }


def baskets_metrics() -> dict[str, Metric]:
    return {
        "count_of_product_name": F.count("product_name"),
        "sum_of_item_profit": F.sum("item_profit"),
        "average_of_item_profit": F.avg("item_profit"),
        "sum_of_basket_total": F.sum("basket_total"),
        "average_of_basket_total": avg_double("basket_total"),
    }


def support_metrics() -> dict[str, Metric]:
    return {
        "count_distinct_request_id": F.count_distinct("request_id"),
        "count_of_request_id": F.count("request_id"),
        "count_of_reason": F.count_distinct("reason"),
        "average_of_feedback_rating": F.avg("feedback_rating"),
        "count_distinct_user_id": F.count_distinct("user_id"),
        "support_tickets_per_customer": safe_ratio(F.count("request_id"), F.count_distinct("user_id"), 2),
        "count_distinct_order_id": KeyedCount("order_id"),
        "sum_distinct_basket_total": KeyedSum("basket_total", "order_id"),
    }


def users_metrics() -> dict[str, Metric]:
    return {
        "count_distinct_email": F.count_distinct("email"),
        "count_distinct_of_user_id": F.count_distinct("user_id"),
        "count_of_user_id": F.count("user_id"),
        "diff_emails_to_users": F.count_distinct("email") - F.count_distinct("user_id"),
    }


MART_METRICS = {
    "orders": orders_metrics,
    "baskets": baskets_metrics,
    "support_requests": support_metrics,
    "users": users_metrics,
}


def keyed_metrics(df: DataFrame, dims: list[str], key: str, specs: dict[str, KeyedSum | KeyedCount]) -> DataFrame:
    """Pre-aggregate to one row per (dims, key), then sum values and count keys per dims."""
    values = {spec.value: f"_v{i}" for i, spec in enumerate(specs.values()) if isinstance(spec, KeyedSum)}
    per_key = df.groupBy(*dims, F.col(key).alias("_key"))
    per_key = per_key.agg(*(F.max(value).alias(name) for value, name in values.items())) if values else per_key.count()
    found = {name: F.sum(values[spec.value]) if isinstance(spec, KeyedSum) else F.count("_key") for name, spec in specs.items()}
    return per_key.groupBy(*dims).agg(*(metric.alias(name) for name, metric in found.items()))


def exact_median(df: DataFrame, dims: list[str], value: str, name: str) -> DataFrame:
    """Exact per-group median from counts of equal values.

    Counting combines before the shuffle, so a large group arrives as its
    distinct values. A running sum of the counts shows which values hold the
    one or two middle positions; these are averaged. Groups without values are
    absent (callers join them back as NULL).
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*dims, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*dims)
    end = F.sum("_n").over(group.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.select(*dims, "_v", (end - F.col("_n")).alias("_begin"), end.alias("_end"), F.sum("_n").over(group).alias("_total"))

    def holds(position: Column) -> Column:
        return ((F.col("_begin") <= position) & (position < F.col("_end"))).cast("int")

    middle = holds(F.floor((F.col("_total") - 1) / 2)) + holds(F.floor(F.col("_total") / 2))
    return placed.withColumn("_m", middle).filter("_m > 0").groupBy(*dims).agg((F.sum(F.col("_v") * F.col("_m")) / 2).alias(name))


def null_safe_join(left: DataFrame, right: DataFrame, dims: list[str]) -> DataFrame:
    if not dims:
        # Two one-row results: pair them on a constant key.
        return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one").drop("_one")
    renamed = right.select(*[F.col(d).alias(f"_r_{d}") for d in dims], *[c for c in right.columns if c not in dims])
    cond = None
    for d in dims:
        c = left[d].eqNullSafe(renamed[f"_r_{d}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "left").drop(*[f"_r_{d}" for d in dims])


def metric_query(
    df: DataFrame,
    dims: list[str | tuple[str, Column]],
    metrics: dict[str, Metric],
    where: Column | None = None,
) -> DataFrame:
    """``df.filter(where).groupBy(dims).agg(metrics)``, with keyed sums handled exactly.

    A dimension is a column name or a ``(name, expression)`` pair. Output
    columns: the dimensions in order, then the metrics in order.
    """
    rows = df if where is None else df.filter(where)
    derived = {name: expr for name, expr in (d for d in dims if not isinstance(d, str))}
    if derived:
        rows = rows.withColumns(derived)
    names = [d if isinstance(d, str) else d[0] for d in dims]
    plain = {k: v for k, v in metrics.items() if isinstance(v, Column)}
    keyed: dict[str, dict[str, KeyedSum | KeyedCount]] = {}
    for k, v in metrics.items():
        if isinstance(v, KeyedSum | KeyedCount):
            keyed.setdefault(v.key, {})[k] = v
    medians = {k: v for k, v in metrics.items() if isinstance(v, ExactMedian)}
    if plain:
        out = rows.groupBy(*names).agg(*[v.alias(k) for k, v in plain.items()])
    else:
        out = rows.groupBy(*names).agg(F.count(F.lit(1)).alias("_rows")).drop("_rows")
    for key, specs in keyed.items():
        out = null_safe_join(out, keyed_metrics(rows, names, key, specs), names)
    for k, spec in medians.items():
        out = null_safe_join(out, exact_median(rows, names, spec.value, k), names)
    return out.select(*names, *metrics.keys())


def related_metric_query(
    df: DataFrame,
    related: DataFrame,
    key: str,
    dims: list[str],
    metrics: dict[str, Metric],
    related_metrics: dict[str, Metric],
) -> DataFrame:
    """Metrics of two tables side by side, grouped by fields of the first.

    Rows of ``related`` belong to the groups of the ``df`` rows with their ``key``: tickets to the partner, browser or
    products of their order, orders to the browser of their customer. Every row counts once per group on its own side,
    however many rows it meets on the other. Groups without related rows have NULL in all ``related_metrics``, counts
    included; related rows whose key is NULL or unknown are in no group. Columns of the same name in both tables don't
    clash.
    """
    fields = {f"_group_{i}": d for i, d in enumerate(dims)}
    group = F.struct(*(F.col(d).alias(g) for g, d in fields.items()))
    groups = df.groupBy(F.col(key).alias("_key")).agg(F.collect_set(group).alias("_groups"))
    members = join_splitting_hot_keys(related, groups, key, "_key", "inner").select(*related.columns, F.inline("_groups"))
    found = metric_query(members, list(fields), related_metrics).withColumnsRenamed(fields)
    return null_safe_join(metric_query(df, dims, metrics), found, dims).select(*dims, *metrics, *related_metrics)
