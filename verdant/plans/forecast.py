"""Forecasts of daily orders per partner, with a backtest over the days just past.

An expected day is the partner's recent daily level times the weight of its weekday. Weights are pooled over all
partners and half a year, so that small partners, whose own weekdays are mostly chance, get steady ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions.calendar import as_datetime
from verdant.operators.metrics import null_safe_join

LEVEL_DAYS = 28
WEEKDAY_DAYS = 182


def daily_orders(mart_orders: DataFrame) -> DataFrame:
    """Orders per partner and day as dated: the only step that reads orders."""
    return mart_orders.groupBy("partner_name", F.to_date("order_date").alias("day")).agg(F.count(F.lit(1)).alias("orders"))


def forecast_days(daily: DataFrame, start: dt.date, days: int) -> DataFrame:
    """Expected orders for every partner and each of ``days`` days from ``start``, made from earlier days only.

    A partner without recent orders is expected to have none. Without any orders in the last half-year all weekdays
    weigh the same.
    """
    def last(n: int) -> DataFrame:
        return daily.filter(F.col("day").between(F.lit(start - dt.timedelta(days=n)), F.lit(start - dt.timedelta(days=1))))

    ahead = F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1))))
    wanted = daily.select("partner_name").distinct().select("partner_name", ahead.alias("day"))
    level = last(LEVEL_DAYS).groupBy("partner_name").agg((F.sum("orders") / LEVEL_DAYS).alias("_level"))
    weekdays = last(WEEKDAY_DAYS).groupBy(F.weekday("day").alias("_weekday")).agg(F.sum("orders").alias("_n"))
    total = last(WEEKDAY_DAYS).agg(F.sum("orders")).scalar()
    weights = weekdays.select("_weekday", (F.col("_n") * 7 / total).alias("_weight"))
    weight = F.when(total.isNull(), 1.0).otherwise(F.coalesce("_weight", F.lit(0.0)))
    placed = null_safe_join(wanted, level, ["partner_name"]).withColumn("_weekday", F.weekday("day")).join(weights, "_weekday", "left")
    return placed.select("partner_name", "day", (F.coalesce("_level", F.lit(0.0)) * weight).alias("forecast"))


def forecast_partner_orders(mart_orders: DataFrame, cutoff, days: int = 28) -> DataFrame:
    """The next ``days`` days from the cut-off, and the ``days`` before it as they would have been forecast then.

    ``actual`` holds the orders of past days, 0 where there were none, and NULL from the cut-off on.
    """
    today = as_datetime(cutoff).date()
    daily = daily_orders(mart_orders)
    known = daily.filter(F.col("day") < F.lit(today))
    past = null_safe_join(forecast_days(known, today - dt.timedelta(days=days), days), known, ["partner_name", "day"])
    past = past.select("partner_name", "day", "forecast", F.coalesce("orders", F.lit(0)).cast("long").alias("actual"))
    coming = forecast_days(known, today, days).withColumn("actual", F.lit(None).cast("long"))
    return past.unionByName(coming)
