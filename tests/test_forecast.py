"""Forecasts use earlier days only, know weekdays, and are no worse than a flat guess."""

import datetime as dt

from pyspark.sql import functions as F

from verdant.plans import jobs
from verdant.plans.forecast import forecast_partner_orders

CUTOFF = dt.datetime(2026, 6, 1)


def _orders(spark, extra=()):
    # Made-up orders: one partner sells twice as much at weekends, one stopped in winter, one has no name.
    rows = list(extra)
    for back in range(1, 300):
        day = CUTOFF - dt.timedelta(days=back)
        rows += [("busy", day + dt.timedelta(hours=h)) for h in range(20 if day.weekday() > 4 else 10)]
        rows += [("closed", day)] if back > 150 else []
        rows += [(None, day)] if back % 2 else []
    return spark.createDataFrame(rows, "partner_name string, order_date timestamp_ntz")


def test_weekdays_levels_and_missing_days(spark):
    found = {(r.partner_name, r.day): r for r in forecast_partner_orders(_orders(spark), CUTOFF).collect()}
    assert len(found) == 3 * 56
    for (partner, day), r in found.items():
        assert (r.actual is None) == (day >= CUTOFF.date()) and r.forecast >= 0
        if partner == "busy":
            assert abs(r.forecast - (20 if day.weekday() > 4 else 10)) < 1
        if partner == "closed":
            assert r.forecast == 0 and not r.actual
    assert {r.actual for (p, d), r in found.items() if p is None and r.actual is not None} == {0, 1}


def test_the_backtest_does_not_see_its_own_days(spark):
    late = [("busy", CUTOFF - dt.timedelta(days=3))] * 500 + [("busy", CUTOFF + dt.timedelta(days=3))] * 500
    plain, changed = (forecast_partner_orders(_orders(spark, x), CUTOFF).where("actual is not null") for x in ((), late))
    columns = ["partner_name", "day", F.round("forecast", 9)]
    assert plain.select(columns).exceptAll(changed.select(columns)).isEmpty()


def test_no_worse_than_a_flat_guess(spark, data_root):
    folder = str(data_root / "sf0.01")
    found = jobs.forecast_partner_orders(spark, folder).where("actual is not null")
    start = F.lit(jobs.CUTOFF.date())
    mart = jobs.mart_orders(spark, folder).where(F.to_date("order_date").between(start - F.expr("interval 56 days"), start - F.expr("interval 29 days")))
    flat = mart.groupBy(F.col("partner_name").alias("p")).agg((F.count(F.lit(1)) / 28).alias("flat"))
    both = found.join(flat, found.partner_name.eqNullSafe(flat.p), "left").fillna(0.0, ["flat"])
    ours, plain = both.agg(*(F.sqrt(F.avg((F.col(c) - F.col("actual")) ** 2)) for c in ("forecast", "flat"))).first()
    assert ours <= 1.05 * plain


def test_without_orders(spark):
    assert forecast_partner_orders(_orders(spark).where("false"), CUTOFF).isEmpty()
