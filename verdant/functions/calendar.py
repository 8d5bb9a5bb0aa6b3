"""Time shifting, calendar grains and period labels.

The marketplace history is static, so reports move every timestamp forward by
the whole seconds between an ``anchor`` (where the data ends) and ``as_of``
(now). All grains are taken on that shifted time. Weeks start on Sunday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_DAYS = {"yesterday": 1, "last 7 days": 7, "last 30 days": 30}

GRAIN_NAMES = (
    "hour",
    "minute_of_hour",
    "hour_of_day",
    "day",
    "day_of_week_index",
    "day_of_month",
    "day_of_year",
    "day_of_week_name",
    "week",
    "week_num",
    "month",
    "month_num",
    "month_name",
    "quarter",
    "quarter_num",
    "quarter_name",
    "year",
)


def as_datetime(value) -> dt.datetime:
    """Accept a datetime, a date or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def as_date(value) -> dt.date | None:
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ntz(value) -> Column:
    """A zone-less timestamp literal, read from text so no time zone is involved."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def shift_seconds(anchor, as_of) -> int:
    """Whole seconds from anchor to as_of, the fraction dropped."""
    delta = as_datetime(as_of) - as_datetime(anchor)
    return int(delta / dt.timedelta(seconds=1))


def shift_to_now(ts: Column | str, anchor, as_of) -> Column:
    """Move a timestamp forward by the whole seconds from anchor to as_of."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("SECOND", F.lit(shift_seconds(anchor, as_of)), col)


def unshift(ts: dt.datetime, anchor, as_of) -> dt.datetime:
    """The raw time that shifts to ``ts``; used to push period bounds to the scan."""
    return as_datetime(ts) - dt.timedelta(seconds=shift_seconds(anchor, as_of))


def week_start(day: Column) -> Column:
    """The Sunday on or before the date."""
    return F.date_sub(day, F.dayofweek(day) - F.lit(1))


def week_number(day: Column) -> Column:
    """Sunday-based week of the year, 0..53 (days before the first Sunday are week 0)."""
    return ((F.dayofyear(day) + F.lit(7) - F.dayofweek(day)) / F.lit(7)).cast("int")


def time_grains(shifted: Column) -> dict[str, Column]:
    """The seventeen calendar grains of a (shifted) timestamp."""
    day = F.to_date(shifted)
    quarter_num = F.quarter(shifted)
    return {
        "hour": F.date_trunc("hour", shifted).cast("timestamp_ntz"),
        "minute_of_hour": F.minute(shifted),
        "hour_of_day": F.hour(shifted),
        "day": day,
        "day_of_week_index": F.dayofweek(shifted),
        "day_of_month": F.dayofmonth(shifted),
        "day_of_year": F.dayofyear(shifted),
        "day_of_week_name": F.date_format(shifted, "EEEE"),
        "week": week_start(day),
        "week_num": week_number(day),
        "month": F.trunc(day, "month"),
        "month_num": F.month(shifted),
        "month_name": F.date_format(shifted, "MMMM"),
        "quarter": F.trunc(day, "quarter"),
        "quarter_num": quarter_num,
        "quarter_name": F.concat(F.lit("Q"), quarter_num.cast("string")),
        "year": F.trunc(day, "year"),
    }


def is_sunday(shifted: Column) -> Column:
    return F.dayofweek(shifted) == F.lit(1)


def period_days(date_range: str) -> int:
    try:
        return PERIOD_DAYS[date_range]
    except KeyError:
        raise ValueError(f"date_range must be one of {sorted(PERIOD_DAYS)}, got {date_range!r}") from None


def period_bounds(date_range: str, as_of) -> dict[str, tuple[dt.date, dt.date]]:
    """Inclusive date bounds of the three labelled periods before ``as_of``'s date."""
    n = period_days(date_range)
    today = as_date(as_of)
    year_ago = add_months(today, -12)
    one = dt.timedelta(days=1)
    return {
        "current period": (today - n * one, today - one),
        "previous period": (today - 2 * n * one, today - (n + 1) * one),
        "previous year": (year_ago - n * one, year_ago - one),
    }


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic that clamps to the month's last day (29 Feb -> 28 Feb)."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    for d in (31, 30, 29, 28):
        try:
            return dt.date(year, month, min(day.day, d))
        except ValueError:
            continue
    raise ValueError(day)


def _label(day: Column, bounds: dict[str, tuple[dt.date, dt.date]]) -> Column:
    expr = None
    for label, (lo, hi) in bounds.items():
        cond = day.between(F.lit(lo), F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("out of range"))


def order_date_period(day: Column, date_range: str, as_of) -> Column:
    """'current period', 'previous period', 'previous year' or 'out of range'.

    The current period is the N days before ``as_of``'s date (today excluded);
    the first matching label wins.
    """
    return _label(day, period_bounds(date_range, as_of))


def custom_period_bounds(start, end) -> dict[str, tuple[dt.date, dt.date]] | None:
    """Bounds of a custom range, its previous equal-length range and a year earlier.

    None when the range is invalid (a missing bound or start after end).
    """
    start, end = as_date(start), as_date(end)
    if start is None or end is None or start > end:
        return None
    length = (end - start).days + 1
    shift = dt.timedelta(days=length)
    return {
        "current period": (start, end),
        "previous period": (start - shift, end - shift),
        "previous year": (add_months(start, -12), add_months(end, -12)),
    }


def order_date_custom_period(day: Column, start, end) -> Column:
    bounds = custom_period_bounds(start, end)
    if bounds is None:
        return F.lit("invalid date range")
    return _label(day, bounds)


def is_after_start_of_day(raw_ts: Column, as_of) -> Column:
    """True when the raw timestamp is later than 00:00 of as_of's date; NULL gives false."""
    midnight = dt.datetime.combine(as_date(as_of), dt.time())
    return F.coalesce(raw_ts > ntz(midnight), F.lit(False))
