"""Ratios, rounding, margin tiers and display text for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Margin tier boundaries (profit over price) and their labels.
LOW_MARGIN = "0.08"
HIGH_MARGIN = "0.12"
LOW_LABEL = "Low profit margin"
MID_LABEL = "Mid profit margin"
HIGH_LABEL = "High profit margin"


def safe_ratio(num: Column, den: Column, digits: int | None = None, scale: float = 1.0) -> Column:
    """``scale * num / den`` as a double, NULL when the denominator is 0 or NULL.

    Rounding is half away from zero.
    """
    value = F.try_divide(num.cast("double") * F.lit(scale), den.cast("double"))
    value = F.when(den.cast("double") == F.lit(0.0), F.lit(None).cast("double")).otherwise(value)
    return value if digits is None else F.round(value, digits)


def profit_margin(profit_sum: Column, revenue_sum: Column) -> Column:
    """Profit as a percentage of revenue, two decimals; NULL on zero revenue."""
    return safe_ratio(profit_sum, revenue_sum, 2, 100.0)


def item_profit_margin(item_profit: Column, item_price: Column) -> Column:
    return safe_ratio(item_profit, item_price)


def item_profit_margin_tier(item_price: Column, commission: Column) -> Column:
    """Tier of ``price * commission / price`` decided in exact decimals.

    In doubles ``29 * 0.08 / 29`` falls below 0.08, so the margin is rebuilt
    from the rate cast to a decimal, where a rate of exactly 0.08 or 0.12 lands
    on the boundary and is 'Mid profit margin'. NULL margins are mid too.
    """
    rate = commission.cast("decimal(12,8)")
    margin = F.try_divide(item_price * rate, item_price)
    margin = F.when(item_price == F.lit(0), F.lit(None)).otherwise(margin)
    return (
        F.when(margin < F.lit(LOW_MARGIN).cast("decimal(12,8)"), F.lit(LOW_LABEL))
        .when(margin > F.lit(HIGH_MARGIN).cast("decimal(12,8)"), F.lit(HIGH_LABEL))
        .otherwise(F.lit(MID_LABEL))
    )


def whole_dollars_text(amount: Column) -> Column:
    """'$1,234,568': rounded half up to whole dollars, ',' every three digits."""
    rounded = F.round(amount.cast("decimal(38,2)"), 0)
    return F.concat(F.lit("$"), F.format_number(rounded, 0))


def percent_text(value: Column) -> Column:
    """'12.35%': rounded half up to two decimals; NULL stays NULL."""
    return F.concat(F.format_number(F.round(value, 2), 2), F.lit("%"))


def link_with_name(base_url: str, name: Column) -> Column:
    """``base_url`` followed by the form-encoded name (space as '+')."""
    return F.concat(F.lit(base_url), F.url_encode(name))


def mailto_link(email: Column) -> Column:
    """'mailto:' followed by the address exactly as stored."""
    return F.concat(F.lit("mailto:"), email)
