"""Reading numbers that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_whole_number_text(text: Column) -> Column:
    """True when the trimmed text reads as a number without a fraction.

    '07', ' 8', '10 ' and '7.0' qualify; '', 'n/a' and '7.5' do not. NULL text
    gives NULL, so callers decide what a missing value means.
    """
    return F.when(text.isNotNull(), whole_number(text).isNotNull())


def whole_number(text: Column) -> Column:
    """The integer written in the text, or NULL when it is not a whole number or too large for one."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+(\.0*)?$"), F.regexp_replace(trimmed, r"\..*$", "").try_cast("long"))
