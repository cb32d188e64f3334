"""Numeric helpers shared by the aggregations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes_to_hours(c) -> Column:
    """Whole hours of a minute total, rounded down (integer division by 60)."""
    return F.floor(_col(c) / F.lit(60)).cast("bigint")


def cap_value(c, cap: int = 12000) -> Column:
    """Clip at ``cap``; a null value counts as the cap."""
    return F.coalesce(F.least(_col(c), F.lit(cap)), F.lit(cap))


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double; null when ``den`` is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
