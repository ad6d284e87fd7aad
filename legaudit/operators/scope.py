"""Which legs a weekly audit looks at.

Filters run before the look-ahead, so "next" means the next leg in scope:
an unfinished leg, or one on another branch's or an unknown tractor, is
invisible to the audit.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legaudit.functions.expressions import COMPLETED, day_bounds, is_completed


def filter_period(legs: DataFrame, first: dt.date, last: dt.date, ts: str = "start_ts") -> DataFrame:
    """Legs starting on any day from ``first`` to ``last``, both included.

    Written as a half-open range on the raw time so both bounds reach the scan.
    """
    lo, hi = day_bounds(first, last)
    return legs.where((F.col(ts) >= lo) & (F.col(ts) < hi))


def filter_status(legs: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Legs whose status matches ``status`` ignoring case and trailing blanks."""
    return legs.where(is_completed("status", status))


def filter_drivers(legs: DataFrame, drivers: Iterable[str] | None = None) -> DataFrame:
    """Legs of the listed drivers (ids match exactly); all legs when ``None``."""
    if drivers is None:
        return legs
    return legs.where(F.col("driver_id").isin(list(drivers)))
