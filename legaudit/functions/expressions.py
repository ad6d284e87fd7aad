"""Column expressions shared by every report.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. None depends on the session time zone: timestamps are
wall-clock values without a zone and are taken apart field by field.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Status code of a completed leg, compared through :func:`match_key`.
COMPLETED = "CMP"

#: Tractor branches the weekly audit covers by default (compared exactly).
DEFAULT_BRANCHES = ("570", "571", "572", "573", "574", "580", "581")

#: Placeholder id used by dispatch for "no driver" and "no tractor".
PLACEHOLDER = "UNKNOWN"

#: Day names, Sunday first, as ``dayofweek`` numbers them (1 = Sunday).
DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: Column | str) -> Column:
    """Text as it is compared: lower case, trailing blanks removed.

    Labels and status codes are matched ignoring case and trailing blanks;
    the original text is what the reports show.
    """
    return F.lower(F.rtrim(_col(c)))


def is_completed(status: Column | str = "status", code: str = COMPLETED) -> Column:
    """True for a completed leg, whatever the case or trailing blanks of the code."""
    return F.coalesce(match_key(status) == code.lower().rstrip(" "), F.lit(False))


def city_label(name: Column | str, state: Column | str) -> Column:
    """``name, state``; NULL when either part is NULL (``concat`` keeps NULLs)."""
    return F.concat(_col(name), F.lit(", "), _col(state))


def label_key(name: Column | str, state: Column | str) -> Column:
    """Match form of a city label."""
    return match_key(city_label(name, state))


def format_minute(ts: Column | str) -> Column:
    """``MM/dd/yyyy HH:mm`` of a wall-clock time, seconds dropped; NULL stays NULL."""
    t = _col(ts)
    text = F.format_string(
        "%02d/%02d/%04d %02d:%02d",
        F.month(t), F.dayofmonth(t), F.year(t), F.hour(t), F.minute(t),
    )
    return F.when(t.isNotNull(), text)


def day_key(ts: Column | str) -> Column:
    """The dotted day text ``yyyy.MM.dd`` of a time."""
    t = _col(ts)
    text = F.format_string("%04d.%02d.%02d", F.year(t), F.month(t), F.dayofmonth(t))
    return F.when(t.isNotNull(), text)


def default_count(c: Column | str) -> Column:
    """A count with NULL read as 0."""
    return F.coalesce(_col(c), F.lit(0))


def week_start_of(day: Column | str) -> Column:
    """Sunday of the Sunday-to-Saturday week holding a date (or a time's date)."""
    d = F.to_date(_col(day))
    return F.date_sub(d, F.dayofweek(d) - 1)


def audit_week_start(as_of: Column | str) -> Column:
    """Sunday of the week a run on ``as_of`` audits.

    Wednesday to Saturday audit the current week, Sunday to Tuesday the
    previous one; weeks start on Sunday whatever the locale.
    """
    d = F.to_date(_col(as_of))
    return F.next_day(F.date_sub(d, 10), "Sun")


def weekday_name(day: Column | str) -> Column:
    """Three-letter English day name, independent of the locale."""
    d = _col(day)
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.dayofweek(d))


def reporting_week(as_of: dt.date | str) -> tuple[dt.date, dt.date]:
    """The Sunday and Saturday of the week a run on ``as_of`` audits."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    sunday = as_of - dt.timedelta(days=(as_of.weekday() + 1) % 7)
    if (as_of - sunday).days < 3:
        sunday -= dt.timedelta(days=7)
    return sunday, sunday + dt.timedelta(days=6)


def day_bounds(first: dt.date, last: dt.date) -> tuple[Column, Column]:
    """Half-open wall-clock range covering two whole days, as NTZ literals.

    Comparing the raw time with these bounds lets Parquet push both down.
    """
    lo = f"{first.isoformat()} 00:00:00"
    hi = f"{(last + dt.timedelta(days=1)).isoformat()} 00:00:00"
    return F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")
