"""Column expressions: labels, match keys, calendar rules and formats."""

from legaudit.functions.expressions import (
    COMPLETED,
    DAY_NAMES,
    DEFAULT_BRANCHES,
    PLACEHOLDER,
    audit_week_start,
    city_label,
    day_bounds,
    day_key,
    default_count,
    format_minute,
    is_completed,
    label_key,
    match_key,
    reporting_week,
    week_start_of,
    weekday_name,
)

__all__ = [
    "COMPLETED",
    "DAY_NAMES",
    "DEFAULT_BRANCHES",
    "PLACEHOLDER",
    "audit_week_start",
    "city_label",
    "day_bounds",
    "day_key",
    "default_count",
    "format_minute",
    "is_completed",
    "label_key",
    "match_key",
    "reporting_week",
    "week_start_of",
    "weekday_name",
]
