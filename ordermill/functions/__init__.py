"""Column-level building blocks: text cleaning, typed parsing and calendar labels."""

from ordermill.functions.calendar import (
    day_name,
    padded_day_name,
    seconds_between,
    week_from_new_year,
    week_label,
    weekday_sunday0,
)
from ordermill.functions.dispatch import (
    distance_km,
    duration_min,
    is_cancelled,
    is_unreadable,
    wall_clock_time,
)
from ordermill.functions.text import (
    is_digits,
    is_no_value,
    list_ids,
    list_tokens,
    nullify_no_value,
    token_id,
)

__all__ = [
    "day_name",
    "distance_km",
    "duration_min",
    "is_cancelled",
    "is_digits",
    "is_no_value",
    "is_unreadable",
    "list_ids",
    "list_tokens",
    "nullify_no_value",
    "padded_day_name",
    "seconds_between",
    "token_id",
    "wall_clock_time",
    "week_from_new_year",
    "week_label",
    "weekday_sunday0",
]
