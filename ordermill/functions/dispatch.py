"""Typed readings of the courier app's text columns.

Each parser returns NULL for the no-value spellings and for text that does not
read in the expected shape, so a malformed row never fails a job; the loaders
count and quarantine those rows separately.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.text import col_of, is_no_value

# Unit markers cut from the courier app's measures; everything before the first
# occurrence is the number ('12.4 kms' -> '12.4', '25 minutes' -> '25').
DISTANCE_UNIT = "km"
DURATION_UNIT = "min"

_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
_WHOLE = r"^[+-]?[0-9]+\z"
_STAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def _before_unit(c: Column, unit: str) -> Column:
    # split_part returns the whole text when the unit is absent; trim strips spaces only.
    return F.trim(F.split_part(c, F.lit(unit), F.lit(1)))


def distance_km(c: Column | str) -> Column:
    """Kilometres as a double: the text before the first 'km', trimmed, as a decimal number."""
    c = col_of(c)
    num = _before_unit(c, DISTANCE_UNIT)
    return F.when(~is_no_value(c) & num.rlike(_DECIMAL), num.try_cast("double"))


def duration_min(c: Column | str) -> Column:
    """Minutes as an int: the text before the first 'min', trimmed, as a whole number."""
    c = col_of(c)
    num = _before_unit(c, DURATION_UNIT)
    return F.when(~is_no_value(c) & num.rlike(_WHOLE), num.try_cast("int"))


def wall_clock_time(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text as TIMESTAMP_NTZ, NULL when it does not read.

    The shape is checked first, then the text is cast to a wall-clock timestamp:
    no session time zone is involved, and an impossible date gives NULL.
    """
    c = col_of(c)
    return F.when(c.rlike(_STAMP), c.try_cast("timestamp_ntz"))


def is_cancelled(c: Column | str) -> Column:
    """False for the no-value spellings of the cancellation reason, true for any other text."""
    return ~is_no_value(c)


def is_unreadable(raw: Column | str, parsed: Column) -> Column:
    """A value is present (not a no-value spelling) but its typed reading is NULL."""
    return ~is_no_value(raw) & parsed.isNull()
