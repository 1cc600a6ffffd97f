"""Calendar labels used by the volume and registration reports.

All of them work on wall-clock values (DATE or TIMESTAMP_NTZ), so no session
time zone shifts a day or an hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.text import col_of

# Width of the padded English day names ('Wednesday' is the longest).
DAY_NAME_WIDTH = 9


def day_name(c: Column | str) -> Column:
    """English weekday name with a capital first letter ('Monday')."""
    return F.date_format(col_of(c), "EEEE")


def padded_day_name(c: Column | str) -> Column:
    """Weekday name right-padded with spaces to nine characters ('Monday   ')."""
    return F.rpad(day_name(c), DAY_NAME_WIDTH, " ")


def weekday_sunday0(c: Column | str) -> Column:
    """Weekday number from Sunday 0 to Saturday 6."""
    return F.dayofweek(col_of(c)) - 1


def week_from_new_year(c: Column | str) -> Column:
    """Week of the year counted in 7-day blocks from 1 January (1 to 53)."""
    return (F.floor((F.dayofyear(col_of(c)) - 1) / 7) + 1).cast("int")


def week_label(c: Column | str, prefix: str = "Week") -> Column:
    """'Week01' ... 'Week53'; a NULL date leaves the bare prefix, as text concatenation skips NULL."""
    return F.concat_ws("", F.lit(prefix), F.lpad(week_from_new_year(c).cast("string"), 2, "0"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Signed seconds from ``start`` to ``end`` as a double, NULL when either is NULL.

    Subtracting two wall-clock timestamps gives a day-time interval whose cast to a
    decimal counts seconds with microsecond precision; no time zone is involved.
    """
    return (col_of(end) - col_of(start)).cast("decimal(18,6)").cast("double")
