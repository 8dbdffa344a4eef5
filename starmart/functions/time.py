"""Epoch conversions and calendar parts.

Calendar parts follow the session time zone; jobs run with a UTC session
(see ``starmart.session.use_job_settings``), so parts are those of UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday numbering conventions: Monday 0 to Sunday 6, Sunday 1 to Saturday 7,
# and Sunday 0 to Saturday 6.
WEEKDAY_CONVENTIONS = ("monday0", "sunday1", "sunday0")


def from_epoch_ms(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(ms)


def from_epoch_ms_seconds(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp cut to whole seconds (``ms div 1000``)."""
    whole = (ms - (ms % 1000)) / 1000
    return F.timestamp_seconds(whole.cast("long"))


def weekday_number(ts: Column, convention: str) -> Column:
    if convention == "monday0":
        return F.weekday(ts)
    if convention == "sunday1":
        return F.dayofweek(ts)
    if convention == "sunday0":
        return F.dayofweek(ts) - 1
    raise ValueError(f"unknown weekday convention {convention!r}; use one of {WEEKDAY_CONVENTIONS}")


def calendar_parts(ts: Column, weekday: str = "monday0") -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday of ``ts``."""
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "week": F.weekofyear(ts),
        "month": F.month(ts),
        "year": F.year(ts),
        "weekday": weekday_number(ts, weekday),
    }
