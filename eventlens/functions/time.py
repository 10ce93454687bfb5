"""Event-time column expressions: epoch conversions, log-time parsing, window rendering."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_US = {
    "microsecond": 1,
    "millisecond": 1_000,
    "ms": 1_000,
    "second": 1_000_000,
    "s": 1_000_000,
    "minute": 60_000_000,
    "min": 60_000_000,
    "hour": 3_600_000_000,
    "h": 3_600_000_000,
    "day": 86_400_000_000,
    "d": 86_400_000_000,
    "week": 604_800_000_000,
}


def duration_us(duration: str | int) -> int:
    """'5 minutes', '200 milliseconds', '1 hour' ... as whole microseconds (ints pass through)."""
    if isinstance(duration, int):
        return duration
    match = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+?)s?\s*", duration)
    if not match or match.group(2).lower() not in _UNITS_US:
        raise ValueError(f"unsupported duration: {duration!r}")
    return int(match.group(1)) * _UNITS_US[match.group(2).lower()]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(col: str | Column, unit: str = "s") -> Column:
    """Epoch number (seconds, 'ms' or 'us') to a UTC timestamp; text that is not an integer gives NULL."""
    convert = {"s": F.timestamp_seconds, "ms": F.timestamp_millis, "us": F.timestamp_micros}[unit]
    return convert(_col(col).try_cast("long"))


def epoch_micros(col: str | Column) -> Column:
    return F.unix_micros(_col(col))


# Access-log time: day-first with a numeric month, e.g. 03/03/2025:00:03:33. The zone field that
# follows it in the line is not part of this value and is ignored.
LOG_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"
LOG_TIME_REGEX = r"^\d{2}/\d{2}/\d{4}:\d{2}:\d{2}:\d{2}\z"


def parse_log_time(col: str | Column) -> Column:
    """Parse ``dd/MM/yyyy:HH:mm:ss`` as UTC. Anything else, or an impossible date, gives NULL."""
    text = _col(col)
    return F.when(text.rlike(LOG_TIME_REGEX), F.try_to_timestamp(text, F.lit(LOG_TIME_PATTERN)))


# Report rendering of a window end, day first: 03/03/2025 00:00:05
REPORT_TIME_PATTERN = "dd/MM/yyyy HH:mm:ss"


def format_window_time(col: str | Column, pattern: str = REPORT_TIME_PATTERN) -> Column:
    return F.date_format(_col(col), pattern)


def deadline(ts: str | Column, duration: str) -> Column:
    """``ts`` plus a duration (the deadline of a waiting event)."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(duration_us(duration)))
