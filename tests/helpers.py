"""Small helpers for tests that build their own rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def ts_ms(ms: int) -> datetime:
    """A naive UTC datetime ``ms`` milliseconds after the epoch (the session zone is UTC)."""
    return EPOCH + timedelta(milliseconds=ms)


def ts_s(s: int) -> datetime:
    return EPOCH + timedelta(seconds=s)


def with_ts_ms(df, col: str = "epoch_ms"):
    return df.withColumn("ts", F.timestamp_millis(col))


def utc(dt: datetime) -> datetime:
    return dt.replace(tzinfo=timezone.utc)
