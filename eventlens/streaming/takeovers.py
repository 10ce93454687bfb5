"""Accounts that were broken into: a login that succeeds right after a burst of failures from the same address."""

from __future__ import annotations

import functools
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventlens.functions.time import duration_us
from eventlens.operators.rules import Rule
from eventlens.sources.feeds import millis_ts
from eventlens.streaming.replay import replay_stream
from eventlens.streaming.runner import run_batches, with_watermark, write_batch

TAKEOVER_SCHEMA = StructType([StructField("user_id", StringType()), StructField("ip", StringType()), StructField("seq", LongType()),
                              StructField("login_us", LongType()), StructField("failures", LongType()), StructField("last_fail_us", LongType())])


class SuccessAfterFailures(Rule):
    """Counts failures in a row and remembers the times of the last ``burst``. A success after them is reported when
    these lie within ``within_us``, however much later it comes; any event but a failure ends the row."""

    def __init__(self, key: tuple, burst: int, within_us: int):
        super().__init__(key)
        self.burst, self.within_us = burst, within_us
        self.failures, self.times = 0, []

    def on_row(self, row) -> list[tuple]:
        if row.event_type == "fail":
            self.failures += 1
            self.times = [*self.times, row.ts_us][-self.burst:]
            return []
        failures, times = self.failures, self.times
        self.failures, self.times = 0, []
        if row.event_type == "success" and failures >= self.burst and times[-1] - times[0] <= self.within_us:
            return [(*self.key, row.seq, row.ts_us, failures, times[-1])]
        return []

    def idle(self) -> bool:
        return not self.failures


def takeover_alerts(logins: DataFrame, lateness: str = "1 minute", burst: int = 3, within: str = "2 seconds") -> DataFrame:
    """Alerts ``(seq, user_id, ip, login_ts, failures, last_fail_ts)`` from a stream of login events.

    Logins without an address are left out. Each alert comes once, when no earlier event can arrive any more; rows
    less than ``lateness`` behind the newest one are never lost.
    """
    rows = (logins.where("ip IS NOT NULL").withColumn("ts", millis_ts("epoch_ms")).withWatermark("ts", lateness)
            .withColumn("ts_us", F.unix_micros("ts")))
    make = functools.partial(SuccessAfterFailures, burst=burst, within_us=duration_us(within))
    found = replay_stream(rows, ["user_id", "ip"], ["seq", "ts_us", "event_type"], ["ts_us", "seq"], make, TAKEOVER_SCHEMA)
    return found.select("seq", "user_id", "ip", F.timestamp_micros("login_us").alias("login_ts"), "failures", F.timestamp_micros("last_fail_us").alias("last_fail_ts"))


def run_takeover_alerts(logins: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                        on_alerts: Callable[[DataFrame, int, datetime | None], None] | None = None) -> None:
    """Write the alerts of every micro-batch to ``table`` (read it with ``read_batches``).

    With ``available_now=False`` the job goes on until it is stopped. ``on_alerts`` gets each micro-batch's alerts as
    written, its number and the watermark, for example to lock the accounts. After a failure a micro-batch may be
    handed over again under the same number.
    """
    def handle(df: DataFrame, batch_id: int, watermark: datetime | None) -> None:
        df.persist()
        try:
            write_batch(df, table, batch_id)
            if on_alerts:
                on_alerts(df, batch_id, watermark)
        finally:
            df.unpersist()

    run_batches(takeover_alerts(logins), with_watermark(handle, checkpoint), checkpoint, available_now=available_now)


TAKEOVER_ALERTS_SQL = """
WITH r AS (SELECT *, row_number() OVER w AS n, lag(epoch_ms) OVER w AS last_ms, lag(epoch_ms, 3) OVER w AS third_ms
           FROM login_events WHERE ip IS NOT NULL WINDOW w AS (PARTITION BY user_id, ip ORDER BY epoch_ms, seq)),
o AS (SELECT *, n - 1 - coalesce(max(n) FILTER (event_type <> 'fail') OVER (PARTITION BY user_id, ip ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS failures FROM r)
SELECT seq, user_id, ip, make_timestamp(epoch_ms * 1000) AS login_ts, failures, make_timestamp(last_ms * 1000) AS last_fail_ts
FROM o WHERE event_type = 'success' AND failures >= 3 AND last_ms - third_ms <= 2000
"""
