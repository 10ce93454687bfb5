"""Balances of keyed records, by an accumulator for what no ready-made aggregate tells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.accumulate import Accumulator, window_aggregate
from eventlens.plans.records import keyed_records


class LargestDrop(Accumulator):
    """A running balance and the most it falls from any point, the start included, to a later one.

    The state is the balance, its highest and lowest point, and the drop so far; two stretches of records join by
    the fall from the first one's highest point to the second one's lowest.
    """

    result_schema = "net long, largest_drop long"

    def empty(self) -> tuple[int, int, int, int]:
        return 0, 0, 0, 0

    def add(self, state: tuple[int, int, int, int], record: dict) -> tuple[int, int, int, int]:
        value = record["value"]
        return self.merge(state, (value, max(value, 0), min(value, 0), max(-value, 0)))

    def merge(self, left: tuple[int, int, int, int], right: tuple[int, int, int, int]) -> tuple[int, int, int, int]:
        (net, high, low, drop), (more, higher, lower, further) = left, right
        return net + more, max(high, net + higher), min(low, net + lower), max(drop, further, high - net - lower)

    def result(self, state: tuple[int, int, int, int]) -> tuple[int, int]:
        return state[0], state[3]


def custom_window_summary(spark: SparkSession, data_dir: str, size: str = "10 seconds", slide: str = "1 second") -> DataFrame:
    """Per key and sliding window, the total of ``value`` and the largest drop of its running balance:
    ``(key, window_start, window_end, net, largest_drop)``."""
    rows = keyed_records(spark, data_dir).where(F.col("value").isNotNull()).select("key", "ts", "seq", "value")
    return window_aggregate(rows, ["key"], LargestDrop(), size, slide, order=["ts", "seq"])


CUSTOM_WINDOW_SUMMARY_SQL = """
WITH w AS (SELECT key, (epoch_ms // 1000 - i) * 1000 AS start, epoch_ms, seq, value FROM keyed_records, range(10) AS r(i) WHERE value IS NOT NULL),
b AS (SELECT *, sum(value) OVER o AS balance FROM w WINDOW o AS (PARTITION BY key, start ORDER BY epoch_ms, seq ROWS UNBOUNDED PRECEDING)),
t AS (SELECT *, greatest(0, max(balance) OVER (PARTITION BY key, start ORDER BY epoch_ms, seq ROWS UNBOUNDED PRECEDING)) AS top FROM b)
SELECT key, make_timestamp(start * 1000) AS window_start, make_timestamp((start + 10000) * 1000) AS window_end,
       CAST(sum(value) AS BIGINT) AS net, CAST(max(top - balance) AS BIGINT) AS largest_drop
FROM t GROUP BY key, start
"""
