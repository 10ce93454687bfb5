"""How well feeds arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.running import greatest_before
from eventlens.sources.feeds import read_feed

FEEDS = ["behavior_log", "ad_click_log", "app_marketing", "login_events", "order_events", "receipt_log"]


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and day, how far rows arrive behind newer ones: ``(feed, day, n_rows, late_rows, max_lag_ms)``."""
    def times(name: str) -> DataFrame:
        rows = read_feed(spark, data_dir, name)
        ms = F.col("epoch_ms") if "epoch_ms" in rows.columns else F.col("epoch_s") * 1000
        return rows.select(F.lit(name).alias("feed"), "seq", ms.alias("ms")).where("ms IS NOT NULL")

    rows = greatest_before(reduce(DataFrame.unionByName, map(times, FEEDS)), ["feed"], "seq", "ms")
    lag = F.greatest(F.lit(0), F.coalesce(F.col("greatest_before") - F.col("ms"), F.lit(0)))
    return rows.groupBy("feed", F.to_date(F.timestamp_millis("ms")).alias("day")).agg(
        F.count("*").alias("n_rows"), F.count_if(lag > 0).alias("late_rows"), F.max(lag).alias("max_lag_ms"))


FEED_LATENESS_SQL = """
WITH r AS (""" + " UNION ALL ".join(
    f"SELECT '{name}' AS feed, seq, {'epoch_ms' if name in ('app_marketing', 'login_events') else 'epoch_s * 1000'} AS ms FROM {name}" for name in FEEDS) + """),
l AS (SELECT feed, ms, greatest(0, coalesce(max(ms) OVER (PARTITION BY feed ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ms, 0)) AS lag
      FROM r WHERE ms IS NOT NULL)
SELECT feed, CAST(make_timestamp(ms * 1000) AS DATE) AS day, count(*) AS n_rows, count(*) FILTER (lag > 0) AS late_rows, max(lag) AS max_lag_ms FROM l GROUP BY 1, 2
"""
