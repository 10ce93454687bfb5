"""App-store marketing jobs: action counts per window, channel and behaviour, daily reach, report.

An action counts when ``behavior`` is set and is not exactly ``'UNINSTALL'`` (so ``'uninstall'`` is
an ordinary behaviour value). Channels and behaviours are grouped verbatim; a NULL channel is its
own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.predicates import is_active_action
from eventlens.functions.time import format_window_time
from eventlens.operators.windows import pane_sliding_sum
from eventlens.sources.feeds import millis_ts, read_feed


def marketing_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_feed(spark, data_dir, "app_marketing")
    return df.where(is_active_action()).withColumn("ts", millis_ts("epoch_ms"))


def marketing_total(spark: SparkSession, data_dir: str, size: str = "5 seconds", slide: str = "1 second") -> DataFrame:
    """Non-uninstall actions per sliding window: ``(window_start, window_end, actions)``."""
    return pane_sliding_sum(marketing_actions(spark, data_dir), [], {"actions": F.lit(1)}, size, slide)


def marketing_by_channel(spark: SparkSession, data_dir: str, size: str = "5 seconds",
                         slide: str = "1 second") -> DataFrame:
    """Non-uninstall actions per channel, behaviour and sliding window."""
    return pane_sliding_sum(marketing_actions(spark, data_dir), ["channel", "behavior"], {"actions": F.lit(1)},
                            size, slide)


def marketing_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users and action count per UTC day and channel."""
    actions = marketing_actions(spark, data_dir)
    # Two levels, (day, channel, user) then (day, channel): both combine map-side, no row expansion.
    per_user = actions.groupBy(F.to_date("ts").alias("day"), "channel", "user_id").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("day", "channel").agg(F.count("user_id").alias("users"),
                                                  F.sum("_n").cast("long").alias("actions"))


def marketing_channel_report(spark: SparkSession, data_dir: str, size: str = "5 seconds",
                             slide: str = "1 second") -> DataFrame:
    """Report lines per channel and window, the window end rendered as ``dd/MM/yyyy HH:mm:ss``."""
    counts = pane_sliding_sum(marketing_actions(spark, data_dir), ["channel"], {"actions": F.lit(1)}, size, slide)
    return counts.select(format_window_time("window_end").alias("window_end_text"), "channel", "actions")


_ACTIONS_CTE = """
actions AS (
  SELECT user_id, behavior, channel, epoch_ms FROM app_marketing
  WHERE behavior IS NOT NULL AND behavior <> 'UNINSTALL'
)"""

MARKETING_TOTAL_SQL = f"""
WITH {_ACTIONS_CTE},
fanned AS (SELECT (epoch_ms // 1000 + i) * 1000 AS end_ms FROM actions, range(1, 6) AS r(i))
SELECT make_timestamp((end_ms - 5000) * 1000) AS window_start, make_timestamp(end_ms * 1000) AS window_end,
       count(*) AS actions
FROM fanned GROUP BY end_ms
"""

MARKETING_BY_CHANNEL_SQL = f"""
WITH {_ACTIONS_CTE},
fanned AS (
  SELECT channel, behavior, (epoch_ms // 1000 + i) * 1000 AS end_ms FROM actions, range(1, 6) AS r(i)
)
SELECT make_timestamp((end_ms - 5000) * 1000) AS window_start, make_timestamp(end_ms * 1000) AS window_end,
       channel, behavior, count(*) AS actions
FROM fanned GROUP BY end_ms, channel, behavior
"""

MARKETING_UNIQUE_USERS_SQL = f"""
WITH {_ACTIONS_CTE}
SELECT CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS day, channel,
       count(DISTINCT user_id) AS users, count(*) AS actions
FROM actions GROUP BY 1, 2
"""

MARKETING_CHANNEL_REPORT_SQL = f"""
WITH {_ACTIONS_CTE},
fanned AS (SELECT channel, (epoch_ms // 1000 + i) * 1000 AS end_ms FROM actions, range(1, 6) AS r(i))
SELECT strftime(make_timestamp(end_ms * 1000), '%d/%m/%Y %H:%M:%S') AS window_end_text, channel,
       count(*) AS actions
FROM fanned GROUP BY end_ms, channel
"""
