"""Advertising jobs: clicks per province, and the per-user-and-ad click quota (click fraud).

Every ad-click row is a click at ``ts = epoch_s``; redelivered and late rows count. Provinces are
grouped verbatim, so case and trailing spaces make different groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.detect import click_quota
from eventlens.operators.windows import pane_sliding_sum
from eventlens.session import materialize, scratch_path
from eventlens.sources.feeds import read_feed, seconds_ts
from eventlens.sources.sinks import stored, write_table


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "ad_click_log").withColumn("ts", seconds_ts("epoch_s"))


def clicks_by_province(click_rows: DataFrame, size: str = "1 hour", slide: str = "5 seconds") -> DataFrame:
    """Clicks per province and sliding window, through 5-second panes (720 windows per pane)."""
    return pane_sliding_sum(click_rows, ["province"], {"clicks": F.lit(1)}, size, slide)


def ad_clicks_by_province(spark: SparkSession, data_dir: str, size: str = "1 hour", slide: str = "5 seconds") -> DataFrame:
    """Clicks per province in 1-hour windows sliding every 5 seconds, over all clicks."""
    return clicks_by_province(clicks(spark, data_dir), size, slide)


_FAN720 = "(epoch_s // 5 + i) * 5 AS end_s"

AD_CLICKS_BY_PROVINCE_SQL = f"""
WITH fanned AS (SELECT province, {_FAN720} FROM ad_click_log, range(1, 721) AS r(i))
SELECT make_timestamp((end_s - 3600) * 1000000) AS window_start, make_timestamp(end_s * 1000000) AS window_end,
       province, count(*) AS clicks
FROM fanned GROUP BY end_s, province
"""


# --------------------------------------------------------------------------------------------
# Click quota: at most 101 passed clicks per user and ad in each 24-hour period.
# --------------------------------------------------------------------------------------------

QUOTA_LIMIT = 100
QUOTA_PERIOD = "1 day"


def quota_statuses(spark: SparkSession, data_dir: str, limit: int = QUOTA_LIMIT, period: str = QUOTA_PERIOD) -> DataFrame:
    """Every click with its quota ``status`` and the other click fields."""
    rows = clicks(spark, data_dir).select("seq", "user_id", "ad_id", "ts", "province", "city")
    return click_quota(rows, limit, period)


def click_quota_status(spark: SparkSession, data_dir: str, limit: int = QUOTA_LIMIT, period: str = QUOTA_PERIOD,
                       cleaned: str | None = None, blacklist: str | None = None) -> DataFrame:
    """``(seq, user_id, ad_id, ts, status)`` for every click.

    The passed clicks are written to ``cleaned`` and the alerts to ``blacklist``; without paths both
    tables go under the session's checkpoint folder.
    """
    statuses = materialize(quota_statuses(spark, data_dir, limit, period))
    write_table(passed_clicks_of(statuses), cleaned or scratch_path(spark, "clean_clicks"))
    write_table(alerts_of(statuses), blacklist or scratch_path(spark, "click_blacklist"))
    return statuses.select("seq", "user_id", "ad_id", "ts", "status")


def passed_clicks_of(statuses: DataFrame) -> DataFrame:
    return statuses.where(F.col("status") == "passed").select("seq", "user_id", "ad_id", "province", "city", "ts")


def alerts_of(statuses: DataFrame) -> DataFrame:
    return statuses.where(F.col("status") == "alert").select(
        "user_id", "ad_id", F.col("ts").alias("alert_ts"), F.col("clicks_before").cast("long").alias("clicks"))


def click_blacklist_alerts(spark: SparkSession, data_dir: str, limit: int = QUOTA_LIMIT,
                           period: str = QUOTA_PERIOD) -> DataFrame:
    """One warning per user, ad and period in which the quota is exceeded, at its first stopped click."""
    return alerts_of(quota_statuses(spark, data_dir, limit, period))


def quota_passed_clicks(spark: SparkSession, data_dir: str, limit: int = QUOTA_LIMIT, period: str = QUOTA_PERIOD,
                        output: str | None = None) -> DataFrame:
    """The cleaned click table: every click that passes the quota, with all its fields.

    It is written to ``output``, or without a path under the session's checkpoint folder.
    """
    return stored(passed_clicks_of(quota_statuses(spark, data_dir, limit, period)), output, "clean_clicks")


def clean_province_clicks(spark: SparkSession, data_dir: str, size: str = "1 hour", slide: str = "5 seconds",
                          limit: int = QUOTA_LIMIT, period: str = QUOTA_PERIOD) -> DataFrame:
    """Clicks per province and sliding window, counting only clicks that pass the quota."""
    return clicks_by_province(passed_clicks_of(quota_statuses(spark, data_dir, limit, period)), size, slide)


# Oracle SQL (DuckDB) for the quota: period anchors by recursion (each anchor is the first click
# after the previous anchor plus 24 hours), then the position of each click in its period.
_QUOTA_CTE = """
c AS (SELECT seq, user_id, ad_id, province, city, epoch_s FROM ad_click_log),
anchors(user_id, ad_id, a) AS (
  SELECT user_id, ad_id, min(epoch_s) FROM c GROUP BY user_id, ad_id
  UNION ALL
  SELECT c.user_id, c.ad_id, min(c.epoch_s)
  FROM anchors x JOIN c ON c.user_id = x.user_id AND c.ad_id = x.ad_id AND c.epoch_s > x.a + 86400
  GROUP BY c.user_id, c.ad_id
),
placed AS (
  SELECT c.*, (SELECT max(a) FROM anchors x
               WHERE x.user_id = c.user_id AND x.ad_id = c.ad_id AND x.a <= c.epoch_s) AS period
  FROM c
),
statuses AS (
  SELECT *, make_timestamp(epoch_s * 1000000) AS ts,
         row_number() OVER (PARTITION BY user_id, ad_id, period ORDER BY epoch_s, seq) AS pos
  FROM placed
),
labelled AS (
  SELECT *, CASE WHEN pos <= 101 THEN 'passed' WHEN pos = 102 THEN 'alert' ELSE 'blocked' END AS status
  FROM statuses
)"""

CLICK_QUOTA_STATUS_SQL = f"""
WITH RECURSIVE {_QUOTA_CTE}
SELECT seq, user_id, ad_id, ts, status FROM labelled
"""

CLICK_BLACKLIST_ALERTS_SQL = f"""
WITH RECURSIVE {_QUOTA_CTE}
SELECT user_id, ad_id, ts AS alert_ts, CAST(pos - 1 AS BIGINT) AS clicks FROM labelled WHERE status = 'alert'
"""

QUOTA_PASSED_CLICKS_SQL = f"""
WITH RECURSIVE {_QUOTA_CTE}
SELECT seq, user_id, ad_id, province, city, ts FROM labelled WHERE status = 'passed'
"""

CLEAN_PROVINCE_CLICKS_SQL = f"""
WITH RECURSIVE {_QUOTA_CTE},
fanned AS (SELECT province, {_FAN720} FROM labelled, range(1, 721) AS r(i) WHERE status = 'passed')
SELECT make_timestamp((end_s - 3600) * 1000000) AS window_start, make_timestamp(end_s * 1000000) AS window_end,
       province, count(*) AS clicks
FROM fanned GROUP BY end_s, province
"""


def province_click_share(spark: SparkSession, data_dir: str, size: str = "1 hour", limit: int = QUOTA_LIMIT,
                         period: str = QUOTA_PERIOD) -> DataFrame:
    """Per province and hour: all clicks, clicks that pass the quota, and the passed share, to size
    click fraud by region."""
    statuses = quota_statuses(spark, data_dir, limit, period)
    passed = F.col("status") == "passed"
    out = statuses.groupBy(F.window("ts", size).alias("window"), "province").agg(
        F.count(F.lit(1)).alias("clicks"), F.count(F.when(passed, 1)).alias("passed"))
    return out.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "province", "clicks", "passed", (F.col("passed") / F.col("clicks")).alias("passed_share"))


PROVINCE_CLICK_SHARE_SQL = f"""
WITH RECURSIVE {_QUOTA_CTE}
SELECT make_timestamp((epoch_s // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end, province,
       count(*) AS clicks, count(*) FILTER (WHERE status = 'passed') AS passed,
       count(*) FILTER (WHERE status = 'passed') / count(*) AS passed_share
FROM labelled GROUP BY epoch_s // 3600, province
"""
