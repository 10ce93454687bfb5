"""Failed-login detection: warn when a user fails to log in three times within 2 seconds of the
first failure of a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import detect
from eventlens.sources.feeds import millis_ts, read_feed


def login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "login_events").withColumn("ts", millis_ts("epoch_ms"))


def login_fail_alerts(spark: SparkSession, data_dir: str, max_failures: int = 2, within: str = "2 seconds") -> DataFrame:
    """``(user_id, first_seq, first_fail_ts, last_fail_ts, failures)`` per alert.

    Only ``event_type = 'fail'`` exactly is a failure; any other value clears the open run. The
    IP address is not part of the key.
    """
    return detect.login_fail_alerts(login_events(spark, data_dir), max_failures, within)


# Oracle SQL (DuckDB): a recursive walk over each user's events in (epoch_ms, seq) order carrying
# the open run (first_seq, t0, failures); an alert row is produced when a run reaches 3 failures.
LOGIN_FAIL_ALERTS_SQL = """
WITH RECURSIVE ev AS (
  SELECT user_id, seq, epoch_ms, event_type = 'fail' AS is_fail,
         row_number() OVER (PARTITION BY user_id ORDER BY epoch_ms, seq) AS rn
  FROM login_events
),
walk(user_id, rn, fs, t0, cnt, a_fs, a_t0, a_last) AS (
  SELECT user_id, rn, CASE WHEN is_fail THEN seq END, CASE WHEN is_fail THEN epoch_ms END,
         CASE WHEN is_fail THEN 1 ELSE 0 END, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT
  FROM ev WHERE rn = 1
  UNION ALL
  SELECT e.user_id, e.rn,
         CASE WHEN NOT e.is_fail THEN NULL
              WHEN nxt.ncnt = 3 THEN NULL ELSE nxt.nfs END,
         CASE WHEN NOT e.is_fail THEN NULL
              WHEN nxt.ncnt = 3 THEN NULL ELSE nxt.nt0 END,
         CASE WHEN NOT e.is_fail THEN 0 WHEN nxt.ncnt = 3 THEN 0 ELSE nxt.ncnt END,
         CASE WHEN e.is_fail AND nxt.ncnt = 3 THEN nxt.nfs END,
         CASE WHEN e.is_fail AND nxt.ncnt = 3 THEN nxt.nt0 END,
         CASE WHEN e.is_fail AND nxt.ncnt = 3 THEN e.epoch_ms END
  FROM walk w
  JOIN ev e ON e.user_id = w.user_id AND e.rn = w.rn + 1
  CROSS JOIN LATERAL (
    SELECT CASE WHEN w.cnt > 0 AND e.epoch_ms <= w.t0 + 2000 THEN w.cnt + 1 ELSE 1 END AS ncnt,
           CASE WHEN w.cnt > 0 AND e.epoch_ms <= w.t0 + 2000 THEN w.fs ELSE e.seq END AS nfs,
           CASE WHEN w.cnt > 0 AND e.epoch_ms <= w.t0 + 2000 THEN w.t0 ELSE e.epoch_ms END AS nt0
  ) nxt
)
SELECT user_id, a_fs AS first_seq, make_timestamp(a_t0 * 1000) AS first_fail_ts,
       make_timestamp(a_last * 1000) AS last_fail_ts, CAST(3 AS BIGINT) AS failures
FROM walk WHERE a_fs IS NOT NULL
"""


def login_attack_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per IP address and UTC day with failed logins: attempts, failures and distinct users the
    failures targeted, for blocking abusive addresses."""
    rows = login_events(spark, data_dir).where(F.col("ip").isNotNull())
    failed = F.col("event_type") == "fail"
    # Two levels, (ip, day, user) then (ip, day), instead of a distinct aggregate.
    per_user = rows.groupBy("ip", F.to_date("ts").alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("_attempts"), F.count(F.when(failed, 1)).alias("_failures"))
    out = per_user.groupBy("ip", "day").agg(
        F.sum("_attempts").cast("long").alias("attempts"), F.sum("_failures").cast("long").alias("failures"),
        F.count(F.when(F.col("_failures") > 0, F.col("user_id"))).alias("users_targeted"))
    return out.where(F.col("failures") > 0)


LOGIN_ATTACK_SOURCES_SQL = """
SELECT ip, CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE event_type = 'fail') AS failures,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'fail') AS users_targeted
FROM login_events WHERE ip IS NOT NULL
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE event_type = 'fail') > 0
"""
