"""Order lifecycle jobs: pair creates with payments within 15 minutes, report timeouts, and settle
paid orders against payment-provider receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import detect
from eventlens.operators.joins import interval_join
from eventlens.plans.payments import AFTER, BEFORE, receipts
from eventlens.session import materialize, scratch_path
from eventlens.sources.feeds import read_feed, seconds_ts
from eventlens.sources.sinks import write_table

TIMEOUT = "15 minutes"


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "order_events").withColumn("ts", seconds_ts("epoch_s"))


def outcomes(spark: SparkSession, data_dir: str, timeout: str = TIMEOUT) -> DataFrame:
    return detect.order_outcomes(order_events(spark, data_dir), timeout)


def order_outcomes(spark: SparkSession, data_dir: str, timeout: str = TIMEOUT, paid_output: str | None = None,
                   alerts_output: str | None = None) -> DataFrame:
    """``(order_id, status, create_ts, pay_ts)``: paid, payment_timeout or missing_create.

    Paid orders are written to ``paid_output`` and timeout alerts to ``alerts_output``; without paths both
    tables go under the session's checkpoint folder.
    """
    result = materialize(outcomes(spark, data_dir, timeout).select("order_id", "status", "create_ts", "pay_ts"))
    write_table(result.where(F.col("status") == "paid"), paid_output or scratch_path(spark, "paid_orders"))
    write_table(result.where(F.col("status") != "paid"), alerts_output or scratch_path(spark, "order_alerts"))
    return result


def order_timeout_alerts(spark: SparkSession, data_dir: str, timeout: str = TIMEOUT) -> DataFrame:
    """``(order_id, status, event_ts)`` for every expired create or pay."""
    out = outcomes(spark, data_dir, timeout).where(F.col("status") != "paid")
    return out.select("order_id", "status", F.coalesce("create_ts", "pay_ts").alias("event_ts"))


def order_settlement(spark: SparkSession, data_dir: str, timeout: str = TIMEOUT, before: str = BEFORE,
                     after: str = AFTER) -> DataFrame:
    """Each paid order with the earliest provider receipt for its payment, if one is in time."""
    # Paid orders feed both the receipt lookup and the final join; replay the rule once.
    paid = materialize(outcomes(spark, data_dir, timeout).where(F.col("status") == "paid")
                       .select("order_id", "create_ts", "pay_ts", "tx_id", "pay_seq"))
    hits = interval_join(paid.select("pay_seq", "tx_id", "pay_ts"), receipts(spark, data_dir).select("tx_id", "receipt_ts"),
                         ["tx_id"], "pay_ts", "receipt_ts", before, after)
    earliest = hits.groupBy("pay_seq").agg(F.min("receipt_ts").alias("receipt_ts"))
    return (paid.join(earliest, "pay_seq", "left")
            .select("order_id", "create_ts", "pay_ts", "tx_id", "receipt_ts",
                    F.col("receipt_ts").isNotNull().alias("settled")))


# Oracle SQL (DuckDB): a recursive walk over each order's create/pay events in (epoch_s, seq)
# order carrying the waiting event; each step emits at most one outcome (an expiry or a pairing),
# and the event still waiting after the last step expires at the end.
_ORDER_WALK_CTE = """
ev AS (
  SELECT order_id, seq, epoch_s, event_type, tx_id,
         row_number() OVER (PARTITION BY order_id ORDER BY epoch_s, seq) AS rn
  FROM order_events WHERE event_type IN ('create', 'pay')
),
walk(order_id, rn, w_type, w_ts, w_tx, o_status, o_create, o_pay, o_tx) AS (
  SELECT order_id, rn, event_type, epoch_s, tx_id, NULL::VARCHAR, NULL::BIGINT, NULL::BIGINT, NULL::VARCHAR
  FROM ev WHERE rn = 1
  UNION ALL
  SELECT e.order_id, e.rn,
         CASE WHEN s.expired OR w.w_type IS NULL THEN e.event_type
              WHEN w.w_type = e.event_type THEN w.w_type ELSE NULL END,
         CASE WHEN s.expired OR w.w_type IS NULL THEN e.epoch_s
              WHEN w.w_type = e.event_type THEN w.w_ts ELSE NULL END,
         CASE WHEN s.expired OR w.w_type IS NULL THEN e.tx_id
              WHEN w.w_type = e.event_type THEN w.w_tx ELSE NULL END,
         CASE WHEN s.expired THEN (CASE w.w_type WHEN 'create' THEN 'payment_timeout' ELSE 'missing_create' END)
              WHEN w.w_type IS NOT NULL AND w.w_type <> e.event_type THEN 'paid' END,
         CASE WHEN s.expired THEN (CASE WHEN w.w_type = 'create' THEN w.w_ts END)
              WHEN w.w_type IS NOT NULL AND w.w_type <> e.event_type
                THEN (CASE WHEN w.w_type = 'create' THEN w.w_ts ELSE e.epoch_s END) END,
         CASE WHEN s.expired THEN (CASE WHEN w.w_type = 'pay' THEN w.w_ts END)
              WHEN w.w_type IS NOT NULL AND w.w_type <> e.event_type
                THEN (CASE WHEN w.w_type = 'pay' THEN w.w_ts ELSE e.epoch_s END) END,
         CASE WHEN s.expired THEN (CASE WHEN w.w_type = 'pay' THEN w.w_tx END)
              WHEN w.w_type IS NOT NULL AND w.w_type <> e.event_type
                THEN (CASE WHEN w.w_type = 'pay' THEN w.w_tx ELSE e.tx_id END) END
  FROM walk w
  JOIN ev e ON e.order_id = w.order_id AND e.rn = w.rn + 1
  CROSS JOIN LATERAL (SELECT w.w_type IS NOT NULL AND w.w_ts + 900 <= e.epoch_s AS expired) s
),
last_step AS (
  SELECT w.* FROM walk w
  JOIN (SELECT order_id, max(rn) AS rn FROM ev GROUP BY order_id) m ON m.order_id = w.order_id AND m.rn = w.rn
),
outcomes AS (
  SELECT order_id, o_status AS status, o_create AS c_s, o_pay AS p_s, o_tx AS tx_id FROM walk
  WHERE o_status IS NOT NULL
  UNION ALL
  SELECT order_id, CASE w_type WHEN 'create' THEN 'payment_timeout' ELSE 'missing_create' END,
         CASE WHEN w_type = 'create' THEN w_ts END, CASE WHEN w_type = 'pay' THEN w_ts END,
         CASE WHEN w_type = 'pay' THEN w_tx END
  FROM last_step WHERE w_type IS NOT NULL
)"""

ORDER_OUTCOMES_SQL = f"""
WITH RECURSIVE {_ORDER_WALK_CTE}
SELECT order_id, status, make_timestamp(c_s * 1000000) AS create_ts, make_timestamp(p_s * 1000000) AS pay_ts
FROM outcomes
"""

ORDER_TIMEOUT_ALERTS_SQL = f"""
WITH RECURSIVE {_ORDER_WALK_CTE}
SELECT order_id, status, make_timestamp(coalesce(c_s, p_s) * 1000000) AS event_ts
FROM outcomes WHERE status <> 'paid'
"""

ORDER_SETTLEMENT_SQL = f"""
WITH RECURSIVE {_ORDER_WALK_CTE},
paid AS (SELECT order_id, c_s, p_s, tx_id FROM outcomes WHERE status = 'paid'),
hits AS (
  SELECT p.order_id, p.c_s, p.p_s, p.tx_id, min(r.epoch_s) AS r_s
  FROM paid p LEFT JOIN receipt_log r ON r.tx_id = p.tx_id AND r.epoch_s - p.p_s BETWEEN -3 AND 5
  GROUP BY p.order_id, p.c_s, p.p_s, p.tx_id
)
SELECT order_id, make_timestamp(c_s * 1000000) AS create_ts, make_timestamp(p_s * 1000000) AS pay_ts, tx_id,
       make_timestamp(r_s * 1000000) AS receipt_ts, r_s IS NOT NULL AS settled
FROM hits
"""


def payment_latency_daily(spark: SparkSession, data_dir: str, timeout: str = TIMEOUT) -> DataFrame:
    """Per UTC day of payment: paid orders and the mean and largest seconds from create to pay
    (negative when the payment came first), to watch checkout health."""
    paid = outcomes(spark, data_dir, timeout).where(F.col("status") == "paid")
    latency = F.unix_seconds("pay_ts") - F.unix_seconds("create_ts")
    return (paid.groupBy(F.to_date("pay_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("paid_orders"), F.avg(latency).alias("avg_latency_s"),
                 F.max(latency).alias("max_latency_s")))


PAYMENT_LATENCY_DAILY_SQL = f"""
WITH RECURSIVE {_ORDER_WALK_CTE}
SELECT CAST(make_timestamp(p_s * 1000000) AS DATE) AS day, count(*) AS paid_orders,
       avg(p_s - c_s) AS avg_latency_s, max(p_s - c_s) AS max_latency_s
FROM outcomes WHERE status = 'paid' GROUP BY 1
"""
