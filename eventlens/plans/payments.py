"""Payment reconciliation: order payments against payment-provider receipts.

Payments are order events with ``event_type = 'pay'`` and a non-empty ``tx_id``; receipts are all
receipt rows. A payment and a receipt match when their ``tx_id`` is equal and the receipt time lies
from 3 s before to 5 s after the payment, both bounds included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.predicates import is_payment
from eventlens.functions.text import ascii_lower
from eventlens.operators import detect
from eventlens.operators.joins import interval_full_outer, interval_join
from eventlens.sources.feeds import read_feed, seconds_ts
from eventlens.sources.sinks import stored

BEFORE = "3 seconds"
AFTER = "5 seconds"


def payments_of(orders: DataFrame) -> DataFrame:
    """Payment rows: ``(pay_seq, order_id, tx_id, pay_ts)``."""
    return (orders.where(is_payment())
            .select(F.col("seq").alias("pay_seq"), "order_id", "tx_id", seconds_ts("epoch_s").alias("pay_ts")))


def receipts_of(receipts: DataFrame) -> DataFrame:
    """Receipt rows: ``(receipt_seq, tx_id, receipt_ts, pay_channel)``."""
    return receipts.select(F.col("seq").alias("receipt_seq"), "tx_id", seconds_ts("epoch_s").alias("receipt_ts"),
                           "pay_channel")


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments_of(read_feed(spark, data_dir, "order_events"))


def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return receipts_of(read_feed(spark, data_dir, "receipt_log"))


def match_pairs(pays: DataFrame, recs: DataFrame, before: str = BEFORE, after: str = AFTER) -> DataFrame:
    """Every matching (payment, receipt) pair."""
    pairs = interval_join(pays, recs, ["tx_id"], "pay_ts", "receipt_ts", before, after)
    return pairs.select("tx_id", "pay_seq", "pay_ts", "receipt_seq", "receipt_ts", "pay_channel")


def matched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_pairs(payments(spark, data_dir), receipts(spark, data_dir))


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with no receipt in time, judged per payment row."""
    rows = reconcile(payments(spark, data_dir), receipts(spark, data_dir), with_order_id=True)
    return rows.where(F.col("status") == "payment_only").select(F.col("pay_seq").alias("seq"), "order_id", "tx_id",
                                                                "pay_ts")


def unmatched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts with no payment in time."""
    rows = reconcile(payments(spark, data_dir), receipts(spark, data_dir))
    return rows.where(F.col("status") == "receipt_only").select(F.col("receipt_seq").alias("seq"), "tx_id",
                                                                "pay_channel", "receipt_ts")


def reconcile(pays: DataFrame, recs: DataFrame, before: str = BEFORE, after: str = AFTER,
              with_order_id: bool = False) -> DataFrame:
    """The full outer match with a ``status`` of matched, payment_only or receipt_only, in one
    join and one window (no intermediate is computed twice)."""
    rows = interval_full_outer(pays, recs, ["tx_id"], "pay_seq", "receipt_seq", "pay_ts", "receipt_ts", before, after)
    status = (F.when(F.col("pay_seq").isNotNull() & F.col("receipt_seq").isNotNull(), "matched")
              .when(F.col("pay_seq").isNotNull(), "payment_only").otherwise("receipt_only"))
    extra = ["order_id"] if with_order_id else []
    return rows.select("tx_id", status.alias("status"), "pay_seq", "pay_ts", "receipt_seq", "receipt_ts", "pay_channel",
                       *extra)


def reconcile_payments(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Matched pairs, payments without receipt and receipts without payment, in one table.

    The rows are written to ``output`` routed by status, one folder per outcome; without a path they go under the
    session's checkpoint folder.
    """
    return stored(reconcile(payments(spark, data_dir), receipts(spark, data_dir)), output, "reconciled_payments", ["status"])


LATE_AFTER_S = 5


def receipt_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long receipts take, per payment channel and day of payment: ``(pay_channel, day, payments, median_delay_s,
    p95_delay_s, late_receipts)``.

    A payment counts from its first delivery to its first receipt, however far away. Payments are counted per delay
    first, so that a busy channel's ranking runs over its different delays and not over its payments.
    """
    paid = payments(spark, data_dir).groupBy("tx_id").agg(F.min("pay_ts").alias("pay_ts"))
    received = receipts(spark, data_dir).groupBy("tx_id").agg(F.min(F.struct("receipt_ts", "receipt_seq", "pay_channel")).alias("r"))
    delay = F.unix_seconds("r.receipt_ts") - F.unix_seconds("pay_ts")
    counts = paid.join(received, "tx_id").groupBy(ascii_lower("r.pay_channel").alias("pay_channel"), F.to_date("pay_ts").alias("day"), delay.alias("delay")).agg(
        F.count("*").alias("n"))
    group = Window.partitionBy("pay_channel", "day").orderBy("delay")
    ranked = counts.withColumns({"upto": F.sum("n").over(group), "all": F.sum("n").over(group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))})
    reached = lambda percent: F.min(F.when(F.col("upto") * 100 >= F.col("all") * percent, F.col("delay")))
    return ranked.groupBy("pay_channel", "day").agg(
        F.sum("n").alias("payments"), reached(50).alias("median_delay_s"), reached(95).alias("p95_delay_s"),
        F.sum(F.when(F.col("delay") > LATE_AFTER_S, F.col("n")).otherwise(0)).alias("late_receipts"))


RECEIPT_DELAYS_SQL = """
WITH p AS (SELECT tx_id, min(epoch_s) AS paid FROM order_events WHERE event_type = 'pay' AND tx_id <> '' GROUP BY 1),
r AS (SELECT * FROM receipt_log QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq) = 1),
d AS (SELECT translate(pay_channel, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS pay_channel,
             CAST(make_timestamp(paid * 1000000) AS DATE) AS day, epoch_s - paid AS delay FROM p JOIN r USING (tx_id)),
k AS (SELECT *, row_number() OVER (PARTITION BY pay_channel, day ORDER BY delay) AS k, count(*) OVER (PARTITION BY pay_channel, day) AS n FROM d)
SELECT pay_channel, day, count(*) AS payments, min(delay) FILTER (k * 2 >= n) AS median_delay_s, min(delay) FILTER (k * 20 >= n * 19) AS p95_delay_s,
       count(*) FILTER (delay > 5) AS late_receipts
FROM k GROUP BY 1, 2
"""


_SIDES_CTE = """
pays AS (
  SELECT seq AS pay_seq, order_id, tx_id, make_timestamp(epoch_s * 1000000) AS pay_ts, epoch_s AS p_s
  FROM order_events WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''
),
recs AS (
  SELECT seq AS receipt_seq, tx_id, make_timestamp(epoch_s * 1000000) AS receipt_ts, pay_channel, epoch_s AS r_s
  FROM receipt_log
),
pairs AS (
  SELECT p.tx_id, p.pay_seq, p.pay_ts, r.receipt_seq, r.receipt_ts, r.pay_channel
  FROM pays p JOIN recs r ON p.tx_id = r.tx_id AND r.r_s - p.p_s BETWEEN -3 AND 5
)"""

MATCHED_PAYMENTS_SQL = f"""
WITH {_SIDES_CTE}
SELECT tx_id, pay_seq, pay_ts, receipt_seq, receipt_ts, pay_channel FROM pairs
"""

UNMATCHED_PAYMENTS_SQL = f"""
WITH {_SIDES_CTE}
SELECT pay_seq AS seq, order_id, tx_id, pay_ts FROM pays
WHERE pay_seq NOT IN (SELECT pay_seq FROM pairs)
"""

UNMATCHED_RECEIPTS_SQL = f"""
WITH {_SIDES_CTE}
SELECT receipt_seq AS seq, tx_id, pay_channel, receipt_ts FROM recs
WHERE receipt_seq NOT IN (SELECT receipt_seq FROM pairs)
"""

RECONCILE_PAYMENTS_SQL = f"""
WITH {_SIDES_CTE}
SELECT tx_id, 'matched' AS status, pay_seq, pay_ts, receipt_seq, receipt_ts, pay_channel FROM pairs
UNION ALL
SELECT tx_id, 'payment_only', pay_seq, pay_ts, NULL, NULL, NULL FROM pays
WHERE pay_seq NOT IN (SELECT pay_seq FROM pairs)
UNION ALL
SELECT tx_id, 'receipt_only', NULL, NULL, receipt_seq, receipt_ts, pay_channel FROM recs
WHERE receipt_seq NOT IN (SELECT receipt_seq FROM pairs)
"""


def match_once(spark: SparkSession, data_dir: str, pay_wait: str = AFTER, receipt_wait: str = BEFORE) -> DataFrame:
    """One-to-one matching when transaction ids repeat: ``(tx_id, status, pay_seq, pay_ts,
    receipt_seq, receipt_ts)`` with status matched, payment_only, receipt_only or superseded."""
    return detect.match_once(payments(spark, data_dir), receipts(spark, data_dir), pay_wait, receipt_wait)


# Oracle SQL (DuckDB): a recursive walk over each tx_id's payments and receipts ordered by
# (ts, payments first, seq). At most one side waits at a time, so each step emits at most one row:
# an expiry of the waiting row, a match, or a superseded row; the row still waiting at the end
# expires.
MATCH_ONCE_SQL = """
WITH RECURSIVE ev AS (
  SELECT tx_id, side, seq, epoch_s,
         row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, side, seq) AS rn
  FROM (
    SELECT tx_id, 0 AS side, seq, epoch_s FROM order_events
    WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''
    UNION ALL
    SELECT tx_id, 1 AS side, seq, epoch_s FROM receipt_log
  )
),
walk(tx_id, rn, w_side, w_seq, w_ts, o_status, o_pseq, o_pts, o_rseq, o_rts) AS (
  SELECT tx_id, rn, side, seq, epoch_s, NULL::VARCHAR, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT
  FROM ev WHERE rn = 1
  UNION ALL
  SELECT e.tx_id, e.rn,
         CASE WHEN s.held AND w.w_side <> e.side THEN NULL ELSE e.side END,
         CASE WHEN s.held AND w.w_side <> e.side THEN NULL ELSE e.seq END,
         CASE WHEN s.held AND w.w_side <> e.side THEN NULL ELSE e.epoch_s END,
         CASE WHEN s.expired THEN (CASE w.w_side WHEN 0 THEN 'payment_only' ELSE 'receipt_only' END)
              WHEN s.held AND w.w_side <> e.side THEN 'matched'
              WHEN s.held THEN 'superseded' END,
         CASE WHEN (s.expired OR s.held) AND w.w_side = 0 THEN w.w_seq
              WHEN s.held AND e.side = 0 AND w.w_side <> e.side THEN e.seq END,
         CASE WHEN (s.expired OR s.held) AND w.w_side = 0 THEN w.w_ts
              WHEN s.held AND e.side = 0 AND w.w_side <> e.side THEN e.epoch_s END,
         CASE WHEN (s.expired OR s.held) AND w.w_side = 1 THEN w.w_seq
              WHEN s.held AND e.side = 1 AND w.w_side <> e.side THEN e.seq END,
         CASE WHEN (s.expired OR s.held) AND w.w_side = 1 THEN w.w_ts
              WHEN s.held AND e.side = 1 AND w.w_side <> e.side THEN e.epoch_s END
  FROM walk w
  JOIN ev e ON e.tx_id = w.tx_id AND e.rn = w.rn + 1
  CROSS JOIN LATERAL (
    SELECT w.w_side IS NOT NULL
             AND e.epoch_s > w.w_ts + (CASE w.w_side WHEN 0 THEN 5 ELSE 3 END) AS expired,
           w.w_side IS NOT NULL
             AND NOT (e.epoch_s > w.w_ts + (CASE w.w_side WHEN 0 THEN 5 ELSE 3 END)) AS held
  ) s
),
last_step AS (
  SELECT w.* FROM walk w
  JOIN (SELECT tx_id, max(rn) AS rn FROM ev GROUP BY tx_id) m ON m.tx_id = w.tx_id AND m.rn = w.rn
),
outcomes AS (
  SELECT tx_id, o_status AS status, o_pseq AS pay_seq, o_pts AS p_s, o_rseq AS receipt_seq, o_rts AS r_s
  FROM walk WHERE o_status IS NOT NULL
  UNION ALL
  SELECT tx_id, CASE w_side WHEN 0 THEN 'payment_only' ELSE 'receipt_only' END,
         CASE WHEN w_side = 0 THEN w_seq END, CASE WHEN w_side = 0 THEN w_ts END,
         CASE WHEN w_side = 1 THEN w_seq END, CASE WHEN w_side = 1 THEN w_ts END
  FROM last_step WHERE w_side IS NOT NULL
)
SELECT tx_id, status, pay_seq, make_timestamp(p_s * 1000000) AS pay_ts, receipt_seq,
       make_timestamp(r_s * 1000000) AS receipt_ts
FROM outcomes
"""
