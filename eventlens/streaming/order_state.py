"""The current state of every order, kept from a topic of order messages, for support and shipping."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.lines import FIRST_SECOND, LAST_SECOND, ORDER_EVENT_FIELDS, decode_message_values, parse_csv_lines
from eventlens.streaming.merged import MergedTable, read_merged
from eventlens.streaming.runner import run_batches, with_watermark, write_batch

COLUMNS = ["order_id", "last_event", "last_ts", "created_ts", "paid_ts", "tx_id", "messages"]


def order_changes(events: DataFrame) -> DataFrame:
    """One row per order from its events: the last, the first create and the first pay by time and offset."""
    pay = F.when(F.col("event_type") == "pay", F.struct("ts", "offset", "tx_id"))
    rows = events.groupBy("order_id").agg(
        F.max(F.struct("ts", "offset", "event_type")).alias("last"), F.min(F.when(F.col("event_type") == "create", F.col("ts"))).alias("created_ts"),
        F.min(pay).alias("pay"), F.count("*").alias("messages"))
    return rows.select("order_id", F.col("last.event_type").alias("last_event"), F.col("last.ts").alias("last_ts"), "created_ts", F.col("pay.ts").alias("paid_ts"),
                       F.col("pay.tx_id").alias("tx_id"), "messages", F.col("last.offset").alias("last_offset"), F.col("pay.offset").alias("paid_offset"))


def merge_orders(rows: DataFrame) -> DataFrame:
    """One row per order from several of ``order_changes``, whatever messages each covers."""
    merged = rows.groupBy("order_id").agg(
        F.max(F.struct("last_ts", "last_offset", "last_event")).alias("last"), F.min("created_ts").alias("created_ts"),
        F.min(F.when(F.col("paid_offset").isNotNull(), F.struct("paid_ts", "paid_offset", "tx_id"))).alias("pay"), F.sum("messages").alias("messages"))
    return merged.select("order_id", "last.last_event", "last.last_ts", "created_ts", "pay.paid_ts", "pay.tx_id", "messages", "last.last_offset", "pay.paid_offset")


def run_order_state(messages: DataFrame, table: str, quarantine: str, checkpoint: str, available_now: bool = True,
                    on_batch: Callable[[int, datetime | None], None] | None = None) -> None:
    """Merge ``offset, value`` messages, as bytes of 'order_id,event_type,tx_id,epoch_s', into ``table``.

    No message is too late to count. Those that can't be read go to ``quarantine`` with offset and text.
    With ``available_now=False`` the job goes on until it is stopped. ``on_batch`` is called after each
    micro-batch with its number and the watermark, ten minutes behind the newest order time seen before.
    """
    texts = decode_message_values(messages)
    seconds = F.substring_index("value", ",", -1).try_cast("long")
    texts = texts.withColumn("ts", F.timestamp_seconds(F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds))).withWatermark("ts", "10 minutes")
    merged = MergedTable(table, merge_orders)

    def handle(df: DataFrame, batch_id: int, watermark: datetime | None) -> None:
        df.persist()
        try:
            parsed = parse_csv_lines(df, ORDER_EVENT_FIELDS, "value", keep=["offset"])
            write_batch(parsed.quarantine, quarantine, batch_id)
            # Only a missing transaction is NULL; other fields stay as they were sent.
            events = parsed.rows.withColumns({c: F.coalesce(c, F.lit("")) for c in ("order_id", "event_type")})
            merged.upsert(order_changes(events), batch_id)
        finally:
            df.unpersist()
        if on_batch:
            on_batch(batch_id, watermark)

    run_batches(texts, with_watermark(handle, checkpoint), checkpoint, available_now=available_now)


def read_orders(spark: SparkSession, table: str) -> DataFrame:
    return read_merged(spark, table).select(*COLUMNS)


ORDER_STATE_TABLE_SQL = """
WITH m AS (SELECT order_id, event_type, nullif(tx_id, '') AS tx_id, make_timestamp(epoch_s * 1000000) AS ts, seq FROM order_events WHERE epoch_s IS NOT NULL)
SELECT order_id, arg_max(event_type, (ts, seq)) AS last_event, max(ts) AS last_ts, min(ts) FILTER (event_type = 'create') AS created_ts,
       min(ts) FILTER (event_type = 'pay') AS paid_ts,
       min(struct_pack(ts := ts, seq := seq, tx_id := tx_id)) FILTER (event_type = 'pay').tx_id AS tx_id, count(*) AS messages
FROM m GROUP BY order_id
"""
