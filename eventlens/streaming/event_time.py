"""Event-time helpers for streams: watermarks, time from a payload, ingestion and processing time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.sources.lines import parse_timed_payload


def ascending_watermark(df: DataFrame, ts: str = "ts") -> DataFrame:
    """For input whose time never goes back: the watermark trails the newest time by 1 ms, so rows
    sharing the newest timestamp are still accepted."""
    return df.withWatermark(ts, "1 millisecond")


def bounded_watermark(df: DataFrame, ts: str = "ts", delay: str = "10 seconds") -> DataFrame:
    """Tolerate rows up to ``delay`` behind the newest time seen."""
    return df.withWatermark(ts, delay)


def payload_event_time(messages: DataFrame, value_col: str = "value", delay: str = "2 milliseconds") -> DataFrame:
    """Parse ``'text, epoch_ms'`` payloads into ``text`` and ``event_ts`` and watermark on it."""
    return parse_timed_payload(messages, value_col).withWatermark("event_ts", delay)


def ingestion_time(df: DataFrame, col: str = "ingest_ts") -> DataFrame:
    """Stamp each record with the time it entered the job (its micro-batch's time)."""
    return df.withColumn(col, F.current_timestamp())


def processing_time_window(df: DataFrame, keys: list[str], aggs: list, size: str, slide: str | None = None,
                           clock: str | None = None) -> DataFrame:
    """Tumbling or sliding aggregates on the processing machine's clock. ``clock`` names an
    existing timestamp column to use instead (for replayable tests)."""
    stamped = df if clock else df.withColumn("_proc_ts", F.current_timestamp())
    col = clock or "_proc_ts"
    window = F.window(col, size, slide) if slide else F.window(col, size)
    out = stamped.groupBy(window.alias("window"), *keys).agg(*aggs)
    return out.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      *[c for c in out.columns if c != "window"])
