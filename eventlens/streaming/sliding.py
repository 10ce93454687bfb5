"""Counts per sliding window on streams whose rows lie in many windows each.

The stream's state only holds counts per pane; panes never overlap. Each micro-batch gets the panes that have become
final and adds them to a small table of those that open windows still need. Windows that the watermark has passed are
then totalled with the sliding sums of the batch jobs, so no state and no shuffle of rows grows with the overlap.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import duration_us
from eventlens.operators.windows import pane_sliding_sum
from eventlens.streaming.merged import NEW, MergedTable, read_merged
from eventlens.streaming.runner import batch_watermark, run_batches, with_watermark


def _micros(watermark: datetime | None) -> int | None:
    return watermark and (watermark - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def run_sliding_counts(rows: DataFrame, keys: Sequence[str], size: str, slide: str, name: str,
                       write: Callable[[DataFrame, int], None], checkpoint: str):
    """Count ``rows``, which carry a watermarked ``ts``, per key and sliding window.

    ``write`` gets ``window_start, window_end``, keys and ``name`` with the number of the micro-batch. Each window
    comes once, when final, with all its keys in the same micro-batch. Returns the finished query.
    """
    size_us = duration_us(size)
    panes = rows.groupBy(F.window("ts", f"{math.gcd(size_us, duration_us(slide))} microseconds").alias("pane"), *keys).agg(F.count(F.lit(1)).alias("_n"))
    table = f"{checkpoint.rstrip('/')}/panes"
    merged = MergedTable(table, lambda stored: stored.drop(NEW))

    def handle(final: DataFrame, batch_id: int, watermark: datetime | None) -> None:
        spark = final.sparkSession
        now, before = _micros(watermark), _micros(batch_watermark(spark, checkpoint, batch_id - 1)) if batch_id else None
        # Windows up to the last micro-batch's watermark are done, and so are panes that lie in no later one.
        done = -2 ** 62 if before is None else before
        merged.merge = lambda stored: stored.drop(NEW).where(F.unix_micros("pane_start") > done - size_us)
        merged.upsert(final, batch_id)
        counts = pane_sliding_sum(read_merged(spark, table), keys, {name: F.col("_n")}, size, slide, "pane_start")
        end = F.unix_micros("window_end")
        write(counts.where((end > done) & (end <= (done if now is None else now))), batch_id)

    return run_batches(panes.select(*keys, F.col("pane.start").alias("pane_start"), "_n"), with_watermark(handle, checkpoint), checkpoint)
