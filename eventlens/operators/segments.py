"""Gap segments: cut each key's rows wherever the next row comes more than a horizon later.

Sessions are gap segments, and keyed rules whose state always empties after such a gap can replay
each segment on its own. The segment ids are computed without sorting a key's rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bucket_segments(buckets: DataFrame, keys: Sequence[str], horizon_us: int, out: str = "_segment") -> DataFrame:
    """Segment ids for a per-(key, ``_bkt``) table holding each bucket's first and last time
    (``_first``, ``_last``). Buckets are ``horizon_us`` wide, so a segment can only start at a
    bucket's first row, and it does when the previous non-empty bucket ended more than
    ``horizon_us`` earlier. The window runs over buckets, at most time span / horizon per key."""
    keys = list(keys)
    by_bucket = Window.partitionBy(*keys).orderBy("_bkt")
    gap = F.col("_first") - F.lag("_last").over(by_bucket)
    starts = buckets.withColumn("_start", F.when(gap.isNull() | (gap > horizon_us), F.col("_bkt")))
    return starts.withColumn(out, F.max("_start").over(by_bucket.rowsBetween(Window.unboundedPreceding, 0))) \
        .drop("_start")


def segment_by_gap(df: DataFrame, keys: Sequence[str], ts_us: str, horizon_us: int,
                   out: str = "_segment", counted: str | None = None, least: int = 0) -> DataFrame:
    """Add ``out``: a segment id per key, starting a new segment wherever a row comes more than
    ``horizon_us`` after the key's previous row. With ``counted``, a boolean column, only segments
    where it is true in at least ``least`` rows are returned.

    Rules whose state is always empty after such a gap give the same result when each segment is
    replayed on its own, so a busy key is split into independent pieces. The ids come from a
    small per-(key, time bucket) table (``bucket_segments``) joined back to the rows; no window
    runs over a key's raw rows.
    """
    keys = list(keys)
    bucket = F.col(ts_us) - F.pmod(F.col(ts_us), F.lit(horizon_us))
    rows = df.withColumn("_bkt", bucket)
    buckets = rows.groupBy(*keys, "_bkt").agg(F.min(ts_us).alias("_first"), F.max(ts_us).alias("_last"),
                                              F.count_if(counted or F.lit(True)).alias("_counted"))
    segments = bucket_segments(buckets, keys, horizon_us, out)
    if counted:
        total = F.sum("_counted").over(Window.partitionBy(*keys, out))
        segments = segments.withColumn("_total", total).where(F.col("_total") >= least)
    renamed = {c: f"_seg_k{i}" for i, c in enumerate([*keys, "_bkt"])}
    segments = segments.select(*[F.col(c).alias(renamed[c]) for c in renamed], out)
    cond = None
    for c, alias in renamed.items():
        term = F.col(c).eqNullSafe(F.col(alias))
        cond = term if cond is None else cond & term
    return rows.join(segments, cond).select(*df.columns, out)
