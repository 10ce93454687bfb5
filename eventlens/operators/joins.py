"""Joins on time: interval joins, tumbling-window joins and stream routing helpers.

Interval join. An equi-join on the key alone would send every row of a hot key to one task and
compare all its pairs. Instead the right side is placed in time buckets of the interval's width and
each left row is copied to the (at most two) buckets its interval touches; the join is then an
equi-join on (key, bucket) plus the exact time predicate. Every right row lies in exactly one
bucket, so each matching pair is found exactly once, and a hot key is spread over its buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import duration_us


def _bucket(us_col, width: int):
    return us_col - F.pmod(us_col, F.lit(width))


def interval_join(left: DataFrame, right: DataFrame, on: Sequence[str], left_ts: str, right_ts: str,
                  before: str, after: str) -> DataFrame:
    """Inner join of rows with equal ``on`` keys and ``left_ts - before <= right_ts <= left_ts + after``.

    Both sides keep their own column names, which must not collide apart from ``on``.
    """
    lo, hi = duration_us(before), duration_us(after)
    width = max(lo + hi, 1)
    r = right.withColumn("_rb", _bucket(F.unix_micros(F.col(right_ts)), width))
    l_us = F.unix_micros(F.col(left_ts))
    first = _bucket(l_us - F.lit(lo), width)
    last = _bucket(l_us + F.lit(hi), width)
    lft = left.withColumn("_rb", F.explode(F.sequence(first, last, F.lit(width))))
    cond = [lft[k] == r[k] for k in on] + [
        lft["_rb"] == r["_rb"],
        F.unix_micros(r[right_ts]) - F.unix_micros(lft[left_ts]) >= F.lit(-lo),
        F.unix_micros(r[right_ts]) - F.unix_micros(lft[left_ts]) <= F.lit(hi),
    ]
    joined = lft.join(r, cond, "inner")
    keys = [lft[k].alias(k) for k in on]
    others = [lft[c] for c in left.columns if c not in on] + [r[c] for c in right.columns if c not in on]
    return joined.select(*keys, *others)


def interval_full_outer(left: DataFrame, right: DataFrame, on: Sequence[str], left_id: str, right_id: str,
                        left_ts: str, right_ts: str, before: str, after: str) -> DataFrame:
    """Full outer interval join in one pass: every matching pair once, plus every left row and every
    right row that matches nothing, with the other side's columns NULL.

    Left rows are copied to the (at most two) time buckets their interval touches and joined to the
    right rows of the same key and bucket. A right row that matches nothing in its bucket matches
    nothing at all. A left row matches nothing when none of its copies does; that is decided by one
    window over the left row's id (unique, so evenly spread), which also keeps a single copy.
    ``left_id`` and ``right_id`` must be unique and non-NULL.
    """
    lo, hi = duration_us(before), duration_us(after)
    width = max(lo + hi, 1)
    r = right.withColumn("_rb", _bucket(F.unix_micros(F.col(right_ts)), width))
    l_us = F.unix_micros(F.col(left_ts))
    lft = left.withColumn("_rb", F.explode(F.sequence(_bucket(l_us - F.lit(lo), width), _bucket(l_us + F.lit(hi), width),
                                                      F.lit(width))))
    gap = F.unix_micros(r[right_ts]) - F.unix_micros(lft[left_ts])
    cond = [lft[k] == r[k] for k in on] + [lft["_rb"] == r["_rb"], gap >= F.lit(-lo), gap <= F.lit(hi)]
    joined = lft.join(r, cond, "full_outer").select(
        *[F.coalesce(lft[k], r[k]).alias(k) for k in on],
        *[lft[c] for c in left.columns if c not in on], lft["_rb"].alias("_lb"),
        *[r[c] for c in right.columns if c not in on])
    owner = Window.partitionBy(F.coalesce(F.col(left_id), F.lit(-1) - F.col(right_id)))
    matched_any = F.max(F.col(right_id).isNotNull().cast("int")).over(owner)
    first_copy = F.row_number().over(owner.orderBy("_lb"))
    keep = (F.col(left_id).isNull() | F.col(right_id).isNotNull()
            | ((matched_any == 0) & (first_copy == 1)))
    return (joined.withColumn("_keep", keep).where("_keep").drop("_keep", "_lb"))


def window_join(left: DataFrame, right: DataFrame, on: Sequence[str], size: str, left_ts: str = "ts",
                right_ts: str = "ts") -> DataFrame:
    """All pairs of left and right rows with equal keys in the same tumbling window.

    The window start is part of the equi-join key, so a hot key is split over its windows.
    """
    lw = left.withColumn("_w", F.window(left_ts, size))
    rw = right.withColumn("_w", F.window(right_ts, size))
    lw = lw.select(*[F.col(c) for c in lw.columns if c != "_w"], F.col("_w.start").alias("window_start"),
                   F.col("_w.end").alias("window_end"))
    rw = rw.select(*[F.col(c) for c in rw.columns if c != "_w"], F.col("_w.start").alias("window_start"))
    return lw.join(rw, [*on, "window_start"], "inner")


def connect_streams(left: DataFrame, right: DataFrame, side_col: str = "side",
                    names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """Bring two differently typed inputs into one frame, tagged by side (missing columns are NULL)."""
    return (left.withColumn(side_col, F.lit(names[0]))
            .unionByName(right.withColumn(side_col, F.lit(names[1])), allowMissingColumns=True))


def followed_within(rows: DataFrame, events: DataFrame, keys: Sequence[str], within: str, ts: str = "ts", out: str = "followed") -> DataFrame:
    """Add ``out``: whether ``events`` has a row with the same keys from the row's time to ``within`` later, both inclusive.

    Time is cut into buckets as long as ``within``. An event that follows is in the row's own bucket, where the
    latest event tells, or in the next one, where the earliest tells. So two times per key and bucket are
    enough, and a busy key is spread over its buckets. NULL keys are followed by nothing.
    """
    span = duration_us(within)
    edges = events.select(*keys, F.unix_micros(ts).alias("_us")).groupBy(*keys, _bucket(F.col("_us"), span).alias("_bucket")).agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"))
    # One row per key and bucket of the rows searched from, with what its own bucket and the next one hold.
    edges = edges.select(*keys, "_bucket", F.col("_last"), F.lit(None).cast("long").alias("_first")).unionByName(
        edges.select(*keys, (F.col("_bucket") - span).alias("_bucket"), F.lit(None).cast("long").alias("_last"), "_first"))
    edges = edges.groupBy(*keys, "_bucket").agg(F.max("_last").alias("_last"), F.min("_first").alias("_first"))
    us = F.unix_micros(ts)
    found = rows.withColumn("_bucket", _bucket(us, span)).join(edges, [*keys, "_bucket"], "left")
    hit = (F.col("_last") >= us) | (F.col("_first") <= us + span)
    return found.withColumn(out, F.coalesce(hit, F.lit(False))).select(*rows.columns, out)
