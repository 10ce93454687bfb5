"""Event-time windows: tumbling, sliding (with pane sharing), session and global.

Windows are half-open ``[start, end)`` and aligned to 1970-01-01 UTC; a window without rows gives
no row. Results carry ``window_start`` and ``window_end`` as UTC timestamps.

Sliding windows with additive measures (counts, sums) are computed with panes: rows are first
aggregated into panes of ``gcd(size, slide)`` (map-side partial aggregation shrinks each pane to one
row per key before the shuffle), and only the pane rows are fanned out to the ``size / slide``
windows that contain them. Fanning out rows instead of panes costs ``size / slide`` times the input,
which is 720 for one-hour windows sliding every 5 seconds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import duration_us
from eventlens.operators.segments import bucket_segments


def _cols(keys: Sequence[str] | str | None) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


def flatten_window(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Replace a window struct with ``window_start`` and ``window_end`` columns."""
    rest = [c for c in df.columns if c != window_col]
    return df.select(F.col(f"{window_col}.start").alias("window_start"),
                     F.col(f"{window_col}.end").alias("window_end"), *rest)


def tumbling_window(df: DataFrame, keys, aggs: Sequence[Column], size: str, ts: str = "ts") -> DataFrame:
    """Aggregate per key and fixed, non-overlapping window."""
    out = df.groupBy(F.window(ts, size).alias("window"), *_cols(keys)).agg(*aggs)
    return flatten_window(out)


def sliding_window(df: DataFrame, keys, aggs: Sequence[Column], size: str, slide: str, ts: str = "ts") -> DataFrame:
    """Aggregate per key and overlapping window (each row lies in ``size / slide`` windows).

    Works for any aggregate; for additive measures ``pane_sliding_sum`` is cheaper.
    """
    out = df.groupBy(F.window(ts, size, slide).alias("window"), *_cols(keys)).agg(*aggs)
    return flatten_window(out)


def pane_start(ts: str | Column, pane_us: int) -> Column:
    """Start of the epoch-aligned pane holding ``ts``, in microseconds."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return us - F.pmod(us, F.lit(pane_us))


def window_ends_of_pane(pane_us_col: Column, size_us: int, slide_us: int) -> Column:
    """Array of window ends (microseconds) of every sliding window containing the pane."""
    last_start = pane_us_col - F.pmod(pane_us_col, F.lit(slide_us))
    earliest = pane_us_col - F.lit(size_us)
    first_start = earliest - F.pmod(earliest, F.lit(slide_us)) + F.lit(slide_us)
    return F.sequence(first_start + F.lit(size_us), last_start + F.lit(size_us), F.lit(slide_us))


def pane_sliding_sum(
    df: DataFrame,
    keys,
    measures: dict[str, Column],
    size: str,
    slide: str,
    ts: str = "ts",
    nullable_sums: Sequence[str] = (),
    sweep_from_overlap: int = 8,
) -> DataFrame:
    """Sliding-window totals of additive measures, computed with panes.

    ``measures`` maps an output name to a per-row Column (use ``F.lit(1)`` for a count). Measures
    named in ``nullable_sums`` keep SQL ``sum`` semantics (NULL when every value is NULL); others
    are counts or sums of non-NULL values. Windows with at least one row are returned.

    Rows are first summed per key and pane (``gcd(size, slide)``), so everything after that grows
    with keys times time span, not with rows. Small overlaps then fan each pane out to its
    windows and sum again. From ``sweep_from_overlap`` windows per pane on, a sweep is used
    instead: each pane adds its totals at its first window end and removes them after its last,
    a running sum per key gives the totals between consecutive change points, and each stretch
    is expanded to its window ends; the expansion then produces exactly the output rows.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    pane_us = math.gcd(size_us, slide_us)
    key_cols = _cols(keys)
    names = list(measures)
    nn = {n: f"_nn_{n}" for n in nullable_sums}
    per_row = [c.alias(n) for n, c in measures.items()] + [F.when(measures[n].isNotNull(), 1).alias(nn[n])
                                                           for n in nullable_sums]
    sums = names + list(nn.values())
    panes = (df.select(*key_cols, pane_start(ts, pane_us).alias("_pane"), F.lit(1).alias("_rows"), *per_row)
             .groupBy(*key_cols, "_pane")
             .agg(*[F.sum(n).alias(n) for n in ["_rows", *sums]]))
    overlap = -(-size_us // slide_us)
    if overlap < sweep_from_overlap:
        fanned = panes.select(*key_cols, F.explode(window_ends_of_pane(F.col("_pane"), size_us, slide_us)).alias("_end"),
                              *sums)
        out = fanned.groupBy("_end", *key_cols).agg(*[F.sum(n).alias(n) for n in sums])
    else:
        out = _sweep(panes, key_cols, ["_rows", *sums], size_us, slide_us)
    results = []
    for n in names:
        value = F.col(n).cast("long")
        if n in nullable_sums:
            results.append(F.when(F.col(nn[n]) > 0, value).alias(n))
        else:
            results.append(F.coalesce(value, F.lit(0)).alias(n))
    return out.select(
        F.timestamp_micros(F.col("_end") - F.lit(size_us)).alias("window_start"),
        F.timestamp_micros("_end").alias("window_end"),
        *key_cols,
        *results,
    )


def _sweep(panes: DataFrame, key_cols: list[str], sums: list[str], size_us: int, slide_us: int) -> DataFrame:
    """Per key, totals at every window end covered by at least one pane (see ``pane_sliding_sum``).

    The running sum runs over a key's change points, two per pane. Their number is bounded by the
    key's time span divided by the pane, whatever the number of rows, so one key's sweep stays
    small even when the key holds a large share of the input.
    """
    last_start = F.col("_pane") - F.pmod(F.col("_pane"), F.lit(slide_us))
    earliest = F.col("_pane") - F.lit(size_us)
    first_end = earliest - F.pmod(earliest, F.lit(slide_us)) + F.lit(slide_us + size_us)
    after_last = last_start + F.lit(size_us + slide_us)
    changes = panes.select(
        *key_cols,
        F.explode(F.array(
            F.struct(first_end.alias("pos"), *[F.col(n).alias(n) for n in sums]),
            F.struct(after_last.alias("pos"), *[(F.lit(0) - F.col(n)).alias(n) for n in sums]),
        )).alias("_c"),
    ).select(*key_cols, "_c.*")
    if key_cols:
        # Rows multiply after this shuffle. Adaptive execution only sees their number before and would join its partitions
        # into a few tasks; a stated number of partitions keeps them apart, so that later sorts stay small.
        changes = changes.repartition(int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key_cols)
    by_key = Window.partitionBy(*key_cols).orderBy("pos")
    level = changes.select(*key_cols, "pos", F.lead("pos").over(by_key).alias("_next"),
                           *[F.coalesce(F.sum(n).over(by_key.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
                             .alias(n) for n in sums])
    live = level.where((F.col("_rows") > 0) & (F.col("_next") > F.col("pos")))
    return live.select(*key_cols, F.explode(F.sequence(F.col("pos"), F.col("_next") - F.lit(slide_us),
                                                       F.lit(slide_us))).alias("_end"), *sums)


def session_window(df: DataFrame, keys, measures: dict[str, Column], gap: str, ts: str = "ts",
                   nullable_sums: Sequence[str] = ()) -> DataFrame:
    """Per-key sessions closed by inactivity (a gap of exactly ``gap`` stays in the session), with
    additive ``measures`` summed per session (``F.lit(1)`` counts rows; names in ``nullable_sums``
    are NULL when every value is NULL).

    ``session_start`` is the first row's time and ``session_end`` the last row's time plus the gap.
    A session boundary can only fall at the first row of a ``gap``-wide time bucket, so rows are
    first summed per (key, bucket), combined map-side before the only shuffle of rows; sessions are
    then found and totalled on that small bucket table. No key's rows are sorted in one task.
    """
    gap_us = duration_us(gap)
    key_cols = _cols(keys)
    nn = {n: f"_nn_{n}" for n in nullable_sums}
    ts_us = F.unix_micros(F.col(ts))
    per_row = [c.alias(n) for n, c in measures.items()] + [
        F.when(measures[n].isNotNull(), 1).alias(nn[n]) for n in nullable_sums]
    sums = list(measures) + list(nn.values())
    rows = df.select(*key_cols, ts_us.alias("_ts_us"), *per_row)
    buckets = (rows.withColumn("_bkt", F.col("_ts_us") - F.pmod(F.col("_ts_us"), F.lit(gap_us)))
               .groupBy(*key_cols, "_bkt")
               .agg(F.min("_ts_us").alias("_first"), F.max("_ts_us").alias("_last"),
                    *[F.sum(n).alias(n) for n in sums]))
    sessions = (bucket_segments(buckets, key_cols, gap_us, "_session")
                .groupBy(*key_cols, "_session")
                .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"),
                     *[F.sum(n).alias(n) for n in sums]))
    results = []
    for n in measures:
        value = F.col(n).cast("long")
        results.append(F.when(F.col(nn[n]) > 0, value).alias(n) if n in nn else F.coalesce(value, F.lit(0)).alias(n))
    return sessions.select(*key_cols, F.timestamp_micros("_first").alias("session_start"),
                           F.timestamp_micros(F.col("_last") + F.lit(gap_us)).alias("session_end"), *results)


def global_window(df: DataFrame, keys, aggs: Sequence[Column]) -> DataFrame:
    """One all-time window per key."""
    return df.groupBy(*_cols(keys)).agg(*aggs)


def ordered_concat(text: str, order: Sequence[str], descending: bool = False) -> Column:
    """Aggregate: the group's non-NULL strings joined with no separator in ``order``."""
    direction = " DESC" if descending else ""
    keys = ", ".join(f"`{c}`{direction}" for c in order)
    return F.expr(f"listagg(`{text}`, '') WITHIN GROUP (ORDER BY {keys})")


def window_concat(df: DataFrame, keys, text: str, order: Sequence[str], size: str, slide: str | None = None,
                  ts: str = "ts", descending: bool = False) -> DataFrame:
    """Concatenate a window's strings with no separator, ordered by ``order`` (newest first if
    ``descending``)."""
    agg = ordered_concat(text, order, descending).alias(text)
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return flatten_window(df.groupBy(*_cols(keys), w.alias("window")).agg(agg)).select(
        *_cols(keys), "window_start", "window_end", text)


def window_min_by(df: DataFrame, keys, by: str, order: Sequence[str], keep: Sequence[str], size: str,
                  slide: str | None = None, ts: str = "ts") -> DataFrame:
    """Keep the row with the smallest ``by`` per key and window; on ties the latest by ``order`` wins."""
    rank = F.struct(F.col(by), *[F.lit(0) - F.unix_micros(F.col(c)) if c == ts else F.lit(0) - F.col(c)
                                 for c in order])
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    out = df.groupBy(*_cols(keys), w.alias("window")).agg(
        F.min_by(F.struct(*[F.col(c) for c in keep]), rank).alias("_row"))
    return flatten_window(out).select(*_cols(keys), "window_start", "window_end",
                                      *[F.col(f"_row.{c}").alias(c) for c in keep])
