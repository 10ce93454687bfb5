"""Window operators on rows built by the tests: boundaries, sessions, panes and top-N."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from eventlens.operators.topn import top_n_per_window
from eventlens.operators.windows import (
    pane_sliding_sum,
    session_window,
    sliding_window,
    tumbling_window,
    window_concat,
    window_min_by,
)
from helpers import ts_ms, with_ts_ms


def test_row_at_window_end_belongs_to_next_window(spark):
    df = with_ts_ms(spark.createDataFrame([(1, 0), (1, 9_999), (1, 10_000)], "key long, epoch_ms long"))
    out = tumbling_window(df, ["key"], [F.count(F.lit(1)).alias("n")], "10 seconds").orderBy("window_start").collect()
    assert [(r.window_start, r.n) for r in out] == [(ts_ms(0), 2), (ts_ms(10_000), 1)]


def test_sessions_merge_at_exactly_the_gap(spark):
    df = with_ts_ms(spark.createDataFrame([("k", 0), ("k", 3_000), ("k", 6_001)], "key string, epoch_ms long"))
    out = session_window(df, ["key"], {"n": F.lit(1)}, "3 seconds").orderBy("session_start").collect()
    assert [(r.session_start, r.session_end, r.n) for r in out] == [
        (ts_ms(0), ts_ms(6_000), 2), (ts_ms(6_001), ts_ms(9_001), 1)]


def test_wide_overlaps_are_expanded_in_as_many_tasks_as_the_session_shuffles_into(spark):
    views = with_ts_ms(spark.range(400).selectExpr("id AS item", "id * 1000 AS epoch_ms"))
    counts = pane_sliding_sum(views, ["item"], {"views": F.lit(1)}, "1 hour", "5 minutes")
    assert counts.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert counts.count() == 400 * 12


def _random_rows(n: int, seed: int):
    rng = random.Random(seed)
    keys = ["a", "b", None]
    return [(rng.choice(keys), rng.randrange(0, 120_000), rng.choice([None, rng.randrange(-5, 50)])) for _ in range(n)]


def test_pane_strategies_equal_plain_sliding_windows(spark):
    rows = _random_rows(400, 7) + [("a", 5_000, 1)] * 3  # repeated rows count each time
    df = with_ts_ms(spark.createDataFrame(rows, "key string, epoch_ms long, value long"))
    plain = sliding_window(df, ["key"], [F.count(F.lit(1)).alias("n"), F.sum("value").alias("total")],
                           "10 seconds", "1 second").select("window_start", "window_end", "key", "n", "total")
    expected = Counter(tuple(r) for r in plain.collect())
    for threshold in (2, 100):
        got = pane_sliding_sum(df, ["key"], {"n": F.lit(1), "total": F.col("value")}, "10 seconds", "1 second",
                               nullable_sums=["total"], sweep_from_overlap=threshold)
        assert Counter(tuple(r) for r in got.collect()) == expected


def test_sliding_counts_sum_to_rows_times_overlap(spark):
    df = with_ts_ms(spark.createDataFrame([(k, t, None) for k, t, _ in _random_rows(300, 3)],
                                          "key string, epoch_ms long, value long"))
    got = pane_sliding_sum(df, ["key"], {"n": F.lit(1)}, "1 minute", "5 seconds", sweep_from_overlap=2)
    assert got.agg(F.sum("n")).first()[0] == 300 * 12


def test_top_n_with_ties_and_fewer_keys(spark):
    counts = spark.createDataFrame([(1, "9", 5), (1, "10", 5), (1, "7", 2), (2, "x", 1)],
                                   "window_end long, item_id string, views long")
    out = top_n_per_window(counts, "item_id", "views", 3).orderBy("window_end", "rank").collect()
    assert [(r.window_end, r.rank, r.item_id) for r in out] == [(1, 1, "10"), (1, 2, "9"), (1, 3, "7"), (2, 1, "x")]


def test_concatenation_order_and_minimum_tie(spark):
    df = with_ts_ms(spark.createDataFrame([(1, 1, "a", 4, 100), (1, 2, "b", 4, 200)],
                                          "key long, seq long, text string, value long, epoch_ms long"))
    fwd = window_concat(df, ["key"], "text", ["ts", "seq"], "10 seconds").first()
    rev = window_concat(df, ["key"], "text", ["ts", "seq"], "10 seconds", descending=True).first()
    low = window_min_by(df, ["key"], "value", ["ts", "seq"], ["seq", "value"], "10 seconds").first()
    assert (fwd.text, rev.text, low.seq) == ("ab", "ba", 2)
