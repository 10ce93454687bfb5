"""How much streams keep and how often they call Python, besides their results."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.session import scratch_path
from eventlens.sources.feeds import read_feed_stream
from eventlens.sources.schemas import AD_CLICK_LOG
from eventlens.streaming.runner import STATE_PARTITIONS, read_batches, run_batches, write_batch
from eventlens.streaming.sliding import run_sliding_counts
from helpers import ts_s

HOUR = 3600


def _clicks(spark, rows, src):
    spark.createDataFrame(rows, AD_CLICK_LOG).coalesce(1).write.mode("append").parquet(src)


def test_state_partitions_are_bounded_however_finely_the_session_shuffles(spark):
    work = scratch_path(spark, "state-partitions-test")
    _clicks(spark, [(i, i, 7, "x", "y", HOUR + i) for i in range(10)], f"{work}/in")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "150")
    try:
        totals = read_feed_stream(spark, f"{work}/in", "ad_click_log").groupBy("ad_id").count()
        query = run_batches(totals, lambda df, n: write_batch(df, f"{work}/out", n), f"{work}/ckpt", output_mode="update")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "150"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {p["stateOperators"][0]["numShufflePartitions"] for p in query.recentProgress} == {STATE_PARTITIONS}
    assert [tuple(r) for r in read_batches(spark, f"{work}/out").collect()] == [(7, 10)]


def test_sliding_counts_keep_a_row_per_pane_not_per_window(spark):
    work = scratch_path(spark, "sliding-state-test")

    def run():
        clicks = read_feed_stream(spark, f"{work}/in", "ad_click_log").withColumn("ts", F.timestamp_seconds("epoch_s")).withWatermark("ts", "1 minute")
        return run_sliding_counts(clicks, ["province"], "1 hour", "5 seconds", "clicks", lambda df, n: write_batch(df, f"{work}/out", n), f"{work}/ckpt")

    # Made-up clicks. Windows of the first two are still open when the third closes some of them.
    kept = []
    for batch in ([(1, 1, 1, "a", "c", HOUR), (2, 1, 1, "a", "c", HOUR + 7)], [(3, 1, 1, "b", "c", HOUR + 1800)], [(4, 1, 1, "~end", "c", 100 * HOUR)]):
        _clicks(spark, batch, f"{work}/in")
        kept += [p["stateOperators"][0]["numRowsTotal"] for p in run().recentProgress if p["stateOperators"]]
    assert max(kept) <= 3
    rows = read_batches(spark, f"{work}/out").collect()
    got = {(r.province, r.window_end): r.clicks for r in rows}
    assert len(got) == len(rows)
    want = {("a", ts_s(end)): sum(end - HOUR <= t < end for t in (HOUR, HOUR + 7)) for end in range(HOUR + 5, 2 * HOUR + 10, 5)}
    want |= {("b", ts_s(end)): 1 for end in range(HOUR + 1805, 2 * HOUR + 1805, 5)}
    assert got == want
