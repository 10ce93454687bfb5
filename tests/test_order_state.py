"""The table of orders: the same for any micro-batches and restarts, with the watermark shown to the caller."""

from __future__ import annotations

import random

from eventlens.session import scratch_path
from eventlens.streaming import order_state
from eventlens.streaming.merged import MergedTable, newest_row, read_merged, versions
from eventlens.streaming.runner import read_batches, run_batches
from helpers import ts_s

# Made-up messages: a late create, a pay sent twice, one order without a pay, and three that can't be read.
MESSAGES = ["1,pay,t1,1000", "2,create,,1005", "1,create,,990", "1,pay,t1,1000", "1,pay,t2,1000", "x", "2,modify,,1005", "3,pay,t3,", "4,,,-5", "1,ship,,999", "5,a,b,c,7"]
EXPECTED = {"1": ("pay", ts_s(1000), ts_s(990), ts_s(1000), "t1", 5), "2": ("modify", ts_s(1005), ts_s(1005), None, None, 2), "4": ("", ts_s(-5), None, None, None, 1)}


def test_any_division_into_batches_gives_the_same_table(spark):
    rnd = random.Random(3)
    rows = [(k, m.encode()) for k, m in enumerate(MESSAGES)]
    for cuts in ([11], [1, 5, 6], sorted(rnd.sample(range(1, 11), 3))):
        work, seen = scratch_path(spark, "order-state-test"), []
        for start, end in zip([0, *cuts], [*cuts, 11]):
            if start == end:
                continue
            spark.createDataFrame(rows[start:end], "offset long, value binary").coalesce(1).write.mode("append").parquet(f"{work}/in")
            stream = spark.readStream.schema("offset long, value binary").parquet(f"{work}/in")
            order_state.run_order_state(stream, f"{work}/table", f"{work}/bad", f"{work}/ckpt", on_batch=lambda k, watermark: seen.append(watermark))
        assert {r.order_id: tuple(r)[1:] for r in order_state.read_orders(spark, f"{work}/table").collect()} == EXPECTED
        assert sorted((r.offset, r.line) for r in read_batches(spark, f"{work}/bad").collect()) == [(5, "x"), (7, "3,pay,t3,"), (10, "5,a,b,c,7")]
        assert seen[0] is None and (len(cuts) == 1 or seen[-1] == ts_s(1005 - 600))


def test_a_batch_run_again_replaces_itself(spark):
    table = MergedTable(scratch_path(spark, "merged-test"), newest_row(["key"]))
    rows = lambda *pairs: spark.createDataFrame(pairs, "key long, total long")
    for batch_id, changes in ((0, rows((1, 5), (2, 7))), (1, rows((1, 6), (None, 1))), (1, rows((1, 9), (None, 2))), (2, rows((3, 1))), (3, rows((3, 2)))):
        table.upsert(changes, batch_id)
    assert {tuple(r) for r in read_merged(spark, table.table).collect()} == {(1, 9), (2, 7), (None, 2), (3, 2)}
    assert versions(spark, table.table) == [2, 3]
