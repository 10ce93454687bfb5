"""Boundaries of the user, search and traffic jobs, profiles from text files, and user-written accumulators."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from eventlens.operators.accumulate import window_aggregate, window_reduce
from eventlens.operators.joins import followed_within
from eventlens.plans import users, weblog
from eventlens.plans.balances import LargestDrop
from eventlens.session import scratch_path
from eventlens.sources.schemas import BEHAVIOR_LOG, REQUEST_LOG
from helpers import ts_s


def test_profiles_from_text_files(spark):
    work = scratch_path(spark, "profiles-test")
    # Made-up lines: one delivered twice in another file, a tie of categories, and lines that can't be read.
    files = [["7,i1,20,pv,100", "7,i2,9,pv,200", "7,i2,,pv,90000", "x"], ["7,i1,20,pv,100", "7,i3,9,buy,300", "8,i1,,PV,-1", "8,i1,c,cart,5,6", "", "9,a,b,c,1e3"]]
    for lines in files:
        spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("append").text(f"{work}/in")
    found = users.user_profiles(spark, f"{work}/in", f"{work}/out", f"{work}/bad")
    assert {tuple(r) for r in found.collect()} == {("7", ts_s(100), ts_s(90000), 2, 3, 0, 0, 1, "20"), ("8", ts_s(-1), ts_s(-1), 1, 0, 0, 0, 0, None)}
    assert spark.read.parquet(f"{work}/out").count() == 2
    assert sorted(r.line for r in spark.read.parquet(f"{work}/bad").collect()) == ["", "8,i1,c,cart,5,6", "9,a,b,c,1e3", "x"]


def test_both_time_bounds_of_what_follows(spark):
    rnd = random.Random(8)
    rows = [(k, rnd.choice(["a", "b", None]), rnd.randint(-5000, 9000)) for k in range(300)]
    events = [(rnd.choice(["a", "b", "b", None]), rnd.randint(-5000, 9000)) for _ in range(25)]
    frame = lambda data, schema: spark.createDataFrame(data, schema).withColumn("ts", F.timestamp_seconds("s"))
    found = followed_within(frame(rows, "id long, u string, s long"), frame(events, "u string, s long"), ["u"], "300 seconds")
    assert {r.id: r.followed for r in found.collect()} == {k: u is not None and any(u == v and 0 <= t - s <= 300 for v, t in events) for k, u, s in rows}


def test_clients_with_100_and_101_requests_a_minute(spark):
    work = scratch_path(spark, "bots-test")
    # Made-up clients: the extra request of "over" comes in the last millisecond of a window.
    rows = [(k, ip, agent, "GET", "/", 200, 5_000 + k * 100) for ip, agent in (("at", "x"), ("over", None)) for k in range(100)]
    rows += [(0, "over", None, "GET", "/", 200, 64_999), (0, "at", "x", "GET", "/", 200, 65_000), (0, "named", "GoogleBOT", "GET", "/", None, 1)]
    spark.createDataFrame(rows, REQUEST_LOG).write.parquet(f"{work}/request_log.parquet")
    assert {tuple(r) for r in weblog.bot_clients(spark, work).collect()} == {("over", None, False, 101, 101), ("named", "GoogleBOT", True, 1, 1)}


def test_funnel_follows_order_within_a_second_and_the_gap(spark):
    work = scratch_path(spark, "funnel-test")
    events = [("u", "cart", 0), ("u", "pv", 0), ("u", "buy", 1800), ("u", "cart", 3601), ("v", "pv", 0), ("v", "cart", 0), ("v", None, 1800), ("v", "buy", 3600)]
    spark.createDataFrame([(k, user, "i", None, kind, s) for k, (user, kind, s) in enumerate(events)], BEHAVIOR_LOG).write.parquet(f"{work}/behavior_log.parquet")
    assert {tuple(r) for r in users.conversion_funnel_sessions(spark, work).collect()} == {
        ("u", ts_s(0), True, False, True), ("u", ts_s(3601), False, False, False), ("v", ts_s(0), True, True, True)}


def test_accumulators_give_the_same_for_any_partitions(spark):
    rnd = random.Random(10)
    rows = [(rnd.choice([1, 2, None]), rnd.randint(0, 40), k, rnd.randint(-9, 9)) for k in range(400)]
    df = spark.createDataFrame(rows, "key long, s long, seq long, value long").withColumn("ts", F.timestamp_seconds("s"))
    drops, sums = {}, {}
    for key in (1, 2, None):
        for start in range(-9, 41):
            own = [v for _, _, v in sorted((s, seq, v) for k, s, seq, v in rows if k == key and start <= s < start + 10)]
            if own:
                balances = [sum(own[:k]) for k in range(len(own) + 1)]
                drops[key, ts_s(start)] = (balances[-1], max(a - b for k, a in enumerate(balances) for b in balances[k:]))
                sums[key, ts_s(start)] = max(own)
    for parts in (1, 9):
        dealt = df.repartition(parts)
        found = window_aggregate(dealt, ["key"], LargestDrop(), "10 seconds", "1 second", order=["ts", "seq"]).collect()
        assert len(found) == len(drops) and {(r.key, r.window_start): (r.net, r.largest_drop) for r in found} == drops
        reduced = window_reduce(dealt, ["key"], "value", max, "10 seconds", "1 second").collect()
        assert len(reduced) == len(sums) and {(r.key, r.window_start): r.value for r in reduced} == sums
