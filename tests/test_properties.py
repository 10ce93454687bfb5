"""Property tests: the keyed rules against straightforward loops over random small inputs, with
many equal times and exact boundaries, after shuffling the input across partitions."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.operators import detect

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _shuffled(spark, rows, schema, seed):
    rows = list(rows)
    random.Random(seed).shuffle(rows)
    return spark.createDataFrame(rows, schema).repartition(3)


def quota_by_loop(rows, limit, period):
    """rows: (seq, user, ad, t). Returns {seq: status}."""
    out = {}
    by_key: dict = {}
    for seq, user, ad, t in rows:
        by_key.setdefault((user, ad), []).append((t, seq))
    for events in by_key.values():
        anchor, count = None, 0
        for t, seq in sorted(events):
            if anchor is None or t > anchor + period:
                anchor, count = t, 0
            count += 1
            out[seq] = "passed" if count <= limit + 1 else ("alert" if count == limit + 2 else "blocked")
    return out


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 1), st.integers(0, 12)), min_size=1, max_size=40),
       st.integers(0, 2), st.integers(0, 1000))
def test_click_quota_matches_loop(spark, events, limit, seed):
    rows = [(i, u, a, t) for i, (u, a, t) in enumerate(events)]
    df = _shuffled(spark, rows, "seq long, user_id long, ad_id long, epoch_s long", seed)
    df = df.withColumn("ts", F.timestamp_seconds("epoch_s")).drop("epoch_s")
    got = {r.seq: r.status for r in detect.click_quota(df, limit=limit, period="4 seconds").collect()}
    assert got == quota_by_loop(rows, limit, 4)


def login_by_loop(rows, within):
    """rows: (seq, user, kind, t). Returns sorted alert tuples (user, first_seq, first_t, last_t)."""
    alerts = []
    by_user: dict = {}
    for seq, user, kind, t in rows:
        by_user.setdefault(user, []).append((t, seq, kind))
    for user, events in by_user.items():
        run = None
        for t, seq, kind in sorted(events):
            if run and t > run[1] + within:
                run = None
            if kind != "fail":
                run = None
                continue
            run = run or [seq, t, 0]
            run[2] += 1
            if run[2] == 3:
                alerts.append((user, run[0], run[1], t))
                run = None
    return sorted(alerts)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["u", "v"]), st.sampled_from(["fail", "fail", "fail", "success", "FAIL"]),
                          st.integers(0, 6_000)), min_size=1, max_size=40), st.integers(0, 1000))
def test_login_alerts_match_loop(spark, events, seed):
    rows = [(i, u, k, t) for i, (u, k, t) in enumerate(events)]
    df = _shuffled(spark, rows, "seq long, user_id string, event_type string, epoch_ms long", seed)
    df = df.withColumn("ts", F.timestamp_millis("epoch_ms"))
    out = detect.login_fail_alerts(df).select("user_id", "first_seq", F.unix_millis("first_fail_ts").alias("a"),
                                              F.unix_millis("last_fail_ts").alias("b"))
    got = sorted((r.user_id, r.first_seq, r.a, r.b) for r in out.collect())
    assert got == login_by_loop(rows, 2_000)


def orders_by_loop(rows, timeout):
    """rows: (seq, order, kind, t). Returns sorted (order, status, create_t, pay_t)."""
    out = []
    by_order: dict = {}
    for seq, order, kind, t in rows:
        if kind in ("create", "pay"):
            by_order.setdefault(order, []).append((t, seq, kind))
    for order, events in by_order.items():
        waiting = None
        for t, seq, kind in sorted(events):
            if waiting and waiting[0] + timeout <= t:
                out.append((order, "payment_timeout", waiting[0], None) if waiting[1] == "create"
                           else (order, "missing_create", None, waiting[0]))
                waiting = None
            if waiting is None:
                waiting = (t, kind)
            elif waiting[1] != kind:
                c, p = (waiting[0], t) if waiting[1] == "create" else (t, waiting[0])
                out.append((order, "paid", c, p))
                waiting = None
        if waiting:
            out.append((order, "payment_timeout", waiting[0], None) if waiting[1] == "create"
                       else (order, "missing_create", None, waiting[0]))
    return sorted(out, key=repr)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["o1", "o2"]), st.sampled_from(["create", "pay", "modify"]),
                          st.integers(0, 40)), min_size=1, max_size=30), st.integers(0, 1000))
def test_order_outcomes_match_loop(spark, events, seed):
    rows = [(i, o, k, t) for i, (o, k, t) in enumerate(events)]
    df = _shuffled(spark, [(s, o, k, "tx" if k == "pay" else "", t) for s, o, k, t in rows],
                   "seq long, order_id string, event_type string, tx_id string, epoch_s long", seed)
    df = df.withColumn("ts", F.timestamp_seconds("epoch_s"))
    out = detect.order_outcomes(df, timeout="10 seconds").select(
        "order_id", "status", F.unix_seconds("create_ts").alias("c"), F.unix_seconds("pay_ts").alias("p"))
    got = sorted(((r.order_id, r.status, r.c, r.p) for r in out.collect()), key=repr)
    assert got == orders_by_loop(rows, 10)


def match_by_loop(pays, recs, pay_wait, rec_wait):
    """pays/recs: (seq, tx, t). Returns sorted (tx, status, pay_seq, rec_seq)."""
    out = []
    events: dict = {}
    for seq, tx, t in pays:
        events.setdefault(tx, []).append((t, 0, seq))
    for seq, tx, t in recs:
        events.setdefault(tx, []).append((t, 1, seq))
    for tx, evs in events.items():
        slot = {0: None, 1: None}
        for t, side, seq in sorted(evs):
            for s, wait, name in ((0, pay_wait, "payment_only"), (1, rec_wait, "receipt_only")):
                if slot[s] and t > slot[s][0] + wait:
                    out.append((tx, name, slot[s][1] if s == 0 else None, slot[s][1] if s == 1 else None))
                    slot[s] = None
            other = 1 - side
            if slot[other]:
                pay_seq, rec_seq = (seq, slot[other][1]) if side == 0 else (slot[other][1], seq)
                out.append((tx, "matched", pay_seq, rec_seq))
                slot[other] = None
            else:
                if slot[side]:
                    old = slot[side][1]
                    out.append((tx, "superseded", old if side == 0 else None, old if side == 1 else None))
                slot[side] = (t, seq)
        for s, name in ((0, "payment_only"), (1, "receipt_only")):
            if slot[s]:
                out.append((tx, name, slot[s][1] if s == 0 else None, slot[s][1] if s == 1 else None))
    return sorted(out, key=repr)


@SETTINGS
@given(st.lists(st.tuples(st.booleans(), st.sampled_from(["a", "b"]), st.integers(0, 20)), min_size=1, max_size=30),
       st.integers(0, 1000))
def test_match_once_matches_loop(spark, events, seed):
    pays = [(i, tx, t) for i, (is_pay, tx, t) in enumerate(events) if is_pay]
    recs = [(100 + i, tx, t) for i, (is_pay, tx, t) in enumerate(events) if not is_pay]
    p = _shuffled(spark, pays, "pay_seq long, tx_id string, epoch_s long", seed).withColumn(
        "pay_ts", F.timestamp_seconds("epoch_s"))
    r = _shuffled(spark, recs, "receipt_seq long, tx_id string, epoch_s long", seed).withColumn(
        "receipt_ts", F.timestamp_seconds("epoch_s"))
    got = sorted(((x.tx_id, x.status, x.pay_seq, x.receipt_seq) for x in detect.match_once(p, r).collect()), key=repr)
    assert got == match_by_loop(pays, recs, 5, 3)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["u", "v"]), st.sampled_from(["fail", "fail", "fail", "fail", "success"]),
                          st.integers(0, 30_000)), min_size=1, max_size=80), st.integers(0, 1000))
def test_login_alerts_split_into_chunks_match_loop(spark, events, seed):
    """Dense bursts over many 4-second chunks: the chunked replay must equal the plain loop."""
    rows = [(i, u, k, t) for i, (u, k, t) in enumerate(events)]
    df = _shuffled(spark, rows, "seq long, user_id string, event_type string, epoch_ms long", seed)
    df = df.withColumn("ts", F.timestamp_millis("epoch_ms"))
    out = detect.login_fail_alerts(df, chunk="4 seconds").select(
        "user_id", "first_seq", F.unix_millis("first_fail_ts").alias("a"), F.unix_millis("last_fail_ts").alias("b"))
    got = sorted((r.user_id, r.first_seq, r.a, r.b) for r in out.collect())
    assert got == login_by_loop(rows, 2_000)


def test_login_dense_burst_across_chunks(spark):
    """Failures every 350 ms for a minute, with a success every 17th event."""
    rows = [(i, "u", "success" if i % 17 == 16 else "fail", i * 350) for i in range(172)]
    df = spark.createDataFrame(rows, "seq long, user_id string, event_type string, epoch_ms long").withColumn(
        "ts", F.timestamp_millis("epoch_ms"))
    for chunk in ("4 seconds", "9 seconds", "1 minute"):
        out = detect.login_fail_alerts(df, chunk=chunk).select(
            "user_id", "first_seq", F.unix_millis("first_fail_ts").alias("a"), F.unix_millis("last_fail_ts").alias("b"))
        assert sorted((r.user_id, r.first_seq, r.a, r.b) for r in out.collect()) == login_by_loop(rows, 2_000)
