"""Keyed rules on rows built by the tests, including the boundary cases of each rule."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.operators import detect
from eventlens.plans.payments import match_pairs, reconcile
from helpers import ts_s

DAY = 86_400


def _clicks(spark, times, user=1, ad=1, start_seq=0):
    rows = [(start_seq + i, user, ad, t) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "seq long, user_id long, ad_id long, epoch_s long").withColumn(
        "ts", F.timestamp_seconds("epoch_s")).drop("epoch_s")


def _statuses(df):
    return [r.status for r in df.orderBy("seq").collect()]


def test_quota_passes_101_and_alerts_once(spark):
    for n, alerts in ((101, 0), (102, 1), (103, 1)):
        out = detect.click_quota(_clicks(spark, [1_000] * n))
        statuses = _statuses(out)
        assert statuses.count("alert") == alerts and statuses.count("passed") == 101
        if alerts:
            assert out.where("status = 'alert'").first().clicks_before == 101


def test_quota_period_includes_its_deadline(spark):
    # 102 clicks at the anchor: the 102nd alerts. A click exactly 24 h later is still in the old
    # period (blocked); one second later a new period starts (passed).
    times = [0] * 102 + [DAY, DAY + 1]
    statuses = _statuses(detect.click_quota(_clicks(spark, times)))
    assert statuses[101] == "alert" and statuses[102] == "blocked" and statuses[103] == "passed"


def test_quota_orders_clicks_in_one_second_by_seq(spark):
    # Stored out of order: the alert goes to the 102nd seq, not the 102nd row.
    df = _clicks(spark, [5] * 103).withColumn("seq", F.lit(1000) - F.col("seq"))
    out = detect.click_quota(df).orderBy("seq").collect()
    assert [r.status for r in out][100:] == ["passed", "alert", "blocked"]


def _logins(spark, events):
    rows = [(i, "u", kind, ms) for i, (kind, ms) in enumerate(events)]
    return spark.createDataFrame(rows, "seq long, user_id string, event_type string, epoch_ms long").withColumn(
        "ts", F.timestamp_millis("epoch_ms"))


def _alert_firsts(spark, events):
    out = detect.login_fail_alerts(_logins(spark, events)).orderBy("first_seq").collect()
    return [(r.first_seq, r.failures) for r in out]



def test_login_scenarios(spark):
    f = "fail"
    events = [(f, 500), (f, 900), (f, 2500), (f, 2600), ("success", 2700), (f, 5000), (f, 5600), (f, 7000), (f, 7100), (f, 9200), (f, 9300)]
    assert _alert_firsts(spark, events) == [(0, 3), (5, 3)]
    assert _alert_firsts(spark, [(f, 0), (f, 1900), (f, 2100), (f, 2200)]) == []
    assert len(_alert_firsts(spark, [(f, i * 100) for i in range(6)])) == 2
    assert _alert_firsts(spark, [(f, 0), (f, 10), ("success", 20), (f, 30)]) == []
    assert _alert_firsts(spark, [(f, 0), (f, 1000), (f, 2000)]) == [(0, 3)]
    assert _alert_firsts(spark, [(f, 0), ("FAIL", 10), (f, 20), (f, 30)]) == []


def _orders(spark, events):
    rows = [(i, "o", kind, "t1" if kind == "pay" else "", s) for i, (kind, s) in enumerate(events)]
    return spark.createDataFrame(rows, "seq long, order_id string, event_type string, tx_id string, epoch_s long") \
        .withColumn("ts", F.timestamp_seconds("epoch_s"))


def _outcomes(spark, events):
    return sorted(r.status for r in detect.order_outcomes(_orders(spark, events)).collect())


def test_order_scenarios(spark):
    assert _outcomes(spark, [("create", 0), ("pay", 900)]) == ["missing_create", "payment_timeout"]
    assert _outcomes(spark, [("create", 0), ("pay", 899)]) == ["paid"]
    assert _outcomes(spark, [("pay", 0), ("create", 60)]) == ["paid"]
    assert _outcomes(spark, [("create", 0), ("create", 600), ("pay", 1200)]) == ["missing_create", "payment_timeout"]
    assert _outcomes(spark, [("create", 0), ("modify", 10), ("pay", 20), ("pay", 30)]) == ["missing_create", "paid"]


def _pays_and_receipts(spark, pays, receipts):
    p = spark.createDataFrame([(i, "o", "t", ts_s(s)) for i, s in enumerate(pays)],
                              "pay_seq long, order_id string, tx_id string, pay_ts timestamp")
    r = spark.createDataFrame([(100 + i, "t", ts_s(s), "card") for i, s in enumerate(receipts)],
                              "receipt_seq long, tx_id string, receipt_ts timestamp, pay_channel string")
    return p, r


def test_reconciliation_bounds_are_inclusive(spark):
    p, r = _pays_and_receipts(spark, [100], [96, 97, 105, 106])
    assert sorted(x.receipt_seq for x in match_pairs(p, r).collect()) == [101, 102]
    statuses = sorted(x.status for x in reconcile(p, r).collect())
    assert statuses == ["matched", "matched", "receipt_only", "receipt_only"]


def test_match_once_supersedes_an_older_waiting_row(spark):
    p, r = _pays_and_receipts(spark, [0, 1], [2])
    out = {(x.status, x.pay_seq) for x in detect.match_once(p, r).collect()}
    assert out == {("superseded", 0), ("matched", 1)}


def test_match_once_expires_rows_past_their_wait(spark):
    p, r = _pays_and_receipts(spark, [0], [6])
    out = sorted(x.status for x in detect.match_once(p, r).collect())
    assert out == ["payment_only", "receipt_only"]


def test_gap_segments_split_only_after_long_gaps(spark):
    from eventlens.operators.segments import segment_by_gap
    rows = [("u", 0), ("u", 1_000), ("u", 2_500), ("u", 5_000), ("u", 5_000), ("v", 4_999), (None, 1), (None, 9_000)]
    df = spark.createDataFrame(rows, "user_id string, ts_us long")
    seg = segment_by_gap(df, ["user_id"], "ts_us", 2_000).collect()
    by_user: dict = {}
    for r in seg:
        by_user.setdefault(r.user_id, {}).setdefault(r._segment, []).append(r.ts_us)
    assert sorted(sorted(v) for v in by_user["u"].values()) == [[0, 1_000, 2_500], [5_000, 5_000]]
    assert len(by_user["v"]) == 1 and len(by_user[None]) == 2


def test_quota_job_writes_cleaned_and_blacklist_tables(spark, sf0001):
    from eventlens.plans import ads
    from eventlens.session import scratch_path
    work = scratch_path(spark, "quota-outputs-test")
    statuses = ads.click_quota_status(spark, sf0001, cleaned=f"{work}/clean", blacklist=f"{work}/black")
    passed = statuses.where("status = 'passed'").count()
    assert spark.read.parquet(f"{work}/clean").count() == passed
    assert spark.read.parquet(f"{work}/black").count() == statuses.where("status = 'alert'").count()


def test_only_repeated_events_and_busy_pairs_are_replayed(spark, monkeypatch):
    seen = []
    replay = detect.replay_by_key
    monkeypatch.setattr(detect, "replay_by_key", lambda df, *a, **k: seen.append(df.count()) or replay(df, *a, **k))
    clicks = _clicks(spark, range(5)).unionByName(_clicks(spark, range(4)).withColumn("user_id", F.lit(9).cast("long")))
    assert detect.click_quota(clicks, limit=3).count() == 9
    once = _orders(spark, [("create", 0), ("pay", 60)])
    repeated = _orders(spark, [("create", 0), ("create", 5)]).withColumn("order_id", F.lit("other"))
    assert sorted(r.status for r in detect.order_outcomes(once.unionByName(repeated)).collect()) == ["paid", "payment_timeout"]
    assert seen == [5, 2]
