"""How good purchase likelihoods are, logins after bursts of failures, and the boundaries of visits, receipts and the cleaned history."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from conftest import data_root
from eventlens.plans import campaigns, history, payments, weblog
from eventlens.session import scratch_path
from eventlens.sources.feeds import read_feed_stream
from eventlens.sources.schemas import BEHAVIOR_LOG, LOGIN_EVENTS, ORDER_EVENTS, RECEIPT_LOG, REQUEST_LOG
from eventlens.streaming.runner import read_batches
from eventlens.streaming.takeovers import run_takeover_alerts
from helpers import ts_ms, ts_s

DAY = 86400


def separation(scores: dict, buyers: set) -> float:
    """The share of pairs of a buyer and another user in which the buyer has the higher score."""
    yes, no = [s for u, s in scores.items() if u in buyers], [s for u, s in scores.items() if u not in buyers]
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_likelihoods_rank_buyers_and_fit_their_share(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    found = {r.user_id: r.likelihood for r in campaigns.purchase_likelihood(spark, data_dir).collect()}
    log = spark.read.parquet(f"{data_dir}/behavior_log.parquet").where("epoch_s IS NOT NULL").withColumn("day", F.floor(F.col("epoch_s") / DAY))
    last = log.agg(F.max("day")).first()[0]
    rows = {r.user_id: r["count"] for r in log.where(F.col("day") < last).groupBy("user_id").count().collect()}
    buyers = {r.user_id for r in log.where((F.col("day") == last) & (F.col("behavior") == "buy")).select("user_id").distinct().collect()} & set(rows)
    assert set(found) == set(rows) and all(0 <= p <= 1 for p in found.values())
    assert separation(found, buyers) >= separation(rows, buyers) - 0.05
    assert 0.5 <= sum(found.values()) / len(buyers) <= 2


def test_likelihoods_of_short_feeds_and_from_earlier_days_alone(spark):
    rnd = random.Random(4)
    early = [(f"u{rnd.randint(0, 30)}", rnd.choice(["pv", "pv", "buy", None]), rnd.randint(0, 4 * DAY - 1)) for _ in range(400)]

    def likelihoods(events):
        work = scratch_path(spark, "likelihood-test")
        spark.createDataFrame([(k, u, "i", None, b, s) for k, (u, b, s) in enumerate(events)], BEHAVIOR_LOG).write.parquet(f"{work}/behavior_log.parquet")
        return {r.user_id: r.likelihood for r in campaigns.purchase_likelihood(spark, work).collect()}

    one = likelihoods(early + [("u1", "pv", 4 * DAY)])
    other = likelihoods(early + [(f"u{k}", "buy", 4 * DAY + k) for k in range(60)])
    assert set(one) == set(other) == {u for u, _, _ in early} and all(abs(one[u] - other[u]) < 1e-5 for u in one)
    assert likelihoods([]) == {} and likelihoods([("a", "buy", 5)]) == {}
    assert likelihoods([("a", "buy", 5), ("b", "pv", 6), ("c", "buy", DAY)]) == {"a": 0.5, "b": 0.5}
    assert set(likelihoods([("a", "pv", 5), ("b", "pv", DAY), ("c", "buy", 2 * DAY)]).values()) == {0.0}


def test_takeovers_equal_a_plain_loop_over_restarts(spark):
    rnd = random.Random(5)
    work = scratch_path(spark, "takeover-test")
    # Made-up logins, up to five seconds behind earlier ones; the last row only moves the watermark on.
    kinds = ["fail"] * 5 + ["success", "success", "FAIL"]
    rows = [(k, rnd.choice("ab"), rnd.choice(["198.51.100.1", "198.51.100.2", None]), rnd.choice(kinds), 1_000_000 + k * 300 - rnd.choice([0, 0, 5000])) for k in range(600)]
    expected = set()
    for key in {r[1:3] for r in rows if r[2]}:
        run = []
        for seq, user, ip, kind, ms in sorted((r for r in rows if r[1:3] == key), key=lambda r: (r[4], r[0])):
            if kind == "success" and len(run) >= 3 and run[-1] - run[-3] <= 2000:
                expected.add((seq, user, ip, ts_ms(ms), len(run), ts_ms(run[-1])))
            run = [*run, ms] if kind == "fail" else []
    seen = {}

    def watch(alerts, batch_id, watermark):
        seen[batch_id] = (alerts.count(), watermark)

    for part in (rows[:150], rows[150:420], rows[420:], [(10 ** 6, "end", "192.0.2.1", "fail", 10 ** 10)]):
        spark.createDataFrame(part, LOGIN_EVENTS).coalesce(1).write.mode("append").parquet(f"{work}/in")
        run_takeover_alerts(read_feed_stream(spark, f"{work}/in", "login_events"), f"{work}/out", f"{work}/checkpoint", on_alerts=watch)
    found = [tuple(r) for r in read_batches(spark, f"{work}/out").collect()]
    assert len(expected) > 5 and len(found) == len(expected) and set(found) == expected
    assert sum(n for n, _ in seen.values()) == len(expected)
    marks = [mark for _, (_, mark) in sorted(seen.items()) if mark]
    assert marks == sorted(marks) and marks[-1] == ts_ms(10 ** 10 - 60_000)


def test_a_visit_ends_after_more_than_thirty_minutes(spark):
    work = scratch_path(spark, "visits-test")
    half = 1_800_000
    # Made-up requests: one delivered twice, one file, and pauses of exactly and just over half an hour.
    asked = [("/a/1", 5), ("/a/1", 5), ("/b?x=/c.d", half + 5), ("/logo.png", half + 6), ("c", 2 * half + 6), ("/a", 2 * half + 7), ("/a", 5 * half)]
    spark.createDataFrame([(k, "ip", None, "GET", url, None, ms) for k, (url, ms) in enumerate(asked)], REQUEST_LOG).write.parquet(f"{work}/request_log.parquet")
    assert {tuple(r) for r in weblog.next_pages(spark, work).collect()} == {("a", "b", 1, 1 / 3), ("b", None, 1, 1.0), ("", "a", 1, 1.0), ("a", None, 2, 2 / 3)}


def test_delays_count_each_payment_once(spark):
    work = scratch_path(spark, "delays-test")
    # Made-up payments t0 to t19 with delays of -1 to 18 seconds, all delivered twice.
    pays = [(k, "o", "pay", f"t{k % 20}", 100 + 7 * (k // 20)) for k in range(40)] + [(50, "o", "pay", "", 1), (51, "o", "pay", None, 1), (52, "o", "PAY", "x", 1)]
    got = [(k, f"t{k % 20}", "Ärzte" if k % 2 else "äRZTE", 99 + k % 20 + 50 * (k // 20)) for k in range(40)] + [(50, "", None, 1), (51, "x", None, 1)]
    spark.createDataFrame(pays, ORDER_EVENTS).write.parquet(f"{work}/order_events.parquet")
    spark.createDataFrame(got, RECEIPT_LOG).write.parquet(f"{work}/receipt_log.parquet")
    found = {r.pay_channel: tuple(r)[2:] for r in payments.receipt_delays(spark, work).collect()}
    assert found == {"Ärzte": (10, 8, 18, 7), "ärzte": (10, 7, 17, 6)}


def test_history_keeps_first_deliveries_and_sets_the_rest_aside(spark):
    work = scratch_path(spark, "history-test")
    # Made-up rows: spelling variants of one action, a category known from a rejected row, and three that aren't actions.
    rows = [(5, "u", "i", None, " PV ", 10), (3, "u", "i", None, "pv", 10), (4, "u", "i", "c1", "pv", DAY), (9, "v", "i", "c2", "look", 10),
            (6, "u", "i", "c0", "buy", None), (7, "u", "j", None, None, 10), (8, "u", "j", None, "Fav", -1)]
    spark.createDataFrame(rows, BEHAVIOR_LOG).write.parquet(f"{work}/behavior_log.parquet")
    found = history.clean_behavior_history(spark, work, f"{work}/out", f"{work}/bad")
    assert {tuple(r) for r in found.collect()} == {(3, "u", "i", "c2", "pv", ts_s(10)), (4, "u", "i", "c1", "pv", ts_s(DAY)), (8, "u", "j", None, "fav", ts_s(-1))}
    assert spark.read.parquet(f"{work}/out/day=1970-01-02").count() == 1
    assert {tuple(r) for r in spark.read.parquet(f"{work}/bad").collect()} == {r for r in rows if r[0] in (6, 7, 9)}
