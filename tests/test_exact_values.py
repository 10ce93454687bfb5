"""Values at the edge of what fields can hold: large ids, impossible times, odd line ends."""

from __future__ import annotations

from datetime import datetime
from eventlens.operators import detect
from eventlens.sources import lines

BIG = 2 ** 60


def test_impossible_numbers_are_quarantined(spark):
    rows = ["1,2,north,city,1741000000", "1,2,north,city,1741000000000000", "12345678901234567890,2,north,city,1741000000",
            "1,2,north,city,1741000000\n", "1,2,north,city,99999999999999999999"]
    parsed = lines.ingest_ad_clicks(spark.createDataFrame([(x,) for x in rows], "line string"))
    assert [r.ad_id for r in parsed.rows.collect()] == [2]
    assert sorted(r.line for r in parsed.quarantine.collect()) == sorted(rows[1:])


def test_payload_with_an_impossible_time(spark):
    rows = spark.createDataFrame([("a, 1000",), ("b, 99999999999999999999",), ("c, 9999999999999999",)], "value string")
    assert {r.text: r.event_ts for r in lines.parse_timed_payload(rows).collect()} == {"a": datetime(1970, 1, 1, 0, 0, 1), "b": None, "c": None}


def test_large_sequence_numbers_stay_exact(spark):
    kind = "tx_id string, seq long, ts timestamp"
    at = lambda s: datetime(2025, 3, 3, 0, 0, s)
    found = detect.match_once(spark.createDataFrame([("a", BIG + 1, at(1)), ("b", BIG + 3, at(1))], kind).withColumnRenamed("seq", "pay_seq").withColumnRenamed("ts", "pay_ts"),
                              spark.createDataFrame([("a", BIG + 5, at(2))], kind).withColumnRenamed("seq", "receipt_seq").withColumnRenamed("ts", "receipt_ts"))
    assert {(r.tx_id, r.pay_seq, r.receipt_seq) for r in found.collect()} == {("a", BIG + 1, BIG + 5), ("b", BIG + 3, None)}
    logins = spark.createDataFrame([("u", "1", "fail", BIG + k, at(k // 2)) for k in (1, 2, 3)], "user_id string, ip string, event_type string, seq long, ts timestamp")
    assert [r.first_seq for r in detect.login_fail_alerts(logins).collect()] == [BIG + 1]
