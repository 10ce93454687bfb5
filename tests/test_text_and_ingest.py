"""Text functions, running folds and line parsing on rows built by the tests."""

from __future__ import annotations

from pyspark.sql import functions as F
from eventlens.sources import lines as L


def test_csv_lines_are_parsed_or_quarantined(spark):
    # Made-up click lines: a good one, a short one, a non-numeric time, a non-numeric id.
    lines = spark.createDataFrame([("11,5,north,,1704067200",), ("11,5,north",), ("11,5,north,alton,noon",),
                                   ("x,5,north,alton,1",)], "line string")
    parsed = L.ingest_ad_clicks(lines)
    rows = parsed.rows.collect()
    assert len(rows) == 1 and rows[0].city is None and rows[0].user_id == 11
    assert parsed.quarantine.count() == 3
    from eventlens.session import scratch_path
    work = scratch_path(spark, "ingest-write-test")
    parsed.write(f"{work}/rows", f"{work}/bad")
    assert spark.read.parquet(f"{work}/rows").count() == 1 and spark.read.parquet(f"{work}/bad").count() == 3


def test_access_log_lines(spark):
    # Made-up access-log lines covering each malformation.
    good = "192.0.2.1 - u1 01/01/2024:00:00:05 +0000 GET /a?b=1"
    lines = [good, good, "192.0.2.1 - u1", "192.0.2.1 - u1 01/13/2024:00:00:05 +0000 GET /a",
             "192.0.2.1 - u1 01/Jan/2024:00:00:05 +0000 GET /a", "192.0.2.1 -  u1 01/01/2024:00:00:05 +0000 GET /a",
             "", "192.0.2.1 - u1 31/02/2024:00:00:05 +0000 GET /a"]
    df = spark.createDataFrame([("s1", x) for x in lines], "source string, line string")
    parsed = L.parse_access_log(df)
    rows = parsed.rows.collect()
    assert len(rows) == 2 and rows[0].url == "/a?b=1" and rows[0].method == "GET"
    assert parsed.quarantine.count() == len(lines) - 2


def test_timed_payload_keeps_inner_commas(spark):
    df = spark.createDataFrame([(1, "red, fox, 1700"), (2, "x,  42 ")], "seq long, value string")
    out = {r.seq: (r.text, r.event_ts) for r in L.parse_timed_payload(df).collect()}
    assert out[1][0] == "red, fox" and out[2][0] == "x"
    assert F is not None
