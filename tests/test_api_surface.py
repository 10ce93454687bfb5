"""Small building blocks: readers, routing, time helpers, watermarks and the console sink."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.functions.time import deadline, duration_us, epoch_to_timestamp, format_window_time, parse_log_time
from eventlens.operators.joins import connect_streams
from eventlens.session import scratch_path
from eventlens.sources.feeds import from_rows, read_feed_stream
from eventlens.sources.lines import read_text_lines
from eventlens.sources.sinks import split_outputs, write_console
from eventlens.streaming.event_time import ascending_watermark, bounded_watermark, ingestion_time
from helpers import ts_ms, ts_s


def test_text_lines_round_trip(spark):
    path = scratch_path(spark, "text-lines-test")
    lines = ["Red fox, red", "", "  spaced  "]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    assert sorted(r.value for r in read_text_lines(spark, path).collect()) == sorted(lines)


def test_routing_and_connecting(spark):
    df = from_rows(spark, [(1, "a"), (2, "b"), (3, "a")], "id long, tag string")
    routed = split_outputs(df, "tag", ["a", "b"])
    assert routed["a"].count() == 2 and routed["b"].count() == 1
    right = from_rows(spark, [(9, 1.5)], "id long, amount double")
    both = connect_streams(df, right).orderBy("id").collect()
    assert [(r.id, r.side) for r in both] == [(1, "left"), (2, "left"), (3, "left"), (9, "right")]
    assert both[-1].tag is None and both[0].amount is None


def test_time_helpers(spark):
    df = from_rows(spark, [("1700000000", "03/03/2025:00:03:33"), ("noon", "01/13/2025:00:00:00")],
                   "epoch string, log string")
    out = df.select(epoch_to_timestamp("epoch").alias("t"), parse_log_time("log").alias("l")).collect()
    assert out[0].t == ts_s(1_700_000_000) and out[1].t is None and out[1].l is None
    assert out[0].l == ts_s(1_740_960_213)
    row = df.select(deadline(F.lit(ts_ms(0)), "15 minutes").alias("d"),
                    format_window_time(F.lit(ts_s(5))).alias("f")).first()
    assert row.d == ts_s(900) and row.f == "01/01/1970 00:00:05"
    assert duration_us("200 milliseconds") == 200_000 and duration_us("1 hour") == 3_600_000_000


def test_watermarks_and_ingestion_time_on_a_stream(spark, sf0001):
    stream = read_feed_stream(spark, f"{sf0001}/keyed_records.parquet", "keyed_records")
    stamped = ingestion_time(stream.withColumn("ts", F.timestamp_millis("epoch_ms")))
    assert stamped.isStreaming and "ingest_ts" in stamped.columns
    assert ascending_watermark(stamped).isStreaming and bounded_watermark(stamped, delay="1 second").isStreaming


def test_console_sink_prints_batches(spark, capsys):
    write_console(from_rows(spark, [(1,)], "n long"), label="made-up")
    assert "made-up" in capsys.readouterr().out


def test_console_prints_whole_results_without_gathering_them(spark, capsys, monkeypatch):
    df = spark.range(0, 3000, 1, 5).selectExpr("id", "if(id = 7, null, 'x') as `a.b`")
    for gathering in ("count", "collect", "show"):
        monkeypatch.setattr(type(df), gathering, None)
    write_console(df)
    assert capsys.readouterr().out.splitlines() == ["|id|a.b|", *(f"|{k}|{'NULL' if k == 7 else 'x'}|" for k in range(3000))]
