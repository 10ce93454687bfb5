"""Extension points and event-time helpers on rows built by the tests."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F

from eventlens.functions.predicates import is_active_action, is_page_view, is_payment, project_events
from eventlens.operators.callbacks import flat_map_udtf, map_udf, window_process
from eventlens.streaming.event_time import processing_time_window
from helpers import ts_ms, with_ts_ms

# The callbacks below live in this test module, which executors cannot import; send them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _double(s: pd.Series) -> pd.Series:
    return s * 2


def _explode_words(pdf: pd.DataFrame) -> pd.DataFrame:
    rows = [(k, w) for k, t in zip(pdf["key"], pdf["text"]) for w in (t or "").split(" ") if w]
    return pd.DataFrame(rows, columns=["key", "word"])


def _window_sum(key, pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"key": [key[0]], "window_start": [pdf["window_start"].iloc[0]], "total": [int(pdf["value"].sum())]})


def test_map_and_flat_map(spark):
    df = spark.createDataFrame([(1, 2, "a b"), (2, 5, None)], "key long, value long, text string")
    doubled = df.select(map_udf(_double, "long")("value").alias("v")).orderBy("v").collect()
    assert [r.v for r in doubled] == [4, 10]
    words = flat_map_udtf(df, _explode_words, "key long, word string").collect()
    assert sorted((r.key, r.word) for r in words) == [(1, "a"), (1, "b")]


def test_window_process_sees_each_window(spark):
    df = with_ts_ms(spark.createDataFrame([(1, 2, 0), (1, 3, 9_999), (1, 4, 10_000)], "key long, value long, epoch_ms long"))
    out = window_process(df, ["key"], F.window("ts", "10 seconds"), _window_sum,
                         "key long, window_start timestamp, total long").orderBy("window_start").collect()
    assert [(r.window_start, r.total) for r in out] == [(ts_ms(0), 5), (ts_ms(10_000), 4)]


def test_predicates_and_projection(spark):
    df = spark.createDataFrame([("pv", "pay", "t", "CLICK"), ("PV", "pay", "", "UNINSTALL"), (None, "create", None, None)],
                               "behavior string, event_type string, tx_id string, action string")
    flags = df.select(is_page_view().alias("v"), is_payment().alias("p"),
                      is_active_action("action").alias("a")).collect()
    assert [tuple(r) for r in flags] == [(True, True, True), (False, False, False), (None, False, None)]
    assert project_events(df, "behavior", source="feed").columns == ["behavior", "source"]


def test_processing_time_window_with_injected_clock(spark):
    df = with_ts_ms(spark.createDataFrame([(1, 1, 0), (1, 2, 6_000), (2, 3, 12_000)], "key long, value long, epoch_ms long"))
    out = processing_time_window(df, ["key"], [F.sum("value").alias("total")], "10 seconds", clock="ts")
    assert sorted((r.key, r.total) for r in out.collect()) == [(1, 3), (2, 3)]
