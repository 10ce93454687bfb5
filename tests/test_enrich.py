"""Concurrent lookups: results, bounded concurrency and the timeout."""

from __future__ import annotations

import sys
import threading
import time

import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException

from eventlens.operators.enrich import LookupTimeout, async_enrich, enriched_batches


# The lookups below live in this test module, which executors cannot import; send them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


_STATE: dict = {}


def slow_double(value: str) -> str:
    """Doubles its input after a short wait, recording the most lookups seen in flight."""
    lock = _STATE.setdefault("lock", threading.Lock())
    with lock:
        _STATE["running"] = _STATE.get("running", 0) + 1
        _STATE["peak"] = max(_STATE.get("peak", 0), _STATE["running"])
    time.sleep(0.01)
    with lock:
        _STATE["running"] -= 1
    if value == "peak?":
        return str(_STATE["peak"])
    return value + value


def test_lookup_results_and_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "é b")], "seq long, text string").coalesce(1)
    out = {r.seq: r.result for r in async_enrich(df, slow_double, "text").collect()}
    assert out == {1: "aa", 2: None, 3: "é bé b"}


def test_capacity_bounds_lookups_in_flight(spark):
    rows = [(i, "x") for i in range(200)] + [(999, "peak?")]
    df = spark.createDataFrame(rows, "seq long, text string").coalesce(1)
    peak = int(async_enrich(df, slow_double, "text", capacity=4).where("seq = 999").first().result)
    assert 1 <= peak <= 4


def stuck(value: str) -> str:
    time.sleep(5)
    return value


def test_a_lookup_over_the_timeout_fails_the_job(spark):
    df = spark.createDataFrame([(1, "a")], "seq long, text string")
    with pytest.raises(PythonException, match="exceeded"):
        async_enrich(df, stuck, "text", timeout_s=0.5).collect()


def answers(batches: list[list], lookup, capacity: int, timeout_s: float) -> list[list]:
    frames = iter([pd.DataFrame({"text": pd.Series(values, dtype=object)}) for values in batches])
    return [rows["result"].tolist() for rows in enriched_batches(frames, lookup, "text", "result", capacity, timeout_s)]


def test_a_lookup_that_ends_just_after_its_time_fails():
    def slow(value: str) -> str:
        time.sleep(0.08)
        return value

    with pytest.raises(LookupTimeout):
        answers([["a"]], slow, 2, timeout_s=0.05)


def test_a_slow_lookup_does_not_hold_up_those_of_later_batches():
    later = threading.Event()

    def lookup(value: str) -> str:
        if value == "waits":  # ends only if a lookup of the third batch runs beside it
            assert later.wait(5)
        if value == "last":
            later.set()
        return value + "!"

    assert answers([["waits", None, "a"], [None, None], [], ["b", "last"]], lookup, 2, 5) == [["waits!", None, "a!"], [None, None], [], ["b!", "last!"]]


def test_an_error_of_a_lookup_fails_the_task():
    with pytest.raises(ZeroDivisionError):
        answers([["a"]], lambda value: 1 // 0, 2, 5)
