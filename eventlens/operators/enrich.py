"""Concurrent per-record lookups against a slow external service.

Each task runs a bounded thread pool across its Arrow batches: at most ``capacity`` lookups are in
flight per task, results are matched back to their rows (completion order does not matter), and a
lookup running longer than ``timeout_s`` fails the task and so the job. Retried tasks repeat their
lookups, so the lookup function must be idempotent.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from queue import Empty, SimpleQueue

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from eventlens.session import ship_package


class LookupTimeout(RuntimeError):
    """A lookup ran longer than its allowed time."""


class _Waiting:
    """One Arrow batch with its answers so far."""

    def __init__(self, rows: pd.DataFrame, values: list):
        self.rows, self.values, self.answers = rows, values, [None] * len(values)
        self.left = sum(value is not None for value in values)


def enriched_batches(batches: Iterator[pd.DataFrame], lookup: Callable[[str], str], input_col: str, output_col: str,
                     capacity: int, timeout_s: float) -> Iterator[pd.DataFrame]:
    """The batches in their order with the answers added. A free slot is refilled at once, from the next batch if
    need be, so a slow lookup holds up only the output behind it."""
    waiting: deque[_Waiting] = deque()
    answered: SimpleQueue = SimpleQueue()
    started: dict[tuple[int, int], float] = {}

    def call(batch: _Waiting, i: int, since: float) -> None:
        try:
            answer, error = lookup(batch.values[i]), None
        except BaseException as failure:  # handed to the task, which fails with it
            answer, error = None, failure
        answered.put((batch, i, answer, error, time.monotonic() - since))

    def lookups() -> Iterator[tuple[_Waiting, int | None]]:
        for rows in batches:
            batch = _Waiting(rows, rows[input_col].tolist())
            waiting.append(batch)
            if not batch.left:
                yield batch, None  # nothing to look up: gives the caller a chance to pass it on
            yield from ((batch, i) for i, value in enumerate(batch.values) if value is not None)

    todo = lookups()
    pool = ThreadPoolExecutor(max_workers=capacity)
    try:
        while True:
            more = True
            while more and len(started) < capacity:
                batch, i = next(todo, (None, None))
                more = i is not None
                if more:
                    since = started[id(batch), i] = time.monotonic()
                    pool.submit(call, batch, i, since)
            while waiting and not waiting[0].left:
                done = waiting.popleft()
                done.rows[output_col] = pd.Series(done.answers, index=done.rows.index, dtype=object)
                yield done.rows
            if not started:
                if batch is None:
                    return
                continue
            try:
                batch, i, answer, error, seconds = answered.get(timeout=0.25)
            except Empty:
                seconds = 0.0
            else:
                if error is not None:
                    raise error
                batch.answers[i] = answer
                batch.left -= 1
                del started[id(batch), i]
            # Lookups start in the order in which they are noted, so the first one noted has run longest.
            running = time.monotonic() - next(iter(started.values())) if started else 0.0
            if max(seconds, running) > timeout_s:
                raise LookupTimeout(f"a lookup exceeded {timeout_s} s")
    finally:
        # A timed-out lookup may never return; do not wait for it.
        pool.shutdown(wait=False, cancel_futures=True)


def async_enrich(df: DataFrame, lookup: Callable[[str], str], input_col: str, output_col: str = "result",
                 capacity: int = 100, timeout_s: float = 20.0) -> DataFrame:
    """Add ``output_col = lookup(input_col)`` for every row (NULL input gives NULL and no lookup)."""
    ship_package(df.sparkSession)
    schema = StructType(df.schema.fields + [StructField(output_col, StringType(), True)])

    return df.mapInPandas(lambda batches: enriched_batches(batches, lookup, input_col, output_col, capacity, timeout_s), schema)
