"""Windows summarised by accumulators that users write themselves.

Records are added up once, per key and pane (the longest stretch that all windows are made of). Only the panes'
states go on to the windows, where they are merged in order of time.
"""

from __future__ import annotations

import math
import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from eventlens.functions.time import duration_us
from eventlens.operators.windows import pane_start, window_ends_of_pane
from eventlens.session import ship_package

#: States that a task holds before it passes them on, where records needn't be ordered.
HELD_STATES = 50_000


class Accumulator(ABC):
    """User code for a summary. States are any values that can be pickled.

    ``merge`` joins the states of two stretches of records, of which the first comes earlier if the records are ordered.
    """

    #: The columns of ``result``, as a schema string.
    result_schema: str

    @abstractmethod
    def empty(self) -> Any: ...

    @abstractmethod
    def add(self, state: Any, record: dict[str, Any]) -> Any: ...

    @abstractmethod
    def merge(self, left: Any, right: Any) -> Any: ...

    @abstractmethod
    def result(self, state: Any) -> tuple: ...


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 5000):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*some), schema.types)], schema=schema)


def window_aggregate(df: DataFrame, keys: Sequence[str], accumulator: Accumulator, size: str, slide: str | None = None,
                     ts: str = "ts", order: Sequence[str] | None = None) -> DataFrame:
    """``*keys, window_start, window_end`` and the accumulator's result for every window with a record.

    With ``order``, columns that order records of equal keys and start with ``ts``, records are added in that
    order. Without it, they may come in any order and division, and are added up before they are shuffled. Either
    way a task holds one state at a time, or a bounded number, and never the records of a key.
    """
    size_us, slide_us = duration_us(size), duration_us(slide or size)
    width = len(keys) + 1
    ship_package(df.sparkSession)
    rows = df.select(*keys, pane_start(ts, math.gcd(size_us, slide_us)).alias("_pane"), F.struct(*df.columns).alias("_record"),
                     *(F.col(c).alias(f"_by{k}") for k, c in enumerate(order or [])))
    state_schema = StructType([*rows.select(*keys, "_pane").schema.fields, StructField("_state", BinaryType())])
    states = to_arrow_schema(state_schema)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for pane, own in groupby(_rows(batches), lambda row: row[:width]):
                state = accumulator.empty()
                for row in own:
                    state = accumulator.add(state, row[width])
                yield *pane, pickle.dumps(state)

        return _batches(each(), states)

    def added_in_any_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            held: dict[tuple, Any] = {}
            for row in _rows(batches):
                if len(held) >= HELD_STATES and row[:width] not in held:
                    yield from ((*pane, pickle.dumps(state)) for pane, state in held.items())
                    held = {}
                held[row[:width]] = accumulator.add(held[row[:width]] if row[:width] in held else accumulator.empty(), row[width])
            yield from ((*pane, pickle.dumps(state)) for pane, state in held.items())

        return _batches(each(), states)

    if order:
        dealt = rows.repartition(*keys, "_pane").sortWithinPartitions(*keys, "_pane", *(f"_by{k}" for k in range(len(order))))
        panes = dealt.mapInArrow(added, state_schema)
    else:
        panes = rows.mapInArrow(added_in_any_order, state_schema)

    ends = panes.select(*keys, F.explode(window_ends_of_pane(F.col("_pane"), size_us, slide_us)).alias("_end"), "_pane", "_state")
    ends = ends.repartition(*keys, "_end").sortWithinPartitions(*keys, "_end", "_pane")
    out_schema = StructType([*ends.select(*keys, "_end").schema.fields, *StructType.fromDDL(accumulator.result_schema).fields])
    results = to_arrow_schema(out_schema)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for window, own in groupby(_rows(batches), lambda row: row[:width]):
                state = accumulator.empty()
                for row in own:
                    state = accumulator.merge(state, pickle.loads(row[-1]))
                yield *window, *accumulator.result(state)

        return _batches(each(), results)

    found = ends.mapInArrow(merged, out_schema)
    return found.select(*keys, F.timestamp_micros(F.col("_end") - size_us).alias("window_start"), F.timestamp_micros("_end").alias("window_end"),
                        *StructType.fromDDL(accumulator.result_schema).names)


def window_reduce(df: DataFrame, keys: Sequence[str], value: str, reduce, size: str, slide: str | None = None, ts: str = "ts") -> DataFrame:
    """Per key and window, the non-NULL values of a column reduced two at a time by ``reduce(a, b)``, in any order."""
    return window_aggregate(df.where(F.col(value).isNotNull()), keys, _Reduction(value, reduce, df.schema[value].dataType.simpleString()), size, slide, ts)


class _Reduction(Accumulator):
    def __init__(self, value: str, reduce, kind: str):
        self.value, self.reduce, self.result_schema = value, reduce, f"`{value}` {kind}"

    def empty(self) -> tuple:
        return ()

    def add(self, state: tuple, record: dict) -> tuple:
        return self.merge(state, (record[self.value],))

    def merge(self, left: tuple, right: tuple) -> tuple:
        return (self.reduce(left[0], right[0]),) if left and right else left or right

    def result(self, state: tuple) -> tuple:
        return state
