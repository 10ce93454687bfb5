"""Helpers for Arrow-batched steps over text: bounded slices, one output frame per slice."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import ship_package

#: Text bytes that one slice of a batch holds at most (a single longer text makes its own slice).
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``most`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start, held = 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > most:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))


def map_texts(rows: DataFrame, schema: str, step: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
              column: str = "text") -> DataFrame:
    """Run ``step()`` once per task and its result on every slice of ``rows``.

    Rows stay in their input partitions: there is no shuffle, and a task holds one slice at a time.
    """
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        on_slice = step()
        for batch in batches:
            for part in slices(batch, column):
                yield on_slice(part)

    return rows.mapInArrow(run, schema)


def filter_texts(rows: DataFrame, step: Callable[[], Callable[[list[str]], list[bool]]], column: str = "text") -> DataFrame:
    """The rows, all columns as they are, whose text ``step()`` keeps; NULL counts as empty. No shuffle."""
    ship_package(rows.sparkSession)
    at = rows.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keeps = step()
        for batch in batches:
            names = batch.schema.names
            for part in slices(batch.rename_columns([str(k) for k in range(len(names))]), str(at)):
                keep = keeps([x or "" for x in part.column(at).to_pylist()])
                yield part.filter(pa.array(keep, pa.bool_())).rename_columns(names)

    return rows.mapInArrow(run, rows.schema)
