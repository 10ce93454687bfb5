"""Exact deduplication of whole texts by Grace hashing.

Texts are collapsed inside each input partition first, so a text that fills a third of the corpus
reaches the shuffle as a few rows. Rows are then dealt out by a hash of the text. A task keeps the
distinct texts in an open-addressing table that compares complete contents; once the table is full,
texts it does not hold go to spill files by further hash bits, and each file is treated the same way
again with another hash until it fits.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.batches import text_or_empty
from eventlens.session import ship_package

#: Bytes of distinct text that a task's table holds before it spills.
TABLE_BYTES = 64 << 20
#: Spill files at each level.
FAN_OUT = 16
#: Rows in an output batch.
OUT_ROWS = 500

#: A text, the largest id seen with it (None if all are), and its number of rows.
Group = tuple[bytes, int | None, int]


class ContentTable:
    """Distinct texts by open addressing with linear probing; at most half of the slots are used."""

    def __init__(self) -> None:
        self._slots = [-1] * 1024
        self._hashes: list[int] = []
        self.groups: list[list] = []
        self.held = 0

    def _slot(self, hashed: int, text: bytes) -> int:
        """The slot that holds ``text``, or the free one where it belongs."""
        last = len(self._slots) - 1
        slot = hashed & last
        while (entry := self._slots[slot]) >= 0:
            if self._hashes[entry] == hashed and self.groups[entry][0] == text:
                break
            slot = (slot + 1) & last
        return slot

    def add(self, hashed: int, group: Group, most: int) -> bool:
        """Merge ``group`` into its entry, or make one while the table holds under ``most`` bytes."""
        text, best, n = group
        slot = self._slot(hashed, text)
        if (entry := self._slots[slot]) >= 0:
            known = self.groups[entry]
            known[1] = best if known[1] is None else known[1] if best is None else max(known[1], best)
            known[2] += n
            return True
        if self.held >= most:
            return False
        self._slots[slot] = len(self.groups)
        self._hashes.append(hashed)
        self.groups.append([text, best, n])
        self.held += len(text) + 200
        if 2 * len(self.groups) > len(self._slots):
            self._grow()
        return True

    def _grow(self) -> None:
        last = 2 * len(self._slots) - 1
        self._slots = [-1] * (last + 1)
        for entry, hashed in enumerate(self._hashes):  # all texts differ, so no contents are compared
            slot = hashed & last
            while self._slots[slot] >= 0:
                slot = (slot + 1) & last
            self._slots[slot] = entry


def collapse(rows: Iterable[Group], most: int = TABLE_BYTES, level: int = 0) -> Iterator[Group]:
    """One group for each distinct text, with bounded memory and any number of texts."""
    table = ContentTable()
    with ExitStack() as stack:
        files: list = []
        for group in rows:
            hashed = xxhash.xxh3_64_intdigest(group[0], seed=level)
            if not table.add(hashed, group, most):
                files = files or [stack.enter_context(tempfile.TemporaryFile()) for _ in range(FAN_OUT)]
                pickle.dump(group, files[(hashed >> 48) % FAN_OUT])
        yield from map(tuple, table.groups)
        del table
        for file in files:
            file.seek(0)
            yield from collapse(_read(file), most, level + 1)
            file.truncate(0)


def _read(file) -> Iterator[Group]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def combine(rows: Iterable[Group], most: int = TABLE_BYTES) -> Iterator[Group]:
    """Collapse what fits into one table at a time; a text can come out again from a later table."""
    table = ContentTable()
    for group in rows:
        hashed = xxhash.xxh3_64_intdigest(group[0])
        if not table.add(hashed, group, most):
            yield from map(tuple, table.groups)
            table = ContentTable()
            table.add(hashed, group, most)
    yield from map(tuple, table.groups)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Group]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(groups: Iterator[Group]) -> Iterator[pa.RecordBatch]:
    part: list[Group] = []
    held = 0
    for group in groups:
        part.append(group)
        held += len(group[0])
        if len(part) == OUT_ROWS or held > 4 << 20:
            yield _batch(part)
            part, held = [], 0
    if part:
        yield _batch(part)


def _batch(part: list[Group]) -> pa.RecordBatch:
    text, best, n = zip(*part)
    return pa.RecordBatch.from_arrays([pa.array(text, pa.binary()), pa.array(best, pa.int64()), pa.array(n, pa.int64())],
                                      names=["text", "keep_id", "group_size"])


def text_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``text_sha256, keep_id, group_size``: one row for each distinct text; the largest id stays."""
    ship_package(docs.sparkSession)
    schema = "text binary, keep_id long, group_size long"
    rows = docs.select(text_or_empty(text_column).cast("binary").alias("text"),
                       F.col(id_column).cast("long").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    local = rows.mapInArrow(lambda batches: _batches(combine(_groups(batches))), schema)
    dealt = local.repartition(F.xxhash64("text"))
    return (dealt.mapInArrow(lambda batches: _batches(collapse(_groups(batches))), schema)
            .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``: one row for each input row.

    Texts are equal when identical; NULL counts as empty. The row with the largest id stays; rows with
    a NULL id stay only where all ids of the text are NULL. Rows that repeat both id and text get the
    same answer (``keep_one`` leaves a single one). Other columns are ignored whatever their names.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.sha2(text_or_empty(text_column), 256).alias("text_sha256"))
    return rows.join(text_groups(docs, id_column, text_column), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def keep_one(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The input's columns, with one row of each group of equal texts: that with the largest id."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    key = [F.sha2(text_or_empty(text_column), 256).alias("text_sha256"), F.col(id_column).cast("long").alias("keep_id")]
    best = text_groups(docs, id_column, text_column).select("text_sha256", F.coalesce("keep_id", F.lit(-1)).alias("keep_id"),
                                                            F.col("keep_id").isNull().alias("no_id"))
    rows = docs.select(key[0], F.coalesce(key[1], F.lit(-1)).alias("keep_id"), key[1].isNull().alias("no_id"), row.alias("row"))
    # Ids are part of the key, so no key is frequent; the window reuses the join's partitioning.
    once = Window.partitionBy("text_sha256", "keep_id", "no_id").orderBy(F.lit(1))
    return (rows.join(best, ["text_sha256", "keep_id", "no_id"]).withColumn("copy", F.row_number().over(once))
            .filter("copy = 1").select("row.*"))
