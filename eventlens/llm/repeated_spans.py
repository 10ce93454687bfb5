"""Removing passages that documents repeat: every byte under a string that also starts earlier.

A string of ``length`` bytes is a window. Every window has an anchor, the smallest hash of the short
strings in it, so equal windows have equal anchors at the same place, and neighbouring windows mostly
share one. Windows with one anchor form a stretch. Anchors only tell which stretches have to meet;
what is equal is decided by sorting suffixes, deep-shallow, over the bytes themselves.

1. Each task sorts the stretches of its own texts. Of equal ones all but the earliest are repeats, so a
   passage that a third of the documents hold goes on once for each task.
2. Each task names every anchor it has left once. Stretches whose anchor occurs nowhere else are done.
3. The bytes of the others are read again and meet by anchor: equal stretches are settled as a whole,
   then the suffixes that start in the different ones are sorted.
4. An anchor with very many different stretches, such as the end of a frequent line, would make one
   task's sort grow with the corpus. Its windows are sorted within each task first; the earliest of each
   goes on by itself and meets its equals by its own bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.batches import map_texts, slices, text_or_empty
from eventlens.llm.suffix_sort import sort_suffixes
from eventlens.session import scratch_path, ship_package

#: Text bytes hashed at once; small enough for a processor's cache.
HASHED_BYTES = 1 << 17
#: Text bytes whose stretches a task compares with each other before it passes them on.
COMBINED_BYTES = 1 << 24
#: Different stretches of one anchor that are sorted together.
SORTED_TOGETHER = 500
#: Bytes of stretches that a task sorts at once (more only where one anchor's take more).
SORTED_BYTES = 1 << 20
#: Anchors with more stretches than that which are broadcast; a longer list is joined by shuffling.
BROADCAST_ANCHORS = 1 << 20
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: A stretch: its document, its first window and number of windows. ``others`` counts the different
#: stretches of its anchor in one task.
STRETCH = np.dtype([("anchor", "<u8"), ("doc", "<i8"), ("version", "<i4"), ("start", "<u4"), ("n", "<u4"), ("others", "<u4")])
#: What is known of a stretch: repeated, to be compared by its bytes, or only that its anchor occurs.
REPEATED, OPEN, NAMED = 0, 1, 2
#: In place of ``NAMED`` once anchors are counted: an anchor with too many stretches to sort together.
BUSY = 2
_SPANS = "doc_id long, version int, start long, n long"


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * _FIRST
    x += b
    x ^= x >> np.uint64(32)
    x *= _SECOND
    x ^= x >> np.uint64(29)
    return x


def stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of the texts, the number of the text that each is from, and its place in the joined texts."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = b"".join(texts) + bytes(4 * length)
    block = 1 << length.bit_length() - 1
    hashes = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).astype(np.uint64)
    short, width = hashes, 8
    while width < block:
        if 2 * width == block:  # anchors are three quarters of a block long
            short = _mixed(hashes[:-width // 2], hashes[width // 2:])
        hashes, width = _mixed(hashes[:-width], hashes[width:]), 2 * width
    # The smallest short string of each window; of equal ones the first.
    reach, least, held = length - 3 * block // 4 + 1, short & np.uint64(0xFFFFFFFF00000000), 1
    least |= np.arange(len(short), dtype=np.uint64)
    while held < reach:
        step = min(held, reach - held)
        least, held = np.minimum(least[:-step], least[step:]), held + step
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(texts)), np.maximum(0, sizes - length + 1))
    counts = np.maximum(0, sizes - length + 1)
    window = np.arange(len(text)) + np.repeat(ends - sizes - np.cumsum(counts) + counts, counts)
    anchor = (least[window] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))[:len(text)])
    out = np.zeros(len(new), STRETCH)
    first, text = window[new], text[new]
    out["n"] = np.diff(np.append(new, len(window)))
    out["start"] = first - (ends - sizes)[text]
    out["anchor"] = short[anchor[new]]
    return out, text, first


def repeats(rows: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Flags of the rows that have one of the same ``kind`` earlier."""
    order = np.lexsort((rows["start"], rows["doc"], kind))
    first = order[np.flatnonzero(_changes(kind[order]))][np.cumsum(_changes(kind[order])) - 1]
    later = np.zeros(len(rows), bool)
    later[order] = (rows["doc"][order] != rows["doc"][first]) | (rows["start"][order] != rows["start"][first])
    return later


def _changes(values: np.ndarray) -> np.ndarray:
    """Flags of the values that differ from the one before."""
    return np.append(True, values[1:] != values[:-1])[:len(values)]


def repeated_stretches(rows: np.ndarray, data: bytes, at: np.ndarray, length: int, most: int = 1 << 17) -> np.ndarray:
    """Flags of the stretches, at ``at`` in the data, that equal an earlier one as a whole.

    Only stretches with the same anchor and size are compared, about ``most`` at once."""
    later = np.zeros(len(rows), bool)
    order = np.lexsort((rows["n"], rows["anchor"]))
    new = _changes(rows["anchor"][order]) | _changes(rows["n"][order])
    paired = ~(new & np.append(new[1:], True)[:len(new)])
    order, new = order[paired], new[paired]
    if not len(order):
        return later
    size = rows["n"].astype(np.int64) + length - 1
    width = -(-int(size[order].max()) // 8) * 8
    strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data + bytes(width), np.uint8), width)
    first = np.flatnonzero(new)
    cuts = first[_changes(first // most)]
    for begin, end in zip(cuts, np.append(cuts[1:], len(order))):
        part = order[begin:end]
        padded = strings[at[part]]
        padded[np.arange(width) >= size[part, None]] = 0
        place, border = sort_suffixes(padded.tobytes() + bytes(width + 8), np.arange(len(part)) * width, width, groups=new[begin:end])
        kind = np.zeros(len(part), np.int64)
        kind[place] = np.cumsum(border)
        later[part] = repeats(rows[part], kind)
    return later


def repeated_suffixes(rows: np.ndarray, data: bytes, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of the stretches by itself, its place in the data, and whether an equal one with the same
    anchor starts earlier."""
    order = np.argsort(rows["anchor"], kind="stable")
    rows, at = rows[order], at[order]
    n = rows["n"].astype(np.int64)
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    windows, at = np.repeat(rows, n), np.repeat(at, n) + within
    windows["start"] += within.astype(np.uint32)
    windows["n"] = 1
    place, border = sort_suffixes(data + bytes(length + 8), at, length, groups=_changes(windows["anchor"]))
    kind = np.zeros(len(windows), np.int64)
    kind[place] = np.cumsum(border)
    return windows, at, repeats(windows, kind)


def merged(rows: np.ndarray) -> np.ndarray:
    """The same windows in as few rows as possible; anchors are lost."""
    rows = rows[np.lexsort((rows["start"], rows["version"], rows["doc"]))]
    same = (rows["doc"][1:] == rows["doc"][:-1]) & (rows["version"][1:] == rows["version"][:-1])
    new = np.flatnonzero(np.append(True, ~same | (rows["start"][1:] != rows["start"][:-1] + rows["n"][:-1]))[:len(rows)])
    out = rows[new]
    if len(rows):
        out["n"] = np.add.reduceat(rows["n"], new)
    return out


def _packed(rows: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, which compresses well."""
    return zstandard.compress(np.ascontiguousarray(rows.view(np.uint8).reshape(-1, STRETCH.itemsize).T).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(STRETCH.itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(STRETCH)


def _compared_within(parts: Iterable[tuple[np.ndarray, np.ndarray, bytes]], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """``bucket, state, stretches``: the repeats among a task's own texts, and every anchor that is left, once."""
    held: list[tuple[np.ndarray, np.ndarray, bytes]] = []

    def pass_on() -> pa.RecordBatch:
        data = b"".join(part[2] for part in held)
        shift = np.cumsum([0, *(len(part[2]) for part in held)])
        rows = np.concatenate([part[0] for part in held])
        later = repeated_stretches(rows, data, np.concatenate([part[1] + k for part, k in zip(held, shift)]), length)
        known, rows = merged(rows[later]), rows[~later]
        rows = rows[np.argsort(rows["anchor"], kind="stable")]
        first = np.flatnonzero(_changes(rows["anchor"]))
        count = np.diff(np.append(first, len(rows)))
        named, open_ = rows[first], rows[np.repeat(count > 1, count)]
        named["others"] = count
        bucket = (named["anchor"] % np.uint64(buckets)).astype(np.int64)
        named = named[np.argsort(bucket, kind="stable")]
        out = [(int(x["anchor"][0] % np.uint64(buckets)), NAMED, _packed(x))
               for x in np.split(named, np.flatnonzero(np.diff(np.sort(bucket))) + 1) if len(x)]
        for state, found in ((REPEATED, known), (OPEN, open_)):
            out += [(int(x["doc"][0] + x["start"][0]) % buckets, state, _packed(x)) for x in np.array_split(found, len(found) // 4096 + 1) if len(x)]
        names, states, packed = zip(*out) if out else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(states, pa.int32()), pa.array(packed, pa.binary())],
                                          names=["bucket", "state", "stretches"])

    for part in parts:
        held.append(part)
        if sum(len(data) for _, _, data in held) >= COMBINED_BYTES:
            yield pass_on()
            held.clear()
    if held:
        yield pass_on()


def _anchors_counted(batches: Iterator[pa.RecordBatch], together: int) -> Iterator[pa.RecordBatch]:
    """Of the anchors that tasks named: stretches that share one are open, anchors with very many are busy."""
    named = [np.zeros(0, STRETCH)]
    for batch in batches:
        for state, data in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            if state == NAMED:
                named.append(_unpacked(data))
            else:
                yield from _state_batches(_unpacked(data), state)
    rows = np.concatenate(named)
    rows = rows[np.argsort(rows["anchor"], kind="stable")]
    first = np.flatnonzero(_changes(rows["anchor"]))
    total = np.add.reduceat(rows["others"].astype(np.int64), first) if len(rows) else np.zeros(0, np.int64)
    shared = np.repeat(total > 1, np.diff(np.append(first, len(rows))))
    yield from _state_batches(rows[shared & (rows["others"] == 1)], OPEN)  # where a task has several, they are open already
    yield from _state_batches(rows[first[total > together]], BUSY)


def _state_batches(rows: np.ndarray, state: int, most: int = 100_000) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(rows), most):
        part = rows[k:k + most]
        yield pa.RecordBatch.from_arrays([*_places(part), pa.array(part["anchor"].view(np.int64)), pa.array(np.full(len(part), state, np.int32))],
                                         names=["doc_id", "version", "start", "n", "anchor", "state"])


def _places(rows: np.ndarray) -> list[pa.Array]:
    return [pa.array(rows["doc"]), pa.array(rows["version"]), pa.array(rows["start"].astype(np.int64)), pa.array(rows["n"].astype(np.int64))]


def _candidates(docs: DataFrame, length: int, together: int) -> DataFrame:
    """Steps 1 and 2: ``doc_id, version, start, n, anchor, state``."""
    buckets = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
        for batch in batches:
            for part in slices(batch, "bytes", HASHED_BYTES):
                texts = part.column(2).to_pylist()
                rows, text, at = stretches(texts, length)
                rows["doc"] = part.column(0).to_numpy(zero_copy_only=False)[text]
                rows["version"] = part.column(1).to_numpy(zero_copy_only=False)[text]
                yield rows, at, b"".join(texts)

    return (docs.mapInArrow(lambda batches: _compared_within(parts(batches), length, buckets), "bucket int, state int, stretches binary")
            .repartition("bucket").mapInArrow(lambda batches: _anchors_counted(batches, together), f"{_SPANS}, anchor long, state int"))


def _with_bytes(batch: pa.RecordBatch) -> tuple[np.ndarray, bytes, np.ndarray]:
    """The stretches of ``doc_id, version, start, n, anchor, bytes`` rows, their joined bytes, and where each begins."""
    rows = np.zeros(batch.num_rows, STRETCH)
    for name, column in zip(("doc", "version", "start", "n"), batch.columns):
        rows[name] = column.to_numpy(zero_copy_only=False)
    rows["anchor"] = batch.column(4).to_numpy(zero_copy_only=False).view(np.uint64)
    data = batch.column(5).to_pylist()
    return rows, b"".join(data), np.cumsum([0, *map(len, data)])[:-1]


def _busy_split(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Step 4: single windows, without an anchor, in place of the stretches of busy anchors; the repeated ones
    among a task's own come without bytes. Other stretches pass as they are."""
    names = ["doc_id", "version", "start", "n", "anchor", "bytes"]
    held: list[pa.RecordBatch] = []

    def split() -> Iterator[pa.RecordBatch]:
        rows, data, at = _with_bytes(pa.Table.from_batches(held).combine_chunks().to_batches()[0])
        windows, at, later = repeated_suffixes(rows, data, at, length)
        known, windows, at = merged(windows[later]), windows[~later], at[~later]
        yield pa.RecordBatch.from_arrays([*_places(known), pa.array(known["doc"] + known["start"]), pa.nulls(len(known), pa.binary())], names=names)
        for k in range(0, len(windows), 10_000):
            part = windows[k:k + 10_000]
            yield pa.RecordBatch.from_arrays([*_places(part), pa.nulls(len(part), pa.int64()),
                                              pa.array([data[x:x + length] for x in at[k:k + 10_000].tolist()], pa.binary())], names=names)

    for batch in batches:
        busy = batch.column(6)
        yield pa.RecordBatch.from_arrays(batch.filter(pc.invert(busy)).columns[:6], names=names)
        held.append(batch.filter(busy).select(names))
        if sum(part.nbytes for part in held) >= 4 * SORTED_BYTES:
            yield from split()
            held.clear()
    if sum(part.num_rows for part in held):
        yield from split()


def _sorted(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Step 3: the repeated windows of stretches that come ordered by anchor."""
    def settle(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, data, at = _with_bytes(pa.Table.from_batches(parts).combine_chunks().to_batches()[0])
        later = repeated_stretches(rows, data, at, length)
        left, at = rows[~later], at[~later]
        new = _changes(left["anchor"])
        shared = ~(new & np.append(new[1:], True)[:len(new)])
        windows, _, again = repeated_suffixes(left[shared], data, at[shared], length)
        yield from _span_batches(merged(np.concatenate([rows[later], windows[again]])))

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        settled = pc.is_null(batch.column(5))
        yield pa.RecordBatch.from_arrays(batch.filter(settled).columns[:4], names=["doc_id", "version", "start", "n"])
        batch = batch.filter(pc.invert(settled))
        anchor = batch.column(4).to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.binary_length(batch.column(5)).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        for k in np.flatnonzero(_changes(anchor)).tolist():  # only between two anchors may a sort end
            before = int(ends[k - 1]) if k else 0
            begun = int(ends[first - 1]) if first else 0
            if size + before - begun > SORTED_BYTES and (k or held[-1].column(4)[-1].as_py() != anchor[0]):
                yield from settle([*held, batch.slice(first, k - first)])
                held, size, first = [], 0, k
        if batch.num_rows > first:
            held.append(batch.slice(first))
            size += int(ends[-1]) - (int(ends[first - 1]) if first else 0)
    if held:
        yield from settle(held)


def _span_batches(rows: np.ndarray, most: int = 100_000) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(rows), most):
        yield pa.RecordBatch.from_arrays(_places(rows[k:k + most]), names=["doc_id", "version", "start", "n"])


def repeated_windows(docs: DataFrame, length: int, together: int = SORTED_TOGETHER) -> DataFrame:
    """``doc_id, version, start, n``: runs of windows that also start earlier. ``docs`` has ``doc_id, version, bytes``."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "stretches")
    _candidates(docs, length, together).write.parquet(folder)
    found = spark.read.parquet(folder)
    busy = found.filter(F.col("state") == BUSY).select("anchor", F.lit(True).alias("busy"))
    if busy.count() <= BROADCAST_ANCHORS:
        busy = F.broadcast(busy)
    open_ = found.filter(F.col("state") == OPEN).join(busy, "anchor", "left")
    cut = docs.join(open_, ["doc_id", "version"]).selectExpr(
        "doc_id", "version", "start", "n", "anchor", f"substring(bytes, int(start) + 1, int(n) + {length - 1}) AS bytes", "coalesce(busy, false) AS busy")
    dealt = (cut.mapInArrow(lambda batches: _busy_split(batches, length), f"{_SPANS}, anchor long, bytes binary")
             .withColumn("anchor", F.coalesce("anchor", F.xxhash64("bytes"))))
    compared = dealt.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(lambda batches: _sorted(batches, length), _SPANS)
    folder = scratch_path(spark, "repeats")
    compared.write.parquet(folder)  # the shuffled bytes can go before the texts are shuffled again
    return found.filter(F.col("state") == REPEATED).select("doc_id", "version", "start", "n").unionByName(spark.read.parquet(folder))


def without_repeats(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_bytes, removed, kept``: every row's UTF-8 text without the bytes under repeated strings.

    A string of ``length`` bytes (16 or more) is repeated when an equal one starts in a document with a
    smaller id, or further ahead in the same one; strings never cross documents and are judged on the
    input. ``removed`` lists the removed runs as ``start, size`` in order, ``kept`` is what stays, as
    bytes, since a run can end inside a character. NULL texts are empty. A NULL id orders before all
    others. Rows that share an id count as one place: strings that start equally far in them don't
    remove each other. Other columns are ignored whatever their names.
    """
    ship_package(docs.sparkSession)
    text = text_or_empty(text_column)
    rows = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
                       F.hash(text).alias("version"), text.cast("binary").alias("bytes"))
    runs = (repeated_windows(rows.select("doc_id", "version", "bytes"), length)
            .groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "n")).alias("runs")))

    def on_slice(part: pa.RecordBatch) -> pa.RecordBatch:
        removed, kept = [], []
        for data, found in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
            spans: list[list[int]] = []
            for start, end in sorted((r["start"], r["start"] + r["n"] + length - 1) for r in found or ()):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end)
                else:
                    spans.append([start, end])
            borders = [0, *(x for span in spans for x in span), len(data)]
            kept.append(b"".join([data[a:b] for a, b in zip(borders[::2], borders[1::2])]))
            removed.append([{"start": a, "size": b - a} for a, b in spans])
        return pa.RecordBatch.from_arrays(
            [part.column(0), pa.array([len(x) for x in part.column(1).to_pylist()], pa.int64()),
             pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int64())]))), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "removed", "kept"])

    joined = rows.join(runs, ["doc_id", "version"], "left").select(F.col("id").alias("doc_id"), "bytes", "runs")
    return map_texts(joined, "doc_id long, n_bytes long, removed array<struct<start: long, size: long>>, kept binary", lambda: on_slice, "bytes")
