"""Removal of repeated passages against a plain search, and the suffix sorter against sorted()."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import repeated_spans
from eventlens.llm.suffix_sort import sort_suffixes


def plainly(rows, length):
    """Every string's first place, then every byte under a string that starts after it."""
    place = lambda doc_id, start: (doc_id is not None, doc_id or 0, start)
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first = {}
    for doc_id, data in texts:
        for start in range(len(data) - length + 1):
            key = data[start:start + length]
            first[key] = min(first.get(key, place(doc_id, start)), place(doc_id, start))
    out = []
    for doc_id, data in texts:
        gone = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first[data[start:start + length]] < place(doc_id, start):
                gone[start:start + length] = b"\1" * length
        out.append((doc_id, len(data), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()),
                    bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=repr)


def by_operator(df, length):
    found = repeated_spans.without_repeats(df, length).collect()
    return sorted(((r.doc_id, r.n_bytes, sum(x["size"] for x in r.removed), len(r.removed), bytes(r.kept)) for r in found), key=repr)


def corpus(seed, length):
    """Made-up texts that share passages of all lengths around ``length``, some within one text."""
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdeé", k=r.randint(1, 6)))
    passages = [" ".join(word() for _ in range(r.randint(2, length // 2))) for _ in range(12)]
    rows = []
    for doc_id in range(60):
        parts = [r.choice(passages) if r.random() < 0.6 else " ".join(word() for _ in range(r.randint(1, 30))) for _ in range(r.randint(0, 8))]
        rows.append((doc_id, " ".join(parts)))
    return rows + [(r.randrange(100, 200), text) for _, text in r.sample(rows, 5)]


@pytest.mark.parametrize("seed, length", [(1, 100), (2, 100), (3, 16), (4, 33)])
def test_equals_a_plain_search(spark, seed, length):
    rows = corpus(seed, length)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert by_operator(df, length) == plainly(rows, length)


def test_odd_rows(spark):
    long = "0123456789 abcdefghij " * 400
    other = " ".join(map(str, range(2000)))
    rows = [(None, other), (1, None), (2, ""), (3, "short"), (3, "short"), (4, "a" * 1000), (5, long), (5, other[:900] + long), (5, other[:900] + "end"), (6, other),
            (6, other), (-7, other[100:199]), (8, "é" * 120)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"bytes": F.lit(1), "version": F.lit("x"), "start": F.lit(None).cast("int")})
    assert by_operator(df, 100) == plainly(rows, 100)
    assert by_operator(df.limit(0), 100) == []


def test_frequent_anchor_with_many_surroundings(spark, monkeypatch):
    """A line that all texts hold, each with other neighbours, goes the way of single windows."""
    r = random.Random(5)
    line = "".join(r.choices("xyz ", k=130))
    noise = lambda: "".join(r.choices("abcdefgh ", k=90))
    rows = [(k, noise() + line + noise()) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.select("doc_id", F.lit(0).alias("version"), F.col("text").cast("binary").alias("bytes"))
    places = lambda together: sorted((r.doc_id, s) for r in repeated_spans.repeated_windows(docs, 100, together).collect() for s in range(r.start, r.start + r.n))
    seen, expected = set(), []
    for k, text in rows:
        windows = [text[s:s + 100] for s in range(len(text) - 99)]
        expected += [(k, s) for s, window in enumerate(windows) if window in seen]
        seen.update(windows)
    assert places(10) == places(1000) == expected and len(expected) > 59 * 30


def test_suffix_sorter_orders_and_groups():
    for seed in range(150):
        r = random.Random(seed)
        data = bytes(r.choices(range(r.choice([1, 2, 3, 256])), k=r.randint(0, 150))) * r.choice([1, 2])
        depth = r.choice([8, 13, 20, 40])
        padded, starts = data + bytes(depth + 8), np.array(r.sample(range(len(data)), len(data)), np.int64)
        order, border = sort_suffixes(padded, starts, depth, r.choice([8, 16]))
        got = [padded[s:s + depth] for s in starts[order].tolist()]
        assert got == sorted(got) and sorted(order.tolist()) == list(range(len(data)))
        assert border.tolist() == [k == 0 or got[k] != got[k - 1] for k in range(len(got))]


@pytest.mark.parametrize("most", [1, 7, 1000])
def test_equal_stretches_are_found_whole(most):
    """Against a dictionary of what was seen; a stretch that only begins like another isn't equal to it."""
    r = random.Random(most)
    data, length = "".join(r.choices("ab", k=40)).encode() * 6 + b"\0" * 30, 16
    rows = np.zeros(400, repeated_spans.STRETCH)
    at = np.array([r.randrange(len(data) - 20) for _ in rows], np.int64)
    rows["doc"], rows["start"] = np.arange(400) // 9, np.arange(400) % 9
    rows["n"], rows["anchor"] = r.choices(range(1, 6), k=400), r.choices([3, 1 << 63], k=400)
    seen, expected = set(), []
    for row, k in zip(rows, at.tolist()):
        key = int(row["anchor"]), data[k:k + int(row["n"]) + length - 1]
        expected.append(key in seen)
        seen.add(key)
    shuffled = np.array(r.sample(range(400), 400))
    found = repeated_spans.repeated_stretches(rows[shuffled], data, at[shuffled], length, most)
    assert found.tolist() == np.array(expected)[shuffled].tolist() and 0 < sum(expected) < 400
