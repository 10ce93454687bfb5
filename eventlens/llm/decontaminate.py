"""Finding benchmark items in documents by greedy string tiling.

Documents and items become words. Runs of words that a document shares with an item are seeds; for
each document and item with a seed, the longest common runs are marked one after the other, none
overlapping, with a running Karp-Rabin search. The share of the item's words under such tiles decides,
so an item whose parts stand in another order is found as well. Items shorter than a seed are looked
for as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from eventlens.llm.batches import filter_texts, map_texts, text_or_empty

#: Words in a seed and in the shortest tile.
LEAST_RUN = 5
#: Share of an item's words that tiles must cover.
COVERAGE = 0.5
#: Characters of benchmark text sent to the tasks at once; larger benchmarks take several passes.
BLOCK_CHARACTERS = 20_000_000

_WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
#: Characters of scripts written without spaces (Thai to Tibetan, Burmese, Khmer, Japanese and Chinese), and their punctuation.
_UNSPACED = re.compile("([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])")
_WIDE_MARKS = re.compile("[\u2010-\u2027\u3000-\u3004\u3008-\u3020\u3030\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+")
_BASE, _PRIME = 1_000_003, (1 << 61) - 1
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[bytes]:
    """Lower-case words; in scripts without spaces, every character is one."""
    if not text.isascii() and _UNSPACED.search(text):
        text = _UNSPACED.sub(r" \1 ", _WIDE_MARKS.sub(" ", text))
    return text.lower().encode().translate(_WORD_BYTES).split()


def _hashes(words: list[int], taken: list[bool], size: int) -> Iterator[tuple[int, int]]:
    """Start and rolling hash of each run of ``size`` words, none of them taken."""
    top, value, run = pow(_BASE, size, _PRIME), 0, 0
    for end, word in enumerate(words):
        if taken[end]:
            value = run = 0
            continue
        run += 1
        value = (value * _BASE + word + 2) % _PRIME
        if run > size:
            value = (value - (words[end - size] + 2) * top) % _PRIME
        if run >= size:
            yield end - size + 1, value


def tile(item: list[int], text: list[int], least: int = LEAST_RUN) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(start in item, start in text, length)``; negative words of the text match nothing."""
    mine, theirs, tiles, size = [False] * len(item), [w < 0 for w in text], [], max(least, len(item))
    while True:
        places: dict[int, list[int]] = {}
        for start, value in _hashes(item, mine, size):
            places.setdefault(value, []).append(start)
        found = []
        for there, value in _hashes(text, theirs, size):
            for here in places.get(value, ()):
                # A match that also fits one word earlier is the rest of a longer one.
                if here and there and item[here - 1] == text[there - 1] and not mine[here - 1] and not theirs[there - 1]:
                    continue
                run = 0
                while (here + run < len(item) and there + run < len(text) and item[here + run] == text[there + run]
                       and not mine[here + run] and not theirs[there + run]):
                    run += 1
                if run >= size:
                    found.append((-run, here, there))
        before = len(tiles)
        heapify(found)
        while found:
            run, here, there = heappop(found)
            free = [k for k in range(-run) if not mine[here + k] and not theirs[there + k]]
            if len(free) == -run:
                mine[here:here - run] = theirs[there:there - run] = [True] * -run
                tiles.append((here, there, -run))
                continue
            # Other tiles took a part of it; what they left takes its turn by length.
            first = [k for k, word in enumerate(free) if not k or word != free[k - 1] + 1]
            for k, end in zip(first, [*first[1:], len(free)]):
                if end - k >= size:
                    heappush(found, (k - end, here + free[k], there + free[k]))
        if len(tiles) == before:
            if size == least:
                return tiles
            size = max(least, size // 2)


@dataclass
class Benchmark:
    """Items as word numbers, with an index of all their seeds."""

    items: list[tuple[object, str]]
    least: int = LEAST_RUN
    coverage: float = COVERAGE

    def __post_init__(self) -> None:
        self._number: dict[bytes, int] = {}
        self._words = [[self._number.setdefault(w, len(self._number)) for w in words_of(text or "")] for _, text in self.items]
        seeds: dict[int, set[int]] = {}
        self._short: dict[int, dict[int, list[int]]] = {}
        for item, words in enumerate(self._words):
            if len(words) >= self.least:
                for value in self._seeds(np.array(words, np.int64), self.least).tolist():
                    seeds.setdefault(value, set()).add(item)
            elif words:
                value = int(self._seeds(np.array(words, np.int64), len(words))[0])
                self._short.setdefault(len(words), {}).setdefault(value, []).append(item)
        self._with_seed = seeds
        self._sorted = np.array(sorted(seeds), np.uint64)
        self._short_sorted = {size: np.array(sorted(values), np.uint64) for size, values in self._short.items()}

    def _seeds(self, words: np.ndarray, size: int) -> np.ndarray:
        value = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            value = (value ^ (words[k:k + len(value)].astype(np.uint64) + np.uint64(1))) * _MIX
            value ^= value >> np.uint64(29)
        return value

    def found_in(self, text: str) -> list[tuple[object, float, int]]:
        """Items whose words the text covers well enough, with the share covered and the number of tiles."""
        split = words_of(text)
        words = np.fromiter(map(self._number.get, split, repeat(-1)), np.int64, len(split))
        out = [(self.items[item][0], 1.0, 1) for size, known in self._short_sorted.items()
               for value in np.intersect1d(self._seeds(words, size), known).tolist() for item in self._short[size][value]]
        value = self._seeds(words, self.least)
        if not len(self._sorted) or not len(value):
            return out
        at = np.minimum(np.searchsorted(self._sorted, value), len(self._sorted) - 1)
        hits = np.flatnonzero(self._sorted[at] == value)
        near: dict[int, list[int]] = {}
        for hit in hits.tolist():
            for item in self._with_seed[int(value[hit])]:
                near.setdefault(item, []).append(hit)
        for item, starts in near.items():
            own = self._words[item]
            tiles = tile(own, self._shared(words, starts), self.least)
            share = sum(t[2] for t in tiles) / len(own)
            if share >= self.coverage:
                out.append((self.items[item][0], share, len(tiles)))
        return out

    def _shared(self, words: np.ndarray, starts: list[int]) -> list[int]:
        """The parts of the text under seeds, with a word that matches nothing between them."""
        part: list[int] = []
        end = 0
        for start in starts:
            if start > end:
                part.append(-1)
            part += words[max(start, end):start + self.least].tolist()
            end = start + self.least
        return part


def blocks(benchmark: DataFrame, item_column: str = "item_id", text_column: str = "text") -> Iterator[list[tuple[object, str]]]:
    """The benchmark's items, as many at once as can be sent to every task."""
    items = benchmark.select(F.col(item_column).alias("item_id"), text_or_empty(text_column).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = total // BLOCK_CHARACTERS + 1
    for block in range(n):
        yield [tuple(r) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).collect()]


def contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, item_id, coverage, n_tiles`` for each document and benchmark item that it holds.

    Clean documents give no row; neither do NULL or empty texts. Items of fewer than five words
    must stand in a document as they are. Repeated documents or items give repeated rows; an empty
    benchmark gives none. Other columns are ignored whatever their names.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text"))
    item_kind = benchmark.schema["item_id"].dataType
    kind, found = to_arrow_type(item_kind), None
    for items in blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def step(shared=shared):
            index = Benchmark(shared.value, coverage=coverage)

            def on_slice(part: pa.RecordBatch) -> pa.RecordBatch:
                hits = [(k, *hit) for k, text in enumerate(part.column(1).to_pylist()) for hit in index.found_in(text)]
                at, item, share, tiles = zip(*hits) if hits else ((), (), (), ())
                return pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(at, pa.int64())), pa.array(item, kind),
                     pa.array(share, pa.float64()), pa.array(tiles, pa.int32())], names=["doc_id", "item_id", "coverage", "n_tiles"])

            return on_slice

        schema = f"doc_id {docs.schema[id_column].dataType.simpleString()}, item_id {item_kind.simpleString()}, coverage double, n_tiles int"
        part = map_texts(rows, schema, step)
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """The documents, all columns as they are, that hold no benchmark item."""
    for items in blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def step(shared=shared):
            index = Benchmark(shared.value, coverage=coverage)
            return lambda texts: [not index.found_in(t) for t in texts]

        docs = filter_texts(docs, step, text_column)
    return docs
