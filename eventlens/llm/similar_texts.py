"""Joining documents whose sets of word n-grams are alike, by a prefix tree.

Every n-gram is a 64-bit hash, and a document's set is the sorted list of its hashes. With all n-grams in
one order, two sets that are alike enough share one of their first few. The order puts rare n-grams
first, by exact counts over the whole corpus, so that frequent passages bring few sets together. Sets that
share such an n-gram, directly or through others, form a cluster, and only clusters are joined: a task
puts its sets into a prefix tree and looks each new set up in it. Sets below one branch share the overlap
counted up to there, and a branch is left as soon as the remaining lengths can't reach the needed
overlap.

A large cluster is joined in blocks, tied together by its smallest set. Sets that stay apart from that
one are then compared across blocks; where they are many, only with sets that share a first n-gram.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventlens.llm.batches import map_texts, slices, text_or_empty
from eventlens.llm.components import components
from eventlens.session import materialize, scratch_path, ship_package

#: Sets that one task joins at once; larger clusters are cut into blocks.
BLOCK_SETS = 1000
#: Characters of text whose n-grams are looked up together.
PACKET_CHARACTERS = 4 << 20
#: N-grams that a task counts at once, about.
COUNTED = 1 << 20
#: Longer words are hashed one by one.
LONG_WORD = 256
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPACES = b"\t\n\x0b\x0c\r "
_LOWER = bytes(c + 32 if 65 <= c <= 90 else 32 if c in _SPACES else c for c in range(256))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return (x ^ (x >> np.uint64(29))) * _MIX


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of the texts, and where each text's words begin (with the end of the last)."""
    data = [text.encode().translate(_LOWER) for text in texts]
    ends = np.cumsum([0, *(len(x) + 1 for x in data)])
    joined = b" ".join([b"", *data, bytes(8)])  # each text has a space before it
    space = np.frombuffer(joined, np.uint8, ends[-1] + 1) == 32
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, size = edges[::2], edges[1::2] - edges[::2]
    eights = np.ndarray((len(joined) - 7,), "<u8", joined, strides=(1,))
    out, open_ = _mixed(size.astype(np.uint64)), np.flatnonzero(size <= LONG_WORD)
    for passed in range(0, LONG_WORD, 8):
        open_ = open_[size[open_] > passed]
        if not len(open_):
            break
        left = np.minimum(size[open_] - passed, 8).astype(np.uint64)
        part = eights[start[open_] + passed] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * left))
        out[open_] = _mixed(out[open_] ^ part) + np.uint64(passed + 1)
    for k in np.flatnonzero(size > LONG_WORD).tolist():
        out[k] = xxhash.xxh3_64_intdigest(joined[start[k]:start[k] + size[k]])
    return out, np.searchsorted(start, ends)


def ngram_sets(texts: list[str], n: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams; a shorter text is one n-gram, none without words.

    Words are what ASCII white space parts; A-Z count as lower case.
    """
    words, borders = word_hashes(texts)
    whole = np.full(max(0, len(words) - n + 1), n, np.uint64)
    for k in range(n):
        whole = _mixed(whole ^ words[k:k + len(whole)]) + np.uint64(k)
    for begin, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
        if end - begin >= n:
            yield np.unique(whole[begin:end - n + 1])
        else:
            short = np.full(min(1, end - begin), end - begin, np.uint64)
            for k in range(end - begin):
                short = _mixed(short ^ words[begin + k]) + np.uint64(k)
            yield short


def set_id(grams: np.ndarray) -> int:
    """One number for equal sets (63 bits, so that it orders as a signed number)."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) >> 1


def first_ngrams(size: int, percent: int) -> int:
    """How many n-grams of a set, rarest first, are sure to hold one that a set alike by ``percent`` shares:
    one more than that set can lack. The rarest shared n-gram is among those of both sets."""
    return size - -(-size * percent // 100) + 1


@lru_cache
def size_levels(percent: int) -> list[int]:
    """Sizes at which levels begin; two sets alike by ``percent`` are in one level or in neighbouring ones."""
    borders = [1]
    while borders[-1] < 1 << 40:
        borders.append(borders[-1] * 100 // percent + 1)
    return borders


def keys_of(first: np.ndarray, size: int, percent: int) -> np.ndarray:
    """The first n-grams with the set's level of size and with the next, so that sets of other sizes,
    which can't be alike, don't meet."""
    level = bisect_right(size_levels(percent), size) if percent < 100 else size
    return np.concatenate([_mixed(first ^ np.uint64(k << 32)) for k in (level, level + 1)]).view(np.int64)


def _packed(grams: np.ndarray) -> bytes:
    """Sorted n-grams as differences, bytes of equal weight side by side, which compresses well."""
    steps = np.diff(grams, prepend=np.uint64(0))
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).reshape(-1).view(np.uint64), dtype=np.uint64)


def _counts(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint32)


def _packets(docs: DataFrame) -> DataFrame:
    """``packet, texts``: the texts, many in a row."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def row() -> pa.RecordBatch:
            texts = zstandard.compress(json.dumps(held, ensure_ascii=False).encode(), 1)
            return pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().int >> 65], pa.int64()), pa.array([texts], pa.binary())], names=["packet", "texts"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.append(text)
                size += len(text)
                if size >= PACKET_CHARACTERS:
                    yield row()
                    held, size = [], 0
        if held:
            yield row()

    # Kept, as a second evaluation would name and fill the packets differently.
    return materialize(docs.select("text").mapInArrow(pack, "packet long, texts binary"))


def ranked_sets(docs: DataFrame, n: int, percent: int, n_grams: int) -> DataFrame:
    """``set_id, packet, size, first, grams`` of the sets that can have a set alike.

    ``grams`` has the n-grams by the number of documents that have them, rarest first; ``first`` those of
    the first few that several documents have. Each packet of texts asks for the counts of its n-grams,
    which are dealt out by their hashes, and gets them back in the order in which it asked. ``n_grams``,
    about how many there are, only sets into how many parts they are dealt. A set can come from several packets.
    """
    packets = _packets(docs)
    parts = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_grams // COUNTED + 1)
    borders = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packet, texts in zip(*(c.to_pylist() for c in batch.columns)):
                grams = np.concatenate([np.zeros(0, np.uint64), *ngram_sets(json.loads(zstandard.decompress(texts)), n)])
                grams, docs = np.unique(grams, return_counts=True)
                cuts = np.searchsorted(grams, borders)
                asked = [(k, _packed(g), zstandard.compress(d.astype(np.uint32).tobytes(), 1))
                         for k, (g, d) in enumerate(zip(np.split(grams, cuts), np.split(docs, cuts))) if len(g)]
                part, grams, docs = zip(*asked) if asked else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array([packet] * len(part), pa.int64()), pa.array(part, pa.int32()), pa.array(grams, pa.binary()),
                                                  pa.array(docs, pa.binary())], names=["packet", "part", "grams", "counts"])

    def count(group: pa.Table) -> pa.Table:
        asked = [_unpacked(x) for x in group.column("grams").to_pylist()]
        _, kind = np.unique(np.concatenate(asked), return_inverse=True)
        total = np.bincount(kind, np.concatenate([_counts(x) for x in group.column("counts").to_pylist()]))
        total = np.minimum(total, (1 << 32) - 1).astype(np.uint32)[kind]
        answers = [zstandard.compress(x.tobytes(), 1) for x in np.split(total, np.cumsum([len(x) for x in asked])[:-1])]
        return pa.table([group.column("packet"), group.column("part"), pa.array(answers, pa.binary())], names=["packet", "part", "counts"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packet, texts, answers in zip(*(c.to_pylist() for c in batch.columns)):
                sets = {set_id(g): g for g in ngram_sets(json.loads(zstandard.decompress(texts)), n) if len(g)}
                # Sets left out here are equal to others, so these have all n-grams that were asked for.
                _, at = np.unique(np.concatenate(list(sets.values())), return_inverse=True)
                counts = np.concatenate([_counts(x["counts"]) for x in sorted(answers, key=lambda x: x["part"])])[at]
                made = []
                for (name, grams), own in zip(sets.items(), np.split(counts, np.cumsum([len(g) for g in sets.values()])[:-1])):
                    most, alone = first_ngrams(len(grams), percent), int(np.count_nonzero(own == 1))
                    if alone < most:
                        grams = grams[np.argsort(own, kind="stable")]
                        made.append((name, packet, len(grams), grams[alone:most].tobytes(), grams.tobytes()))
                columns = zip(*made) if made else ((),) * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                                                 names=["set_id", "packet", "size", "first", "grams"])

    answers = (packets.mapInArrow(ask, "packet long, part int, grams binary, counts binary").groupBy("part")
               .applyInArrow(count, "packet long, part int, counts binary").groupBy("packet").agg(F.collect_list(F.struct("part", "counts")).alias("answers")))
    folder = scratch_path(docs.sparkSession, "ranked")
    (packets.join(answers, "packet").select("packet", "texts", "answers")
     .mapInArrow(rank, "set_id long, packet long, size long, first binary, grams binary").write.parquet(folder))
    return docs.sparkSession.read.parquet(folder)


class Groups:
    """Disjoint sets of numbers."""

    def __init__(self, n: int):
        self._up = list(range(n))

    def root(self, x: int) -> int:
        while self._up[x] != x:
            self._up[x] = self._up[self._up[x]]
            x = self._up[x]
        return x

    def join(self, x: int, y: int) -> None:
        x, y = self.root(x), self.root(y)
        self._up[max(x, y)] = min(x, y)


class Node:
    """A run of n-grams shared by all sets below; ``ends`` are those that end with it."""

    __slots__ = ("run", "below", "ends", "least", "most", "one", "mixed")

    def __init__(self, run: np.ndarray, size: int, one: int):
        self.run, self.below, self.ends = run, {}, []
        self.least = self.most = size
        self.one, self.mixed = one, False


class PrefixTree:
    """Sets of n-grams by their common beginnings; joins each new set with those alike."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent, self.groups = sets, percent, Groups(len(sets))
        self._top = Node(np.zeros(0, np.uint64), 1 << 60, 0)
        self._top.most, self._top.mixed = 0, True

    def alike(self, overlap: int, a: int, b: int) -> bool:
        return overlap * (100 + self.percent) >= self.percent * (a + b)

    def add(self, number: int) -> None:
        grams = self.sets[number]
        self._search(number, grams)
        self._insert(number, grams)

    def _search(self, number: int, grams: np.ndarray) -> None:
        """Join ``number`` with every group that has a set alike; branches of its own group are skipped."""
        size, open_ = len(grams), [(self._top, 0, 0, 0)]
        while open_:
            node, depth, passed, overlap = open_.pop()
            if not node.mixed and self.groups.root(node.one) == self.groups.root(number):
                continue
            if len(node.run):
                at = np.searchsorted(grams, node.run)
                overlap += int(np.count_nonzero(grams[np.minimum(at, size - 1)] == node.run))
                passed = int(np.searchsorted(grams, node.run[-1], "right"))
                depth += len(node.run)
            if not self.alike(overlap + min(size - passed, node.most - depth), size, node.least):
                continue
            if node.ends and self.alike(overlap, size, depth):
                self.groups.join(number, node.ends[0])
            open_ += [(child, depth, passed, overlap) for child in node.below.values()]

    def _insert(self, number: int, grams: np.ndarray) -> None:
        node, at = self._top, 0
        while True:
            node.least, node.most = min(node.least, len(grams)), max(node.most, len(grams))
            node.mixed = node.mixed or self.groups.root(node.one) != self.groups.root(number)
            if at == len(grams):
                node.ends.append(number)
                return
            first = int(grams[at])
            if (child := node.below.get(first)) is None:
                child = node.below[first] = Node(grams[at:], len(grams), number)
                child.ends.append(number)
                return
            same = min(len(child.run), len(grams) - at)
            differ = np.flatnonzero(child.run[:same] != grams[at:at + same])
            same = int(differ[0]) if len(differ) else same
            if same < len(child.run):
                fork = Node(child.run[:same], child.least, child.one)
                fork.most, fork.mixed = child.most, child.mixed
                child.run = child.run[same:]
                fork.below[int(child.run[0])] = child
                node.below[first] = child = fork
            node, at = child, at + same


def joined(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the first one that it is linked to, directly or through others."""
    tree = PrefixTree(sets, percent)
    for number in sorted(range(len(sets)), key=lambda k: len(sets[k])):
        tree.add(number)
    return [tree.groups.root(k) for k in range(len(sets))]


def set_table(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id, n_shingles, set_id`` of every row."""
    def on_slice(part: pa.RecordBatch) -> pa.RecordBatch:
        made = [(len(g), set_id(g)) for g in ngram_sets(part.column(1).to_pylist(), n)]
        size, ids = zip(*made) if made else ((), ())
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(size, pa.int64()), pa.array(ids, pa.int64())],
                                          names=["doc_id", "n_shingles", "set_id"])

    return map_texts(docs, "doc_id long, n_shingles long, set_id long", lambda: on_slice)


def _keys(part: pa.RecordBatch, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of each set of ``set_id, size, first``, and the set that each is from."""
    ids, sizes, first = (c.to_pylist() for c in part.columns)
    keys = [keys_of(np.frombuffer(f, np.uint64), size, percent) for size, f in zip(sizes, first)]
    return np.concatenate([*keys, np.zeros(0, np.int64)]), np.repeat(np.array(ids, np.int64), [len(k) for k in keys])


def shared_ngrams(ranked: DataFrame, percent: int) -> DataFrame:
    """``a, b`` links that connect all sets with a first n-gram in common.

    A slice reports each n-gram once, with links among its own sets beside it, so an n-gram that many
    copies share stays small in the shuffle.
    """
    def on_slice(part: pa.RecordBatch) -> pa.RecordBatch:
        key, owner = _keys(part, percent)
        order = np.lexsort((owner, key))
        key, owner = key[order], owner[order]
        first = np.append(True, key[1:] != key[:-1])[:len(key)]
        least = owner[first][np.cumsum(first) - 1] if len(key) else owner
        pairs = np.unique(np.stack([owner, least], 1)[owner != least], axis=0)
        own_key = _mixed(pairs[:, 0].view(np.uint64) ^ _mixed(pairs[:, 1].view(np.uint64))).view(np.int64) if len(pairs) else pairs[:, 0]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (
            (key[first], own_key), (owner[first], pairs[:, 0].copy()), (owner[first], pairs[:, 1].copy()))], names=["key", "a", "b"])

    rows = map_texts(ranked.select("set_id", "size", "first"), "key long, a long, b long", lambda: on_slice, "first")
    least = rows.selectExpr("key", "a", "b", "min(b) over (partition by key) as least")
    return least.selectExpr("a", "if(a = b, least, b) as b").filter("a <> b").distinct()


def sharing_groups(ranked: DataFrame, percent: int) -> DataFrame:
    """``set_id, cluster``: for each first n-gram all sets that have it, named by the smallest; those named alike are one group."""
    def on_slice(part: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in _keys(part, percent)], names=["key", "set_id"])

    keys = map_texts(ranked.select("set_id", "size", "first"), "key long, set_id long", lambda: on_slice, "first")
    least = keys.groupBy("key").agg(F.min("set_id").alias("cluster"), F.max("set_id").alias("most")).filter("cluster < most")
    return keys.join(least, "key").select("set_id", "cluster").distinct()


def _join_blocks(members: DataFrame, percent: int) -> DataFrame:
    """``a, b, cluster, n_blocks, block``: each set of a block with the first one that it is linked to."""
    def join(group: pa.Table) -> pa.Table:
        group = group.sort_by("set_id")
        ids = group.column("set_id").to_pylist()
        roots = joined([np.sort(np.frombuffer(g, np.uint64)) for g in group.column("grams").to_pylist()], percent)
        return group.select(["set_id", "cluster", "n_blocks", "block"]).append_column("b", pa.array([ids[r] for r in roots], pa.int64()))

    return members.groupBy("cluster", "block").applyInArrow(
        join, "set_id long, cluster long, n_blocks long, block long, b long").withColumnRenamed("set_id", "a")


def similar_sets(docs: DataFrame, n: int, percent: int, n_grams: int, block_sets: int = BLOCK_SETS) -> DataFrame:
    """``a, b`` links that join exactly the sets alike, directly or through others."""
    ranked = ranked_sets(docs, n, percent, n_grams)
    one = ranked.groupBy("set_id").agg(F.min("packet").alias("packet"))
    grams = ranked.join(one, ["set_id", "packet"]).select("set_id", "grams")

    def join(rows: DataFrame) -> DataFrame:
        return materialize(_join_blocks(rows.join(grams, "set_id").select("set_id", "cluster", "n_blocks", "block", "grams"), percent))

    groups, links = components(shared_ngrams(ranked, percent)).toDF("set_id", "cluster"), None
    for last in (False, True):
        groups = materialize(groups)
        sizes = groups.groupBy("cluster").agg(F.expr(f"(count(*) - 1) div {block_sets} + 1").alias("n_blocks"))
        members = groups.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("set_id"), "n_blocks"))
        # In a group of several blocks, its smallest set goes to all of them and ties most of them together.
        found = join(members.withColumn("block", F.explode(F.when((F.col("n_blocks") > 1) & (F.col("set_id") == F.col("cluster")), F.expr("sequence(0L, n_blocks - 1)"))
                                                           .otherwise(F.array("block")))))
        links = found if links is None else links.unionByName(found)
        # Only sets not linked to that one can have links into other blocks that are still unknown.
        open_ = materialize(found.filter("n_blocks > 1 and b <> cluster").select(F.col("a").alias("set_id"), "cluster", "n_blocks", "block"))
        if open_.isEmpty():
            break
        # They visit the other blocks, as many at once as a block has sets. Where that would be often, smaller groups come first.
        visits = open_.groupBy("cluster").agg(F.expr(f"(count(*) - 1) div {block_sets} + 1").alias("turns"))
        now = visits if last else visits.filter("turns = 1")
        turn = F.pmod(F.xxhash64("set_id", F.lit(1)), "turns")
        hosts = members.join(now, "cluster").withColumn("turn", F.explode(F.expr("sequence(0L, turns - 1)")))
        guests = (open_.withColumnRenamed("block", "own").join(now, "cluster").withColumn("turn", turn)
                  .withColumn("block", F.explode(F.expr("sequence(0L, n_blocks - 1)"))).filter("block <> own"))
        kept = ["set_id", "cluster", "n_blocks", "block", "turns", "turn"]
        both = hosts.select(kept).unionByName(guests.select(kept)).withColumn("block", F.expr("block * turns + turn"))
        links = links.unionByName(join(both))
        later = visits.filter("turns > 1")
        if last or later.isEmpty():
            break
        left = open_.join(later, "cluster").select("set_id")
        groups = sharing_groups(ranked.join(groups.join(later, "cluster").select("set_id"), "set_id", "left_semi"), percent)
        groups = groups.join(groups.join(left, "set_id", "left_semi").select("cluster").distinct(), "cluster", "left_semi").select("set_id", "cluster")
    return links.filter("a <> b").select("a", "b")


def _groups(docs: DataFrame, words: int, percent: int, id_column: str, text_column: str, block_sets: int = BLOCK_SETS) -> DataFrame:
    """``doc_id, n_shingles, set_id, component_id, first_set`` of every row: the smallest id of its component
    and a set that has it. Rows without words have neither."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).alias("text"))
    sets = materialize(set_table(rows, words))
    n_grams = sets.agg(F.sum("n_shingles")).first()[0] or 0
    groups = components(similar_sets(rows, words, percent, n_grams, block_sets))
    names = (sets.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
             .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    first = names.groupBy("component").agg(F.min(F.struct(F.col("least").isNull().alias("unnamed"), "least", "set_id")).alias("first"))
    named = names.join(first, "component").select("set_id", F.col("first.least").alias("component_id"), F.col("first.set_id").alias("first_set"))
    return sets.join(named, "set_id", "left").select("doc_id", "n_shingles", "set_id", "component_id", "first_set")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text",
                      block_sets: int = BLOCK_SETS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    Documents are linked when their sets of ``words``-word n-grams have a Jaccard similarity of
    ``percent`` or more; the component is the smallest id reachable by links, or the own one. Texts of
    fewer words are one n-gram. Texts without words, and NULL, have an empty set and no link. Rows with a
    NULL id have links but no part in naming; a component of such rows alone is NULL. Other columns are
    ignored whatever their names.
    """
    return _groups(docs, words, percent, id_column, text_column, block_sets).select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each group of linked documents, all columns as they are: one with the smallest id.

    Rows are told apart by id and text, as ids can repeat or be NULL. Texts without words all stay.
    """
    rows = materialize(_groups(docs, words, percent, id_column, text_column).filter("n_shingles > 0")
                       .withColumn("stays", F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("set_id") == F.col("first_set"))))
    at, own = docs.columns.index(text_column), f"set_{uuid.uuid4().hex}"

    def with_set(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            for part in slices(batch.rename_columns([str(k) for k in range(len(names))]), str(at)):
                ids = [set_id(g) for g in ngram_sets([x or "" for x in part.column(at).to_pylist()], words)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.int64())], names=[*names, own])

    marked = docs.mapInArrow(with_set, StructType([*docs.schema.fields, StructField(own, LongType())]))
    others = rows.filter("not stays").select(F.col("doc_id").alias(f"{own}_id"), F.col("set_id").alias(f"{own}_set")).distinct()
    kept = marked.join(others, F.col(f"`{id_column}`").cast("long").eqNullSafe(F.col(f"{own}_id")) & (F.col(own) == F.col(f"{own}_set")), "left_anti")
    # Several rows can have both the id and the set that stay.
    again = materialize(rows.filter("stays").groupBy(F.col("set_id").alias(own)).count().filter("count > 1").select(own))
    if not again.isEmpty():
        kept = kept.join(again, own, "left_anti").unionByName(kept.join(again, own, "left_semi").dropDuplicates([own]))
    return kept.select(*(F.col(f"`{c}`") for c in docs.columns))
