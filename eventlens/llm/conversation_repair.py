"""Repair of damaged conversations by weighted interval parsing.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. The cheapest edits that lead there are found with a grammar in Chomsky normal form. Its
symbol ``(p, q)`` stands for turns that lead from ``p`` to ``q``, two of the places between turns, and its
rules are ``(p, q) -> (p, r) (r, q)``. Single turns are kept, given another role or deleted, with insertions
allowed on both sides; longer spans are put together from shorter ones.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import ship_package

#: Places: before the first turn, after the system's, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn of a role, named by its initial, leads from each place.
LEADS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ENDS = (START, ASSISTANT)
#: The role that a new or renamed turn has at each place.
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns that one chart covers. Charts of longer stretches are joined at their ends.
SPAN = 8
#: From any place, what another place allows next costs at most one insertion and one deletion more.
DETOUR = INSERT + DELETE
BLANKS = " \t\n\v\f\r"

#: The cheapest way between two places: cost, and the initials of its edits. Ties go to the smaller initials;
#: as equal costs over the same turns mean equally many initials, joining two spans keeps that order.
Cell = dict[tuple[int, int], tuple[int, str]]


def _better(cell: Cell, symbol: tuple[int, int], way: tuple[int, str]) -> None:
    if symbol not in cell or way < cell[symbol]:
        cell[symbol] = way


def _join(cell: Cell, left: Cell, right: Cell) -> None:
    for (p, r), (cost, audit) in left.items():
        for (start, q), (more, further) in right.items():
            if r == start:
                _better(cell, (p, q), (cost + more, audit + further))


def insertions() -> Cell:
    """The closure of insertions: no turn, one, or two between any two places they can lead to."""
    cell: Cell = {(p, p): (0, "") for p in range(4)}
    for _ in range(2):
        for (p, r), (cost, audit) in list(cell.items()):
            _better(cell, (p, LEADS[r, NEXT_ROLE[r][0]]), (cost + INSERT, audit + "I"))
    return cell


@lru_cache(maxsize=64)
def single(kind: str) -> Cell:
    """One turn of a ``turn_kind``, with insertions around it."""
    turn: Cell = {}
    extra = TRUNCATED * kind.isupper()
    for p in range(4):
        _better(turn, (p, p), (DELETE, "D"))
        if kind != "d":
            _better(turn, (p, LEADS[p, NEXT_ROLE[p][0]]), (RENAME + extra, "R"))
            if (p, kind.lower()) in LEADS:
                _better(turn, (p, LEADS[p, kind.lower()]), (extra, "K"))
    around, left = {}, {}
    _join(left, insertions(), turn)
    _join(around, left, insertions())
    return around


@lru_cache(maxsize=1 << 14)
def parse(kinds: str) -> Cell:
    """The chart's top cell for a few turns: every span from all of its splits, shorter spans first."""
    chart = {(at, at + 1): single(kind) for at, kind in enumerate(kinds)}
    for size in range(2, len(kinds) + 1):
        for start in range(len(kinds) - size + 1):
            cell = chart[start, start + size] = {}
            for split in range(start + 1, start + size):
                _join(cell, chart[start, split], chart[split, start + size])
    return chart[0, len(kinds)]


def turn_kind(role: str, fault: str) -> str:
    """``d`` for turns that must go, else the role's initial (``x`` if no turn may have it), upper-case if truncated."""
    if fault in ("blank", "duplicate"):
        return "d"
    initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
    return initial.upper() if fault == "truncated" else initial


def turn_fault(text: str, repeated: bool) -> str:
    """The first fault that applies, or an empty string."""
    shown = text.rstrip(BLANKS)
    return "blank" if not shown else "duplicate" if repeated else "truncated" if shown[-1] not in ".!?" else ""


def lines(turns: list[tuple[str, str]], audit: str, place: int) -> Iterator[str]:
    """The repaired turns as ``role:text``, from an audit that starts at ``place``."""
    rest = iter(turns)
    for edit in audit:
        role, text = (NEXT_ROLE[place], "") if edit == "I" else next(rest)
        if edit != "D":
            role = role if edit == "K" else NEXT_ROLE[place]
            place = LEADS[place, role[0]]
            yield f"{role}:{text}"


def report(turns: Iterable[tuple[int | None, str, str, bool]]) -> tuple:
    """Faults, cost, audit and digest of one conversation, from its ``turn, role, text, repeated`` in order.

    Texts are held for one chart at a time. Of the ways so far, one for each place is followed, with the
    digest of its text, as long as it can still become the cheapest.
    """
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    illegal, numbers, first, last, before = 0, 0, None, None, None
    settled: list[str] = []
    ways = {START: (0, "", hashlib.sha256())}
    for some in batched(turns, SPAN):
        kinds = ""
        for turn, role, text, repeated in some:
            fault = turn_fault(text, repeated)
            if fault:
                faults[fault] += 1
            kinds += turn_kind(role, fault)
            illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
        reached: dict[int, tuple[int, str, int, str]] = {}
        for (p, q), (more, further) in parse(kinds).items():
            if p in ways:
                way = (ways[p][0] + more, ways[p][1] + further, p, further)
                reached[q] = min(reached.get(q, way), way)
        least = min(way[0] for way in reached.values())
        reached = {q: way for q, way in reached.items() if way[0] <= least + DETOUR}
        shared = len(os.path.commonprefix([audit for _, audit, _, _ in reached.values()]))
        settled.append(next(iter(reached.values()))[1][:shared])
        following = {}
        for q, (cost, audit, p, further) in reached.items():
            digest = ways[p][2].copy()
            for at, line in enumerate(lines([(role, text) for _, role, text, _ in some], further, p)):
                digest.update(("\n" * (at > 0 or p != START) + line).encode())
            following[q] = (cost, audit[shared:], digest)
        ways = following
    cost, audit, digest = min((ways[q] for q in ENDS if q in ways), key=itemgetter(0, 1))
    gaps = last - first + 1 - numbers if numbers else 0
    return gaps, *faults.values(), illegal, cost, "".join(settled) + audit, digest.hexdigest()


_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256`` per conversation.

    ``turns`` has ``conv_id, turn, role, text``, ordered by ``turn`` (NULL first), then role and text; NULL
    roles and texts count as one space. Each turn counts for its first fault: blank; duplicate, when role
    and text came earlier; truncated, when it ends without a mark. ``gaps`` counts the missing turn numbers
    and ``illegal`` the neighbours whose roles can't follow each other. ``audit`` has the initials of the
    cheapest edits (keep, rerole, delete, insert).

    Ids of ``conversations`` without turns get zeros and empty texts. A NULL ``conv_id`` is one conversation;
    other columns are ignored; an empty table gives no row. A conversation is read as a stream, so its length
    isn't bound by memory; its messages are compared by key, in many tasks.
    """
    ship_package(turns.sparkSession)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy(F.asc_nulls_first("turn"))
    rows = rows.withColumn("nth", F.row_number().over(same)).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "nth")
    kind = rows.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def each() -> Iterator[tuple]:
            nonlocal schema
            for batch in batches:
                schema = schema or batch.schema
                yield from zip(*(column.to_pylist() for column in batch.columns))

        found = ((conv_id, *report((turn, role, text, nth > 1) for _, turn, role, text, nth in own)) for conv_id, own in groupby(each(), itemgetter(0)))
        for some in batched(found, 500):
            columns = list(zip(*some))
            kinds = [schema.field(0).type, *[pa.int64()] * len(_COLUMNS), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["conv_id", *_COLUMNS, "audit", "repaired_sha256"])

    found = rows.mapInArrow(run, f"conv_id {kind}, {', '.join(f'{c} long' for c in _COLUMNS)}, audit string, repaired_sha256 string")
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    return ids.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"), *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in _COLUMNS),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
