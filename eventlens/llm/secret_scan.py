"""Secrets in text, found by one automaton for all rules.

Subset construction makes the rules' patterns deterministic, their product runs them together, minimisation
merges equal states, and what remains is one array of transitions over classes of bytes. Most text is read
once, by that array alone, many stretches at a time. Only stretches in which some rule is met are read again,
by the automata of the single rules, to tell where its matches start and end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.batches import map_texts, text_or_empty

#: Bytes after which a stretch ends at the next byte that no match can hold.
STRETCH = 64
#: With fewer stretches left, they are read one by one.
FEW = 24
MATCHES, KEPT = 1, 2


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds matches, the leftmost and then the longest, which don't overlap; those are kept that ``kept`` matches
    as a whole. Patterns are regular expressions for bytes, without anchors, look-around or references."""

    kind: str
    pattern: str
    kept: str


_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""
RULES = (
    Rule("assign", _ASSIGNED + "+", _ASSIGNED + "{6,}"),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]+", "[0-9a-f]{24,}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


@dataclass
class Machine:
    """States of a nondeterministic automaton: the bytes that lead on and where to, steps that need no byte, and marks."""

    reads: list[tuple[frozenset[int], int] | None] = field(default_factory=list)
    free: list[list[int]] = field(default_factory=list)
    marks: list[int] = field(default_factory=list)

    def state(self, free: Sequence[int] = (), reads: tuple[frozenset[int], int] | None = None, mark: int = 0) -> int:
        self.reads.append(reads)
        self.free.append(list(free))
        self.marks.append(mark)
        return len(self.reads) - 1

    def add(self, pattern: str, mark: int) -> int:
        """The start of ``pattern``, whose end has ``mark``."""
        return self._sequence(_parser.parse(pattern.encode()), self.state(mark=mark), False)

    def _sequence(self, parts, then: int, any_case: bool) -> int:
        for kind, value in reversed(list(parts)):
            then = self._part(kind, value, then, any_case)
        return then

    def _part(self, kind, value, then: int, any_case: bool) -> int:
        if kind is op.SUBPATTERN:
            return self._sequence(value[3], then, any_case or bool(value[1] & re.IGNORECASE))
        if kind is op.BRANCH:
            return self.state([self._sequence(way, then, any_case) for way in value[1]])
        if kind is op.MAX_REPEAT:
            least, most, parts = value
            after = then
            if most is op.MAXREPEAT:
                then = self.state([after])
                self.free[then].append(self._sequence(parts, then, any_case))
            else:
                for _ in range(most - least):
                    then = self.state([self._sequence(parts, then, any_case), after])
            for _ in range(least):
                then = self._sequence(parts, then, any_case)
            return then
        chars = self._bytes([(kind, value)] if kind is not op.IN else value)
        if any_case:
            chars = {ord(c) for b in chars for c in (chr(b).lower(), chr(b).upper()) if b < 128} | chars
        return self.state(reads=(frozenset(chars), then))

    @staticmethod
    def _bytes(parts) -> set[int]:
        chars: set[int] = set()
        for kind, value in parts:
            if kind is op.LITERAL:
                chars.add(value)
            elif kind is op.RANGE:
                chars.update(range(value[0], value[1] + 1))
            elif kind is not op.NEGATE:
                raise ValueError(f"patterns can't use {kind}")
        return set(range(256)) - chars if parts[0][0] is op.NEGATE else chars

    def near(self, states: Sequence[int]) -> frozenset[int]:
        """The states reached without a byte that read one or have a mark."""
        seen, left = set(), list(states)
        while left:
            if (state := left.pop()) not in seen:
                seen.add(state)
                left += self.free[state]
        return frozenset(s for s in seen if self.reads[s] or self.marks[s])


@dataclass
class Automaton:
    """``table[state, classes[byte]]`` is the next state. State 0 is the start; ``marks`` are what a state has met."""

    classes: np.ndarray
    table: np.ndarray
    marks: np.ndarray


def compile_patterns(patterns: Sequence[tuple[str, int]], search: bool = False) -> Automaton:
    """A minimal automaton for ``(pattern, mark)``, by subset construction. With ``search``, a match may start anywhere."""
    machine = Machine()
    start = machine.near([machine.add(pattern, mark) for pattern, mark in patterns])
    classes, samples = _classes(np.array([[b in reads[0] for reads in machine.reads if reads] for b in range(256)]))
    near = [machine.near([reads[1]]) if reads else frozenset() for reads in machine.reads]
    found, table = {start: 0}, []
    for states in (order := [start]):
        table.append([])
        for byte in samples:
            following = frozenset(start if search else ()).union(*(near[s] for s in states if machine.reads[s] and byte in machine.reads[s][0]))
            if following not in found:
                found[following] = len(found)
                order.append(following)
            table[-1].append(found[following])
    marks = [sum({machine.marks[s] for s in states}) for states in order]
    return minimal(Automaton(classes, np.array(table), np.array(marks)))


def _classes(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each byte, equal where rows of ``kinds`` are, and a byte of each class."""
    _, samples, classes = np.unique(kinds, axis=0, return_index=True, return_inverse=True)
    return classes.astype(np.uint8), samples


def minimal(automaton: Automaton) -> Automaton:
    """Merge the states that no bytes tell apart: groups are split while one byte leads some of their states elsewhere."""
    table, groups = automaton.table, np.unique(automaton.marks, return_inverse=True)[1]
    weights = np.random.default_rng(1).integers(1, 1 << 62, table.shape[1] + 1)
    while True:
        mixed = groups * weights[0] + groups[table] @ weights[1:]
        _, first, finer = np.unique(mixed, return_index=True, return_inverse=True)
        if len(first) == groups.max() + 1:
            break
        groups = finer
    if (finer[table] != finer[table[first[finer]]]).any():
        raise ArithmeticError("two groups of states got one number")
    # Numbered by first appearance, so that the start stays 0.
    rank, kept = np.argsort(np.argsort(first)), np.sort(first)
    return Automaton(automaton.classes, rank[finer[table[kept]]].astype(np.int32), automaton.marks[kept])


def combine(automata: Sequence[Automaton]) -> Automaton:
    """One minimal automaton that runs all of them at once. Where one has met ``KEPT``, it stays in a last state."""
    classes, samples = _classes(np.stack([a.classes for a in automata], 1))
    sizes = [len(a.table) for a in automata]
    last = int(np.prod(sizes))

    def step(states: np.ndarray) -> np.ndarray:
        places = np.unravel_index(np.minimum(states, last - 1), sizes)
        after = [a.table[place][:, a.classes[samples]] for a, place in zip(automata, places)]
        met = np.any([a.marks[place] & KEPT for a, place in zip(automata, after)], 0) | (states == last)[:, None]
        return np.where(met, last, np.ravel_multi_index(after, sizes))

    found = new = np.array([0])
    while len(new):
        new = np.setdiff1d(step(new), found)
        found = np.union1d(found, new)
    return minimal(Automaton(classes, np.searchsorted(found, step(found)), np.where(found == last, KEPT, 0)))


class Scanner:
    """Finds the matches of all rules in texts."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self.rules = rules
        self._all = combine([compile_patterns([(r.pattern, 0), (r.kept, KEPT)], search=True) for r in rules])
        width = self._all.table.shape[1]
        self._next = (self._all.table * width).astype(np.int32).ravel()
        self._hits = np.flatnonzero(self._all.marks & KEPT) * width
        others = np.flatnonzero(self._all.marks & KEPT == 0)
        #: Bytes that end every match.
        self._ends = (self._all.table[others] == 0).all(0)[self._all.classes]
        self._single = []
        for rule in rules:
            own = compile_patterns([(rule.pattern, MATCHES), (rule.kept, KEPT)], search=False)
            # The state from which no mark can be reached leads only to itself.
            dead = next(k for k, row in enumerate(own.table) if (row == k).all() and not own.marks[k])
            self._single.append((own.table[:, own.classes].tolist(), own.marks.tolist(), dead))

    def stretches(self, data: np.ndarray, starts: np.ndarray) -> list[tuple[int, int]]:
        """Where in ``data``, whose texts begin at ``starts``, some rule is met; no match crosses their ends."""
        ends = np.flatnonzero(self._ends[data])
        ends = ends[np.flatnonzero(np.diff(ends // STRETCH, prepend=-1))] + 1
        cuts = np.unique(np.concatenate([ends, starts, [0, len(data)]]))
        first, size = cuts[:-1], np.diff(cuts)
        longest = np.argsort(-size, kind="stable")
        first, size = first[longest], size[longest]
        read, at, state = self._all.classes[data], first.copy(), np.zeros(len(first), np.int32)
        # How many stretches are longer than each number of bytes.
        longer = len(size) - np.cumsum(np.bincount(size, minlength=1)) if len(size) else size
        step = 0
        for step, left in enumerate(longer):
            if left < FEW:
                break
            state[:left] = self._next[state[:left] + read[at[:left]]]
            at[:left] += 1
        following = memoryview(self._next)
        for k in range(longer[step] if len(size) else 0):
            now = int(state[k])
            for kind in read[first[k] + step:first[k] + size[k]].tobytes():
                now = following[now + kind]
            state[k] = now
        met = np.flatnonzero(np.isin(state, self._hits))
        return sorted(zip(first[met].tolist(), (first + size)[met].tolist()))

    def matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """``start, end, rule`` of the matches that are kept."""
        for number, (table, marks, dead) in enumerate(self._single):
            at = 0
            while at < len(data):
                state, end, mark = 0, 0, 0
                for place in range(at, len(data)):
                    state = table[state][data[place]]
                    if state == dead:
                        break
                    if marks[state] & MATCHES:
                        end, mark = place + 1, marks[state]
                if mark & KEPT:
                    yield at, end, number
                at = end or at + 1

    def scan(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """``start, end, rule`` of each text's matches, in characters, ordered by start and rule."""
        texts = texts.cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        places: dict[int, np.ndarray] = {}
        for start, end in self.stretches(data, bounds[:-1][bounds[:-1] < len(data)]):
            row = int(np.searchsorted(bounds, start, "right")) - 1
            if row not in places:  # characters before each byte of the text
                places = {row: np.append(0, np.cumsum(data[bounds[row]:bounds[row + 1]] & 0xC0 != 0x80))}
            shift = start - bounds[row]
            found[row] += [(int(places[row][shift + a]), int(places[row][shift + b]), rule) for a, b, rule in self.matches(data[start:end].tobytes())]
        return [sorted(own, key=lambda span: (span[0], span[2])) for own in found]


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, secrets`` for every row: ``kind, start, end`` of each match, in characters, end exclusive.

    They are ordered by start, then by the order of ``rules``. NULL and empty texts have none; repeated rows
    get the same answer; other columns are ignored. Rows stay where they are: there is no shuffle.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(Scanner(rules))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def step():
        def on_slice(part: pa.RecordBatch) -> pa.RecordBatch:
            found = [[{"kind": rules[rule].kind, "start": a, "end": b} for a, b, rule in own] for own in scanner.value.scan(part.column(1))]
            return pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(span))], names=["doc_id", "secrets"])

        return on_slice

    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")),
                     f"doc_id {kind}, secrets array<struct<kind: string, start: long, end: long>>", step)
