"""Keyed rules: per-key state machines replayed in event-time order.

A rule sees one key's rows in ``(ts, seq)`` order and emits output rows; its state is reset between
keys. In batch the rows are hash-partitioned by key, sorted inside each partition and streamed
through ``mapInPandas`` Arrow batch by Arrow batch, with the rule's state carried across batch
boundaries, so memory per task stays bounded however many rows a key has. The same rule classes
drive the streaming forms (``eventlens.streaming``), which buffer rows until the watermark makes
their order final.

Times inside rules are integer epoch microseconds (columns ending in ``_us``); callers convert them
back with ``timestamp_micros``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from eventlens.operators.segments import segment_by_gap
from eventlens.session import ship_package

__all__ = ["Rule", "replay_by_key", "segment_by_gap"]


class Rule:
    """One key's state machine. Subclasses implement ``on_row`` and ``on_end``.

    Streaming replay also calls ``on_time(t_us)`` once every row before ``t_us`` has been seen and
    no later row can come before it; ``next_deadline()`` says when ``on_time`` would next change
    something, and ``idle()`` says the state can be dropped.
    """

    def __init__(self, key: tuple):
        self.key = key

    def on_row(self, row) -> list[tuple]:
        raise NotImplementedError

    def on_end(self) -> list[tuple]:
        return []

    def on_time(self, t_us: int) -> list[tuple]:
        return []

    def next_deadline(self) -> int | None:
        return None

    def idle(self) -> bool:
        return True


def frame_of(rows: Sequence[tuple], names: Sequence[str]) -> pd.DataFrame:
    """Rows as a frame of Python objects, so that integers beside NULLs don't turn into floats."""
    return pd.DataFrame({name: pd.Series(values, dtype=object) for name, values in zip(names, zip(*rows))}, columns=list(names))


def _scan_partition(batches: Iterator[pd.DataFrame], keys: Sequence[str], make_rule: Callable[[tuple], Rule],
                    names: list[str], rule_key_len: int | None = None) -> Iterator[pd.DataFrame]:
    rule: Rule | None = None
    current = None
    for pdf in batches:
        out: list[tuple] = []
        key_pos = [pdf.columns.get_loc(k) for k in keys]
        for row in pdf.itertuples(index=False, name="Row"):
            key = tuple(row[i] for i in key_pos)
            if key != current:
                if rule is not None:
                    out.extend(rule.on_end())
                rule, current = make_rule(key[:rule_key_len]), key
            out.extend(rule.on_row(row))
        if out:
            yield frame_of(out, names)
    if rule is not None:
        tail = rule.on_end()
        if tail:
            yield frame_of(tail, names)


def replay_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], make_rule: Callable[[tuple], Rule],
                  schema: StructType, partitions: int | None = None, split_by: Sequence[str] = ()) -> DataFrame:
    """Run ``make_rule(key)`` over each key's rows in ``order`` and return the emitted rows.

    ``split_by`` names extra columns (such as a ``segment_by_gap`` id) that cut a key's rows into
    pieces replayed separately, each with a fresh rule for the same key. ``make_rule`` must be
    picklable (a module-level class or ``functools.partial`` of one).
    """
    ship_package(df.sparkSession)
    keys, names = list(keys), schema.names
    groups = keys + list(split_by)
    shuffled = df.repartition(partitions, *groups) if partitions else df.repartition(*groups)
    ordered = shuffled.sortWithinPartitions(*groups, *order)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _scan_partition(batches, groups, make_rule, names, len(keys))

    return ordered.mapInPandas(scan, schema)
