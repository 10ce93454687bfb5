"""Keyed rules on streams: rows are buffered in state until the watermark makes their order final,
then replayed through the same ``Rule`` classes the batch jobs use.

With a watermark delay at least as large as the input's lateness, no row is dropped and the output
equals the batch result. Keys share state entries: an entry holds the rules and pending rows of all
keys with the same hash bucket, so a micro-batch calls Python once per bucket, not once per key. An
event-time timer wakes a bucket when its earliest pending row or deadline falls behind the
watermark, and a key's state is removed when its rule is idle with nothing pending.
"""

from __future__ import annotations

import collections
import pickle
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.operators.rules import Rule, frame_of
from eventlens.session import ship_package

STATE_SCHEMA = "blob binary"
#: State entries that the keys of a stream are dealt out to. A checkpoint only fits the number it was made with.
BUCKETS = 256


def replay_stream(df: DataFrame, keys: Sequence[str], cols: Sequence[str], order: Sequence[str],
                  make_rule: Callable[[tuple], Rule], schema: StructType, ts_us: str = "ts_us") -> DataFrame:
    """Apply ``make_rule(key)`` to a watermarked stream; ``cols`` are the row fields the rule reads
    (they must include ``ts_us`` and the ``order`` columns)."""
    ship_package(df.sparkSession)
    keys, cols, order, names = list(keys), list(cols), list(order), schema.names
    order_idx = [cols.index(c) for c in order]
    ts_idx = cols.index(ts_us)
    # Integers beside NULLs would reach Python as floats, so keys travel without NULLs and a list of which were NULL.
    sent = [f"_key_{i}" for i in range(len(keys))]
    rows = df.withColumns({
        "_bucket": F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)),
        "_nulls": F.concat(*(F.when(F.col(k).isNull(), "1").otherwise("0") for k in keys)),
        **{s: F.coalesce(F.col(k), F.lit("0").cast(df.schema[k].dataType)) for s, k in zip(sent, keys)}})

    def keys_of(pdf: pd.DataFrame) -> Iterator[tuple]:
        for nulls, key in zip(pdf["_nulls"], zip(*(pdf[s].tolist() for s in sent))):
            yield key if "1" not in nulls else tuple(None if null == "1" else k for null, k in zip(nulls, key))

    def step(_: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        active = pickle.loads(state.get[0]) if state.exists else {}
        for pdf in batches:
            for key, raw in zip(keys_of(pdf), pdf[cols].itertuples(index=False, name=None)):
                if key not in active:
                    active[key] = (make_rule(key), [])
                active[key][1].append(raw)
        watermark_us = state.getCurrentWatermarkMs() * 1000
        Row = collections.namedtuple("Row", cols)
        out: list[tuple] = []
        left, wake = {}, []
        for key, (rule, pending) in active.items():
            pending.sort(key=lambda r: tuple(r[i] for i in order_idx))
            keep = []
            for raw in pending:
                if raw[ts_idx] < watermark_us:
                    out.extend(rule.on_row(Row(*raw)))
                else:
                    keep.append(raw)
            out.extend(rule.on_time(watermark_us))
            if keep or not rule.idle():
                left[key] = (rule, keep)
                wake += [t for t in ([keep[0][ts_idx] + 1] if keep else []) + [rule.next_deadline()] if t is not None]
        if left:
            state.update((pickle.dumps(left),))
            if wake:
                wake_ms = -(-min(wake) // 1000)
                state.setTimeoutTimestamp(max(wake_ms, state.getCurrentWatermarkMs() + 1))
        elif state.exists:
            state.remove()
        if out:
            yield frame_of(out, names)

    return rows.groupBy("_bucket").applyInPandasWithState(step, schema, STATE_SCHEMA, "append", "EventTimeTimeout")
