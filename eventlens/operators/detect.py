"""Detection rules over keyed event sequences: click quota, failed-login runs, order timeouts and
one-to-one payment matching.

All rules replay each key's rows in ``(ts, seq)`` order (event-time replay): a deadline that has
passed is applied before the next row, and at the end of input every waiting row expires.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from eventlens.functions.time import duration_us
from eventlens.operators.rules import Rule, frame_of, replay_by_key
from eventlens.operators.segments import segment_by_gap
from eventlens.session import materialize, ship_package

# --------------------------------------------------------------------------------------------
# Click quota
#
# Per (user, ad), a period opens at a click when none is open and lasts through its start plus the
# period (inclusive). In a period clicks 1..limit+1 pass, click limit+2 raises the alert and later
# clicks are blocked. Only the period anchors are sequential, and they depend only on the distinct
# click seconds of a key, so the rule runs on per-(user, ad, second) counts: an abusive pair with
# millions of clicks becomes one row per active second before anything is shuffled to one task.
# --------------------------------------------------------------------------------------------


class QuotaPeriods(Rule):
    """Walks a key's distinct click times, giving each its period anchor and the number of the
    period's clicks before it."""

    def __init__(self, key: tuple, period_us: int):
        super().__init__(key)
        self.period_us = period_us
        self.anchor = None
        self.count = 0

    def on_row(self, row) -> list[tuple]:
        if self.anchor is None or row.ts_us > self.anchor + self.period_us:
            self.anchor, self.count = row.ts_us, 0
        prior = self.count
        self.count += row.n
        return [(*self.key, row.ts_us, self.anchor, prior, row.n)]


class ClickQuota(Rule):
    """Row-at-a-time form of the quota for streams: each click is classified when its order is
    final. Emits ``(user_id, ad_id, seq, ts_us, status)``."""

    def __init__(self, key: tuple, limit: int, period_us: int):
        super().__init__(key)
        self.limit, self.period_us = limit, period_us
        self.anchor = None
        self.count = 0

    def on_row(self, row) -> list[tuple]:
        if self.anchor is None or row.ts_us > self.anchor + self.period_us:
            self.anchor, self.count = row.ts_us, 0
        self.count += 1
        status = ("passed" if self.count <= self.limit + 1
                  else "alert" if self.count == self.limit + 2 else "blocked")
        return [(*self.key, row.seq, row.ts_us, status)]

    def on_time(self, t_us: int) -> list[tuple]:
        if self.anchor is not None and t_us > self.anchor + self.period_us:
            self.anchor, self.count = None, 0
        return []

    def next_deadline(self) -> int | None:
        return None if self.anchor is None else self.anchor + self.period_us + 1

    def idle(self) -> bool:
        return self.anchor is None


def click_quota(clicks: DataFrame, limit: int = 100, period: str = "1 day",
                keys: tuple[str, str] = ("user_id", "ad_id")) -> DataFrame:
    """Add ``status`` (passed, alert or blocked) and ``clicks_before`` to every click.

    ``clicks`` needs ``seq``, the two key columns and ``ts``; other columns are carried along.
    ``clicks_before`` is the number of the period's clicks before this one.

    A pair with no more clicks in all than one period lets through passes whole. Only the seconds of
    the other pairs are walked through, cut wherever a pair pauses for longer than a period.
    """
    keys = list(keys)
    period_us = duration_us(period)
    alert_pos = limit + 2
    rows = clicks.withColumn("ts_us", F.unix_micros("ts"))
    busy = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit + 1).select(*keys)
    seconds = materialize(rows.join(busy, keys, "left_semi").groupBy(*keys, "ts_us").agg(F.count(F.lit(1)).alias("n")))
    schema = StructType([*(StructField(k, clicks.schema[k].dataType) for k in keys),
                         *(StructField(c, LongType()) for c in ("ts_us", "period_start_us", "prior", "n"))])
    # The periods feed two branches below; compute the sequential step once.
    periods = materialize(replay_by_key(segment_by_gap(seconds, keys, "ts_us", period_us), keys, ["ts_us"],
                                        functools.partial(QuotaPeriods, period_us=period_us), schema, split_by=["_segment"]))
    # Seconds whose clicks all share one status take it straight from the period table. Only a
    # second that straddles the alert position needs its clicks ordered by seq, and only its first
    # `alert_pos` clicks (row_number() <= k is limited per task before the shuffle); those rows
    # are found through the small table of straddling seconds, so the full click table is shuffled
    # once, for the join with the periods.
    straddles = (F.col("prior") < alert_pos) & (F.col("prior") + F.col("n") > limit + 1)
    extra = [c for c in clicks.columns if c not in ("seq", *keys, "ts")]
    plain = rows.join(periods, [*keys, "ts_us"], "left").where(F.col("prior").isNull() | ~straddles).withColumn(
        "_pos", F.when(F.col("prior").isNull() | (F.col("prior") + F.col("n") <= limit + 1), F.lit(1)).otherwise(F.lit(alert_pos + 1)))
    split = rows.join(periods.where(straddles).select(*keys, "ts_us", "prior"), [*keys, "ts_us"])
    in_second = Window.partitionBy(*keys, "ts_us").orderBy("seq")
    ranked = (split.select("seq", *keys, "ts_us", "prior")
              .withColumn("_r", F.row_number().over(in_second))
              .where(F.col("_r") <= alert_pos)
              .select("seq", (F.col("prior") + F.col("_r")).alias("_ranked")))
    split = split.join(ranked, "seq", "left").withColumn("_pos", F.coalesce("_ranked", F.lit(alert_pos + 1)))
    cols = ["seq", *keys, "ts", *extra, "_pos"]
    both = plain.select(*cols).unionByName(split.select(*cols))
    status = (F.when(F.col("_pos") <= limit + 1, "passed").when(F.col("_pos") == alert_pos, "alert").otherwise("blocked"))
    return both.select("seq", *keys, "ts", *extra, status.alias("status"),
                       F.when(F.col("_pos") == alert_pos, F.col("_pos") - 1).alias("clicks_before"))


# --------------------------------------------------------------------------------------------
# Failed-login runs
# --------------------------------------------------------------------------------------------


class LoginFailRuns(Rule):
    """A failure with no open run starts one that stays open through its time plus ``within``; a
    later failure inside joins it, any other event clears it. A run reaching ``max_failures + 1``
    failures is reported and cleared, so alerts never share a failure."""

    def __init__(self, key: tuple, max_failures: int, within_us: int):
        super().__init__(key)
        self.needed = max_failures + 1
        self.within_us = within_us
        self.run = None  # [first_seq, first_ts_us, failures]

    def on_row(self, row) -> list[tuple]:
        if self.run is not None and row.ts_us > self.run[1] + self.within_us:
            self.run = None
        if row.event_type != "fail":
            self.run = None
            return []
        if self.run is None:
            self.run = [row.seq, row.ts_us, 0]
        self.run[2] += 1
        if self.run[2] >= self.needed:
            first_seq, first_us, failures = self.run
            self.run = None
            return [(*self.key, first_seq, first_us, row.ts_us, failures)]
        return []

    def on_time(self, t_us: int) -> list[tuple]:
        if self.run is not None and t_us > self.run[1] + self.within_us:
            self.run = None
        return []

    def next_deadline(self) -> int | None:
        return None if self.run is None else self.run[1] + self.within_us + 1

    def idle(self) -> bool:
        return self.run is None


LOGIN_ALERT_SCHEMA = StructType([StructField("user_id", StringType()), StructField("first_seq", LongType()),
                                 StructField("first_fail_us", LongType()), StructField("last_fail_us", LongType()),
                                 StructField("failures", LongType())])


def login_fail_alerts(logins: DataFrame, max_failures: int = 2, within: str = "2 seconds",
                      chunk: str = "1 minute") -> DataFrame:
    """Alerts ``(user_id, first_seq, first_fail_ts, last_fail_ts, failures)`` from login events
    ``(seq, user_id, event_type, ts)``.

    A user's events are first cut at gaps longer than ``within`` (every run has expired there).
    A burst without such a gap is then cut into time chunks of ``chunk`` (at least twice
    ``within``), replayed in parallel: a run open at a chunk boundary can only hold the previous
    chunk's last one or last ``max_failures`` failures, so each chunk is replayed from each of its
    few possible entry states, and a walk over the chunks' exit states (one small row per chunk
    and entry) picks the entry that really happened. One account's burst therefore spreads over
    as many tasks as it has chunks.
    """
    within_us, chunk_us = duration_us(within), duration_us(chunk)
    if chunk_us < 2 * within_us:
        raise ValueError("chunk must be at least twice the run window")
    rows = logins.select("seq", "user_id", F.coalesce(F.col("event_type") == "fail", F.lit(False)).alias("is_fail"),
                         F.unix_micros("ts").alias("ts_us"))
    # Bursts with too few failures can't alert. The rest is usually small and read several times below.
    rows = materialize(segment_by_gap(rows, ["user_id"], "ts_us", within_us, counted="is_fail", least=max_failures + 1))
    rows = rows.withColumn("_chunk", F.col("ts_us") - F.pmod(F.col("ts_us"), F.lit(chunk_us)))
    group = ["user_id", "_segment", "_chunk"]
    # The last `max_failures` failures of each chunk are the possible open runs entering the next.
    latest = Window.partitionBy(*group).orderBy(F.col("ts_us").desc(), F.col("seq").desc())
    tails = (rows.where("is_fail").withColumn("_r", F.row_number().over(latest)).where(F.col("_r") <= max_failures)
             .groupBy(*group).agg(F.sort_array(F.collect_list(F.struct("ts_us", "seq"))).alias("_tail"))
             .select("user_id", "_segment", (F.col("_chunk") + F.lit(chunk_us)).alias("_chunk"), "_tail"))
    framed = rows.join(tails, group, "left").withColumn(
        "_first_chunk", F.col("_chunk") == F.col("_segment") - F.pmod(F.col("_segment"), F.lit(chunk_us)))
    make = functools.partial(_login_chunk_variants, needed=max_failures + 1, within_us=within_us)
    ordered = framed.repartition(*group).sortWithinPartitions(*group, "ts_us", "seq")
    ship_package(logins.sparkSession)
    replayed = materialize(ordered.mapInPandas(make, _LOGIN_CHUNK_SCHEMA))
    exits = replayed.where(F.col("kind") == "exit").select(*group, "variant", "exit_code")
    chosen = (exits.repartition("user_id", "_segment").sortWithinPartitions("user_id", "_segment", "_chunk", "variant")
              .mapInPandas(_choose_login_variants, "user_id string, _segment long, _chunk long, variant int"))
    alerts = replayed.where(F.col("kind") == "alert").join(chosen, [*group, "variant"])
    return alerts.select("user_id", "first_seq", F.timestamp_micros("first_fail_us").alias("first_fail_ts"),
                         F.timestamp_micros("last_fail_us").alias("last_fail_ts"), "failures")


_LOGIN_CHUNK_SCHEMA = StructType([
    StructField("kind", StringType()), StructField("user_id", StringType()), StructField("_segment", LongType()),
    StructField("_chunk", LongType()), StructField("variant", IntegerType()), StructField("exit_code", IntegerType()),
    StructField("first_seq", LongType()), StructField("first_fail_us", LongType()),
    StructField("last_fail_us", LongType()), StructField("failures", LongType())])


def _login_chunk_variants(batches, needed: int, within_us: int):
    """Replay each chunk from each possible entry run: variant 0 enters with no open run; variant
    k > 0 enters with a run made of the previous chunk's last k failures. Emits the alerts of
    every variant and, per variant, the exit code: 0 for no open run, k for a run made of this
    chunk's last k failures."""
    import pandas as pd

    def replay(key, events, entry, variant):
        run = list(entry) if entry else None
        out, fails = [], []
        for seq, ts_us, is_fail in events:
            if run is not None and ts_us > run[1] + within_us:
                run = None
            if not is_fail:
                run = None
                continue
            fails.append(seq)
            if run is None:
                run = [seq, ts_us, 0]
            run[2] += 1
            if run[2] >= needed:
                out.append(("alert", *key, variant, None, run[0], run[1], ts_us, run[2]))
                run = None
        code = 0 if run is None else run[2]
        out.append(("exit", *key, variant, code, None, None, None, None))
        return out

    def flush(key, events, tail, first_chunk):
        rows = replay(key, events, None, 0)
        if not first_chunk and tail is not None:
            tail = [(int(t["ts_us"]), int(t["seq"])) for t in tail]
            for k in range(1, min(len(tail), needed - 1) + 1):
                ts0, seq0 = tail[-k]
                rows += replay(key, events, (seq0, ts0, k), k)
        return rows

    names = _LOGIN_CHUNK_SCHEMA.names
    key, events, tail, first = None, [], None, True
    for pdf in batches:
        out = []
        for user, seg, chunk, seq, ts_us, is_fail, tl, fc in zip(
                pdf["user_id"], pdf["_segment"], pdf["_chunk"], pdf["seq"], pdf["ts_us"], pdf["is_fail"],
                pdf["_tail"], pdf["_first_chunk"]):
            k = (user, int(seg), int(chunk))
            if k != key:
                if key is not None:
                    out.extend(flush(key, events, tail, first))
                key, events, tail, first = k, [], tl, bool(fc)
            events.append((int(seq), int(ts_us), bool(is_fail)))
        if out:
            yield frame_of(out, names)
    if key is not None:
        yield frame_of(flush(key, events, tail, first), names)


def _choose_login_variants(batches):
    """Walk each burst's chunks in order: the first enters with no open run, each next one with
    the exit code of the variant chosen for the chunk before it."""
    import pandas as pd
    state = {"burst": None, "chunk": None, "entry": 0, "exits": {}}
    out = []

    def close_chunk():
        if state["chunk"] is not None:
            out.append((*state["burst"], state["chunk"], state["entry"]))
            state["entry"] = state["exits"].get(state["entry"], 0)

    for pdf in batches:
        for user, seg, chunk, variant, code in zip(pdf["user_id"], pdf["_segment"], pdf["_chunk"], pdf["variant"],
                                                   pdf["exit_code"]):
            burst = (user, int(seg))
            if burst != state["burst"]:
                close_chunk()
                state.update(burst=burst, chunk=None, entry=0, exits={})
            if int(chunk) != state["chunk"]:
                close_chunk()
                state.update(chunk=int(chunk), exits={})
            state["exits"][int(variant)] = int(code)
        if out:
            yield pd.DataFrame.from_records(out, columns=["user_id", "_segment", "_chunk", "variant"])
            out.clear()
    close_chunk()
    if out:
        yield pd.DataFrame.from_records(out, columns=["user_id", "_segment", "_chunk", "variant"])


# --------------------------------------------------------------------------------------------
# Pairs of two sides: most keys have one row on each and need no replay
# --------------------------------------------------------------------------------------------


def _one_of_each(rows: DataFrame, key: str, is_a: Column, values: list[str]) -> tuple[DataFrame, DataFrame]:
    """Keys with at most one row on side a and one on side b, as one row each (``a_n, b_n`` and every
    value as ``a_*, b_*``), and all rows of the other keys."""
    sides = {"a": is_a, "b": ~is_a}
    counts = rows.groupBy(key).agg(*(F.count_if(on).alias(f"{s}_n") for s, on in sides.items()),
                                   *(F.min(F.when(on, F.col(v))).alias(f"{s}_{v}") for s, on in sides.items() for v in values))
    single = (F.col("a_n") <= 1) & (F.col("b_n") <= 1)
    others = counts.where(~single).select(F.col(key).alias("_repeated"))
    # Usually few rows, which the replay reads twice.
    return counts.where(single), materialize(rows.join(others, F.col(key).eqNullSafe(F.col("_repeated")), "left_semi"))


def _decided(single: DataFrame, schema: StructType, meet: Column, both: list, only_a: list, only_b: list) -> DataFrame:
    """One row where both sides ``meet``, else one for each side present. The lists hold a status and then
    the columns of ``schema`` after it."""
    key, *fields = schema.fields

    def row(status: str, *columns) -> Column:
        return F.struct(*((F.col(c) if isinstance(c, str) else c).cast(f.dataType).alias(f.name)
                          for c, f in zip([F.lit(status), *columns], fields)))

    apart = F.array_compact(F.array(F.when(F.col("a_n") > 0, row(*only_a)), F.when(F.col("b_n") > 0, row(*only_b))))
    return single.select(key.name, F.explode(F.when(meet, F.array(row(*both))).otherwise(apart)).alias("_row")).select(key.name, "_row.*")


# --------------------------------------------------------------------------------------------
# Order timeouts
# --------------------------------------------------------------------------------------------


class OrderPairing(Rule):
    """One waiting create or pay per order, deadline its time plus ``timeout`` (exclusive): a waiting
    event expires before any event at or after its deadline. A create meets a pay (in either order)
    to give ``paid``; a repeat of the waiting type is ignored; an expired create is
    ``payment_timeout`` and an expired pay ``missing_create``."""

    def __init__(self, key: tuple, timeout_us: int):
        super().__init__(key)
        self.timeout_us = timeout_us
        self.waiting = None  # (event_type, ts_us, seq, tx_id)

    def _expire(self) -> list[tuple]:
        kind, ts_us, seq, tx_id = self.waiting
        self.waiting = None
        if kind == "create":
            return [(*self.key, "payment_timeout", ts_us, None, None, seq, None)]
        return [(*self.key, "missing_create", None, ts_us, tx_id, None, seq)]

    def on_row(self, row) -> list[tuple]:
        out: list[tuple] = []
        if self.waiting is not None and self.waiting[1] + self.timeout_us <= row.ts_us:
            out.extend(self._expire())
        kind = row.event_type
        if kind not in ("create", "pay"):
            return out
        if self.waiting is None:
            self.waiting = (kind, row.ts_us, row.seq, row.tx_id)
        elif self.waiting[0] != kind:
            create = self.waiting if kind == "pay" else (kind, row.ts_us, row.seq, row.tx_id)
            pay = (kind, row.ts_us, row.seq, row.tx_id) if kind == "pay" else self.waiting
            out.append((*self.key, "paid", create[1], pay[1], pay[3], create[2], pay[2]))
            self.waiting = None
        return out

    def on_end(self) -> list[tuple]:
        return self._expire() if self.waiting is not None else []

    def on_time(self, t_us: int) -> list[tuple]:
        if self.waiting is not None and self.waiting[1] + self.timeout_us <= t_us:
            return self._expire()
        return []

    def next_deadline(self) -> int | None:
        return None if self.waiting is None else self.waiting[1] + self.timeout_us

    def idle(self) -> bool:
        return self.waiting is None


ORDER_OUTCOME_SCHEMA = StructType([StructField("order_id", StringType()), StructField("status", StringType()),
                                   StructField("create_us", LongType()), StructField("pay_us", LongType()),
                                   StructField("tx_id", StringType()), StructField("create_seq", LongType()),
                                   StructField("pay_seq", LongType())])


def order_outcomes(orders: DataFrame, timeout: str = "15 minutes") -> DataFrame:
    """Outcomes ``(order_id, status, create_ts, pay_ts, tx_id, create_seq, pay_seq)`` from order
    events ``(seq, order_id, event_type, tx_id, ts)``. Only exact ``create`` and ``pay`` matter."""
    timeout_us = duration_us(timeout)
    rows = (orders.where(F.col("event_type").isin("create", "pay"))
            .select("seq", "order_id", "event_type", "tx_id", F.unix_micros("ts").alias("ts_us")))
    single, repeated = _one_of_each(rows, "order_id", F.col("event_type") == "create", ["ts_us", "seq", "tx_id"])
    none = F.lit(None)
    decided = _decided(single, ORDER_OUTCOME_SCHEMA, F.abs(F.col("a_ts_us") - F.col("b_ts_us")) < timeout_us,
                       ["paid", "a_ts_us", "b_ts_us", "b_tx_id", "a_seq", "b_seq"],
                       ["payment_timeout", "a_ts_us", none, none, "a_seq", none],
                       ["missing_create", none, "b_ts_us", "b_tx_id", none, "b_seq"])
    # After a gap longer than the timeout the waiting event has expired: split there.
    repeated = segment_by_gap(repeated, ["order_id"], "ts_us", timeout_us)
    make = functools.partial(OrderPairing, timeout_us=timeout_us)
    out = decided.unionByName(replay_by_key(repeated, ["order_id"], ["ts_us", "seq"], make, ORDER_OUTCOME_SCHEMA, split_by=["_segment"]))
    return out.select("order_id", "status", F.timestamp_micros("create_us").alias("create_ts"),
                      F.timestamp_micros("pay_us").alias("pay_ts"), "tx_id", "create_seq", "pay_seq")


# --------------------------------------------------------------------------------------------
# One-to-one matching with repeated keys
# --------------------------------------------------------------------------------------------

PAYMENT, RECEIPT = 0, 1


class MatchOnce(Rule):
    """At most one payment and one receipt wait per key. A payment waits through its time plus
    ``pay_wait``, a receipt through its time plus ``receipt_wait`` (inclusive). A row meeting a
    waiting row of the other side is ``matched``; otherwise it waits and an older waiting row on its
    own side becomes ``superseded``; rows past their time expire as ``payment_only`` or
    ``receipt_only``."""

    def __init__(self, key: tuple, pay_wait_us: int, receipt_wait_us: int):
        super().__init__(key)
        self.waits = (pay_wait_us, receipt_wait_us)
        self.slots: list = [None, None]  # (seq, ts_us) per side

    def _emit(self, status: str, pay, receipt) -> tuple:
        return (*self.key, status, pay[0] if pay else None, pay[1] if pay else None,
                receipt[0] if receipt else None, receipt[1] if receipt else None)

    def _expire_side(self, side: int) -> tuple:
        row, self.slots[side] = self.slots[side], None
        return self._emit("payment_only", row, None) if side == PAYMENT else self._emit("receipt_only", None, row)

    def on_row(self, row) -> list[tuple]:
        out = []
        for side in (PAYMENT, RECEIPT):
            held = self.slots[side]
            if held is not None and row.ts_us > held[1] + self.waits[side]:
                out.append(self._expire_side(side))
        side, other = row.side, 1 - row.side
        mine = (row.seq, row.ts_us)
        if self.slots[other] is not None:
            partner, self.slots[other] = self.slots[other], None
            out.append(self._emit("matched", mine, partner) if side == PAYMENT else self._emit("matched", partner, mine))
        else:
            if self.slots[side] is not None:
                old = self.slots[side]
                out.append(self._emit("superseded", old, None) if side == PAYMENT else self._emit("superseded", None, old))
            self.slots[side] = mine
        return out

    def on_end(self) -> list[tuple]:
        return [self._expire_side(side) for side in (PAYMENT, RECEIPT) if self.slots[side] is not None]

    def on_time(self, t_us: int) -> list[tuple]:
        return [self._expire_side(side) for side in (PAYMENT, RECEIPT)
                if self.slots[side] is not None and t_us > self.slots[side][1] + self.waits[side]]

    def next_deadline(self) -> int | None:
        ends = [held[1] + self.waits[side] + 1 for side, held in enumerate(self.slots) if held is not None]
        return min(ends) if ends else None

    def idle(self) -> bool:
        return self.slots[PAYMENT] is None and self.slots[RECEIPT] is None


MATCH_ONCE_SCHEMA = StructType([StructField("tx_id", StringType()), StructField("status", StringType()),
                                StructField("pay_seq", LongType()), StructField("pay_us", LongType()),
                                StructField("receipt_seq", LongType()), StructField("receipt_us", LongType())])


def match_once(pays: DataFrame, recs: DataFrame, pay_wait: str = "5 seconds",
               receipt_wait: str = "3 seconds") -> DataFrame:
    """One-to-one matching of payments ``(pay_seq, tx_id, pay_ts)`` and receipts
    ``(receipt_seq, tx_id, receipt_ts)``; each input row appears in exactly one output row."""
    both = (pays.select("tx_id", F.lit(PAYMENT).alias("side"), F.col("pay_seq").alias("seq"),
                        F.unix_micros("pay_ts").alias("ts_us"))
            .unionByName(recs.select("tx_id", F.lit(RECEIPT).alias("side"), F.col("receipt_seq").alias("seq"),
                                     F.unix_micros("receipt_ts").alias("ts_us"))))
    pay_us, receipt_us = duration_us(pay_wait), duration_us(receipt_wait)
    single, repeated = _one_of_each(both, "tx_id", F.col("side") == PAYMENT, ["ts_us", "seq"])
    none = F.lit(None)
    decided = _decided(single, MATCH_ONCE_SCHEMA, (F.col("b_ts_us") - F.col("a_ts_us")).between(-receipt_us, pay_us),
                       ["matched", "a_seq", "a_ts_us", "b_seq", "b_ts_us"],
                       ["payment_only", "a_seq", "a_ts_us", none, none],
                       ["receipt_only", none, none, "b_seq", "b_ts_us"])
    # After a gap longer than both waits nothing is still waiting: split there.
    repeated = segment_by_gap(repeated, ["tx_id"], "ts_us", max(pay_us, receipt_us))
    make = functools.partial(MatchOnce, pay_wait_us=pay_us, receipt_wait_us=receipt_us)
    out = decided.unionByName(replay_by_key(repeated, ["tx_id"], ["ts_us", "side", "seq"], make, MATCH_ONCE_SCHEMA, split_by=["_segment"]))
    return out.select("tx_id", "status", "pay_seq", F.timestamp_micros("pay_us").alias("pay_ts"), "receipt_seq",
                      F.timestamp_micros("receipt_us").alias("receipt_ts"))


# --------------------------------------------------------------------------------------------
# Running values for streams (batch uses eventlens.operators.running)
# --------------------------------------------------------------------------------------------


class RunningTotal(Rule):
    """Emits ``(key, seq, ts_us, running_value)`` after each row; NULL values add 0."""

    def __init__(self, key: tuple):
        super().__init__(key)
        self.total = 0

    def on_row(self, row) -> list[tuple]:
        if row.value is not None and row.value == row.value:
            self.total += int(row.value)
        return [(*self.key, row.seq, row.ts_us, self.total)]

    def idle(self) -> bool:
        return False


class RunningFold(Rule):
    """Emits ``(key, seq, folded)``: the seed followed by every text of the key so far."""

    def __init__(self, key: tuple, seed: str):
        super().__init__(key)
        self.folded = seed

    def on_row(self, row) -> list[tuple]:
        if isinstance(row.text, str):
            self.folded += row.text
        return [(*self.key, row.seq, self.folded)]

    def idle(self) -> bool:
        return False
