"""Repair of conversations against all edits of small ones. All turns here are made up for the tests."""

import hashlib
import random
import re

from eventlens.llm import conversation_repair as repair

COST = {"I": 3, "D": 4, "R": 3, "K": 0}


def cheapest(turns):
    """Try every edit of every turn, with up to two insertions in each gap."""
    found = []

    def go(at, cost, audit, out, inserted):
        if cost > 4 * len(turns):
            return
        if at == len(turns) and re.fullmatch(r"(s?(ua)+)?", "".join(role[:1] for role, _ in out)):
            found.append((cost, audit, "\n".join(f"{r}:{t}" for r, t in out)))
        if inserted < 2:
            for role in ("user", "assistant"):
                go(at, cost + 3, audit + "I", [*out, (role, "")], inserted + 1)
        if at < len(turns):
            role, text, repeated = turns[at]
            fault = repair.turn_fault(text, repeated)
            go(at + 1, cost + 4, audit + "D", out, 0)
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                go(at + 1, cost, audit + "K", [*out, (role, text)], 0)
                for other in {"user", "assistant"} - {role}:
                    go(at + 1, cost + 3, audit + "R", [*out, (other, text)], 0)

    go(0, 0, "", [], 0)
    return min(found)


def random_turns(rnd, n):
    return [(rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", " "]), rnd.choice(["a.", "b", " ", "c!", "d? "]), rnd.random() < 0.15) for _ in range(n)]


def test_repairs_equal_the_cheapest_of_all_edits():
    rnd = random.Random(4)
    for _ in range(150):
        turns = random_turns(rnd, rnd.randint(1, 4))
        cost, audit, text = cheapest(turns)
        assert repair.report((k, *turn) for k, turn in enumerate(turns))[-3:] == (cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_long_conversations_are_parsed_alike_in_parts_and_at_once(monkeypatch):
    rnd = random.Random(5)
    for _ in range(30):
        turns = [(k, *turn) for k, turn in enumerate(random_turns(rnd, 30))]
        monkeypatch.setattr(repair, "SPAN", 30)
        whole = repair.report(turns)
        for span in (1, 3, 8):
            monkeypatch.setattr(repair, "SPAN", span)
            assert repair.report(turns) == whole


def test_reports_of_odd_conversations(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (2, None, "user", None), (2, 5, "user", "Why?"), (2, 9, "user", "Why?"),
            (3, 1, None, "No role."), (None, 0, "system", "cut off"), (None, 0, "user", "Same turn.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    ids = spark.createDataFrame([(1,), (2,), (2,), (3,), (4,), (None,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:-1] for r in repair.repair(turns, ids).collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (3, 1, 1, 0, 2, 11, "DKDI"), 3: (0, 0, 0, 0, 0, 4, "D"),
                     4: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 1, 0, 6, "KKI")}
    assert repair.repair(turns.limit(0)).count() == 0
