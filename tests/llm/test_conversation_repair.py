"""Repairs against trying all edits.  All conversations here are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from talkcorpus.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters of the best edits of (initial, fault), out of all with up to four insertions in a row."""
    best = (1 << 30, "")

    def go(i: int, said: str, cost: int, letters: str, inserted: int) -> None:
        nonlocal best
        if cost > best[0] or not re.fullmatch(r"s?(ua)*u?", said):
            return
        if i == len(turns) and SOUND.fullmatch(said):
            best = min(best, (cost, letters))
        if inserted < 4:
            for role in "ua":
                go(i, said + role, cost + 3, letters + "I", inserted + 1)
        if i < len(turns):
            initial, fault = turns[i]
            go(i + 1, said, cost + 4, letters + "D", 0)
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                go(i + 1, said + initial, cost + more, letters + "K", 0)
                for role in "ua":
                    go(i + 1, said + role, cost + more + 3, letters + "R", 0)

    go(0, "", 0, "", 0)
    return best


def repaired(turns: list[tuple[str, str | None]]) -> tuple[int, str, int]:
    """Cost and letters that the survivors give, and the most nodes held at once."""
    one, letters, held = repair.Repair(), "", 0
    for initial, fault in turns:
        letters += "".join(n.letters for n in one.add(initial, fault, ()))
        seen, open_ = 0, [one.root]
        while open_:
            node = open_.pop()
            seen += 1
            open_ += node.children
        held = max(held, seen)
    place = min((c + repair.ENDINGS[p][0], r) for p, (c, r, _) in one.survivors.items())
    nodes, ending = one.close()
    return place[0], letters + "".join(n.letters for n in nodes) + ending, held


def test_repairs_are_the_cheapest_and_first():
    r = random.Random(5)
    cases = [list(c) for n in range(4) for c in itertools.product([("s", None), ("u", None), ("a", None), ("t", None), ("u", "truncated"), ("a", "blank")], repeat=n)]
    cases += [[(r.choice("suuaaat"), r.choice([None, None, None, "truncated", "duplicate"])) for _ in range(6)] for _ in range(60)]
    for turns in cases:
        assert repaired(turns)[:2] == cheapest(turns), turns


def test_a_long_conversation_needs_little_memory():
    r = random.Random(6)
    for roles in ("ua", "suat", "uaa", "uuuuuuuua"):
        turns = [(r.choice(roles), r.choice([None, "truncated"])) for _ in range(20_000)]
        assert repaired(turns)[2] < 200


def test_edits_and_audit_of_a_table(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 2, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 4, "assistant", "Hi"), (1, None, "user", " \n"),
            (2, 1, "assistant", "Yes!\t"), (None, 1, None, None), (None, 1, "user", "Why?"), (3, 5, "user", "One."), (3, 6, "user", "Two.")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, fault string")
    edits = repair.repair_conversations(table)
    said = [(e["edit"], e["role"], e["text"], e["fault"]) for e in edits.filter("conv_id = 1").collect()]
    assert said == [("D", None, None, "blank"), ("K", "system", "Be kind.", None), ("K", "user", "Hello?", None), ("D", None, None, "duplicate"), ("K", "assistant", "Hi", "truncated")]
    got = {r["conv_id"]: tuple(r)[1:] for r in repair.audit_repairs(edits).collect()}
    digest = {k: hashlib.sha256(v.encode()).hexdigest() for k, v in {
        1: "system:Be kind.\nuser:Hello?\nassistant:Hi", 2: "user:\nassistant:Yes!\t", None: "user:Why?\nassistant:", 3: "user:One.\nassistant:Two."}.items()}
    assert got == {1: (2, 1, 1, 1, 2, 11, "DKKDK", digest[1]), 2: (0, 0, 0, 0, 0, 3, "IK", digest[2]),
                   None: (0, 1, 0, 0, 1, 7, "DKI", digest[None]), 3: (0, 0, 0, 0, 1, 3, "KR", digest[3])}
    assert repair.audit_repairs(repair.repair_conversations(table.limit(0))).count() == 0
