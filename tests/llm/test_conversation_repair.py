"""Conversation repair against a plain search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random

from intensiva.llm import conversation_repair as repair

TURNS = "conv_id long, turn int, role string, text string, cost string"
SPACE = " \t\n\x0b\f\r"


def plain_repair(rows: list[tuple]) -> tuple:
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest) of ``rows`` (turn, role, text) in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        spoken = text.strip(SPACE)
        faults.append("blank" if not spoken else "duplicate" if (role, text) in seen
                      else "truncated" if spoken[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:  # the cheapest first, then by letters
        cost, audit, at, roles, lines = heapq.heappop(heap)
        last = roles[-1:]
        if at == len(rows) and last in ("", "a"):
            break
        if (at, last) in done:
            continue
        done.add((at, last))
        fits = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for role in ("user", "assistant"):
            if role[0] in fits:
                heapq.heappush(heap, (cost + 2, audit + "I", at, roles + role[0], (*lines, f"{role}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles, lines))
            if faults[at] in ("", "truncated"):
                more = faults[at] == "truncated"
                if role[:1] and role[:1] in fits:
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, roles + role[0], (*lines, f"{role}:{text}")))
                for other in ("user", "assistant"):
                    if other[0] in fits:
                        heapq.heappush(heap, (cost + 2 + more, audit + "R", at + 1, roles + other[0],
                                              (*lines, f"{other}:{text}")))
    turns = {turn for turn, _, _ in rows if turn is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def in_order(rows: list[tuple]) -> list[tuple]:
    known = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    return sorted(known, key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))


def test_repairs_equal_a_plain_search(spark):
    chance = random.Random(4)
    texts = ["Yes.", "No!", "and then", "", " \n", "Why?\n", "é", None, "Fine. ", "ok"]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    rows = {conv: [(chance.choice([None, *range(12)]), chance.choice(roles),
                    (chance.choice(texts) or "") + (chance.choice(["", f" {chance.random()}."]))
                    if chance.random() < .9 else None) for _ in range(chance.choice([1, 3, 8, 15]))] for conv in range(150)}
    rows[500] = [(n, ("user", "assistant")[n % 2 ^ (n % 97 == 0)], f"{n}." if n % 5 else "again.") for n in range(9000)]
    turns = spark.createDataFrame([(c, *row, "x") for c, part in rows.items() for row in part], TURNS).repartition(5)
    everyone = spark.createDataFrame([(c,) for c in [*rows, 900, 900]], "conv_id long")
    rows[900] = []
    got = {r[0]: tuple(r[1:]) for r in repair.repair(turns, everyone).collect()}
    assert got.keys() == rows.keys()
    for conv, part in rows.items():
        assert got[conv] == plain_repair(in_order(part)), part[:20]


def test_rules_give_the_same_matrices_as_single_turns():
    turns = "suauAxaoUsuauaxxuUaoa" * 5
    plain = repair.Grammar([]).of_turns(turns)
    shared = repair.Grammar(["ua", "su", chr(0x100) * 2, "xa"]).of_turns(turns)
    assert {k: (c, repair.letters(r)) for k, (c, r) in plain.items()} == {k: (c, repair.letters(r)) for k, (c, r) in shared.items()}


def test_no_turns_and_no_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert repair.repair(none, none).count() == 0
    row = repair.repair(none, spark.createDataFrame([(1,), (None,)], "conv_id long")).where("conv_id = 1").first()
    assert tuple(row) == (1, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
