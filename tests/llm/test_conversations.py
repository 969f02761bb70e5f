"""Conversation repair against a search for the cheapest path; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

from monthcast.llm.conversations import repair_turns, summarize_repairs

SPACE = " \t\n\x0b\x0c\r"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def cheapest(rows: list[tuple]) -> tuple:
    """Edits and repaired turns of one conversation by trying the cheapest paths first."""
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    paths, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(paths)
        if i == len(rows) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        new = [r for r in ("user", "assistant") if r[0] in FOLLOWS[last]]
        ways = [(2, "I", i, r[0], (r + ":",)) for r in new]
        if i < len(rows):
            _, role, text = rows[i]
            ways.append((3, "D", i + 1, last, ()))
            if faults[i] in ("", "truncated"):
                extra = int(faults[i] == "truncated")
                ways += [(2 + extra, "R", i + 1, r[0], (f"{r}:{text}",)) for r in new]
                if role[:1] and role[:1] in FOLLOWS[last]:
                    ways.append((extra, "K", i + 1, role[0], (f"{role}:{text}",)))
        for more, edit, at, now, turns in ways:
            heapq.heappush(paths, (cost + more, audit + edit, at, now, out + turns))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def made_up(seed: int, length: int) -> list[tuple]:
    draw = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "half a", " \n", None, *(f"Line {i}. " for i in range(30))]
    return [(draw.choice([t, t, t, t + 1, None]), draw.choice(roles), draw.choice(texts)) for t in range(length)]


def test_repairs_are_the_cheapest(spark):
    conversations = {i: made_up(i, i % 9) for i in range(300)} | {1000: made_up(5, 5000), None: made_up(6, 7)}
    rows = [(i, *row, "a column of the same name") for i, rows in conversations.items() for row in rows]
    found = {r[0]: tuple(r)[1:] for r in summarize_repairs(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}

    digest = lambda role, text: hashlib.sha256(f"{role}\0{text}".encode()).hexdigest()
    wanted = {}
    for i, rows in conversations.items():
        plain = [(t, role or "", text or "") for t, role, text in rows]
        if plain:
            wanted[i] = cheapest(sorted(plain, key=lambda r: (r[0] is not None, r[0] or 0, r[1], digest(*r[1:]))))
    assert found == wanted


def test_repaired_turns_alternate(spark):
    rows = [(i, *row, "") for i in range(50) for row in made_up(i, 12)]
    turns = defaultdict(list)
    for row in repair_turns(spark.createDataFrame(rows, SCHEMA)).collect():
        if row["edit"] != "D":
            turns[row["conv_id"]].append((row["place"], row["role"]))
    for found in turns.values():
        roles = [role for _, role in sorted(found)]
        pairs = roles[roles[0] == "system" :]
        assert pairs == ["user", "assistant"] * (len(pairs) // 2) and pairs


def test_no_conversations(spark):
    assert summarize_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
