"""Conversation repair against a shortest-path search. All turns here are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from topline.llm import conversations
from topline.llm.conversations import apply_repairs, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, fault int, id string"
GRAMMAR = {("start", "s"): "first", ("start", "u"): "a", ("first", "u"): "a", ("a", "a"): "u", ("u", "u"): "a"}


def shortest(turns):
    """(cost, audit, repaired lines) over all edits; ``turns`` has (role, text, must go, truncated)."""
    queue, done = [(0, "", 0, "start", ())], set()
    while queue:
        cost, audit, i, state, lines = heapq.heappop(queue)
        if i == len(turns) and state in ("start", "u"):
            return cost, audit, lines
        if (i, state) in done:
            continue
        done.add((i, state))
        for role in ("user", "assistant"):
            after = GRAMMAR.get((state, role[0]))
            if after:
                heapq.heappush(queue, (cost + 2, audit + "I", i, after, (*lines, f"{role}:")))
                if i < len(turns) and not turns[i][2]:
                    heapq.heappush(queue, (cost + 2 + turns[i][3], audit + "R", i + 1, after, (*lines, f"{role}:{turns[i][1]}")))
        if i < len(turns):
            role, text, gone, cut = turns[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, state, lines))
            after = GRAMMAR.get((state, role[:1]))
            if after and not gone:
                heapq.heappush(queue, (cost + cut, audit + "K", i + 1, after, (*lines, f"{role}:{text}")))


def expected(rows):
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, lines = shortest(turns)
    return gaps, *counts.values(), illegal, cost, audit, lines


@pytest.fixture(scope="module")
def made():
    rng = random.Random(4)
    out = {}
    for k in range(150):
        roles = [*rng.choice([["system"], []]), *["user", "assistant"] * rng.randint(0, 6)]
        rows = [(t, r, f"words {rng.randint(0, 9)}.") for t, r in enumerate(roles)]
        for at in range(len(rows)):
            t, r, x = rows[at]
            rows[at] = rng.choice([(t, r, x)] * 6 + [(t, "user", x), (t, r, ""), (t, r, "cut"), (t, None, x), (None, r, x), (t, r, None), (t, "tool", x), (t + 3, r, x)])
        out[k if k else None] = rows + rows[:1] * rng.randint(0, 1)
    out[500] = [(t, "user" if t % 7 else "assistant", f"{t}" + "." * (t % 3)) for t in range(90)]
    return {k: rows for k, rows in out.items() if rows}


@pytest.mark.parametrize("piece", [64, 3, 1])
def test_cheapest_repairs(spark, made, monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    rows = spark.createDataFrame([(k, *r, 1, "x") for k, rows in made.items() for r in rows], SCHEMA).repartition(3)
    repairs = repair_conversations(rows)
    got = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    want = {k: expected(rows) for k, rows in made.items()}
    assert got == {k: (*w[:-1], hashlib.sha256("\n".join(w[-1]).encode()).hexdigest()) for k, w in want.items()}
    if piece == 64:
        lines = {}
        for r in apply_repairs(rows, repairs).orderBy("turn").collect():
            assert len(lines.setdefault(r.conv_id, [])) == r.turn
            lines[r.conv_id].append(f"{r.role}:{r.text}")
        assert lines == {k: list(w[-1]) for k, w in want.items() if w[-1]}
        assert repair_conversations(rows.limit(0)).count() == 0
