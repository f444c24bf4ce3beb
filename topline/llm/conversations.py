"""Repair of conversations whose turns miss the order of an optional system turn, then user and assistant by turns.

A conversation is aligned to the grammar ``(s?(ua)+)?`` over the initials of its roles. For each length that the
grammar has a string of, a Wagner-Fischer table gives the cheapest edits. The cheapest cost so far bounds how far an
alignment may leave the diagonal (Ukkonen's band), and lengths that can't reach it are not tried at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Costs of edits; a truncated turn that stays costs more.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
#: Turns that are aligned at once. A longer conversation is aligned piece by piece.
PIECE = 64
#: What the grammar expects next. A conversation may end at START and USER.
START, FIRST_USER, ASSISTANT, USER = range(4)
AFTER = {"s": FIRST_USER, "u": ASSISTANT, "a": USER}
NEVER = 1 << 60


def _floor(live: int, length: int) -> int:
    """Least cost of bringing so many turns to another number."""
    return INSERT * (length - live) if length > live else DELETE * (live - length)


def align(codes: str, target: str, bound: int, last: bool) -> tuple[int, str] | None:
    """(cost, audit) of the cheapest edits from ``codes`` to ``target``, if they cost ``bound`` at most.

    A code is the initial of a turn's role, in upper case if the turn is truncated, or ``x`` if it has to go. The
    audit has an initial for each edit: Delete, Insert, Keep, Rerole; of equally cheap ones it is the least. Turns are
    inserted behind the last one only if it is the ``last`` of the conversation.
    """
    n, m = len(codes), len(target)
    live = n - codes.count("x")
    spare = bound - DELETE * (n - live) - _floor(live, m)
    if spare < 0:
        return None
    wide, shift = spare // (INSERT + DELETE), m - live
    low, high = min(0, shift) - wide, max(0, shift) + wide
    below = [NEVER] * (m + 2)
    below[m] = 0
    if last:
        for j in range(m - 1, -1, -1):
            below[j] = below[j + 1] + INSERT if target[j] != "s" else NEVER
    table, seen = [below], live
    for code in reversed(codes):
        seen -= code != "x"
        role, extra = code.lower(), TRUNCATED if code.isupper() else 0
        row = [NEVER] * (m + 2)
        for j in range(min(m, seen + high), max(0, seen + low) - 1, -1):
            cost = below[j] + DELETE
            if j < m:
                if target[j] != "s":
                    cost = min(cost, row[j + 1] + INSERT)
                if code != "x" and (role == target[j] or target[j] != "s"):
                    cost = min(cost, below[j + 1] + extra + (0 if role == target[j] else REROLE))
            row[j] = cost
        table.append(row)
        below = row
    if table[n][0] > bound:
        return None
    table.reverse()
    audit, i, j = [], 0, 0
    while i < n or j < m:
        left = table[i][j]
        if i < n and left == table[i + 1][j] + DELETE:
            audit.append("D")
            i += 1
        elif j < m and target[j] != "s" and left == table[i][j + 1] + INSERT:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if codes[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return table[0][0], "".join(audit)


def cheapest(codes: str, begin: int, last: bool) -> dict[int, tuple[int, str]]:
    """The cheapest (cost, audit) by what the grammar expects behind these turns, if it expects ``begin`` before them."""
    live = len(codes) - codes.count("x")
    best: dict[int, tuple[int, str]] = {}
    for length in sorted(range(live + 2 * len(codes) + 3), key=lambda m: _floor(live, m)):
        plain = ("au" if begin == ASSISTANT else "ua") * (length // 2 + 1)
        targets = [plain[:length]]
        if begin == START and length and "s" in codes.lower():
            targets.append("s" + plain[:length - 1])
        for target in targets:
            end = AFTER[target[-1]] if target else begin
            if last:
                if end in (FIRST_USER, ASSISTANT):
                    continue
                end = USER
            found = align(codes, target, best[end][0] if end in best else DELETE * len(codes) + INSERT * (length + 1), last)
            if found:
                best[end] = min(best.get(end, found), found)
    return best


def _lines(turns: list[tuple[str, str]], audit: str, expected: int) -> Iterator[str]:
    """The repaired turns as ``role:text``."""
    left = iter(turns)
    for edit in audit:
        role, text = next(left) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if expected == ASSISTANT else "u"]
        expected = AFTER[role[0]]
        yield f"{role}:{text}"


class _Repair:
    """One conversation, fed turn by turn. It holds one piece, and one repair for each thing that can be expected next.

    Audits of the same turns end with an edit of the last one, so none begins another, and the least audit of a
    conversation begins with the least one of its first pieces.
    """

    def __init__(self, search):
        self.search = search
        self.states = {START: (0, "", hashlib.sha256())}
        self.codes, self.turns, self.before = [], [], ""
        self.counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
        self.first = self.latest = None

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if len(self.codes) == PIECE:
            self.settle(False)
        initial = role[:1] if role[:1] in AFTER else "-"
        if self.before:
            self.counts["illegal"] += self.before + initial not in ("su", "ua", "au")
        if fault:
            self.counts[fault] += 1
        if turn is not None:
            if self.first is None:
                self.first = self.latest = turn
            self.counts["gaps"] += max(turn - self.latest - 1, 0)
            self.latest = turn
        self.before = initial
        self.codes.append("x" if fault in ("blank", "duplicate") else initial if not fault else initial.upper() if initial != "-" else "O")
        self.turns.append((role, text))

    def settle(self, last: bool) -> None:
        codes, found = "".join(self.codes), {}
        for begin, (cost, audit, digest) in self.states.items():
            for end, (more, edits) in self.search(codes, begin, last).items():
                way = (cost + more, audit + edits, begin, edits)
                if end not in found or way[:2] < found[end][:2]:
                    found[end] = way
        states = {}
        for end, (cost, audit, begin, edits) in found.items():
            digest = self.states[begin][2].copy()
            lines = "\n".join(_lines(self.turns, edits, begin))
            if lines:
                digest.update(f"\n{lines}".encode() if self.states[begin][1].strip("D") else lines.encode())
            states[end] = (cost, audit, digest)
        self.states, self.codes, self.turns = states, [], []

    def result(self) -> tuple:
        self.settle(True)
        cost, audit, digest = self.states[USER]
        return *self.counts.values(), cost, audit, digest.hexdigest()


RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns in, a row for each conversation out."""
    now, current, kind = None, None, None
    search = lru_cache(maxsize=50_000)(cheapest)

    def batch(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done, strict=True))
        types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["id", *(c.split()[0] for c in RESULT.split(", "))])

    for rows in batches:
        done, kind = [], rows.schema.field("id").type
        for key, *turn in zip(*(rows.column(c).to_pylist() for c in ("id", "turn", "role", "text", "fault")), strict=True):
            if current is None or key != now:
                if current:
                    done.append((now, *current.result()))
                now, current = key, _Repair(search)
            current.add(*turn)
        if done:
            yield batch(done)
    if current:
        yield batch([(now, *current.result())])


def _turns(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    whole = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias
    return rows.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), whole(role_col)("role"), whole(text_col)("text"))


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def repair_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256) for each conversation.

    Turns are in order of ``turn``, nulls first, then of role and text. A turn is blank without a visible character,
    a duplicate if its role and text came before, and truncated if its last visible character is none of ``.!?``; the
    first of these counts. ``gaps`` counts the missing turn numbers and ``illegal`` the neighbours out of order.

    ``audit`` has the initials of the cheapest edits that bring the roles into order: Keep, Rerole to user or assistant, Delete
    (a must for blank and duplicate turns) and Insert of an empty turn. Of equally cheap ones it is the least in ASCII
    order. ``repaired_sha256`` is the digest of the repaired turns, as ``role:text`` lines; ``apply_repairs`` gives the turns.
    A null role or text counts as one space, a null id names a conversation like any other.

    Turns stream through a task in order, so a task holds a piece of a conversation at a time, whatever its length.
    """
    turns = _turns(rows, id_col, turn_col, role_col, text_col).repartition("id")
    seen = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(seen, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    kind = turns.schema["id"].dataType.simpleString()
    turns = turns.withColumn("fault", fault).sortWithinPartitions("id", *_order())
    return turns.mapInArrow(_repaired, f"id {kind}, {RESULT}").withColumnRenamed("id", id_col)


def apply_repairs(rows: DataFrame, repairs: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """(id, turn, role, text): the repaired turns, numbered from 0, from the rows and their ``repair_conversations``.

    Each turn meets its own edit by conversation and place, so a long conversation spreads over many tasks.
    """
    turns = _turns(rows, id_col, turn_col, role_col, text_col)
    turns = turns.withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy(*_order())))
    edits = repairs.select(F.col(id_col).alias("id"), F.posexplode(F.split("audit", "")).alias("at", "edit")).where("edit <> ''")
    upto = Window.partitionBy("id").orderBy("at")
    edits = edits.select("id", "edit", F.when(F.col("edit") != "I", F.count_if(F.col("edit") != "I").over(upto)).alias("place"),
                         (F.count_if(F.col("edit") != "D").over(upto) - 1).alias("turn")).where("edit <> 'D'")
    same = edits["id"].eqNullSafe(turns["id"]) & (edits["place"] == turns["place"])
    found = edits.join(turns, same, "left").select(edits["id"], edits["turn"], "edit", "role", "text")
    system = F.max(F.when((F.col("turn") == 0) & (F.col("edit") == "K") & F.col("role").startswith("s"), 1).otherwise(0)).over(Window.partitionBy("id"))
    role = F.when(F.col("edit") == "K", F.col("role")).when((F.col("turn") - system) % 2 == 0, ROLES["u"]).otherwise(ROLES["a"])
    return found.select(F.col("id").alias(id_col), "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
