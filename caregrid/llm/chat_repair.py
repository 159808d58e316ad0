"""Repair of broken conversations at the lowest cost, by block tables.

A good conversation is empty, or has one system turn at most, then user and
assistant in turn, ending with the assistant. Rows are kept (K), get another
role (R), go (D), or empty turns come in between (I). The cheapest edits follow
from a cost vector: what the rest of the conversation costs from each place in
that pattern. Few such vectors differ by more than a constant, so the step from
one to the next is tabulated for every block of ``BLOCK`` rows (the method of
four Russians). A conversation is read by one lookup a block, from its end.
The edits are then traced from its start: each block is expanded backward into
the vectors between its rows, which show every edit that is among the cheapest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.llm.text import BLANKS

BLOCK = 4
RENAME, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
# Places in the pattern: nothing yet, after the system turn, after a user turn,
# after an assistant turn. Each but the second follows from the role before it.
START, SYSTEM, USER, ASSISTANT = range(4)
TURN_AFTER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
AT_END = (0, 2 * INSERT, INSERT, 0)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# One symbol a row: the initial of its role (x: none of the three), as a capital
# if its text breaks off. Rows that have to go are a dash.
SYMBOLS = "suaxSUAX-"
CODES = {s: i for i, s in enumerate(SYMBOLS)}


def kept(place: int, symbol: str) -> int | None:
    """The place that a row leads to with its own role, if that fits."""
    to = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(symbol.lower())
    return to if to == TURN_AFTER[place] or (place, to) == (START, SYSTEM) else None


def options(place: int, symbol: str, after: tuple) -> dict[str, tuple[int, int]]:
    """Edits of a row: the cost with all that follows, and the next place."""
    found = {"D": (DELETE + after[place], place)}
    if symbol != "-":
        extra, turn = UNFINISHED * symbol.isupper(), TURN_AFTER[place]
        if (to := kept(place, symbol)) is not None:
            found["K"] = extra + after[to], to
        found["R"] = RENAME + extra + after[turn], turn
    return found


def costs_before(symbol: str, after: tuple) -> tuple:
    """The cost vector before a row, from the one after it."""
    costs = [min(options(place, symbol, after).values())[0] for place in TURN_AFTER]
    for _ in TURN_AFTER:  # turns inserted before the row
        costs = [min(c, INSERT + costs[TURN_AFTER[place]]) for place, c in enumerate(costs)]
    return tuple(costs)


class Tables:
    """Cost vectors less their least cost, and the steps between them."""

    def __init__(self):
        self.vectors, steps = [AT_END], []
        for vector in self.vectors:  # grows while new vectors turn up
            for symbol in SYMBOLS:
                before = costs_before(symbol, vector)
                least = min(before)
                before = tuple(c - least for c in before)
                if before not in self.vectors:
                    self.vectors.append(before)
                steps.append((self.vectors.index(before), least))
        to, cost = np.array(steps).reshape(-1, len(SYMBOLS), 2).transpose(2, 0, 1)
        self.row_to, self.row_cost = to, cost
        # A block's number has its first row as the highest digit. Each round
        # puts one more row in front.
        self.to, self.cost = to, cost
        for _ in range(BLOCK - 1):
            self.cost = (self.cost[:, None, :] + cost[self.to].transpose(0, 2, 1)).reshape(len(to), -1)
            self.to = to[self.to].transpose(0, 2, 1).reshape(len(to), -1)


@cache
def tables() -> Tables:
    return Tables()


def cheapest_edits(symbols: str) -> tuple[int, str, list[tuple[int, str | None]]]:
    """The cost, the edits' letters in order, and the turns that they leave as
    (row or -1 for a new one, new role or None). Of equally cheap edits, those
    whose letters come first in the alphabet."""
    table, codes = tables(), [CODES[s] for s in symbols]
    starts = range(len(codes) % BLOCK, len(codes), BLOCK)
    vector, cost, ends = 0, 0, {}
    for at in reversed(starts):
        ends[at] = vector
        block = 0
        for code in codes[at:at + BLOCK]:
            block = block * len(SYMBOLS) + code
        cost += int(table.cost[vector, block])
        vector = int(table.to[vector, block])
    blocks = [(at, at + BLOCK, ends[at]) for at in starts]
    if len(codes) % BLOCK:
        blocks.insert(0, (0, len(codes) % BLOCK, vector))
        for code in reversed(codes[:len(codes) % BLOCK]):
            cost += int(table.row_cost[vector, code])
            vector = int(table.row_to[vector, code])
    cost += table.vectors[vector][START]

    place, letters, turns = START, [], []

    def insert() -> None:
        nonlocal place
        place = TURN_AFTER[place]
        letters.append("I")
        turns.append((-1, ROLES[place]))

    for start, end, after in blocks:
        inner = [after]
        for code in reversed(codes[start:end]):
            inner.append(int(table.row_to[inner[-1], code]))
        for row, after in zip(range(start, end), inner[-2::-1], strict=True):
            before, after = costs_before(symbols[row], table.vectors[after]), table.vectors[after]
            while True:
                edits = options(place, symbols[row], after)
                best = [e for e in edits if edits[e][0] == before[place]]
                if "D" not in best and before[place] == INSERT + before[TURN_AFTER[place]]:
                    insert()
                    continue
                letters.append(best[0])
                place = edits[best[0]][1]
                if best[0] != "D":
                    turns.append((row, ROLES[place] if best[0] == "R" else None))
                break
    while AT_END[place]:
        insert()
    return cost, "".join(letters), turns


REPAIR = ("duplicate long, truncated long, illegal long, cost long, audit string, "
          "turns array<struct<row: int, role: string>>")


def repair(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """From each conversation's role initials, its faults (b: blank, t: breaks
    off) and what tells its rows apart."""
    for batch in batches:
        out = []
        for initials, faults, keys in zip(*batch):
            repeated = pd.Series(keys, dtype=object).duplicated()
            symbols = "".join("-" if f == "b" or again else i.upper() if f == "t" else i
                              for i, f, again in zip(initials, faults, repeated))
            cost, audit, turns = cheapest_edits(symbols)
            out.append((sum(again and f != "b" for f, again in zip(faults, repeated)),
                        sum(f == "t" and not again for f, again in zip(faults, repeated)),
                        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                        cost, audit, [{"row": row, "role": role} for row, role in turns]))
        yield pd.DataFrame(out, columns=["duplicate", "truncated", "illegal", "cost", "audit", "turns"])


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """Per conversation its faults, the cheapest repair and the repaired turns.

    Reads conv_id, turn, role and text. Rows follow ``turn``, NULL first, then
    role and text. A NULL role or text counts as one space. Of each row the first
    fault counts: ``blank`` text, ``duplicate`` of an earlier role and text, or
    ``truncated``, when the text doesn't end with a full stop, ``!`` or ``?``.
    Blank and duplicate rows have to go. ``gaps`` are missing turn numbers and
    ``illegal`` the neighbours whose roles may not follow each other. ``audit``
    has a letter for each edit and ``turns`` the repaired (role, text). A
    conversation is one value in one task, since its repair is.
    """
    row = F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))

    def joined(mark) -> Column:
        return F.array_join(F.transform("rows", mark), "")

    def initial(r: Column) -> Column:
        first = F.substring(r["role"], 1, 1)
        return F.when(first.isin("s", "u", "a"), first).otherwise("x")

    def fault(r: Column) -> Column:
        last = F.right(F.btrim(r["text"], F.lit(BLANKS)), F.lit(1))
        return F.when(last == "", "b").when(last.isin(".", "!", "?"), "-").otherwise("t")

    found = whole.select("conv_id", "rows", joined(fault).alias("faults"), joined(initial).alias("initials"),
                         F.transform("rows", lambda r: F.md5(F.concat(F.md5(r["role"]), r["text"]))).alias("keys"))
    found = found.withColumn("repair", F.pandas_udf(repair, REPAIR)("initials", "faults", "keys"))
    turns = F.filter("rows.turn", lambda t: t.isNotNull())
    own = lambda t: F.get("rows", F.greatest(t["row"], F.lit(0)))
    new_turn = lambda t: F.struct(F.coalesce(t["role"], own(t)["role"]).alias("role"),
                                  F.when(t["row"] < 0, "").otherwise(own(t)["text"]).alias("text"))
    gaps = F.array_max(turns) - F.array_min(turns) + 1 - F.size(F.array_distinct(turns))
    return found.select(
        "conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        F.regexp_count("faults", F.lit("b")).cast("long").alias("blank"), "repair.duplicate",
        "repair.truncated", "repair.illegal", "repair.cost", "repair.audit",
        F.transform("repair.turns", new_turn).alias("turns"))


def repair_digests(conversations: DataFrame) -> DataFrame:
    """:func:`repaired_conversations` with a SHA-256 of the repaired turns,
    written ``role:text`` on a line each, in place of the turns."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    repaired = repaired_conversations(conversations)
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("turns")
