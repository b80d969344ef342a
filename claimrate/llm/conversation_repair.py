"""Repair the structure of conversations with the fewest edits.

A sound conversation is empty, or has turns of user and assistant in pairs,
with a system turn before them at most. Blank and repeated turns must go;
others may stay, change their role or go, and empty turns may be put in. The
cheapest edits are found by divide and conquer: costs forward from the start and
backward from the end meet in the middle, where the best crossing parts the
conversation in two halves that are solved alike. So memory grows with the
turns alone, not with turns times choices.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrate.llm.words import small_batches
from claimrate.workers import ship_package_code

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
# what the last turn so far is: nothing, system, user or assistant
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
# the state that a role's first letter leads to, and the states it may follow
MAY_FOLLOW = {"s": (SYSTEM, (EMPTY,)), "u": (USER, (EMPTY, SYSTEM, ASSISTANT)), "a": (ASSISTANT, (USER,))}
# the turn that may be put in after each state
NEXT = (USER, USER, ASSISTANT, USER)
NEVER = 1 << 60
LAST_MARK = re.compile(rb"[.!?][ \t-\r]*\Z")


@dataclass(frozen=True)
class EditCosts:
    """Prices of edits; ``truncated`` is added for every turn that stays though its text breaks off."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


@dataclass
class Turns:
    """A conversation's turns reduced to what repairing needs, with the faults found on the way."""

    kinds: list[tuple[str, bool, bool]] = field(default_factory=list)
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    seen: set[bytes] = field(default_factory=set)

    def add(self, role: str, text: str) -> None:
        raw = text.encode()
        mark = hashlib.blake2b(f"{len(role)}:{role}".encode() + raw, digest_size=16).digest()
        blank = not raw.strip()
        duplicate = not blank and mark in self.seen
        truncated = not blank and not duplicate and not LAST_MARK.search(raw)
        self.seen.add(mark)
        if self.kinds and self.kinds[-1][0] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.kinds.append((role[:1], blank or duplicate, truncated))
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += truncated


def moves(kind: tuple[str, bool, bool], costs: EditCosts) -> list[tuple[int, int, int, str]]:
    """All ways past one turn, with up to two turns put in before it: (state before, state after, cost, edits)."""
    initial, must_go, truncated = kind
    found = []
    for start in range(4):
        state = start
        for inserted in range(3):
            cost, edits = inserted * costs.insert, INSERT * inserted
            found.append((start, state, cost + costs.delete, edits + DELETE))
            if not must_go:
                stay = cost + costs.truncated * truncated
                after, allowed = MAY_FOLLOW.get(initial, (None, ()))
                if state in allowed:
                    found.append((start, after, stay, edits + KEEP))
                found.append((start, NEXT[state], stay + costs.rerole, edits + REROLE))
            state = NEXT[state]
    return found


class Repair:
    """Cheapest edits of one conversation; of equally cheap ones those whose initials come first in ASCII."""

    def __init__(self, kinds: list[tuple[str, bool, bool]], costs: EditCosts, known: dict):
        for kind in kinds:
            if kind not in known:
                known[kind] = moves(kind, costs)
        self.ways = [known[kind] for kind in kinds]
        # a conversation that ends with a system or user turn still needs two or one more
        self.missing = (0, 2, 1, 0)
        self.insert = costs.insert

    def edits(self) -> tuple[int, str]:
        """Total cost, and the initials of all edits in order."""
        cost, rank = self._forward(0, len(self.ways), EMPTY)
        total, _, last = min((cost[s] + self.missing[s] * self.insert, rank[s], s) for s in range(4))
        parts: list[str] = []
        if self.ways:
            self._solve(0, len(self.ways), EMPTY, last, parts)
        return total, "".join(parts) + INSERT * self.missing[last]

    def _solve(self, low: int, high: int, start: int, end: int, parts: list[str]) -> None:
        """Append the edits of turns low to high that lead from one state to another."""
        if high - low == 1:
            parts.append(min((price, edits) for a, b, price, edits in self.ways[low] if (a, b) == (start, end))[1])
            return
        middle = (low + high) // 2
        cost, rank = self._forward(low, middle, start)
        rest = self._backward(middle, high, end)
        _, _, crossing = min((cost[s] + rest[s], rank[s], s) for s in range(4))
        self._solve(low, middle, start, crossing, parts)
        self._solve(middle, high, crossing, end, parts)

    def _forward(self, low: int, high: int, start: int) -> tuple[list[int], list[int]]:
        """Least cost to be in each state after turns low to high, and the order of the states' edits so far.

        Edits up to a turn end with the turn's own one, so no such list begins
        with another, and their order never changes by what follows.
        """
        cost, rank = [NEVER] * 4, [0] * 4
        cost[start] = 0
        for ways in self.ways[low:high]:
            best = [(NEVER, 0, "")] * 4
            for a, b, price, edits in ways:
                if cost[a] < NEVER and cost[a] + price <= best[b][0]:
                    best[b] = min(best[b], (cost[a] + price, rank[a], edits))
            cost = [way[0] for way in best]
            order = sorted(range(4), key=lambda state: best[state][1:])
            rank = [order.index(state) for state in range(4)]
        return cost, rank

    def _backward(self, low: int, high: int, end: int) -> list[int]:
        """Least cost from each state before turn ``low`` to state ``end`` after the last one."""
        rest = [NEVER] * 4
        rest[end] = 0
        for ways in reversed(self.ways[low:high]):
            before = [NEVER] * 4
            for a, b, price, _ in ways:
                before[a] = min(before[a], price + rest[b])
            rest = before
        return rest


def repaired_turns(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """Roles and texts after the edits."""
    out, state, rest = [], EMPTY, iter(turns)
    for edit in edits:
        if edit == INSERT:
            role, text = ("", "", "user", "assistant")[NEXT[state]], ""
        else:
            role, text = next(rest)
            if edit == DELETE:
                continue
            if edit == REROLE:
                role = ("", "", "user", "assistant")[NEXT[state]]
        state = MAY_FOLLOW[role[:1]][0]
        out.append((role, text))
    return out


def missing_turns(turns: list[int | None]) -> int:
    """How many numbers between the first turn and the last one no turn has."""
    known = {turn for turn in turns if turn is not None}
    return max(known) - min(known) + 1 - len(known) if known else 0


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def repair_conversations(conversations: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """The faults of every conversation, the cheapest edits that make it sound, and its turns after them.

    ``conversations`` has conv_id, turn, role and text; turns go by number, null
    ones first, equal ones by role and text. A turn's first fault counts: blank,
    duplicate (role and text came before) or truncated (it doesn't end with a
    full stop, exclamation or question mark). Roles go by their first letter.
    Returns a row per conversation: conv_id, gaps (missing turn numbers), blank,
    duplicate, truncated, illegal (neighbouring roles that can't follow each
    other), cost, audit (K keep, R change the role, D delete, I insert) and
    repaired (role and text of each turn). Null roles and texts count as empty;
    a null conv_id is a conversation of its own. Other columns are ignored. Each
    conversation is repaired whole in one task, as any of its turns may decide
    what happens to the others.
    """
    ship_package_code()
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    names = [column.split()[0] for column in REPORT.split(", ")] + ["repaired"]
    types = [pa.int64()] * 7 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for batch in small_batches(batches, "turns"):
            rows = []
            for conversation, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = Turns()
                for t in turns:
                    found.add(t["role"], t["text"])
                cost, audit = Repair(found.kinds, costs, known).edits()
                whole = repaired_turns([(t["role"], t["text"]) for t in turns], audit)
                rows.append((
                    conversation, missing_turns([t["turn"] for t in turns]), found.blank, found.duplicate, found.truncated,
                    found.illegal, cost, audit, [{"role": role, "text": text} for role, text in whole],
                ))
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return grouped.mapInArrow(repair, f"{REPORT}, repaired array<struct<role: string, text: string>>")


def with_checksum(repaired: DataFrame) -> DataFrame:
    """The report with a checksum of the repaired turns, as ``role:text`` lines, in place of the turns."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
