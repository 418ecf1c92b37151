"""Repair the turns of conversations at the least cost.

A conversation should hold a system turn at most, then pairs of a user and an assistant turn, or
nothing. Turns without words and repeated turns must go. The edits, in the order of the turns:

=======  ====  ==================================================================
initial  cost  edit
=======  ====  ==================================================================
K        0     keep a turn
R        3     make it a user or an assistant turn
I        3     insert a user or an assistant turn without text
D        4     delete a turn
=======  ====  ==================================================================

A turn that stays although its text breaks off costs 3 more. The initials of the edits are the
conversation's audit. Of the cheapest audits the first in the order of characters is taken.

A node stands for the turns still to come and for what the repaired part needs next. Costs are
worked out from the last turn to the first. Every node then points along its cheapest edit with the
least initial, and nodes are ranked by their next 1, 2, 4, ... initials, while the pointers double
their reach. The ranks tell which beginning has the least audit; the doubled pointers list it.

A conversation can be of any length. Its turns are read as one byte each first, solved in blocks, and
their texts only pass by afterwards, so no task holds more than the audit itself.

Defined results for odd input: turns go by ``turn`` with nulls first, then by role and text; a null
role or text counts as one space; turns without ``conv_id`` make one conversation; a conversation
without turns has an empty audit; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrow_groups import text_chunks

ROLES = "sua"
FINE, TRUNCATED, DUPLICATE, BLANK = range(4)
#: Edits by initial; the first ends an audit.
EDITS = "\0DIKR"
REROLE, INSERT, DELETE, BROKEN = 3, 3, 4, 3
#: What the repaired part needs next: nothing at all, a system turn, its first user turn, an
#: assistant turn, or another user turn unless it ends.
NOTHING, SYSTEM, FIRST, ANSWER, MORE = range(5)
BEGINNINGS = (NOTHING, SYSTEM, FIRST)
_NEXT = {FIRST: ANSWER, ANSWER: MORE, MORE: ANSWER}
_TAKES = {SYSTEM: "s", FIRST: "u", ANSWER: "a", MORE: "u"}
_NEVER = 1 << 40
#: A turn's code is four times the place of its role's initial in "sua" (3 for others) plus its fault.
END = 16
BLOCK = 4096


def _edit_tables() -> tuple[np.ndarray, np.ndarray]:
    """Cost of each edit by code and need, and the need that it leads to."""
    cost = np.full((len(EDITS), END + 1, 5), _NEVER)
    to = np.zeros((len(EDITS), END + 1, 5), dtype=np.int64) + np.arange(5)
    cost[0, END, [NOTHING, MORE]] = 0
    cost[1, :END] = DELETE
    for need, then in _NEXT.items():
        cost[2, :, need] = INSERT
        to[2:, :, need] = then
    to[3, :, SYSTEM] = FIRST
    for code in range(END):
        role, fault = (ROLES + "?")[code // 4], code % 4
        if fault in (FINE, TRUNCATED):
            for need, wanted in _TAKES.items():
                if role == wanted:
                    cost[3, code, need] = BROKEN * fault
                if need in _NEXT:
                    cost[4, code, need] = REROLE + BROKEN * fault
    return cost, to


_COST, _TO = _edit_tables()


def _moves() -> list[list[list[tuple[int, int]]]]:
    """By code and need: cost and next need of the edits that use up the turn."""
    return [
        [[(int(_COST[e, code, q]), int(_TO[e, code, q])) for e in (0, 1, 3, 4) if _COST[e, code, q] < _NEVER] for q in range(5)]
        for code in range(END + 1)
    ]


_MOVES = _moves()


class _Block:
    """Part of a conversation's turns, solved for given costs and ranks of what follows it.

    Node ``5 * i + need`` stands before turn ``i``; the last five nodes stand after the block.
    """

    def __init__(self, codes: np.ndarray, cost_after: np.ndarray, rank_after: np.ndarray):
        self.size = 5 * len(codes)
        cost = self._costs(codes, cost_after)
        self.edit, step = self._least_edits(codes, cost)
        rank = np.concatenate([self.edit, len(EDITS) + rank_after])
        self.jumps = [step]
        while True:
            rank = np.unique(rank * (rank.max() + 1) + rank[self.jumps[-1]], return_inverse=True)[1]
            if self.jumps[-1].min() >= self.size:
                break
            self.jumps.append(self.jumps[-1][self.jumps[-1]])
        self.cost, self.rank = cost[0], np.unique(rank[:5], return_inverse=True)[1]

    @staticmethod
    def _costs(codes: np.ndarray, after: np.ndarray) -> np.ndarray:
        rows = [tuple(after.tolist())]
        for code in codes[::-1].tolist():
            later = rows[-1]
            now = [min([c + later[q] for c, q in moves], default=_NEVER) for moves in _MOVES[code]]
            answer, more = now[ANSWER], now[MORE]
            now[ANSWER] = min(answer, INSERT + more)
            now[MORE] = min(more, INSERT + answer)
            now[FIRST] = min(now[FIRST], INSERT + now[ANSWER])
            rows.append(tuple(min(c, _NEVER) for c in now))
        return np.array(rows[::-1])

    def _least_edits(self, codes: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every node the first edit by initial that keeps to the least cost, and where it leads."""
        row = np.arange(len(codes))[:, None]
        edit, step = np.zeros((len(codes), 5), dtype=np.int64), np.full((len(codes), 5), self.size)
        for e in reversed(range(len(EDITS))):
            to, used = _TO[e, codes], row + (EDITS[e] != "I")
            best = (_COST[e, codes] < _NEVER) & (_COST[e, codes] + cost[used, to] == cost[:-1]) & (cost[:-1] < _NEVER)
            edit[best], step[best] = e, (5 * used + to)[best]
        return edit.ravel(), np.concatenate([step.ravel(), self.size + np.arange(5)])

    def path(self, need: int) -> tuple[str, int]:
        """The edits from the block's start on, and what is needed after it."""
        nodes = np.array([need])
        for jump in reversed(self.jumps):
            nodes = np.stack([nodes, jump[nodes]], axis=1).ravel()
        edits = self.edit[nodes[nodes < self.size]]
        return "".join(EDITS[e] for e in edits.tolist() if e), int(self.jumps[-1][nodes[-1]]) - self.size


def least_audit(codes: bytes, block: int = BLOCK) -> tuple[int, str]:
    """Cost and initials of the cheapest edits for turns given by their codes."""
    turns = np.frombuffer(codes + bytes([END]), dtype=np.uint8)
    blocks = [turns[i : i + block] for i in range(0, len(turns), block)]
    after = [(np.zeros(5, dtype=np.int64), np.zeros(5, dtype=np.int64))]
    for part in reversed(blocks):
        solved = _Block(part, *after[-1])
        after.append((solved.cost, solved.rank))
    cost, rank = after.pop()
    need = min(BEGINNINGS, key=lambda q: (cost[q], rank[q]))
    audit = []
    for i, part in enumerate(blocks):
        edits, need = (_Block(part, *after[-1 - i]) if i else solved).path(need)
        audit.append(edits)
    return int(min(cost[list(BEGINNINGS)])), "".join(audit)


_short_audit = lru_cache(maxsize=20_000)(least_audit)


def _ordered(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns twice, in order: first their codes, then their texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text)
    order = (F.col("turn").asc_nulls_first(), "role", "text")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = F.when(last == "", BLANK).when(F.col("again"), DUPLICATE).when(~last.isin(*".!?"), TRUNCATED).otherwise(FINE)
    initial = F.left("role", F.lit(1))
    number = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    rows = rows.withColumn("place", place).withColumn("again", again).withColumn("code", number * 4 + fault)
    nothing = F.lit(None).cast("string")
    parts = rows.select("conv_id", F.lit(1).alias("half"), "place", "turn", "code", nothing.alias("role"), nothing.alias("text"))
    parts = parts.unionByName(rows.select("conv_id", F.lit(2).alias("half"), "place", "turn", "code", "role", "text"))
    if conversations is not None:
        known = conversations.select(F.col("conv_id").cast("long"), F.lit(0).alias("half")).distinct()
        parts = parts.unionByName(known, allowMissingColumns=True)
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "half", "place")


def _repairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, list[int], int, str, Iterator[tuple[str, str, str]]]]:
    """Per conversation: id, counts of faults, cost, audit, and its edits with role and text."""
    names = ("conv_id", "half", "turn", "code", "role", "text")
    rows = (row for part in text_chunks(batches) for row in zip(*(part[c].to_pylist() for c in names), strict=True))
    for conversation, own in groupby(rows, itemgetter(0)):
        codes, texts = bytearray(), iter(())
        first = last = None
        gaps = 0
        for row in own:
            if row[1] == 2:
                texts = chain([row], own)
                break
            if row[1] == 1:
                codes.append(row[3])
                if row[2] is not None and row[2] != last:
                    first = row[2] if first is None else first
                    gaps += 0 if last is None else row[2] - last - 1
                    last = row[2]
        cost, audit = (_short_audit if len(codes) <= 64 else least_audit)(bytes(codes))
        code = np.frombuffer(bytes(codes), dtype=np.uint8)
        faults = np.bincount(code % 4, minlength=4)
        before, after = code[:-1] // 4, code[1:] // 4
        legal = (after == 1) & ((before == 0) | (before == 2)) | (after == 2) & (before == 1)
        counts = [gaps, *(int(faults[f]) for f in (BLANK, DUPLICATE, TRUNCATED)), int((~legal).sum())]
        yield conversation, counts, cost, audit, _edited(audit, texts)


def _edited(audit: str, turns: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    last = ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)[4:]
        if edit in "IR":
            role = "assistant" if last == "u" else "user"
        if edit != "D":
            last = role[:1]
        yield edit, role, text


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about a million characters."""
    held, size = [], 0
    for row in chain(rows, [None]):
        if held and (row is None or size > 1_000_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
        if row is not None:
            held.append(row)
            size += 100 + sum(len(v) for v in row if isinstance(v, str))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every edit in order: ``conv_id``, ``place`` (from 1), ``edit``, and the turn's ``role`` and
    ``text`` after it; deleted turns are listed as they were.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``."""
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), *((n, pa.string()) for n in ("edit", "role", "text"))])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((c, place, *edit) for c, _, _, _, edits in _repairs(batches) for place, edit in enumerate(edits, 1))
        return _batches(rows, schema)

    return _ordered(turns, None).mapInArrow(repair, "conv_id long, place long, edit string, role string, text string")


def _checksum(edits: Iterator[tuple[str, str, str]]) -> str:
    digest, between = hashlib.sha256(), b""
    for edit, role, text in edits:
        if edit != "D":
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
    return digest.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: missing turn numbers (``gaps``), turns by their first fault (``blank``,
    ``duplicate``, ``truncated``), ``illegal`` neighbours, ``cost`` and ``audit`` of the repair, and a
    checksum of the repaired turns, written as ``role:text`` line by line.

    ``conversations`` can name more conversations (``conv_id``) that may have no turns left."""
    numbers = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([*((n, pa.int64()) for n in numbers), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((c, *counts, cost, audit, _checksum(edits)) for c, counts, cost, audit, edits in _repairs(batches)), schema)

    columns = ", ".join(f"{n} long" for n in numbers) + ", audit string, repaired_sha256 string"
    return _ordered(turns, conversations).mapInArrow(report, columns)
