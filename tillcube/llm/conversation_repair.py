"""Repairing the structure of conversations: the cheapest edits that make roles alternate.

A sound conversation is empty, or has an optional system turn and then user turns and
replies in pairs.  Turns are kept (K), renamed to the role that is due (R) or deleted
(D), and empty turns are inserted (I).  Conversations are streamed in the order of their
turns, so their length is not limited by memory.
"""

from __future__ import annotations

import hashlib
import io
import tempfile
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcube.llm.common import text_key

RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
FAULTS = ("", "blank", "duplicate", "truncated")
_BLANK, _DUPLICATE, _TRUNCATED = 1, 2, 3

# Where a repaired conversation can stand: at its start, after the system turn, a user turn or a reply.
_START, _SYSTEM, _USER, _REPLY = range(4)
_KEPT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_REPLY, "u"): _USER, (_USER, "a"): _REPLY}
_DUE = (_USER, _USER, _REPLY, _USER)
_ROLES = {_USER: "user", _REPLY: "assistant"}
# Empty turns that are missing if the conversation ends there.
_MISSING = (0, 2, 1, 0)
# What may happen at a turn, in the order in which edits are preferred at equal cost.
_EDITS = ("D", "IK", "IR", "K", "R")

# Bytes of a conversation's steps kept in memory before they go to a file of the task.
_IN_MEMORY = 1 << 22
_BLOCK = 1 << 16


def _after(place: int, edits: str, role: str, late: int) -> tuple[int, int] | None:
    """Place and price after ``edits`` of a turn with the initial ``role``; ``late`` is what keeping it adds."""
    price = 0
    for edit in edits:
        if edit == "D":
            price += DELETE
        elif edit == "I":
            place, price = _DUE[place], price + INSERT
        elif edit == "R":
            place, price = _DUE[place], price + RENAME + late
        elif (place, role) in _KEPT:
            place, price = _KEPT[place, role], price + late
        else:
            return None
    return place, price


@lru_cache(maxsize=None)
def next_front(front: tuple, role: str, fault: int) -> tuple[tuple, tuple]:
    """The cheapest ways to each place after one more turn, and the step that each of them takes.

    ``front`` holds ``(place, cost)`` of the best way to each place, ordered by the
    text of its edits.  Costs are relative to the cheapest, so few fronts exist and
    nearly every call is answered from the cache.  No way's edits start with all those of
    another, since every way ends with an edit of the same turn: the order of the ways
    before a turn therefore decides the order after it.
    """
    best: dict[int, tuple[int, int, str]] = {}
    for rank, (place, cost) in enumerate(front):
        for edits in _EDITS[:1] if fault in (_BLANK, _DUPLICATE) else _EDITS:
            reached = _after(place, edits, role, TRUNCATED if fault == _TRUNCATED else 0)
            if reached and (reached[0] not in best or cost + reached[1] < best[reached[0]][0]):
                best[reached[0]] = (cost + reached[1], rank, edits)
    ways = sorted((rank, edits, place, cost) for place, (cost, rank, edits) in best.items())
    least = min(way[3] for way in ways)
    return (tuple((place, cost - least) for _, _, place, cost in ways),
            tuple((rank, _EDITS.index(edits)) for rank, edits, _, _ in ways))


class Repair:
    """The steps of one conversation, first as the search leaves them, then as chosen edits.

    Two bytes a turn are kept, in a file of the task's own once there are many.
    """

    def __init__(self) -> None:
        self.front: tuple = ((_START, 0),)
        self.steps: dict[tuple, int] = {}
        self.journal = tempfile.SpooledTemporaryFile(_IN_MEMORY)
        self.turns = 0
        self.previous = None

    def add(self, role: str, fault: int) -> None:
        self.front, step = next_front(self.front, role, fault)
        number = self.steps.setdefault(step, len(self.steps))
        self.journal.write((number * 4 + fault).to_bytes(2, "little"))
        self.turns += 1

    def choose(self) -> None:
        """Follow the cheapest way back and replace every step by its edits."""
        ends = [cost + INSERT * _MISSING[place] for place, cost in self.front]
        rank = ends.index(min(ends))
        self.missing = _MISSING[self.front[rank][0]]
        steps = list(self.steps)
        for start in reversed(range(0, self.turns, _BLOCK)):
            self.journal.seek(2 * start)
            block = array("H", self.journal.read(2 * min(_BLOCK, self.turns - start)))
            for i in reversed(range(len(block))):
                number, fault = divmod(block[i], 4)
                rank, edits = steps[number][rank]
                block[i] = edits * 4 + fault
            self.journal.seek(2 * start)
            self.journal.write(block.tobytes())
        self.journal.seek(0)
        self.place = _START

    def edits(self) -> tuple[str, int]:
        """Edits and fault of the next turn."""
        edits, fault = divmod(int.from_bytes(self.journal.read(2), "little"), 4)
        return _EDITS[edits], fault


_REPAIRED = "conv_id BIGINT, turn BIGINT, edit STRING, cost INT, fault STRING, old_role STRING, role STRING, text STRING"
_REPAIRED_NAMES = [c.split()[0] for c in _REPAIRED.split(", ")]


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repaired turns from sorted ones; each conversation comes twice, first without its texts."""
    current, repair = None, None

    def name() -> int | None:
        return int(current) if current else None

    def due(out: list) -> None:
        repair.place = _DUE[repair.place]
        out.append((name(), None, "I", INSERT, "", None, _ROLES[repair.place], ""))

    def close(out: list) -> None:
        if repair:
            for _ in range(repair.missing):
                due(out)
            repair.journal.close()

    for batch in batches:
        out: list[tuple] = []
        for conv, whole, turn, role, key, fault, text in zip(*(batch[c].tolist() for c in (
                "conv", "whole", "turn", "role", "key", "fault", "text"))):
            if conv != current:
                close(out)
                current, repair, chosen = conv, Repair(), False
            if not whole:
                if fault != _BLANK and (turn, role, key) == repair.previous:
                    fault = _DUPLICATE
                repair.previous = (turn, role, key)
                repair.add(role[:1], fault)
                continue
            if not chosen:
                repair.choose()
                chosen = True
            edits, fault = repair.edits()
            if edits[0] == "I":
                due(out)
            who, number = name(), None if turn is None else int(turn)
            late = TRUNCATED if fault == _TRUNCATED else 0
            if edits == "D":
                out.append((who, number, "D", DELETE, FAULTS[fault], role, None, None))
            elif edits[-1] == "K":
                repair.place = _KEPT[repair.place, role[:1]]
                out.append((who, number, "K", late, FAULTS[fault], role, role, text))
            else:
                repair.place = _DUE[repair.place]
                out.append((who, number, "R", RENAME + late, FAULTS[fault], role, _ROLES[repair.place], text))
        if out:
            yield pd.DataFrame(out, columns=_REPAIRED_NAMES, dtype=object)
    out = []
    close(out)
    if out:
        yield pd.DataFrame(out, columns=_REPAIRED_NAMES, dtype=object)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair ``turns (conv_id, turn, role, text)`` at the least cost, and the repaired turns.

    One row per turn and per inserted turn: ``conv_id, turn, edit, cost, fault, old_role,
    role, text``.  A conversation's rows come out together and in order.  A deleted
    turn has no new role and text, an inserted one no ``turn`` and old role.

    A turn's first fault counts: ``blank`` (nothing but white space), ``duplicate`` (the
    same role and text came earlier) or ``truncated`` (no ``.``, ``!`` or ``?`` at its
    end).  Blank and duplicate turns are deleted; keeping a truncated one costs extra.
    Of equally cheap repairs, the one whose edits come first in the alphabet is taken.

    Turns are taken by ``turn``, nulls first; of equal ones by role and text.  A null role or
    text counts as empty, and turns with a null ``conv_id`` are one conversation.  Texts of any length pass once.  An empty table gives no rows;
    other columns are ignored.

    Earlier equal turns are found by a grouped minimum.  Then each conversation is sent to
    one task and sorted, first its turns without texts, for the search, then with them.
    """
    # As text, numbers stay exact beside nulls in pandas.
    rows = turns.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("key", text_key(F.col("text")))
    said = ["conv", "role", "key"]
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    cut_off = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    light = rows.select(*said, "turn", F.when(blank, _BLANK).when(cut_off, _TRUNCATED).otherwise(0).alias("fault"))
    # A null turn comes first; equal turns of one number are neighbours once they are sorted.
    order = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    repeated = (light.groupBy(*said).agg(F.min(order).alias("first"), F.max(order).alias("last"))
                .filter("first <> last").select(*said, "first"))
    seen = F.coalesce(order > F.col("first"), F.lit(False)) & (F.col("fault") != _BLANK)
    light = (light.join(repeated, said, "left")
             .select(*said, "turn", F.when(seen, _DUPLICATE).otherwise(F.col("fault")).alias("fault"),
                     F.lit(False).alias("whole"), F.lit(None).cast("string").alias("text")))
    whole = rows.select(*said, "turn", F.lit(0).alias("fault"), F.lit(True).alias("whole"), "text")
    return (light.unionByName(whole).repartition("conv")
            .sortWithinPartitions("conv", "whole", F.asc_nulls_first("turn"), "role", "key")
            .withColumn("turn", F.col("turn").cast("string")).mapInPandas(_repair, _REPAIRED))


_SUMMARY = ("conv_id BIGINT, gaps BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, illegal BIGINT, cost BIGINT, "
            "audit STRING, repaired_sha256 STRING")
_SUMMARY_NAMES = [c.split()[0] for c in _SUMMARY.split(", ")]


class Summary:
    """Running figures of one repaired conversation."""

    def __init__(self, conv: str | None) -> None:
        self.conv, self.cost, self.illegal = conv, 0, 0
        self.first = self.last = None
        self.numbers = 0
        self.faults = dict.fromkeys(FAULTS, 0)
        self.before = None
        self.audit = io.StringIO()
        self.text = None

    def add(self, turn: str | None, edit: str, cost: int, fault: str, old_role: str | None, role: str | None,
            text: str | None) -> None:
        self.audit.write(edit)
        self.cost += cost
        if edit != "I":
            self.faults[fault] += 1
            if self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = old_role[:1]
            if turn is not None and turn != self.last:
                self.first, self.last, self.numbers = self.first or turn, turn, self.numbers + 1
        if edit != "D":
            if self.text is None:
                self.text = hashlib.sha256()
            else:
                self.text.update(b"\n")
            self.text.update(f"{role}:{text}".encode())

    def row(self) -> tuple:
        gaps = int(self.last) - int(self.first) + 1 - self.numbers if self.numbers else 0
        return (None if self.conv is None else int(self.conv), gaps, *(self.faults[f] for f in FAULTS[1:]), self.illegal, self.cost, self.audit.getvalue(),
                (self.text or hashlib.sha256()).hexdigest())


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    summary = None
    for batch in batches:
        out = []
        for conv, *turn in zip(*(batch[c].tolist() for c in ("conv_id", "turn", "edit", "cost", "fault", "old_role", "role", "text"))):
            if summary is None or conv != summary.conv:
                if summary:
                    out.append(summary.row())
                summary = Summary(conv)
            summary.add(*turn)
        yield pd.DataFrame(out, columns=_SUMMARY_NAMES, dtype=object)
    if summary:
        yield pd.DataFrame([summary.row()], columns=_SUMMARY_NAMES, dtype=object)


def repair_summary(repaired: DataFrame) -> DataFrame:
    """Per conversation of :func:`repair_conversations`: its faults, the cost and letters of its edits, and a hash of what is left.

    Reads the rows as they come out of the repair, without another shuffle; so apply
    nothing in between that moves them.  ``gaps`` counts numbers missing between the first and the last
    turn, ``illegal`` neighbours whose roles do not follow each other.
    """
    exact = {name: F.col(name).cast("string") for name in ("conv_id", "turn")}
    return repaired.withColumns(exact).mapInPandas(_summaries, _SUMMARY)
