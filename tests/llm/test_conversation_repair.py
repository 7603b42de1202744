"""Conversation repair against an exhaustive search over all edits."""

import hashlib
import random
import re
from itertools import groupby

import pytest

from tillcube.llm import conversation_repair as cr

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, key long, fault string, whole int"


def faults(rows):
    """First fault of each ``(turn, role, text)``."""
    seen, out = set(), []
    for _, role, text in rows:
        full = text.strip(" \t\n\v\f\r")
        out.append("blank" if not full else "duplicate" if (role, text) in seen
                   else "truncated" if full[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost, edits and text of the best repair, by trying every sequence of edits up to a cost."""
    found = faults(rows)
    best = (4 * len(rows), "D" * len(rows), [])
    todo = [(0, "", [], 0)]
    while todo:
        cost, edits, kept, i = todo.pop()
        if (cost, edits) > best[:2] and cost >= best[0]:
            continue
        if i == len(rows) and SOUND.fullmatch("".join(role[:1] or "?" for role, _ in kept)):
            best = min(best, (cost, edits, kept), key=lambda b: b[:2])
        if edits[-3:] != "III":
            todo += [(cost + 3, edits + "I", [*kept, (role, "")], i) for role in ("user", "assistant")]
        if i < len(rows):
            _, role, text = rows[i]
            todo.append((cost + 4, edits + "D", kept, i + 1))
            if found[i] not in ("blank", "duplicate"):
                late = 3 * (found[i] == "truncated")
                todo.append((cost + late, edits + "K", [*kept, (role, text)], i + 1))
                todo += [(cost + late + 3, edits + "R", [*kept, (new, text)], i + 1) for new in ("user", "assistant")]
    return best


@pytest.fixture(scope="module")
def rows():
    """Made-up turns with wrong roles, gaps, repeated, blank, cut-off and null values."""
    rng = random.Random(3)
    out = []
    for conv in range(120):
        for turn in range(rng.randint(1, 6)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice([f"Line {conv} {turn}.", f"Line {turn}!\n", "Same.", "cut off", "", " \t", None, "é? x"])
            out.append((conv, rng.choice([turn, turn, turn, turn + 2, None]), role, text, 1, "x", 2))
    return [*out, *rng.choices(out, k=15), (None, 1, "user", "Hi.", 1, "x", 2), (None, 1, "user", "Hi.", 1, "x", 2)]


def by_conversation(rows):
    ordered = sorted(((r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "",
                       hashlib.md5((r[3] or "").encode()).digest(), r[3] or "") for r in rows))
    for (known, conv), group in groupby(ordered, key=lambda r: r[:2]):
        yield conv if known else None, [(r[3] if r[2] else None, r[4], r[6]) for r in group]


def test_repair_equals_exhaustive_search(spark, rows, monkeypatch):
    repaired = cr.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = {r["conv_id"]: tuple(r)[1:] for r in cr.repair_summary(repaired).collect()}
    conversations = dict(by_conversation(rows))
    assert set(got) == set(conversations)
    for conv, turns in conversations.items():
        cost, edits, kept = cheapest(turns)
        found, numbers = faults(turns), {t for t, _, _ in turns if t is not None}
        initials = [role[:1] for _, role, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        want = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                *(found.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits,
                hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest())
        assert got[conv] == want, (conv, turns)


def test_repaired_turns_keep_their_values(spark, rows):
    out = cr.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r["edit"] != "I" for r in out) == len(rows)
    assert all(r["text"] is None and r["role"] is None for r in out if r["edit"] == "D")
    assert all(r["text"] == "" and r["turn"] is None for r in out if r["edit"] == "I")


def test_long_conversation_uses_a_file(monkeypatch):
    """The search of a long conversation gives the same edits from a file as from memory."""
    def edits():
        repair = cr.Repair()
        for i in range(5000):
            repair.add("uaus"[i * i % 4], i * 7 % 4)
        repair.choose()
        return [repair.edits() for _ in range(5000)]
    in_memory = edits()
    monkeypatch.setattr(cr, "_IN_MEMORY", 100)
    monkeypatch.setattr(cr, "_BLOCK", 64)
    assert edits() == in_memory


def test_no_turns(spark):
    nothing = cr.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert nothing.count() == 0 and cr.repair_summary(nothing).count() == 0
