"""Repairs of conversations against trying all edits. All turns are made up for the test."""

import hashlib
import random

from reelstats.llm import conversations
from reelstats.llm.conversations import Repair, repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, cost string, id string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def _inserted(paths):
    """Paths with up to two empty turns more."""
    found = list(paths)
    for _ in range(2):
        paths = [(c + 2, e + "I", [*t, (NAMES[r], "")], r) for c, e, t, last in paths for r in NEXT[last] if r != "s"]
        found += paths
    return found


def tried(rows):
    """The report of rows in order, and the repaired turns, by trying all edits that can be cheapest."""
    seen, faults, paths = set(), [], [(0, "", [], "")]
    for _, role, text in rows:
        end = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
        after = []
        for cost, edits, turns, last in _inserted(paths):
            after.append((cost + 3, edits + "D", turns, last))
            if faults[-1] in ("", "truncated"):
                cost += faults[-1] == "truncated"
                for r in NEXT[last]:
                    if role[:1] == r:
                        after.append((cost, edits + "K", [*turns, (role, text)], r))
                    if r != "s":
                        after.append((cost + 2, edits + "R", [*turns, (NAMES[r], text)], r))
        least = min(after)[0]  # four more buy any missing turns
        paths = [p for p in after if p[0] <= least + 6]
    cost, edits, turns, _ = min(p for p in _inserted(paths) if p[3] in ("", "a"))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest), turns


def test_repairs_equal_trying_all_edits(spark):
    rng, rows = random.Random(1), []
    for conversation in [*range(150), None]:
        for turn in range(rng.randint(1, 6)):
            role = rng.choice(["user", "assistant", "system", "u", "", None])
            rows.append((conversation, rng.choice([None, turn, turn, turn + 1]), role, rng.choice(["a.", "b", "c!", " ", "", None, "é?", "e. "])))
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    repairs = repair_conversations(table).cache()
    found = {r[0]: tuple(r[1:]) for r in repairs.collect()}
    turns = {}
    for r in repaired_turns(table, repairs).orderBy("conv_id", "place").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    assert len(found) == 151
    for conversation in found:
        own = [(t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x in rows if c == conversation]
        report, mended = tried(sorted(own, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])))
        assert found[conversation] == report
        assert turns.get(conversation, []) == mended


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_edits_of_long_conversations_leave_memory(monkeypatch):
    monkeypatch.setattr(conversations, "_IN_MEMORY", 1_000)
    repair, count = Repair(), 300_000
    for turn in range(count):
        repair.add(turn, "user" if turn % 2 else "assistant", "x.", False)
    assert repair.steps._rolled
    assert repair.report()[5:7] == (4, "I" + "K" * count + "I")
