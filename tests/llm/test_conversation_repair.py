"""Repaired conversations against a plain search for the cheapest edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from beatwise.llm.conversation_repair import repair_plans, repair_report, repaired_turns

FIELDS = "conv_id long, turn long, role string, text string, audit string, key long, place long"
DUE = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def plain_repair(rows):
    """The expected report of one conversation, trying edits in the order of cost, then of letters."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    heap, settled = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, kept = heapq.heappop(heap)
        if at == len(rows) and state in ("", "a"):
            digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
            return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)
        if (at, state) in settled:
            continue
        settled.add((at, state))
        heapq.heappush(heap, (cost + 5, audit + "I", at, DUE[state][0], (*kept, DUE[state] + ":")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, state, kept))
            if faults[at] not in ("blank", "duplicate"):
                more = 5 if faults[at] else 0
                if role[:1] == DUE[state][0] or role[:1] == "s" and not state:
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, role[0], (*kept, f"{role}:{text}")))
                heapq.heappush(heap, (cost + more + 1, audit + "R", at + 1, DUE[state][0], (*kept, f"{DUE[state]}:{text}")))


def made_up_turns():
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "It was cut", " \t", "", None, "Yes. \n", "Über　", "a" * 300_000 + "."]
    rows = []
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 5, 13, 40])):
            role = ("user", "assistant")[turn % 2] if rng.random() < 0.7 else rng.choice(["user", "assistant", "system", "tool", "", None])
            text = f"Made-up turn {turn}." if rng.random() < 0.6 else rng.choice(texts)
            rows += [(conv, None if rng.random() < 0.05 else turn * rng.choice([1, 1, 1, 2]), role, text, "x", 1, 2)] * rng.choice([1] * 9 + [3])
    return rows


@pytest.mark.parametrize("partitions", [1, 5])
def test_report_equals_plain_search(spark, partitions):
    rows = made_up_turns()
    expected = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        expected[conv_id].append((turn, role, text))
    random.Random(partitions).shuffle(rows)
    report = repair_report(spark.createDataFrame([*rows, (None, 1, "user", "Lost.", None, None, None)], FIELDS).repartition(partitions))
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == {c: plain_repair(turns) for c, turns in expected.items()}


def test_repaired_turns(spark):
    rows = spark.createDataFrame([(1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "user", "Hi."), (1, 3, "user", ""), (2, 0, "tool", "")],
                                 "conv_id long, turn long, role string, text string")
    turns = [tuple(r) for r in repaired_turns(rows, repair_plans(rows)).collect()]
    assert turns == [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi.")]


def test_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], FIELDS)).collect() == []
