"""Repair conversations with the fewest edits, as shortest paths found by auction.

A conversation should have the roles system (at most once, first), then user
and assistant in turn, and end with the assistant. Every place in a
conversation combined with what its repaired turns end in is a node; keeping,
deleting, changing the role of a turn or inserting one are arcs with whole
costs. Each node has a price, which never exceeds the cost of an arc plus the
price behind it. A path is extended along an arc that uses its node's price up,
by the least letter where there are several; where there is none, the price rises and
the path is contracted. So it arrives as the cheapest one, and the least of those by letters.

Long conversations are cut into blocks, the last one first, whose prices at
the start are what the block before them has at its end.

The list of edits has a letter for each turn and so can't be divided; the
turns pass through the task that writes it in order, one byte each, and texts
as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from beatwise.session import checkpoint_dir

#: What the repaired turns so far end in: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: After an inserted turn or a new role.
ANSWER = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Costs of edits; `TRUNCATED` comes on top where a truncated turn stays.
RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: At the end a user turn lacks its answer, and a system turn both.
ENDING = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))
BLOCK = 12
#: A turn as a number: the role it can keep, a fault, and what it adds to the counts of its conversation.
KEEPS, FAULTS, BLANK, DUPLICATE, CUT_SHORT, ILLEGAL = 3, 3 << 2, 1 << 2, 2 << 2, 3 << 2, 1 << 4
WHITE_SPACE = " \t\n\v\f\r"


def _arcs(turns: bytes, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Letter, cost, next place and next state, in the order of letters."""
    turn = turns[at]
    fault, role = turn & FAULTS, turn & KEEPS
    yield "D", DELETE, at + 1, state
    yield "I", INSERT, at, ANSWER[state]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED if fault == CUT_SHORT else 0
        if role == ANSWER[state] or role == SYSTEM and state == NOTHING:
            yield "K", extra, at + 1, role
        yield "R", RENAME + extra, at + 1, ANSWER[state]


@lru_cache(maxsize=1 << 16)
def _block_paths(turns: bytes, prices: tuple[int, ...]) -> tuple[tuple[int, str, int], ...]:
    """For each state before the turns: the cost up to the end, the edits and the state after them.

    `prices` are the costs from each state after the turns up to the end.
    """
    price = [[0] * 4 for _ in turns] + [list(prices)]
    found = []
    for start in range(4):
        path, letters = [(0, start)], []
        while path[-1][0] < len(turns):
            at, state = path[-1]
            cost, letter, *there = min(((c + price[a][s], l, a, s) for l, c, a, s in _arcs(turns, at, state)), key=lambda arc: arc[:2])
            if cost > price[at][state]:
                price[at][state] = cost
                if len(path) > 1:
                    path.pop()
                    letters.pop()
            else:
                path.append(tuple(there))
                letters.append(letter)
        found.append((price[0][start], "".join(letters), path[-1][1]))
    return tuple(found)


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and letters of the edits that repair a conversation: Delete, Insert, Keep or Rename a turn."""
    least, prices, blocks = 0, tuple(cost for cost, _ in ENDING), []
    for first in reversed(range(0, len(turns), BLOCK)):
        # Prices count from the smallest one, so that equal blocks are solved once.
        low = min(prices)
        least += low
        blocks.append(_block_paths(turns[first:first + BLOCK], tuple(p - low for p in prices)))
        prices = tuple(cost for cost, _, _ in blocks[-1])
    state, letters = NOTHING, []
    for paths in reversed(blocks):
        _, edits, state = paths[state]
        letters.append(edits)
    return least + prices[NOTHING], "".join(letters) + ENDING[state][1]


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """Rows with text and role never null, and columns that bring the turns of a conversation into order."""
    return conversations.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumns({"opening": F.substring("text", 1, 16), "key": F.xxhash64("text"), "second_key": F.xxhash64(F.lit(1), "text")})


ORDER = ["turn", "role", "opening", "key", "second_key"]


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns of a conversation come together and in order."""
    held, current = bytearray(), None
    done: list[tuple] = []

    def finish() -> None:
        turns = np.frombuffer(held, np.uint8)
        faults = np.bincount(turns & FAULTS, minlength=FAULTS + 1)
        done.append((current, *faults[[BLANK, DUPLICATE, CUT_SHORT]].tolist(), int(np.count_nonzero(turns & ILLEGAL)), *cheapest_edits(bytes(held))))

    def written() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(PLAN.names, row)) for row in done], PLAN)

    for batch in batches:
        ids, turns = batch.column("conv_id").to_numpy(), batch.column("code").to_numpy().astype(np.uint8).tobytes()
        edges = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)]
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            if ids[a] != current:
                if held:
                    finish()
                held, current = bytearray(), int(ids[a])
            held += turns[a:b]
        if len(done) >= 10_000:
            yield written()
            done.clear()
    if held:
        finish()
    yield written()


PLAN = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])


def repair_plans(conversations: DataFrame) -> DataFrame:
    """Per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit.

    Turns are taken in the order of `turn`, null first, then by role and text.
    The first fault of each counts: it is blank, its role and text stood
    earlier in the conversation, or its text does not end in one of .!? and so
    is truncated. `gaps` counts the turn numbers missing between the first and
    the last, `illegal` the neighbours whose roles may not follow each other.

    `audit` has a letter for each edit, in order, that leaves the conversation
    well-formed or empty at the least `cost`: K keeps a turn, R gives it the
    role that is due (1), D deletes it (2), I inserts one without text (5).
    Blank and repeated turns must go; a truncated one that stays costs 5 more.

    Null role or text counts as empty, and rows without conv_id are left out.
    """
    turns = conversation_turns(conversations)
    repeated = F.row_number().over(Window.partitionBy("conv_id", "role", "key", "second_key").orderBy("turn")) > 1
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    narrow = turns.select("conv_id", *ORDER, last.alias("last"), F.substring("role", 1, 1).alias("initial")).withColumn("repeated", repeated)
    along = Window.partitionBy("conv_id").orderBy(*ORDER, "repeated")
    before = F.lag("initial").over(along)
    legal = F.concat(before, "initial").isin("su", "ua", "au")
    keeps = F.when(F.col("initial") == "s", SYSTEM).when(F.col("initial") == "u", USER).when(F.col("initial") == "a", ASSISTANT).otherwise(0)
    fault = F.when(F.col("last") == "", BLANK).when(F.col("repeated"), DUPLICATE).when(~F.col("last").isin(".", "!", "?"), CUT_SHORT).otherwise(0)
    codes = narrow.select("conv_id", (keeps + fault + F.when(~legal, ILLEGAL).otherwise(0)).alias("code"), *ORDER, "repeated")
    plans = (
        codes.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER, "repeated").select("conv_id", "code")
        .mapInArrow(_plans, "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    )
    gaps = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    return gaps.join(plans, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _edited(rows: Iterator[tuple]) -> Iterator[tuple[int, int, str, str]]:
    """The repaired turns: each conversation's letters come before its turns."""
    current, letters, at, place, state = None, "", 0, 0, NOTHING

    def inserted() -> Iterator[tuple[int, int, str, str]]:
        nonlocal at, place, state
        while letters[at:at + 1] == "I":
            state = ANSWER[state]
            yield current, place, ROLES[state], ""
            at, place = at + 1, place + 1

    for conv_id, audit, role, text in rows:
        if audit is not None:
            yield from inserted()
            current, letters, at, place, state = conv_id, audit, 0, 0, NOTHING
            continue
        yield from inserted()
        edit, at = letters[at], at + 1
        if edit == "D":
            continue
        state = SYSTEM if edit == "K" and role[0] == "s" else ANSWER[state]
        yield current, place, role if edit == "K" else ROLES[state], text
        place += 1
    yield from inserted()


REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
#: Characters of text written at once.
WRITTEN = 1 << 22


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))))
    held, size = [], 0
    for row in _edited(rows):
        held.append(row)
        size += len(row[3]) + 64
        if size >= WRITTEN:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), REPAIRED.types)], schema=REPAIRED)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), REPAIRED.types)], schema=REPAIRED)


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the turns after the edits of :func:`repair_plans`, with places from 0.

    The turns of a conversation stand together in one partition, in order. A
    conversation of which nothing is left has no rows.
    """
    audits = plans.select("conv_id", "audit")
    rows = conversation_turns(conversations).unionByName(audits, allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_repaired, "conv_id long, place long, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done: list[tuple[int, str]] = []
    current = digest = None
    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            line = f"{role}:{text}".encode()
            if conv_id == current:
                digest.update(b"\n" + line)
                continue
            if digest:
                done.append((current, digest.hexdigest()))
            current, digest = conv_id, hashlib.sha256(line)
    if digest:
        done.append((current, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["conv_id", "repaired_sha256"])


def repair_report(conversations: DataFrame) -> DataFrame:
    """:func:`repair_plans` and `repaired_sha256`, the hash of the repaired turns as lines `role:text`."""
    checkpoint_dir(conversations.sparkSession)
    plans = repair_plans(conversations).checkpoint()
    digests = repaired_turns(conversations, plans).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    return plans.join(digests, "conv_id", "left").fillna({"repaired_sha256": hashlib.sha256().hexdigest()})
