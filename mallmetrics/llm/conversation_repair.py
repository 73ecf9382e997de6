"""Repairing conversations whose turns are missing, repeated, empty or out of order.

A whole conversation is an optional system turn and then user and assistant in
turn; the cheapest edits that make it one are found by dynamic programming over
its rows.  Of all ways to edit the rows read so far, one survives for each role
that may come next.  Survivors share their past in a tree; what all of them
share is settled and leaves the task at once, so memory holds only what is still
open, however long a conversation is.  Equally cheap survivors are kept in the
order of their edits, which is that of their whole open ends.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
RECORD_EDITS = 1 << 16

#: What was said last: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: What follows an inserted or newly assigned turn.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: What it costs at most to go on from the first state like a survivor in the second one does.
CATCH_UP = {(NOTHING, SYSTEM): 0, (NOTHING, USER): 2, (NOTHING, ASSISTANT): 0, (SYSTEM, NOTHING): 4, (SYSTEM, USER): 2, (SYSTEM, ASSISTANT): 4,
            (USER, NOTHING): 5, (USER, SYSTEM): 2, (USER, ASSISTANT): 2, (ASSISTANT, NOTHING): 3, (ASSISTANT, SYSTEM): 0, (ASSISTANT, USER): 2}
#: Edits that end a conversation.
CLOSING = {NOTHING: b"", SYSTEM: b"II", USER: b"I", ASSISTANT: b""}

CHECKED = "conv_id long, place long, turn long, role string, text string, fault string"
REPAIRED = "conv_id long, place long, edit string, turn long, fault string, role_before string, role string, text string"


def checked_turns(turns: DataFrame) -> DataFrame:
    """The rows of each conversation in order, with the first fault of each: conv_id, place (from 1), turn, role, text, fault.

    Faults: 'blank' (white space at most), 'duplicate' (the same role and text
    came before), 'truncated' (no full stop, exclamation or question mark at the
    end), or ''.  Rows stand by turn (null first), then role and text."""
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text")).repartition("conv_id")
    said = F.rtrim("text", F.lit(SPACE))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(said == "", "blank").when(F.col("again"), "duplicate").when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated").otherwise("")
    rows = rows.withColumn("again", again)
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return rows.select("conv_id", place.cast("long").alias("place"), "turn", "role", "text", fault.alias("fault"))


@cache
def survivors_after(survivors: tuple[tuple[int, int], ...], initial: str, fault: str) -> tuple[tuple, tuple]:
    """The survivors (state, cost above the cheapest) after one more row, and for each the one it comes from and its edits.

    Survivors stand in the order of their edits.  All edits of a row end with
    one that is no insertion, so none begins another and the order is that of whole texts."""
    best = {}
    for nth, (state, cost) in enumerate(survivors):
        ways = [(DELETE, b"D", state)]
        if fault not in ("blank", "duplicate"):
            for inserted, before in ((b"", state), (b"I", NEXT[state])):
                paid = INSERT * len(inserted) + (TRUNCATED if fault == "truncated" else 0)
                follows = SYSTEM if initial == "s" and before == NOTHING else NEXT[before]
                if initial == {SYSTEM: "s", USER: "u", ASSISTANT: "a"}[follows]:
                    ways.append((KEEP + paid, inserted + b"K", follows))
                ways.append((REROLE + paid, inserted + b"R", NEXT[before]))
        for more, edits, after in ways:
            best[after] = min(best.get(after, (float("inf"),)), (cost + more, nth, edits))
    least = min(cost for cost, _, _ in best.values())
    left = {a: way for a, way in best.items() if not any(best[b][0] + CATCH_UP[b, a] < way[0] for b in best if b != a)}
    ordered = sorted(left, key=lambda state: left[state][1:])
    return tuple((state, left[state][0] - least) for state in ordered), tuple(left[state][1:] for state in ordered)


class Branch:
    """Edits that some survivors share; `children` are the branches that go on from here."""
    __slots__ = ("parent", "children", "edits")

    def __init__(self, parent: Branch | None, edits: bytes = b""):
        self.parent, self.children, self.edits = parent, [], bytearray(edits)


class Repair:
    """The search for the cheapest edits of one conversation, row by row."""

    def __init__(self):
        self.root = Branch(None)
        self.survivors, self.ends, self.settled = ((NOTHING, 0),), [self.root], bytearray()

    def read(self, initial: str, fault: str) -> None:
        self.survivors, steps = survivors_after(self.survivors, initial, fault)
        used = Counter(nth for nth, _ in steps)
        ends = []
        for nth, edits in steps:
            end = self.ends[nth]
            if used[nth] == 1:
                end.edits += edits
            else:
                end.children.append(Branch(end, edits))
                end = end.children[-1]
            ends.append(end)
        for nth, end in enumerate(self.ends):
            if nth not in used:
                self._drop(end)
        self.ends = ends
        self._settle()

    def close(self) -> None:
        """Choose the cheapest survivor that can end here, by insertions if need be."""
        _, nth = min((cost + INSERT * len(CLOSING[state]), nth) for nth, (state, cost) in enumerate(self.survivors))
        for other, end in enumerate(self.ends):
            if other != nth:
                self._drop(end)
        self.ends[nth].edits += CLOSING[self.survivors[nth][0]]
        self._settle()

    @staticmethod
    def _drop(end: Branch) -> None:
        while end.parent and not end.children:
            end.parent.children.remove(end)
            end = end.parent

    def _settle(self) -> None:
        self.settled += self.root.edits
        self.root.edits.clear()
        while len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            self.settled += self.root.edits
            self.root.edits.clear()


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows as they are, and records of settled edits, each with the place of its first row."""
    conversation, repair, first = None, None, 1
    records = []

    def record(least: int) -> None:
        nonlocal first
        if repair and len(repair.settled) > least:
            records.append((conversation, first, repair.settled.decode()))
            first += len(repair.settled) - repair.settled.count(b"I")
            repair.settled.clear()

    def written() -> pa.RecordBatch:
        ids, places, edits = map(list, zip(*records)) if records else ([], [], [])
        records.clear()
        return _with_edits([pa.array(ids, pa.int64()), pa.array(places, pa.int64())], pa.array(edits, pa.string()))

    for batch in batches:
        for conv_id, initial, fault in zip(batch["conv_id"].to_pylist(), batch["initial"].to_pylist(), batch["fault"].to_pylist()):
            if repair is None or conv_id != conversation:
                if repair:
                    repair.close()
                    record(0)
                conversation, repair, first = conv_id, Repair(), 1
            repair.read(initial, fault)
            record(RECORD_EDITS)
        yield _with_edits([batch[c] for c in ("conv_id", "place", "turn", "role", "text", "fault")], None)
        yield written()
    if repair:
        repair.close()
        record(0)
        yield written()


def _with_edits(columns: list[pa.Array], edits: pa.Array | None) -> pa.RecordBatch:
    n = len(columns[0])
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    columns = columns + [pa.nulls(n, t) for t in types[len(columns):]] + [pa.nulls(n, pa.string()) if edits is None else edits]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "place", "turn", "role", "text", "fault", "edits"])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with their edits carried out; records of edits come right before the row they begin with."""
    names = ["conv_id", "place", "edit", "turn", "fault", "role_before", "role", "text"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string()]
    conversation, edits, at, state, place, begun = None, "", 0, NOTHING, 0, False
    out = []

    def insertions() -> None:
        nonlocal at, state, place
        while edits[at:at + 1] == "I":
            at, state, place = at + 1, NEXT[state], place + 1
            out.append((conversation, place, "I", None, None, None, ROLE[state], ""))

    for batch in batches:
        for conv_id, turn, role, text, fault, more in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "edits"))):
            if not begun or conv_id != conversation:
                insertions()
                conversation, edits, at, state, place, begun = conv_id, "", 0, NOTHING, 0, True
            if more is not None:
                insertions()
                edits, at = edits[at:] + more, 0
                continue
            insertions()
            edit, at, place, now = edits[at], at + 1, place + 1, role
            if edit == "K":
                state = SYSTEM if role[0] == "s" else NEXT[state]
            elif edit == "R":
                state = NEXT[state]
                now = ROLE[state]
            out.append((conv_id, place, edit, turn, fault, role, now, text))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 8, types)], names)
        out.clear()
    insertions()
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every row of `turns` (conv_id, turn, role, text) and every inserted one, with the edit that repairs the conversation.

    Edits: K keeps a row, R gives it the role that is due (cost 2), D deletes it
    (3; blank and duplicate rows must go), I inserts a user or assistant turn
    without text (2); a truncated row that stays costs 1.  The edits of a
    conversation are the cheapest that leave nothing, or an optional system turn
    and then user and assistant in turn, by the first letter of roles; of equally
    cheap ones those that come first in the alphabet.

    Returns conv_id, place (from 1), edit, turn, fault (as in `checked_turns`),
    role_before, role, text; rows of a conversation come one behind the other,
    in order.  Null roles and texts count as one space, so they are replaced or
    deleted; rows without conv_id form one conversation.  Other columns are not read."""
    rows = checked_turns(turns).withColumn("initial", F.substring("role", 1, 1)).sortWithinPartitions("conv_id", "place")
    with_edits = rows.mapInArrow(_edits, CHECKED + ", edits string").sortWithinPartitions("conv_id", "place", F.col("edits").isNull())
    return with_edits.mapInArrow(_apply, REPAIRED)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, from rows that come in order."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    price = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}
    conversation, count, done = None, None, []

    def finish() -> None:
        if count is not None:
            gaps = last_turn - first_turn + 1 - count["turns"] if first_turn is not None else 0
            done.append((conversation, gaps, count["blank"], count["duplicate"], count["truncated"], count["illegal"], count["cost"], audit.decode(), digest.hexdigest()))

    for batch in batches:
        for conv_id, edit, turn, fault, before, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "edit", "turn", "fault", "role_before", "role", "text"))):
            if count is None or conv_id != conversation:
                finish()
                conversation, count, audit, digest = conv_id, Counter(), bytearray(), hashlib.sha256()
                first_turn = last_turn = previous = None
                separator = ""
            audit += edit.encode()
            count["cost"] += price[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            if edit != "I":
                count[fault] += 1
                count["illegal"] += previous is not None and previous + before[:1] not in ("su", "ua", "au")
                previous = before[:1]
                if turn is not None and turn != last_turn:
                    count["turns"] += 1
                    first_turn, last_turn = turn if first_turn is None else first_turn, turn
            if edit != "D":
                digest.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done])
            done.clear()
    finish()
    if done:
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done])


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each conv_id in `conversations` the faults of its rows in `turns`, the cost and letters of its edits, and a digest of what they leave.

    Conversations without any row have no faults, edits or text."""
    found = repaired_turns(turns).mapInArrow(_digest, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                                      "cost long, audit string, repaired_sha256 string").withColumnRenamed("conv_id", "found")
    ids = conversations.select(F.col("conv_id").cast("long")).distinct()
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("found")), "left").select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
