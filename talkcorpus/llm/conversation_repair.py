"""The cheapest edits that give conversations a sound structure.

A sound conversation has an optional system turn and then user and assistant turns in
pairs; it may also be empty.  Turns are kept, deleted or given another role, and missing
ones are inserted.  The Viterbi algorithm finds the cheapest edits turn by turn: for each place
in the structure it keeps the best way there, a survivor.

The survivors' edits form a tree of backpointers, in which each node counts the
nodes that refer to it.  Branches without a survivor are cut off, and as soon as all
survivors share an ancestor, the edits up to it are final and leave the tree.  So a
conversation of any length needs the memory of its open end only.  That end is short unless all
turns have one role: which of them to rename then depends on the last one.  Of equally cheap ways the one
whose letters come first in ASCII wins.  Survivors are ranked by their whole unresolved
letters, so a tie is settled as if these were compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import light_batches

#: Places in the structure: nothing yet, after a system, a user, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
RENAME, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
#: From any place, the way on costs at most this much more than from any other:
#: two insertions, or one and a deletion, lead to an equally good one.
SLACK = 7
SPACE = " \t\n\x0b\x0c\r"

EDITS = "conv_id long, turn long, edit string, role string, text string, old_role string, fault string, cost int"
EDIT_SCHEMA = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string()),
                         ("old_role", pa.string()), ("fault", pa.string()), ("cost", pa.int32())])
BATCH_ROWS = 2_000


def missing(place: int) -> int:
    """The place after the turn that is inserted, or given its role, at ``place``."""
    return ASSISTANT if place == USER else USER


def ways(initial: str, fault: str | None) -> dict[int, list[tuple[int, int, str]]]:
    """From each place, the edits that take one turn along: (place after it,
    cost, letters), the best for each place.  K keeps, R gives another role, D deletes, I
    inserts a turn before it."""
    out = {}
    for place in FOLLOWS:
        # Insertions before a deletion are never best: after it they come first in ASCII.
        best = {place: (DELETE, "D")}
        at, more = place, UNFINISHED if fault == "truncated" else 0
        for inserted in range(0 if fault in ("blank", "duplicate") else 3):
            cost, letters = inserted * INSERT + more, "I" * inserted
            steps = [(missing(at), cost + RENAME, letters + "R")]
            if initial in FOLLOWS[at]:
                steps.append((FOLLOWS[at][initial], cost, letters + "K"))
            for to, *way in steps:
                best[to] = min(best.get(to, (1 << 30, "")), tuple(way))
            at = missing(at)
        out[place] = [(to, *way) for to, way in best.items()]
    return out


WAYS = {(i, f): ways(i, f) for i in ("s", "u", "a", "") for f in (None, "blank", "duplicate", "truncated")}
#: What completes a conversation at its end.
ENDINGS = {START: (0, ""), ASSISTANT: (0, ""), USER: (INSERT, "I"), SYSTEM: (2 * INSERT, "II")}


class Node:
    """Edits of one turn, and the edits before them.  ``children`` are the nodes that refer to it."""

    __slots__ = ("parent", "letters", "turn", "children")

    def __init__(self, parent: Node | None, letters: str, turn: tuple | None):
        self.parent, self.letters, self.turn, self.children = parent, letters, turn, []


class Repair:
    """The survivors of one conversation, and the root of what is not yet final."""

    def __init__(self):
        self.root = Node(None, "", None)
        self.survivors = {START: (0, 0, self.root)}

    def add(self, initial: str, fault: str | None, turn: tuple) -> Iterator[Node]:
        """Take the next turn along; returns the nodes that became final."""
        table = WAYS[initial if initial in ("s", "u", "a") else "", fault]
        best: dict[int, tuple] = {}
        for place, (cost, rank, node) in self.survivors.items():
            for to, more, letters in table[place]:
                if to not in best or (cost + more, rank, letters) < best[to][:3]:
                    best[to] = (cost + more, rank, letters, node)
        least = min(b[0] for b in best.values())
        # All letters end with the turn's own edit, so none of the survivors begins another one.
        order = sorted((b[1:3], to) for to, b in best.items() if b[0] <= least + SLACK)
        before = [node for _, _, node in self.survivors.values()]
        self.survivors = {}
        for rank, (_, to) in enumerate(order):
            cost, _, letters, parent = best[to]
            child = Node(parent, letters, turn)
            parent.children.append(child)
            self.survivors[to] = (cost, rank, child)
        for node in before:
            self._release(node)
        return self._final()

    def close(self) -> tuple[Iterator[Node], str]:
        """The rest of the nodes, and the letters that complete the conversation."""
        best = min((cost + ENDINGS[place][0], rank, place) for place, (cost, rank, _) in self.survivors.items())[2]
        for place, (_, _, node) in self.survivors.items():
            if place != best:
                self._release(node)
        return self._final(), ENDINGS[best][1]

    def _release(self, node: Node) -> None:
        while not node.children and node.parent:
            node.parent.children.remove(node)
            node = node.parent

    def _final(self) -> Iterator[Node]:
        while len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            yield self.root


def find_faults(rows: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault) with the turns of each conversation in one
    partition and in order: by turn (null first), role and text."""
    turns = rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    # The window needs no shuffle of its own, and rows beyond memory go to disk.
    times = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("times") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return turns.withColumn("times", times).sortWithinPartitions("conv_id", "turn", "role", "text", "times").select("conv_id", "turn", "role", "text", fault.alias("fault"))


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The edits that repair conversations of (conv_id, turn, role, text), in order.

    Each row of the result is a turn: ``edit`` is K (kept), R (another role), D (deleted) or I
    (inserted, with an empty text), ``role`` and ``text`` are what it says now (null if it is
    deleted), ``old_role`` what it was, ``fault`` its first fault: blank, duplicate (its role and
    text were there before) or truncated (no end mark).  Blank and repeated turns are deleted.
    Keeping a turn costs nothing, another role 3, an insertion 3, a deletion 4, an unfinished turn that
    stays 3.  Roles count by their first letter; null roles and texts are empty.  Rows without
    an id are one conversation.  The turns of a conversation stay together in one partition.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        conversation, repair, place = None, None, START

        def write(letters: str, turn: tuple | None) -> None:
            nonlocal place
            for edit in letters:
                if edit == "I":
                    place = missing(place)
                    out.append((conversation, None, "I", ROLES[place], "", None, None, INSERT))
                    continue
                number, role, text, fault = turn
                if edit == "D":
                    out.append((conversation, number, "D", None, None, role, fault, DELETE))
                    continue
                place = missing(place) if edit == "R" else FOLLOWS[place][role[0]]
                cost = (RENAME if edit == "R" else 0) + (UNFINISHED if fault else 0)
                out.append((conversation, number, edit, ROLES[place] if edit == "R" else role, text, role, fault, cost))

        def finish() -> None:
            nodes, ending = repair.close()
            for node in nodes:
                write(node.letters, node.turn)
            write(ending, None)

        def table() -> pa.RecordBatch:
            columns = list(zip(*out))
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, EDIT_SCHEMA)], schema=EDIT_SCHEMA)

        for batch in batches:
            for conv_id, number, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if repair is None or conv_id != conversation:
                    if repair:
                        finish()
                    conversation, repair, place = conv_id, Repair(), START
                for node in repair.add(role[:1], fault, (number, role, text, fault)):
                    write(node.letters, node.turn)
                if len(out) >= BATCH_ROWS:
                    yield table()
        if repair:
            finish()
        if out:
            yield table()

    return light_batches(find_faults(rows)).mapInArrow(run, EDITS)


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
REPORT_SCHEMA = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])


class Audit:
    """What was wrong with one conversation and what its repair took."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.cost, self.illegal = conv_id, 0, 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.lowest = self.highest = None
        self.numbers, self.before, self.letters, self.said = 0, None, [], hashlib.sha256()
        self.begun = False

    def add(self, turn: int | None, edit: str, role: str | None, text: str | None, old_role: str | None, fault: str | None, cost: int) -> None:
        self.letters.append(edit)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != "I":
            if self.before is not None:
                self.illegal += self.before[:1] + old_role[:1] not in ("su", "ua", "au")
            self.before = old_role
            # Turns come in order, so equal numbers are neighbours.
            if turn is not None and turn != self.highest:
                self.lowest, self.highest, self.numbers = turn if self.lowest is None else self.lowest, turn, self.numbers + 1
        if role is not None:
            self.said.update(f"{chr(10) if self.begun else ''}{role}:{text}".encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = self.highest - self.lowest + 1 - self.numbers if self.numbers else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.said.hexdigest()


def audit_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation in the result of ``repair_conversations``.

    ``gaps`` counts turn numbers that are missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count faulty turns, ``illegal`` neighbours whose roles do not follow
    each other.  ``audit`` has the letters of all edits, ``repaired_sha256`` is the digest of the
    repaired turns as lines ``role:text``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit = None
        for batch in batches:
            done = []
            for conv_id, *edit in zip(*(c.to_pylist() for c in batch.columns)):
                if audit is None or conv_id != audit.conv_id:
                    if audit:
                        done.append(audit.row())
                    audit = Audit(conv_id)
                audit.add(*edit)
            if done:
                yield rows_of(done)
        if audit:
            yield rows_of([audit.row()])

    def rows_of(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), REPORT_SCHEMA)], schema=REPORT_SCHEMA)

    return edits.select("conv_id", "turn", "edit", "role", "text", "old_role", "fault", "cost").mapInArrow(run, REPORT)
