"""Repairs the structure of conversations: who speaks when, and what can't be a turn.

A sound conversation has an optional system turn, then user and assistant in turn, the
assistant last. The cheapest edits that get there are found by a Viterbi search with one
survivor for each state (nothing yet, system, user or assistant spoke last).

Survivors share most of their past. It is kept as a tree of back pointers that counts
references: branches without a survivor are cut off, and once all survivors descend from
one edit, everything up to it is decided and leaves memory. So a conversation streams
through, however long it is. Only a stretch in which nothing is decided is held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED = 3  # extra cost of a truncated turn that stays
SPEAKERS = {"u": "user", "a": "assistant"}
# By last speaker ("" at the start): who may speak next.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
SOUND = {"su", "ua", "au"}


class Turn(NamedTuple):
    conversation: object
    number: int | None
    role: str
    text: str
    fault: str | None  # blank, duplicate or truncated


class Edit:
    """A node of the tree: what was done to ``turn`` (None: inserted), after ``before``."""

    __slots__ = ("before", "depth", "kind", "role", "turn", "after", "held")

    def __init__(self, before: Edit | None, kind: str = "", role: str = "", turn: Turn | None = None):
        self.before, self.kind, self.role, self.turn = before, kind, role, turn
        self.depth = before.depth + 1 if before else 0
        self.after: list[Edit] = []
        self.held = 0  # by survivors

    def sooner(self, other: Edit) -> bool:
        """Whether the kinds of edits up to this one sort before those up to ``other``.

        Both are compared as a whole back to the edit that they share. None is the other's
        beginning if they cost the same.
        """
        a, b, least = self, other, False
        while a is not b:
            deeper, higher = a.depth >= b.depth, b.depth >= a.depth
            if deeper and higher and a.kind != b.kind:
                least = a.kind < b.kind
            a, b = (a.before if deeper else a), (b.before if higher else b)
        return least


class Repair:
    """Finds the cheapest edits of one conversation; of equally cheap ones, the least by kind."""

    def __init__(self):
        self.root = Edit(None)
        self.root.held = 1
        self.survivors: dict[str, tuple[int, Edit]] = {"": (0, self.root)}

    def add(self, turn: Turn) -> list[Edit]:
        """Take the next turn; return the edits that are decided now."""
        self._insert()
        new: dict[str, tuple[int, Edit]] = {}
        extra = TRUNCATED if turn.fault == "truncated" else 0
        for state, (cost, last) in self.survivors.items():
            self._offer(new, state, cost + COST[DELETE], last, DELETE, "", turn)
            if turn.fault in ("blank", "duplicate"):
                continue
            for speaker in NEXT[state]:
                if turn.role[:1] == speaker:
                    self._offer(new, speaker, cost + extra, last, KEEP, turn.role, turn)
                elif speaker in SPEAKERS:
                    self._offer(new, speaker, cost + extra + COST[REROLE], last, REROLE, SPEAKERS[speaker], turn)
        self._replace(new)
        return self._decided()

    def finish(self) -> tuple[int, list[Edit]]:
        """The cost of all edits, and those not returned yet."""
        self._insert()
        ends = {"": min_of([self.survivors[s] for s in ENDS if s in self.survivors])}
        cost = ends[""][0]
        self._replace(ends)
        return cost, self._decided()

    def _offer(self, to: dict, state: str, cost: int, last: Edit, kind: str, role: str, turn: Turn | None) -> bool:
        found = to.get(state)
        if found and found[0] < cost:
            return False
        edit = Edit(last, kind, role, turn)
        if found and found[0] == cost and not edit.sooner(found[1]):
            return False
        to[state] = cost, edit
        return True

    def _insert(self) -> None:
        """Let survivors say something themselves, where that is cheaper than what is known."""
        new, changed = dict(self.survivors), True
        while changed:
            changed = False
            for state, (cost, last) in list(new.items()):
                for speaker in NEXT[state]:
                    if speaker in SPEAKERS:
                        changed |= self._offer(new, speaker, cost + COST[INSERT], last, INSERT, SPEAKERS[speaker], None)
        # After an assistant all may follow that may follow a system turn, and all that may open
        # a conversation but for one system turn, which could be deleted.
        spoken = new["a"][0]
        self._replace({s: x for s, x in new.items() if x[0] <= spoken + {"": COST[DELETE], "s": 0}.get(s, x[0])})

    def _replace(self, new: dict[str, tuple[int, Edit]]) -> None:
        for _, edit in new.values():
            edit.held += 1
            while edit.before and edit not in edit.before.after:
                edit.before.after.append(edit)
                edit = edit.before
        for _, edit in self.survivors.values():
            edit.held -= 1
            while edit.before and not edit.held and not edit.after:
                edit.before.after.remove(edit)
                edit = edit.before
        self.survivors = new

    def _decided(self) -> list[Edit]:
        """Edits that all survivors share; the tree then starts at the last of them."""
        out = []
        while not self.root.held and len(self.root.after) == 1:
            self.root = self.root.after[0]
            self.root.before = None
            out.append(self.root)
        return out


def min_of(survivors: list[tuple[int, Edit]]) -> tuple[int, Edit]:
    best = survivors[0]
    for cost, edit in survivors[1:]:
        if cost < best[0] or cost == best[0] and edit.sooner(best[1]):
            best = cost, edit
    return best


class Report:
    """What was found in one conversation and done to it."""

    FIELDS = (
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    )

    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = None
        self.numbers = self.illegal = 0
        self.speaker = None
        self.kinds: list[str] = []
        self.digest = hashlib.sha256()
        self.empty = True

    def found(self, turn: Turn) -> None:
        if turn.fault:
            self.faults[turn.fault] += 1
        if turn.number is not None and turn.number != self.last:
            self.first = turn.number if self.first is None else self.first
            self.last = turn.number
            self.numbers += 1
        speaker = turn.role[:1]
        self.illegal += self.speaker is not None and self.speaker + speaker not in SOUND
        self.speaker = speaker

    def done(self, edits: list[Edit]) -> None:
        for edit in edits:
            self.kinds.append(edit.kind)
            if edit.kind != DELETE:
                line = f"{edit.role}:{edit.turn.text if edit.turn else ''}"
                self.digest.update((line if self.empty else "\n" + line).encode())
                self.empty = False

    def values(self, cost: int) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return gaps, *self.faults.values(), self.illegal, cost, "".join(self.kinds), self.digest.hexdigest()


def in_order(df: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """(conversation, turn, role, text, fault), each conversation's turns together and in order.

    Turns without a number come first; turns with the same number are ordered by role and
    text. Null roles and texts are one space. Only conversations are dealt out, once; repeated
    turns are found where they lie.
    """
    rows = df.select(
        F.col(conv_col).alias("conversation"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    ).repartition("conversation")
    seen = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    words = F.btrim("text", F.lit(SPACES))
    fault = F.when(words == "", "blank").when(F.col("seen"), "duplicate").when(~F.substring(words, -1, 1).isin(*".!?"), "truncated")
    return (
        rows.withColumn("seen", seen)
        .select("conversation", "turn", "role", "text", fault.alias("fault"))
        .sortWithinPartitions("conversation", F.asc_nulls_first("turn"), "role", "text")
    )


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Report | None, list[Edit], int]]:
    """(conversation, report, edits, cost) whenever edits are decided; ``report`` comes with the last."""
    repair = report = last = None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            turn = Turn(*row)
            if repair is None or turn.conversation != last:
                if repair is not None:
                    cost, edits = repair.finish()
                    report.done(edits)
                    yield last, report, edits, cost
                repair, report, last = Repair(), Report(), turn.conversation
            report.found(turn)
            edits = repair.add(turn)
            if edits:
                report.done(edits)
                yield last, None, edits, 0
    if repair is not None:
        cost, edits = repair.finish()
        report.done(edits)
        yield last, report, edits, cost


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held), schema)], schema=schema)


def repair_conversations(df: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The repaired turns of all conversations: (conv_id, position, role, text, edit, turn).

    ``position`` counts from 0 within a conversation; ``edit`` says whether a turn was kept
    (K), given another role (R) or inserted (I); ``turn`` is its old number. Other columns of
    ``df`` take no part. Rows without a conversation id are one conversation.
    """
    kind = df.schema[conv_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns(conversations: Iterator) -> Iterator[tuple]:
            position = 0
            for conversation, report, edits, _ in conversations:
                for edit in edits:
                    if edit.kind != DELETE:
                        old = edit.turn
                        yield conversation, position, edit.role, old.text if old else "", edit.kind, old.number if old else None
                        position += 1
                if report:
                    position = 0

        first = next(batches, None)
        if first is None:
            return
        types = [first.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
        names = [conv_col, "position", "role", "text", "edit", "turn"]
        yield from _batches(turns(_repaired(_with(first, batches))), pa.schema(list(zip(names, types, strict=True))))

    return in_order(df, conv_col).mapInArrow(
        run, f"`{conv_col}` {kind}, position long, role string, text string, edit string, turn long"
    )


def report_conversations(df: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row for each conversation: its faults, and the edits that repair it.

    ``gaps``: missing turn numbers. ``blank``, ``duplicate`` and ``truncated``: turns by their
    first fault. ``illegal``: neighbours that can't follow each other. ``cost`` and ``audit``:
    the cheapest edits. ``repaired_sha256``: digest of the repaired turns, one ``role:text`` a line.
    """
    kind = df.schema[conv_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        names = [conv_col, *(x.split()[0] for x in Report.FIELDS.split(", "))]
        types = [first.schema.field(0).type, *[pa.int64()] * 6, pa.string(), pa.string()]
        done = ((c, *report.values(cost)) for c, report, _, cost in _repaired(_with(first, batches)) if report)
        yield from _batches(done, pa.schema(list(zip(names, types, strict=True))))

    return in_order(df, conv_col).mapInArrow(run, f"`{conv_col}` {kind}, {Report.FIELDS}")


def _with(first: pa.RecordBatch, others: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from others
