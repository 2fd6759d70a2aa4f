"""Repair of conversations whose turns do not follow the order of roles that chat training needs.

The allowed role sequences form a small grammar.  A generalised LR parser reads
the turns with edits allowed: keep or delete a turn, give it another role, or
insert an empty one.  All parses advance together as stacks with shared tails;
equal stacks merge into the one with the least cost, ties by the least audit
string, so the cheapest repair is exact and needs time in line with the turns.
"""

from __future__ import annotations

import hashlib
import os
import sys
import tempfile
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cinepulse.llm.batches import prepare_workers

#: Role sequences: an optional system turn, then exchanges of user and assistant; or nothing.
#: Terminals are the first letters of the roles.
GRAMMAR = [("conversation", ""), ("conversation", ["exchanges"]), ("conversation", ["s", "exchanges"]),
           ("exchanges", ["u", "a"]), ("exchanges", ["exchanges", "u", "a"])]
#: Roles that a repair may give to a turn or insert.
ROLES = {"u": "user", "a": "assistant"}
#: Costs of the edits, and of keeping a turn that was cut off.
REROLE, DELETE, INSERT, KEEP_TRUNCATED = 2, 3, 2, 1

#: Extra cost at most to finish from one stack as from any other: an insertion and a deletion.
DETOUR = INSERT + DELETE
#: Turns between two clearings of the audits, and turns up to which repairs are remembered.
CLEAR_TURNS, REMEMBERED_TURNS = 256, 64
#: Bytes of a conversation's text held in memory; more goes to a temporary file of the task.
MEMORY_BYTES = 32 << 20

WHITE = " \t\n\v\f\r"

Stack = tuple  # (state, the stack below), or () below the first state


def _closure(items: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
    """LR items (rule, place of the dot) with all rules that may begin at their dots."""
    found, open_items = set(items), list(items)
    while open_items:
        rule, dot = open_items.pop()
        for other, (name, _) in enumerate(GRAMMAR):
            if GRAMMAR[rule][1][dot:dot + 1] == [name] and (other, 0) not in found:
                found.add((other, 0))
                open_items.append((other, 0))
    return frozenset(found)


#: State before the first turn: every rule for a whole conversation.
START: Stack = (_closure({(i, 0) for i, (name, _) in enumerate(GRAMMAR) if name == "conversation"}), ())
ACCEPTED: Stack = ("conversation", START)


@lru_cache(maxsize=None)
def _shift(stack: Stack, symbol: str) -> Stack | None:
    """``stack`` with ``symbol`` on top, None where the grammar forbids it."""
    if stack == ACCEPTED:
        return None
    if stack == START and symbol == "conversation":
        return ACCEPTED
    items = {(rule, dot + 1) for rule, dot in stack[0] if GRAMMAR[rule][1][dot:dot + 1] == [symbol]}
    return (_closure(items), stack) if items else None


@lru_cache(maxsize=None)
def _reduced(stack: Stack) -> list[Stack]:
    """The stacks that replace a complete rule on top of ``stack`` by its name."""
    found = []
    for rule, dot in stack[0] if stack != ACCEPTED else ():
        name, parts = GRAMMAR[rule]
        if dot == len(parts):
            below = stack
            for _ in parts:
                below = below[1]
            found.append(_shift(below, name))
    return found


Tops = dict[Stack, tuple[int, str]]  # the cheapest edits that lead to each stack


def _offer(tops: Tops, stack: Stack | None, cost: int, audit: str) -> bool:
    if stack is None or tops.get(stack, (cost, audit + "~")) <= (cost, audit):
        return False
    tops[stack] = cost, audit
    return True


def _settle(tops: Tops) -> Tops:
    """Add the stacks reached by reductions and insertions."""
    waiting = list(tops)
    while waiting:
        stack = waiting.pop()
        cost, audit = tops[stack]
        waiting += [r for r in _reduced(stack) if _offer(tops, r, cost, audit)]
        waiting += [s for role in ROLES if _offer(tops, s := _shift(stack, role), cost + INSERT, audit + "I")]
    return tops


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair: K(eep), R(erole), D(elete) and I(nsert) in order.

    Each turn is the first letter of its role, in upper case if the text was cut
    off, or ``-`` if the turn has to go.  Of equally cheap repairs the audit that
    is least in ASCII counts.
    """
    tops, done = _settle({START: (0, "")}), []
    for number, turn in enumerate(turns, 1):
        after: Tops = {}
        role, extra = turn.lower(), KEEP_TRUNCATED * turn.isupper()
        for stack, (cost, audit) in tops.items():
            _offer(after, stack, cost + DELETE, audit + "D")
            if turn != "-":
                _offer(after, _shift(stack, role), cost + extra, audit + "K")
                for other in ROLES:
                    _offer(after, _shift(stack, other), cost + REROLE + extra, audit + "R")
        tops = _settle(after)
        if number % CLEAR_TURNS == 0:
            most = min(tops.values())[0] + DETOUR
            tops = {stack: top for stack, top in tops.items() if top[0] <= most}
            shared = os.path.commonprefix([audit for _, audit in tops.values()])
            done.append(shared)
            tops = {stack: (cost, audit[len(shared):]) for stack, (cost, audit) in tops.items()}
    cost, audit = tops[ACCEPTED]
    return cost, "".join([*done, audit])


_remembered_edits = lru_cache(maxsize=100_000)(cheapest_edits)


class Conversation:
    """The turns of one conversation in order, with their faults.

    Texts beyond ``MEMORY_BYTES`` wait in a temporary file, so a task holds only a
    few dozen bytes a turn of a giant conversation.
    """

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self._turns: list = []
        self._roles: list[str] = []
        self._codes: list[str] = []
        self._seen: set[bytes] = set()
        self._texts, self._sizes = tempfile.SpooledTemporaryFile(MEMORY_BYTES), array("q")
        self._first = self._last = None
        self._distinct = 0

    def add(self, turn: int | None, role: str, text: str) -> None:
        if self._roles and self._roles[-1][:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        if turn is not None and turn != self._last:
            self._first, self._last = turn if self._first is None else self._first, turn
            self._distinct += 1
        raw, ending = text.encode(), text.rstrip(WHITE)[-1:]
        mark = xxhash.xxh3_128_digest(f"{len(role)}:{role}".encode() + raw)
        code = role[:1] if role[:1] in ("s", "u", "a") else "x"
        if not ending:
            self.blank, code = self.blank + 1, "-"
        elif mark in self._seen:
            self.duplicate, code = self.duplicate + 1, "-"
        elif ending not in ".!?":
            self.truncated, code = self.truncated + 1, code.upper()
        self._seen.add(mark)
        self._turns.append(turn)
        self._roles.append(sys.intern(role))
        self._codes.append(code)
        self._texts.write(raw)
        self._sizes.append(len(raw))

    @property
    def gaps(self) -> int:
        """Numbers missing between the first and the last turn."""
        return 0 if self._first is None else self._last - self._first + 1 - self._distinct

    def edits(self) -> tuple[int, str]:
        return (_remembered_edits if len(self._codes) <= REMEMBERED_TURNS else cheapest_edits)("".join(self._codes))

    def repaired(self, audit: str) -> Iterator[tuple[int | None, str, bytes, str]]:
        """Turn number (None if inserted), role, text and edit of every turn that ``audit`` leaves."""
        self._texts.seek(0)
        at, before = 0, "a"
        for edit in audit:
            turn, role, text = None, None, b""
            if edit != "I":
                turn, role, text = self._turns[at], self._roles[at], self._texts.read(self._sizes[at])
                at += 1
            if edit == "D":
                continue
            if edit != "K":
                role = ROLES["a" if before == "u" else "u"]
            before = role[0]
            yield turn, role, text, edit


def _map_conversations(turns: DataFrame, rows: Callable[[Conversation], Iterator[tuple]], schema: T.StructType) -> DataFrame:
    """The rows that ``rows`` makes of each conversation, which one task reads turn by turn."""
    prepare_workers(turns.sparkSession)
    ordered = (turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                            F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
                            F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, made, size = None, [], 0

        def batch_of(made: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*made), arrow.types)], schema=arrow)

        def finished(conversation: Conversation) -> Iterator[pa.RecordBatch]:
            nonlocal made, size
            for row in rows(conversation):
                made.append((conversation.conv_id, *row))
                size += 64 + sum(len(v) for v in row if isinstance(v, (str, bytes)))
                if size > 8 << 20:
                    yield batch_of(made)
                    made, size = [], 0

        for batch in batches:
            for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        yield from finished(current)
                    current = Conversation(conv_id)
                current.add(turn, role, text)
        if current is not None:
            yield from finished(current)
        if made:
            yield batch_of(made)

    return ordered.mapInArrow(run, schema)


def _schema(turns: DataFrame, columns: str) -> T.StructType:
    return T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType), *T.StructType.fromDDL(columns)])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after its cheapest repair.

    ``turns`` has ``conv_id``, ``turn`` (its place), ``role`` and ``text``; other
    columns take no part, and NULL roles and texts read as one space.  Turns
    stand in order of ``turn``, NULL first, ties by role and text.  Blank turns
    and repeats of an earlier turn go.

    Columns: ``conv_id``, ``position`` (from 1), ``turn`` (NULL if inserted),
    ``role``, ``text`` and ``edit`` (K kept, R given another role, I inserted).
    Conversations of which nothing is left have no rows; an empty table gives
    none.
    """
    def rows(conversation: Conversation) -> Iterator[tuple]:
        _, audit = conversation.edits()
        for position, (turn, role, text, edit) in enumerate(conversation.repaired(audit), 1):
            yield position, turn, role, text.decode(), edit

    return _map_conversations(turns, rows, _schema(turns, "position int, turn long, role string, text string, edit string"))


def conversation_faults(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` with its faults, its cheapest repair and a checksum of the result.

    ``gaps`` are numbers missing between its turns.  ``blank``, ``duplicate`` and
    ``truncated`` (no final ``.``, ``!`` or ``?``) count turns by their first
    fault, ``illegal`` neighbours whose roles may not follow each other.
    ``audit`` lists the edits that ``repair_conversations`` makes, D for deleted
    turns included, and ``cost`` is their cost.  ``repaired_sha256`` covers the
    repaired turns as ``role:text`` lines.  Input and its odd cases are as there.
    """
    def rows(conversation: Conversation) -> Iterator[tuple]:
        cost, audit = conversation.edits()
        digest = hashlib.sha256()
        for number, (_, role, text, _) in enumerate(conversation.repaired(audit)):
            digest.update(b"\n" * (number > 0) + role.encode() + b":" + text)
        yield (conversation.gaps, conversation.blank, conversation.duplicate, conversation.truncated,
               conversation.illegal, cost, audit, digest.hexdigest())

    return _map_conversations(turns, rows, _schema(
        turns, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"))
