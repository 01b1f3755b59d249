"""Repairing the structure of conversations by generalised LR parsing.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn. Turns that break this are deleted, given
another role, or completed by inserted empty turns, at the least total cost.

The roles are read by the LR tables of that grammar. All ways to edit are
followed at once on a graph-structured stack: stacks share their lower parts,
and of stacks with equal tops only the one with the smaller (cost, edits) goes
on. Costs are kept relative to the cheapest stack and edits relative to what
all stacks agree on. So the set of stacks returns to the same few forms, each
step is computed once per form, and a conversation of any length is read in a
stream: its turns are sorted by Spark and never held together.

Edits are one letter each, in order: ``K`` keep, ``R`` other role, ``D``
delete, ``I`` insert. Equal costs are decided by the smaller string.

Blank turns and repeats of an earlier turn (same role and text) have to go. A
text that does not end in ``.``, ``!`` or ``?`` counts as cut off, which costs
extra while the turn stays. Turns are read in the order of ``turn``, nulls
first, then by role and text. Null roles and texts count as empty, null
``conv_id`` is a conversation of its own. An empty table gives an empty result.
Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: A stack this much dearer than the cheapest can never win: the cheapest could catch up by edits of that cost.
CATCH_UP = 2 * INSERT + DELETE

#: Roles by their initials; these two can be inserted or given to a turn.
GIVEN_ROLES = {"u": "user", "a": "assistant"}
_SOUND_NEIGHBOURS = {"su", "ua", "au"}

# LR tables of: conversation -> (nothing) | pairs | s pairs; pairs -> u a | pairs u a.
_START = 0
_SHIFT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 6}, 3: {"u": 5}, 4: {"u": 5}, 5: {"a": 7}}
_REDUCED_SYMBOLS = {6: 2, 7: 3}
_PAIRS_AFTER = {0: 3, 1: 4}
_ACCEPTED = {0, 3, 4}

_SPACE = " \t\n\v\f\r"
_EMPTY_STACK = (_START, None)


def shift(stack: tuple, initial: str) -> tuple | None:
    """The stack ``(state, stack below)`` after reading a role; None if the grammar has no place for it."""
    state = _SHIFT[stack[0]].get(initial)
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in _REDUCED_SYMBOLS:
        for _ in range(_REDUCED_SYMBOLS[stack[0]]):
            stack = stack[1]
        stack = (_PAIRS_AFTER[stack[0]], stack)
    return stack


def _offer(tops: dict, stack: tuple | None, cost: int, edits: str) -> bool:
    """Merge a stack with the one that has the same top, keeping the smaller (cost, edits)."""
    if stack is None or stack[0] in tops and tops[stack[0]][:2] <= (cost, edits):
        return False
    tops[stack[0]] = (cost, edits, stack)
    return True


def _with_inserts(stacks: tuple) -> dict:
    """All stacks that inserted turns lead to, the given ones included."""
    tops, waiting = {}, list(stacks)
    for cost, edits, stack in stacks:
        _offer(tops, stack, cost, edits)
    while waiting:
        cost, edits, stack = waiting.pop()
        for initial in GIVEN_ROLES:
            more = shift(stack, initial)
            if _offer(tops, more, cost + INSERT, edits + "I"):
                waiting.append((cost + INSERT, edits + "I", more))
    return tops


def read_turn(stacks: tuple, initial: str, removed: bool, cut_off: bool) -> tuple[int, str, tuple]:
    """``(cost, edits, stacks)`` after one more turn.

    Cost and edits are what all remaining stacks have in common; the stacks
    carry only their differences.
    """
    tops: dict = {}
    for cost, edits, stack in _with_inserts(stacks).values():
        _offer(tops, stack, cost + DELETE, edits + "D")
        if not removed:
            stays = cost + CUT_OFF * cut_off
            _offer(tops, shift(stack, initial), stays, edits + "K")
            for other in GIVEN_ROLES:
                _offer(tops, shift(stack, other), stays + REROLE, edits + "R")
    least = min(cost for cost, _, _ in tops.values())
    kept = [top for top in tops.values() if top[0] <= least + CATCH_UP]
    agreed = commonprefix([edits for _, edits, _ in kept])
    return least, agreed, tuple(sorted((cost - least, edits[len(agreed) :], stack) for cost, edits, stack in kept))


def finish(stacks: tuple) -> tuple[int, str]:
    """Cost and edits of the best way to end here."""
    return min(top[:2] for top in _with_inserts(stacks).values() if top[2][0] in _ACCEPTED)


class Conversation:
    """One conversation, read turn by turn; ``repaired`` passes on its sound turns as soon as they are certain."""

    def __init__(self, conv_id, read: Callable = read_turn):
        self.conv_id, self.read = conv_id, read
        self.stacks, self.cost, self.edits = ((0, "", _EMPTY_STACK),), 0, []
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.turns, self.first, self.last, self.before = 0, None, None, None
        self.seen: set[bytes] = set()
        self.waiting: deque = deque()
        self.written = _EMPTY_STACK

    def add(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.turns, self.last = self.turns + 1, turn
        initial = role[:1]
        self.illegal += self.before is not None and self.before + initial not in _SOUND_NEIGHBOURS
        self.before = initial
        same = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        said = text.rstrip(_SPACE)
        blank, duplicate = not said, bool(said) and same in self.seen
        cut_off = not (blank or duplicate) and said[-1] not in ".!?"
        self.seen.add(same)
        self.blank, self.duplicate, self.truncated = self.blank + blank, self.duplicate + duplicate, self.truncated + cut_off
        self.waiting.append((turn, role, text))
        cost, edits, self.stacks = self.read(self.stacks, initial, blank or duplicate, cut_off)
        self.cost += cost
        yield from self._apply(edits)

    def end(self) -> Iterator[tuple]:
        cost, edits = finish(self.stacks)
        self.cost += cost
        yield from self._apply(edits)

    def _apply(self, edits: str) -> Iterator[tuple]:
        """``(turn, role, text, edit)`` of the turns that these edits leave or add."""
        self.edits.append(edits)
        for edit in edits:
            turn, role, text = (None, "", "") if edit == "I" else self.waiting.popleft()
            if edit == "D":
                continue
            initial = role[:1] if edit == "K" else next(i for i in GIVEN_ROLES if shift(self.written, i))
            self.written = shift(self.written, initial)
            yield turn, role if edit == "K" else GIVEN_ROLES[initial], text, edit

    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.turns


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, Iterator[tuple]]]:
    """Each conversation with its repaired turns, which have to be read before the next one."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    row = next(rows, None)
    read = lru_cache(1 << 16)(read_turn)  # made in the task, as cached functions can't be sent there by value

    def repaired(talk):
        nonlocal row
        while row is not None and row[0] == talk.conv_id:
            if row[1]:
                yield from talk.add(row[2], row[3] or "", row[4] or "")
            row = next(rows, None)
        yield from talk.end()

    while row is not None:
        talk = Conversation(row[0], read)
        yield talk, repaired(talk)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5_000, chars: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= size or length >= chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, length = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _report_batches(batches):
    def rows():
        for talk, repaired in _conversations(batches):
            digest, between = hashlib.sha256(), ""
            for _, role, text, _ in repaired:
                digest.update(f"{between}{role}:{text}".encode("utf-8", "surrogatepass"))
                between = "\n"
            counts = talk.gaps(), talk.blank, talk.duplicate, talk.truncated, talk.illegal, talk.cost
            yield talk.conv_id, *counts, "".join(talk.edits), digest.hexdigest()

    fields = [("conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())]
    return _in_batches(rows(), pa.schema(fields))


def _turn_batches(batches):
    def rows():
        for talk, repaired in _conversations(batches):
            for position, (turn, role, text, edit) in enumerate(repaired):
                yield talk.conv_id, position, turn, role, text, edit

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    return _in_batches(rows(), pa.schema(list(zip(["conv_id", "position", "turn", "role", "text", "edit"], kinds))))


def _in_order(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's turns in one stream, after a marker row for each of ``conversations``."""
    conv_id, turn = F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn")
    rows = turns.select(conv_id, F.lit(True).alias("is_turn"), turn, "role", "text")
    if conversations is not None:
        nothing = [F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"))]
        rows = rows.union(conversations.select(conv_id).distinct().select("conv_id", F.lit(False), *nothing))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, position, turn, role, text, edit)`` of every sound conversation, from ``conv_id, turn, role, text``."""
    schema = "conv_id long, position long, turn long, role string, text string, edit string"
    return _in_order(turns).mapInArrow(_turn_batches, schema)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cost, edits and the SHA-256 of the repaired ``role:text`` lines, one row for each conversation.

    ``conversations`` (``conv_id``) names those to report even if ``turns`` has no row of them.
    """
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    return _in_order(turns, conversations).mapInArrow(
        _report_batches, f"conv_id long, {counts}, audit string, repaired_sha256 string"
    )
