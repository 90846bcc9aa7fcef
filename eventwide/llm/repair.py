"""Repairing the structure of damaged conversations with the cheapest edits.

A sound conversation is an optional system turn, then user and assistant turns in turn, ending with the
assistant. Roles are told by their first letter. Each turn is kept (free), gets the other role of user and
assistant (2) or is deleted (3), and empty user and assistant turns may be inserted anywhere (2 each). Blank
and repeated turns have to go; a turn whose text breaks off costs 1 more if it stays.

The edits are found by halving: the costs of reaching each of four states from the front meet the costs
of ending well from the back in the middle of a conversation. That fixes the state there, and each half is
solved in the same way. Only two cost vectors are held at a time, whatever the length.

Conversations are read as sorted rows. Their texts pass one by one; what is kept of a whole conversation is
one byte and one turn number for each turn, and its edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwide.llm.staging import written

_SPACE = " \t\n\v\f\r"

# States: nothing yet, after a system, a user and an assistant turn. Where each letter leads from there:
_AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# The only state that an inserted or renamed turn can lead to, and that turn's role.
_NEXT = (2, 2, 3, 2)
_ROLE = {2: "user", 3: "assistant"}
# What is missing at the end: an answer, or a question and an answer.
_CLOSING = ("", "II", "I", "")

_LETTERS = "sua"
_SOUND, _TRUNCATED, _GONE = range(3)
_NEVER = 1 << 60


def _moves(code: int) -> list[tuple[int, int, int, str]]:
    """``(from, to, cost, edits)`` for one turn: inserts before it, then what happens to it."""
    letter, fault = _LETTERS[code // 3 : code // 3 + 1], code % 3
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state = start
        for inserts in range(3):
            ends = [(state, 3, "D")]
            if fault != _GONE:
                ends.append((_NEXT[state], 2 + fault, "R"))
                if letter in _AFTER[state]:
                    ends.append((_AFTER[state][letter], fault, "K"))
            for end, cost, edit in ends:
                found = (cost + 2 * inserts, "I" * inserts + edit)
                best[start, end] = min(found, best.get((start, end), found))
            state = _NEXT[state]
    return [(a, b, cost, edits) for (a, b), (cost, edits) in best.items()]


_MOVES = [_moves(code) for code in range(12)]


def _forward(codes: bytes, lo: int, hi: int, start: int) -> list[tuple[int, int]]:
    """For each state after turn ``hi``: the least cost, and the place of its edits in ASCII order.

    All edits up to a turn end with what happens to it, so none is the beginning of another, and
    their order stays when more edits follow.
    """
    costs, ranks = [_NEVER] * 4, [0] * 4
    costs[start] = 0
    for i in range(lo, hi):
        best: list = [None] * 4
        for a, b, cost, edits in _MOVES[codes[i]]:
            if costs[a] < _NEVER:
                found = (costs[a] + cost, ranks[a], edits)
                if best[b] is None or found < best[b]:
                    best[b] = found
        order = sorted((found[1:], b) for b, found in enumerate(best) if found)
        ranks = [0] * 4
        for rank, (_, b) in enumerate(order):
            ranks[b] = rank
        costs = [found[0] if found else _NEVER for found in best]
    return list(zip(costs, ranks))


def _backward(codes: bytes, lo: int, hi: int, ends: list[int]) -> list[int]:
    """For each state before turn ``lo``: the least cost of the turns up to ``hi``, and of the end there."""
    costs = ends
    for i in range(hi - 1, lo - 1, -1):
        best = [_NEVER] * 4
        for a, b, cost, _ in _MOVES[codes[i]]:
            best[a] = min(best[a], cost + costs[b])
        costs = best
    return costs


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The cost and the edits (``K``, ``R``, ``D``, ``I``) of a conversation, ASCII-least among the cheapest.

    ``codes`` has one byte for each turn, as ``turn_code`` makes them.
    """
    if not codes:
        return 0, ""
    edits: list[str] = []
    total = None
    # Parts still to solve, the first on top: turns, state before them, and state after them (None: a sound end).
    parts: list[tuple[int, int, int, int | None]] = [(0, len(codes), 0, None)]
    while parts:
        lo, hi, start, end = parts.pop()
        ends = [2 * len(c) for c in _CLOSING] if end is None else [0 if s == end else _NEVER for s in range(4)]
        if hi - lo == 1:
            cost, text = min(
                (cost + ends[b], text + (_CLOSING[b] if end is None else ""))
                for a, b, cost, text in _MOVES[codes[lo]]
                if a == start
            )
            edits.append(text)
            total = cost if total is None else total
            continue
        middle = (lo + hi) // 2
        before, after = _forward(codes, lo, middle, start), _backward(codes, middle, hi, ends)
        cost, _, state = min((c + after[s], rank, s) for s, (c, rank) in enumerate(before))
        total = cost if total is None else total
        parts.append((middle, hi, state, end))
        parts.append((lo, middle, start, state))
    return total, "".join(edits)


def turn_code(letter: Column, fault: Column) -> Column:
    """One byte for a turn: its role's letter (system, user, assistant, other) and what happens to its text."""
    role = F.when(letter == "s", 0).when(letter == "u", 1).when(letter == "a", 2).otherwise(3)
    return (role * 3 + fault).cast("tinyint")


def _keyed(turns: DataFrame) -> DataFrame:
    """The turns with a short key of their text, by which rows of one turn number are ordered."""
    return turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        F.col("role").cast("string").alias("role"),
        F.col("text").cast("string").alias("text"),
        F.xxhash64("text").alias("key"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("key2"),
    )


_ORDER = ("conv_id", "turn", "role", "key", "key2")
_COUNTS = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _audit(conversation: int | None, turns: np.ndarray, rows: np.ndarray) -> tuple:
    known = turns[turns != _NO_TURN]
    gaps = int(known[-1]) - int(known[0]) + 1 - int((np.diff(known) != 0).sum()) - 1 if len(known) else 0
    codes, faults = rows // 4, rows % 4
    letters = codes // 3
    pairs = letters[:-1] * 4 + letters[1:]
    legal = np.isin(pairs, (0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1))
    counts = np.bincount(faults, minlength=4)
    cost, edits = cheapest_edits(codes.astype(np.uint8).tobytes())
    return conversation, gaps, *map(int, counts[1:]), int((~legal).sum()), cost, edits


_NO_TURN = np.iinfo(np.int64).min
_AUDITS = pa.schema(
    [("conv_id", pa.int64())]
    + [(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string())]
)


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of rows with the same ``conv_id``, from ``(conv_id, turn, row)``."""
    now, parts = None, []

    def done() -> tuple:
        return _audit(now[0], *(np.concatenate(p) for p in zip(*parts)))

    for batch in batches:
        if not batch.num_rows:
            continue
        ids, known = batch.column(0).fill_null(0).to_numpy(), batch.column(0).is_valid().to_numpy(zero_copy_only=False)
        turns, rows = batch.column(1).fill_null(_NO_TURN).to_numpy(), batch.column(2).to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (known[1:] != known[:-1]))))
        found = []
        for lo, hi in zip(starts, np.append(starts[1:], len(ids))):
            conversation = (int(ids[lo]) if known[lo] else None,)
            if parts and conversation != now:
                found.append(done())
                parts = []
            now = conversation
            parts.append((turns[lo:hi], rows[lo:hi]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), _AUDITS)], schema=_AUDITS)
    if parts:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(done(), _AUDITS)], schema=_AUDITS)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """The faults of each conversation of ``turns(conv_id, turn, role, text)``, and the edits that mend it.

    Turns are taken by number, null first, and rows of one number by role and a key of the text. Each turn
    counts for its first fault: ``blank``, ``duplicate`` (role and text occurred before) or ``truncated``
    (the text doesn't end with ``.``, ``!`` or ``?``). ``gaps`` are missing turn numbers, ``illegal`` the
    neighbours whose roles may not follow each other. ``audit`` has one letter for each edit, in order. A
    null text is blank, and a null role fits nowhere. A conversation of any length costs a task ten bytes a turn.
    """
    end = F.rtrim(F.coalesce("text", F.lit("")), F.lit(_SPACE))
    of_text = _keyed(turns).select(
        *_ORDER,
        (end == "").alias("blank"),
        F.substring(end, -1, 1).isin(".", "!", "?").alias("ended"),
    )
    # Rows of one role and text: all but the first are repeats.
    same = "row_number() OVER (PARTITION BY conv_id, role, key, key2 ORDER BY turn)"
    fault = F.when(F.col("blank"), 1).when(F.col("n") > 1, 2).when(~F.col("ended"), 3).otherwise(0)
    what = F.when(fault == 3, _TRUNCATED).when(fault == 0, _SOUND).otherwise(_GONE)
    code = turn_code(F.substring(F.coalesce("role", F.lit("")), 1, 1), what)
    return (
        of_text.withColumn("n", F.expr(same))
        .select(*_ORDER, (code.cast("bigint") * 4 + fault).alias("row"))
        .repartition("conv_id")
        .sortWithinPartitions(*_ORDER)
        .select("conv_id", "turn", "row")
        .mapInArrow(_audits, f"conv_id bigint, {_COUNTS}")
    )


_TURNS = pa.schema([("conv_id", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])


class _Editor:
    """Applies the edits of one conversation to its turns as they come."""

    def __init__(self, edits: str):
        self.edits, self.at, self.state = edits, 0, 0

    def _named(self) -> str:
        self.state = _NEXT[self.state]
        return _ROLE[self.state]

    def inserted(self) -> Iterator[tuple[str, str, str]]:
        while self.edits[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._named(), "", "I"

    def turn(self, role: str | None, text: str | None) -> Iterator[tuple[str, str, str]]:
        yield from self.inserted()
        edit = self.edits[self.at]
        self.at += 1
        if edit == "K":
            self.state = _AFTER[self.state][role[0]]
            yield role, text, edit
        elif edit == "R":
            yield self._named(), text, edit


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns from rows ``(conv_id, audit, role, text)``, where each conversation's audit comes first."""
    now, editor = None, None
    for batch in batches:
        out = []
        for conversation, edits, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if edits is not None:
                if editor is not None:
                    out += [(now, *t) for t in editor.inserted()]
                now, editor = conversation, _Editor(edits)
            else:
                out += [(now, *t) for t in editor.turn(role, text)]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _TURNS)], schema=_TURNS)
    rest = [(now, *t) for t in editor.inserted()] if editor is not None else []
    if rest:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rest), _TURNS)], schema=_TURNS)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits in ``audits`` (of ``audit_conversations``): ``conv_id``, ``role``, ``text``, ``edit``.

    The rows of a conversation lie together, in order. Deleted turns are gone.
    """
    first = audits.select("conv_id", "audit", F.lit(0).alias("part"), *[F.lit(None).alias(c) for c in ("turn", "role", "key", "key2", "text")])
    rows = _keyed(turns).withColumn("audit", F.lit(None).cast("string")).withColumn("part", F.lit(1))
    return (
        rows.unionByName(first)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", *_ORDER[1:])
        .select("conv_id", "audit", "role", "text")
        .mapInArrow(_edited, "conv_id bigint, role string, text string, edit string")
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": pa.array([now], pa.int64()), "repaired_sha256": [digest.hexdigest()]})

    for batch in batches:
        for conversation, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if digest is None or conversation != now:
                if digest is not None:
                    yield row()
                now, digest = conversation, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
    if digest is not None:
        yield row()


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired turns for every ``conv_id`` of ``conversations``.

    The digest is taken of ``role:text`` of each repaired turn, joined by newlines. A conversation without
    turns has no faults, no edits and the digest of nothing. Several rows of one ``conv_id`` give one.
    """
    audits = written(audit_conversations(turns), "audits")
    digests = repaired_turns(turns, audits).mapInArrow(_digests, "conv_id bigint, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").cast("bigint").alias("id")).distinct()
    found = ids.join(audits, F.expr("id <=> conv_id"), "left").drop("conv_id")
    found = found.join(digests, F.expr("id <=> conv_id"), "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select(
        F.col("id").alias("conv_id"),
        *counts,
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
