"""Format conversations as text for training, with a loss mask, and read such text back.

A finite-state machine walks over the roles of a conversation's turns. It says whether each turn may
follow the one before it, and emits the turn's text in segments, each with a flag that says whether
it counts for the loss. ``TEMPLATE`` declares the marks and ``NEXT`` the turn order. Strings in a
text that look like marks are escaped by a backslash, which reading back removes again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# For each role: what stands before and after its text, and whether the text counts for the loss.
TEMPLATE = {
    "system": ("[SYS]", "[/SYS]", False),
    "user": ("[INST]", "[/INST]", False),
    "assistant": ("<s>", "</s>", True),
}
# Any other role is written out: its name between the first two marks, then the text.
OTHER = ("[TURN]", "[TEXT]", "[/TURN]")
# The roles that may follow each role; None is the start.
NEXT = {None: {"system", "user"}, "system": {"user"}, "user": {"assistant"}, "assistant": {"user"}}

_MARKS = [m for before, after, _ in TEMPLATE.values() for m in (before, after)] + list(OTHER)
_ENDS = "|".join(regex.escape(m[1:]) for m in _MARKS)
_LIKE_MARK = regex.compile(rf"([<\[])(\\*)(?={_ENDS})")
_ESCAPED = regex.compile(rf"([<\[])\\(\\*)(?={_ENDS})")
_TURN = regex.compile(
    "|".join(f"{regex.escape(b)}(?P<{role}>.*?){regex.escape(a)}" for role, (b, a, _) in TEMPLATE.items())
    + f"|{regex.escape(OTHER[0])}(?P<name>.*?){regex.escape(OTHER[1])}(?P<other>.*?){regex.escape(OTHER[2])}",
    regex.DOTALL,
)


def escape(text: str) -> str:
    """Put a backslash into everything that reads like a mark, or like an escaped one."""
    return _LIKE_MARK.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def turn_segments(role: str | None, text: str | None) -> list[tuple[str, bool]]:
    """The turn's text with its marks, as segments with loss flags. Null counts as empty."""
    body = escape(text or "")
    if role in TEMPLATE:
        before, after, loss = TEMPLATE[role]
        return [(before, False), (body, loss), (after, False)]
    return [(OTHER[0] + escape(role or "") + OTHER[1], False), (body, False), (OTHER[2], False)]


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The role and text of each turn in a formatted text."""
    for turn in _TURN.finditer(formatted):
        role = turn.lastgroup
        if role == "other":
            yield unescape(turn["name"]), unescape(turn["other"])
        else:
            yield role, unescape(turn[role])


def _in_order(turns: DataFrame) -> DataFrame:
    turns = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), "role", "text"
    )
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, state = (), None
    for batch in batches:
        conversations = batch.column(0).to_pylist()
        roles = batch.column(2).to_pylist()
        allowed, segments = [], []
        for conversation, role, text in zip(conversations, roles, batch.column(3)):
            if conversation != last:
                last, state = conversation, None
            allowed.append(role in NEXT.get(state, ()))
            state = role if role in NEXT else state
            segments.append([{"text": t, "loss": x} for t, x in turn_segments(role, text.as_py())])
        kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), batch.column(2), pa.array(allowed, pa.bool_()), pa.array(segments, kind)],
            names=["conv_id", "turn", "role", "in_order", "segments"],
        )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format every row of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``turn``, ``role``, ``in_order`` (whether the turn may follow the one
    before) and ``segments`` (``text`` and ``loss``). The rows of a conversation lie together in the
    order of ``turn``, then of role and text where a turn is repeated; a null turn comes first. Turns
    out of order are formatted too. Rows are read one after another, so a conversation of any length
    needs no more memory than its longest turn.
    """
    return _in_order(turns).mapInArrow(
        _format,
        "conv_id bigint, turn bigint, role string, in_order boolean, segments array<struct<text string, loss boolean>>",
    )


class _Digest:
    """What is read back of one conversation, turn by turn."""

    def __init__(self, conversation: int):
        self.conversation = conversation
        self.turns = self.loss_chars = self.chars = 0
        self.valid = True
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, segments: list[dict], in_order: bool) -> None:
        formatted = "".join(s["text"] for s in segments)
        self.chars += len(formatted)
        self.valid &= in_order
        for role, text in read_turns(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        learned = unescape("".join(s["text"] for s in segments if s["loss"]))
        self.loss_chars += len(learned)
        self.loss.update(learned.encode())

    def row(self) -> tuple:
        return (
            self.conversation, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars, self.valid
        )


_DIGEST = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
        ("in_order", pa.bool_()),
    ]
)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, done = None, []

    def rows():
        columns = zip(*done)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _DIGEST)], schema=_DIGEST)

    for batch in batches:
        for conversation, in_order, segments in zip(*(batch.column(i) for i in (0, 3, 4))):
            conversation = conversation.as_py()
            if now is None or now.conversation != conversation:
                if now is not None:
                    done.append(now.row())
                now = _Digest(conversation)
            now.add(segments.as_py(), in_order.as_py())
        if done:
            yield rows()
            done.clear()
    if now is not None:
        done.append(now.row())
        yield rows()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read the result back, and describe each in one row.

    ``turns_sha256`` is taken of role, newline, text and newline of each turn, ``loss_sha256`` of the
    text under the loss mask. Both digests need a conversation's turns one after another.
    """
    return format_conversations(turns).mapInArrow(
        _digests,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint, in_order boolean",
    )
