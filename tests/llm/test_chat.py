"""Formatting conversations and reading them back. All turns are made up for the tests."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from eventwide.llm.chat import conversation_digests, format_conversations, read_turns, turn_segments

SCHEMA = "conv_id long, turn long, role string, text string, segments int"
PIECES = st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "[TEXT]", "[TURN]", "\\", "[", "<", "/s>", "a", "\n", "é😀"])
TEXTS = st.lists(PIECES, max_size=12).map("".join)


@given(st.lists(st.tuples(st.one_of(st.sampled_from(["system", "user", "assistant"]), TEXTS), TEXTS), max_size=5))
def test_any_turns_are_read_back(turns):
    formatted = "".join(text for role, body in turns for text, _ in turn_segments(role, body))
    assert list(read_turns(formatted)) == turns


def test_turn_order_digests_and_odd_rows(spark):
    rows = [
        (1, 1, "assistant", "fine </s>", 0),
        (1, 0, "user", "how? [/INST]", 0),
        (2, 0, "assistant", "first", 0),
        (2, None, None, None, 0),
        (3, 0, "user", "x" * 100_000, 0),
        (3, 0, "user", "x" * 100_000, 0),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    order = {(r.conv_id, r.turn, r.role): r.in_order for r in format_conversations(turns.where("conv_id < 3")).collect()}
    assert order == {(1, 0, "user"): True, (1, 1, "assistant"): True, (2, None, None): False, (2, 0, "assistant"): False}
    got = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert [got[i].n_turns for i in (1, 2, 3)] == [2, 2, 2]
    assert got[1].turns_sha256 == hashlib.sha256(b"user\nhow? [/INST]\nassistant\nfine </s>\n").hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (9, hashlib.sha256(b"fine </s>").hexdigest())
    assert got[2].turns_sha256 == hashlib.sha256(b"\n\nassistant\nfirst\n").hexdigest()
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).collect() == []
