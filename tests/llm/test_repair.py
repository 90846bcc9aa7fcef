"""Repairing conversations. All turns are made up for the tests."""

import hashlib
import itertools
import re

from hypothesis import given
from hypothesis import strategies as st

from eventwide.llm.repair import audit_conversations, cheapest_edits, repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit int"
SOUND = re.compile("(s?(ua)+)?")


def plain_edits(codes):
    """All edits of each turn, with up to three inserts around each, tried one after another."""
    found = {"": {(0, "")}}
    inserts = ["".join(p) for n in range(4) for p in itertools.product("ua", repeat=n)]

    def least(options):
        best = {}
        for roles, (cost, edits) in options:
            best.setdefault(roles, set()).add((cost, edits))
        return {roles: {min(s)} for roles, s in best.items()}

    def fits(roles):
        return re.fullmatch("s?(ua)*u?", roles) is not None

    for code in codes:
        letter, fault = "sua?"[code // 3], code % 3
        out = []
        for roles, ((cost, edits),) in found.items():
            for new in inserts:
                ends = [("", 3, "D")]
                if fault != 2:
                    ends += [(letter, fault, "K"), ("u", 2 + fault, "R"), ("a", 2 + fault, "R")]
                for end, price, edit in ends:
                    if fits(roles + new + end):
                        out.append((roles + new + end, (cost + 2 * len(new) + price, edits + "I" * len(new) + edit)))
        found = least(out)
    ends = [
        (cost + 2 * len(new), edits + "I" * len(new))
        for roles, ((cost, edits),) in found.items()
        for new in inserts
        if SOUND.fullmatch(roles + new)
    ]
    return min(ends)


@given(st.lists(st.integers(0, 11), max_size=5))
def test_edits_equal_those_of_trying_everything(codes):
    assert cheapest_edits(bytes(codes)) == plain_edits(codes)


def test_long_conversations_are_mended_in_order():
    codes = bytes([3, 6] * 3000 + [3, 3, 6])
    cost, edits = cheapest_edits(codes)
    assert (cost, len(edits)) == (2, 6004)


def sha(*turns):
    return hashlib.sha256("\n".join(turns).encode()).hexdigest()


def test_faults_edits_and_digests(spark):
    long = "word " * 50_000 + "end."
    rows = [
        (1, 0, "user", "Hi.", 0), (1, 1, "assistant", "Yes!", 0),
        (2, 0, "user", "Hi.", 0), (2, 0, "user", "Hi.", 0), (2, 4, "assistant", "and then ", 0),
        (3, None, None, None, 0), (3, 1, "assistant", " \n", 0),
        (4, 7, "system", "Be kind.", 0), (4, 8, "user", long, 0),
        (5, 0, "user", "One.", 0), (5, 1, "user", "Two.", 0), (None, 0, "tool", "Odd?", 0),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 5, 6, None)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns, ids).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.", "assistant:Yes!")),
        2: (3, 0, 1, 1, 1, 4, "KDK", sha("user:Hi.", "assistant:and then ")),
        3: (0, 2, 0, 0, 1, 6, "DD", sha("")),
        4: (0, 0, 0, 0, 0, 2, "KKI", sha("system:Be kind.", f"user:{long}", "assistant:")),
        5: (0, 0, 0, 0, 1, 2, "KR", sha("user:One.", "assistant:Two.")),
        6: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 0, 0, 3, "D", sha("")),
    }
    mended = repaired_turns(turns, audit_conversations(turns)).where("conv_id = 4").collect()
    assert [(r.role, r.edit) for r in mended] == [("system", "K"), ("user", "K"), ("assistant", "I")]
    nothing = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(nothing, nothing).collect() == []
