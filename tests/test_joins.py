import itertools
import operator
import random

import pytest
from pyspark.sql import functions as F

from eventwide.operators import joins
from eventwide.operators.joins import _witnesses, match_on_columns, may_match

COMPARE = {
    "=": operator.eq,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
VALUES = [None, 1, 2, 3]
TARGETS = {
    "several": [(1, 3), (2, 2), (2, None), (None, 1), (3, 2), (2, 2)],
    "one": [(2, 2)],
    "none": [],
}


@pytest.mark.parametrize("target", TARGETS)
def test_every_comparator_matches_like_a_comparison_of_all_pairs(spark, target):
    source = [(i, a, b) for i, (a, b) in enumerate(itertools.product(VALUES, VALUES))]
    left = spark.createDataFrame(source, "id int, a int, b int")
    right = spark.createDataFrame(TARGETS[target], "a int, b int")
    for (sign, op), (word, join) in itertools.product(COMPARE.items(), (("and", all), ("or", any))):
        def meets(t, s):
            return t is not None and s is not None and op(t, s)

        want = [i for i, a, b in source if any(join((meets(x, a), meets(y, b))) for x, y in TARGETS[target])]
        got = match_on_columns(left, right, ["a", "b"], sign, word)
        assert got.columns == ["id", "a", "b"]
        assert sorted(r.id for r in got.collect()) == want, (sign, word)
        rest = match_on_columns(left, right, ["a", "b"], sign, word, "left_anti")
        assert sorted(r.id for r in rest.collect()) == [i for i, _, _ in source if i not in want], (sign, word)


def test_five_columns_match_like_a_comparison_of_all_pairs(spark):
    chance = random.Random(5)

    def rows(n):
        # Few values in some columns, many in others, and a null now and then.
        return [
            tuple(None if chance.random() < 0.03 else kind(chance.randrange(size)) for kind, size in zip((str, int, int, str, int), (3, 2, 9, 40, 60)))
            for _ in range(n)
        ]

    schema = "a string, b long, c int, `d.e` string, f long"
    source, target = rows(120), rows(14)
    left, right = spark.createDataFrame([(i, *r) for i, r in enumerate(source)], "id int, " + schema), spark.createDataFrame(target, schema)
    for sign, op in COMPARE.items():
        want = [
            i for i, s in enumerate(source)
            if any(all(x is not None and y is not None and op(x, y) for x, y in zip(t, s)) for t in target)
        ]
        found = match_on_columns(left, right, right.columns, sign)
        assert "NestedLoop" not in found._jdf.queryExecution().toString()
        assert sorted(r.id for r in found.collect()) == want, sign


def test_witnesses_do_not_grow_with_the_table(spark):
    target = spark.range(20_000).select(*[(F.col("id") * p % 997).alias(f"c{p}") for p in (2, 3, 5)])
    assert len(_witnesses(target, target.columns)) <= 16


def test_a_table_matches_itself(spark):
    rows = spark.createDataFrame([(1, 2, 3), (2, 3, 4), (2, 3, 4)], "a int, b int, c int")
    assert match_on_columns(rows, rows, ["a", "b", "c"], "<").count() == 2
    assert match_on_columns(rows, rows, ["a", "b", "c"], ">=").count() == 3


def test_few_stored_rows_are_left_for_a_small_delivery(spark):
    stored = spark.range(50_000).selectExpr("id", "if(id % 9 = 0, null, cast(id as string)) as user", "id as other")
    delivery = stored.where("id % 500 = 0").select("id", "user")
    found = may_match(stored, delivery, ["id", "user"], 100)
    assert found.columns == stored.columns
    left = {r.id for r in found.collect()}
    assert {r.id for r in delivery.collect()} <= left
    assert len(left) < 2_000
    assert may_match(stored, delivery.where("id < 0"), ["id", "user"], 0).count() == 0


def test_few_best_rows_answer_an_inequality_without_sorting_both_tables(spark, monkeypatch):
    target = spark.range(5_000).selectExpr("id % 3 as a", "id % 5 as b", "hash(id) as c", "hash(id, 1) as d")
    source = spark.range(300).selectExpr("id % 4 as a", "id % 6 as b", "hash(id, 2) as c", "hash(id, 3) as d")
    with monkeypatch.context() as sorting:
        sorting.setattr(joins, "_FEW", 0)
        want = {sign: sorted(match_on_columns(source, target, source.columns, sign).collect()) for sign in ("<", ">=")}
    assert 0 < len(want["<"]) < 300
    monkeypatch.delattr(joins, "_dominated")
    for sign, rows in want.items():
        assert sorted(match_on_columns(source, target, source.columns, sign).collect()) == rows
