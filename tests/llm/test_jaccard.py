"""Near-duplicate groups against a comparison of all pairs. All texts are made up here."""

import random

import pytest

from eventwide.llm import jaccard
from eventwide.llm.jaccard import near_duplicate_groups, without_near_duplicates

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "re") for b in ("d", "st", "rn", "ll", "x")]


def brute_force(rows, width=5):
    def shingles(text):
        w = (text or "").encode().lower().split()
        if len(w) < width:
            return {tuple(w)} if w else set()
        return {tuple(w[i : i + width]) for i in range(len(w) - width + 1)}

    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited(rng, text, edits):
    w = text.split()
    for _ in range(edits):
        w[rng.randrange(len(w))] = rng.choice(WORDS)
    return " ".join(w)


def corpus(seed):
    rng = random.Random(seed)
    phrase = " ".join(rng.choices(WORDS, k=40))
    texts = [" ".join(rng.choices(WORDS, k=rng.choice((3, 8, 60, 150)))) for _ in range(40)]
    texts += [f"{phrase} {t}" for t in texts[:20]]
    first = " ".join(rng.choices(WORDS, k=200))
    texts += [edited(rng, first, rng.randrange(9)) for _ in range(60)]
    texts += texts[:10] + [None, "", " \n\t", "One", "one", "ONE\x0bone", "x " * 3000, "é É", "É é", "Ünï " * 4]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("seed, block, frequent", [(1, 1_000_000, 1), (2, 1_000_000, 200), (3, 3_000, 5_000)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, seed, block, frequent):
    monkeypatch.setattr(jaccard, "FREQUENT", frequent)
    rows = corpus(seed)
    docs = spark.createDataFrame(
        [(i, t, "x", None) for i, t in rows], "doc_id long, text string, set_id string, component_id long"
    )
    got = near_duplicate_groups(docs.repartition(3), block_shingles=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
    assert len(got) == len(rows)


def sharing_a_passage(n):
    """Texts of which half is the same passage, so that none is a near duplicate of another."""
    rng = random.Random(5)
    passage = " ".join(rng.choices(WORDS, k=50))
    return [(i, f"{passage} " + " ".join(f"{w}{rng.randrange(99)}" for w in rng.choices(WORDS, k=50))) for i in range(n)]


def test_texts_that_share_a_passage_are_not_compared_in_pairs(spark, monkeypatch):
    compared = []
    between, within = jaccard._links_between_blocks, jaccard._links_within_blocks

    def count_between(unsettled, sets, threshold, most):
        rows = unsettled if most is None else unsettled.where(f"outer_blocks <= {most}")
        compared.append(rows.selectExpr("sum(outer_blocks)").first()[0] or 0)
        return between(unsettled, sets, threshold, most)

    def count_within(members, sets, threshold):
        compared.append(members.count())
        return within(members, sets, threshold)

    monkeypatch.setattr(jaccard, "_links_between_blocks", count_between)
    monkeypatch.setattr(jaccard, "_links_within_blocks", count_within)
    shipped = []
    for n in (150, 300):
        rows = sharing_a_passage(n)
        rows += [(1000 + i, t + " end") for i, t in rows[:20]]
        compared.clear()
        got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), block_shingles=2000).collect()
        assert {r.doc_id: r.component_id for r in got} == {i: i % 1000 for i, _ in rows}
        shipped.append(sum(compared))
    assert shipped[1] < 2.5 * shipped[0]


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).collect() == []
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (2, "a b c d e f"), (2, "other words only here now")]
    got = near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted(tuple(r) for r in got) == [(2, 1, 2), (2, 2, 2), (4, 2, 2), (4, 2, 2)]


def test_one_row_of_each_group_stays(spark):
    text, other = ("".join(f" {w}{i}" for i in range(60)) for w in ("a", "b"))
    rows = [(1, text, 0), (1, text, 0), (1, other, 0), (2, text + " end", 0), (None, other, 0), (None, None, 0), (3, "", 0), (None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    left = [r.text for r in kept.collect()]
    assert len(left) == 5
    assert sum(t is not None and t.startswith(text) for t in left) == left.count(other) == 1
