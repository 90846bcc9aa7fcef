"""Shards of equal row counts that keep equal texts together. All texts are made up here."""

from collections import Counter, defaultdict

import pytest

from eventwide.llm.sharding import assign_shards

SCHEMA = "doc_id long, text string, shard string"


@pytest.mark.parametrize("copies, bucket_rows", [(30, 1_000_000), (400, 1_000_000), (400, 5)])
def test_even_shards_and_whole_groups(spark, copies, bucket_rows):
    rows = [(i, f"text {i // 3 if i < 150 else i}", "x") for i in range(700)]
    rows += [(1000 + i, "hot", "x") for i in range(copies)] + [(9000, None, "x"), (9001, "", "x"), (7, "text 2", "x")]
    got = assign_shards(spark.createDataFrame(rows, SCHEMA), 10, bucket_rows=bucket_rows).collect()
    assert len(got) == len(rows)
    slots, of_text = defaultdict(list), defaultdict(set)
    texts = {i: t or "" for i, t, _ in rows}
    for r in got:
        assert r.size == len(texts[r.doc_id].encode()) + 8
        slots[r.shard].append(r.slot)
        of_text[texts[r.doc_id]].add(r.shard)
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 10 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    split = [t for t, s in of_text.items() if len(s) > 1]
    assert len(split) <= 3
    assert len(of_text["hot"]) <= copies // min(sizes) + 3


@pytest.mark.parametrize("singly", [1000, 3])
def test_texts_stay_whole_while_a_shard_has_room(spark, singly):
    # Ten shards of 100 rows: eight texts that nearly fill one each, and pairs for nearly all the rest.
    copies = {f"hot {i}": 90 + i for i in range(8)} | {f"pair {i}": 2 for i in range(110)}
    texts = [t for t, n in copies.items() for _ in range(n)]
    texts += [f"single {i}" for i in range(1000 - len(texts))]
    got = assign_shards(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA), 10, singly=singly).collect()
    of_text, sizes = defaultdict(set), Counter(r.shard for r in got)
    for r in got:
        of_text[texts[r.doc_id]].add(r.shard)
    assert set(sizes.values()) == {100} and len({(r.shard, r.slot) for r in got}) == 1000
    assert [t for t, s in of_text.items() if len(s) > 1] == []


def test_small_tables(spark):
    assert assign_shards(spark.createDataFrame([], SCHEMA)).collect() == []
    assert [r.slot for r in assign_shards(spark.createDataFrame([(1, "a", "")], SCHEMA)).collect()] == [0]
