"""Licence scans, URL verdicts, nearest vectors and benchmark passages against plain versions.

All texts, addresses and vectors are made up for the tests.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventwide.llm import urls
from eventwide.llm.decontaminate import find_benchmark_passages, without_benchmark_passages
from eventwide.llm.licences import LEAST_SCORE, PHRASES, build_index, find_licences, plain_words, read_notices
from eventwide.llm.nearest import nearest_vectors


def test_licence_phrases_and_notices(spark):
    rng = random.Random(3)
    words = ["cc", "by", "All", "rights", "reserved", "general", "public", "license", "é", "the", "GNU"]
    texts = ["".join(w + rng.choice(" .,-\n") for w in rng.choices(words, k=60)) for _ in range(200)]
    texts += [None, "", "ccby", "x" * 100_000, "x Released under the MIT License.", "Licensed under the Apache License, Version 2.0"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    got = {r.doc_id: r for r in find_licences(docs, build_index(docs)).collect()}
    for i, text in enumerate(texts):
        found = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [
            (k, label) for p, label in PHRASES.items() for k in range(len(found)) if found[k : k + len(p.split())] == p.split()
        ]
        r = got[i]
        assert (r.n_words, r.n_base) == (len(found), len(places))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
    assert (got[204].labels, got[205].labels) == ("mit", "apache-2.0")
    assert find_licences(docs.limit(0), build_index(docs.limit(0))).collect() == []


def test_own_notices_equal_a_plain_scan(spark):
    rng = random.Random(6)
    vocabulary = [a + b for a in ("ra", "ko", "mi") for b in ("n", "st", "l")]
    prose = lambda n: rng.choices(vocabulary, k=n)
    notices = [(f"own-{i}", prose(n)) for i, n in enumerate((6, 40, 900))]
    notices = [(label, " ".join(w), " ".join(w[3:6])) for label, w in notices]
    texts = []
    for _ in range(90):
        words = rng.choice(notices)[1].split()
        for i in rng.sample(range(len(words)), int(len(words) * rng.choice((0, 0.05, 0.2, 0.3)))):
            words[i] = rng.choice(vocabulary)
        texts.append(" ".join(prose(rng.randrange(20)) + words[rng.choice((0, 0, 1)) :] + prose(rng.randrange(20))))
    texts += texts[:3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame([*notices, ("none", None, "x")], "label string, text string, key string")
    got = {r.doc_id: r.labels for r in find_licences(docs, build_index(docs, read_notices(table))).collect()}

    def holds(words, notice, key):
        at = next(i for i in range(len(notice)) if notice[i : i + len(key)] == key)
        for start in range(-at, len(words)):
            same = sum(0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(notice))
            if same >= LEAST_SCORE * len(notice) and words[start + at : start + at + len(key)] == key:
                return True
        return False

    for i, text in enumerate(texts):
        found = {label for label, notice, key in notices if holds(plain_words(text), plain_words(notice), plain_words(key))}
        assert got[i] == ",".join(sorted(found))
    assert len(set(got.values())) > 3
    with pytest.raises(ValueError, match="key phrase"):
        build_index(docs, [("own", "some words", "other")])


@pytest.mark.parametrize("literal_bytes", [urls.LITERAL_BYTES, 0])
def test_cascade_is_exact(spark, literal_bytes):
    keys = spark.range(30_000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % 7 == 0).alias("right"))
    cascade = urls.BloomCascade(keys.where("right").select("key"), keys.select("key"), literal_bytes)
    assert len(cascade.levels) > 1
    assert cascade.mark(keys, "key", "listed").where("listed <> right").count() == 0


def test_url_verdicts(spark):
    rows = [
        ("http://WWW.Example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("https://m.example.com/en/?q=/fr/", "m.example.com", "/en/", "example.com/en/", "block"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://a.net/es/#x", "a.net", "/es/", "net/es/", "block"),
        ("http://a.net/de/", "a.net", "/de/", None, "block"),
        ("http://b.net/de/://c.net/es/", "b.net", "/de/://c.net/es/", None, "allow"),
        ("http://x.com", "x.com", "", None, "allow"),
        ("a.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, r[0], 1) for i, r in enumerate(rows)], "page_id long, url string, rule int")
    got = {r.page_id: tuple(r)[1:] for r in urls.judge_pages(pages).collect()}
    assert got == {i: r[1:] for i, r in enumerate(rows)}
    assert urls.judge_pages(pages.limit(0)).collect() == []


def test_nearest_vectors(spark):
    x = np.random.default_rng(1).standard_normal((3000, 24)).round(3)
    x[100:400] = x[0]
    x[50] *= 1e6
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(5000, None, 1), (5020, [0.0] * 24, 1), (5040, [float("nan")] * 24, 1), (5060, [None] + [1.0] * 23, 1)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, rank int")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, 10, query_block=64).collect()
    got = {(r.query_id, r["rank"]): r.vec_id for r in found}
    assert all(np.isclose(r.score, x[r.query_id] @ x[r.vec_id]) for r in found)
    hits = 0
    for q in range(0, 3000, 20):
        score = np.array([np.einsum("i,i->", x[q], v) for v in x])
        best = [i for i in np.lexsort((np.arange(3000), -score)) if i != q][:10]
        hits += sum(got[q, k + 1] == b for k, b in enumerate(best))
    assert len(got) == 1500 and hits >= 1480
    short = [(i, [float(i), 1.0], 1) for i in range(6000, 6030)]
    both = table.where("vec_id < 60").union(spark.createDataFrame(short, table.schema))
    found = nearest_vectors(both, F.col("vec_id") % 20 == 0, 3).collect()
    assert {(r.query_id, r["rank"]): r.vec_id for r in found if r.query_id >= 6000} == {
        (6000, 1): 6029, (6000, 2): 6028, (6000, 3): 6027, (6020, 1): 6029, (6020, 2): 6028, (6020, 3): 6027
    }
    assert {r.query_id for r in found} == {0, 20, 40, 6000, 6020}
    few = nearest_vectors(table.where("vec_id in (20, 21, 22)"), F.col("vec_id") == 20, 10)
    assert few.count() == 2
    assert nearest_vectors(table.limit(0), F.col("vec_id") == 20).collect() == []


def test_benchmark_passages(spark):
    rng = random.Random(4)
    vocabulary = [a + b for a in ("ra", "ko", "mi", "tu") for b in ("n", "st", "l", "x", "rd")]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [prose(n) for n in (12, 40, 40, 90)]
    edited = items[3].split()
    edited[45] = "changed"
    docs = [prose(300) for _ in range(30)]
    docs[3] = f"{prose(50)} {items[1].upper()}. {prose(50)}"
    docs[4] = f"{prose(9)}\n{' '.join(edited)}"
    docs[5] = items[0]
    docs[6] = f"{prose(30)} {' '.join(items[2].split()[:15])} {prose(30)}"
    rows = [(i, t, 0) for i, t in enumerate([*docs, None, "", docs[3]])]
    table = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "too short")], "item_id long, text string")
    found = find_benchmark_passages(table, benchmark)
    got = {(r.doc_id, r.item_id): (r.first_word, r.n_words) for r in found.collect()}
    assert got == {(3, 1): (50, 40), (4, 3): (9, 90), (5, 0): (0, 12), (32, 1): (50, 40)}
    kept = without_benchmark_passages(table, benchmark)
    assert kept.columns == table.columns and kept.count() == len(rows) - 4
    assert find_benchmark_passages(table, benchmark.limit(0)).collect() == []


def test_short_and_unspaced_benchmark_items(spark):
    docs = ["Die Antwort: Blue  Whale, sagt man", "blue and whale", "他说今天天气很好我们去公园散步吧然后回家", "今天天气不好", "ผมกินข้าว", "ผมกันข้าว", None]
    items = ["blue whale", "今天天气很好我们去公园散步吧", "กิน", "", "天气"]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_benchmark_passages(table, benchmark).collect()
    got = {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.similarity) for r in found}
    assert got == {(0, 0): (2, 2, 1), (2, 1): (2, 14, 1), (2, 4): (4, 2, 1), (3, 4): (2, 2, 1), (4, 2): (2, 2, 1)}
    assert [r.doc_id for r in without_benchmark_passages(table, benchmark).orderBy("doc_id").collect()] == [1, 5, 6]
