"""Language-model scores against a plain computation. All texts are made up here."""

import math
from collections import Counter
from itertools import pairwise

from eventwide.llm.ngrams import fit_backoff_model, score_texts

TRAIN = ["the cat saw the dog", "the dog SAW the cat", "the bird", "", None, "a b the\tcat", "the cat saw the dog"]


def tokens(text):
    return [*(text or "").encode().lower().split(), b"\n"]


def test_scores_equal_a_plain_computation(spark):
    model = fit_backoff_model(spark.createDataFrame([(t,) for t in TRAIN], "text string"))
    texts = ["the dog saw a zebra", "THE cat", None, "", "zebra " * 500, "the cat", "the cat", "zebra the cat"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, chunk string"), model, 900).collect()}
    counts = Counter(w for t in TRAIN for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    pairs = Counter(p for t in TRAIN for p in pairwise([b"\n", *tokens(t)]))

    def root(w):
        return (counts[w] - model.discounts[min(counts[w], 3)]) / n if counts[w] else model.unknown

    def chance(state, w):
        own = {x: (c - model.pair_discounts[min(c, 3)]) / counts[state] for (s, x), c in pairs.items() if s == state}
        return own.get(w, 0) + (1 - sum(own.values())) * root(w)

    for state in [*counts, b"zebra"]:
        assert math.isclose(sum(chance(state, w) for w in [*counts, b"zebra"]), 1, rel_tol=1e-9)
    for i, text in enumerate(texts):
        score = sum(math.log10(chance(*p)) for p in pairwise([b"\n", *tokens(text)]))
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens(text))
        r = got[i]
        assert (r.n_tokens, r.n_known) == (len(tokens(text)), sum(counts[w] > 0 for w in tokens(text)))
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isclose(r.score, score, rel_tol=1e-9)


def test_pairs_of_rare_words_are_learned(spark):
    common = " ".join(f"common{i}" for i in range(3000))
    train = [(common,)] * 5 + [("amber falcon",), ("amber falcon",), ("quiet harbour",), ("quiet harbour",)]
    model = fit_backoff_model(spark.createDataFrame(train, "text string"))
    docs = spark.createDataFrame([(1, "amber falcon"), (2, "amber harbour")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_texts(docs, model).collect()}
    assert score[1] > score[2] + 2


def test_without_training_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = fit_backoff_model(empty)
    assert score_texts(empty, model).collect() == []
    row = score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)
