"""Language identification: accuracy on texts that the model hasn't seen. All texts are made up."""

import random

from eventwide.llm.langid import fit_language_model, in_known_language, with_language

PARTS = {"xx": ["tha", "ing", "er", "on"], "yy": ["eau", "ché", "oui", "re"], "zz": ["ción", "ado", "llo", "ez"]}


def texts(seed, n):
    rng = random.Random(seed)
    for i in range(n):
        lang = rng.choice(sorted(PARTS))
        words = ("".join(rng.choices(PARTS[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(3, 40)))
        yield i, " ".join(words), lang


def test_held_out_accuracy_and_odd_texts(spark):
    schema = "doc_id long, text string, lang string"
    odd = [(900, None, "xx"), (901, "", "yy"), (902, "123 ...", "zz"), (903, "something", None)]
    model = fit_language_model(spark.createDataFrame([*texts(1, 300), *odd], schema))
    assert model.languages == ["xx", "yy", "zz"]
    rows = [*texts(2, 200), *odd, (904, "the " * 50_000, "xx")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], schema + ", score int")
    got = {r.doc_id: r for r in with_language(docs, model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in texts(2, 200)) >= 196
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (900, 901, 902))
    assert all(0 <= r.score <= 1 for r in got.values())
    kept = in_known_language(docs, model)
    assert kept.columns == docs.columns
    assert not {900, 901, 902} & {r.doc_id for r in kept.collect()}


def test_without_labelled_texts(spark):
    schema = "doc_id long, text string, lang string"
    model = fit_language_model(spark.createDataFrame([(1, "word", None)], schema))
    row = with_language(spark.createDataFrame([(1, "word", None)], schema), model).first()
    assert (row.lang_pred, row.score) == ("und", 0.0)
    assert with_language(spark.createDataFrame([], schema), model).collect() == []
