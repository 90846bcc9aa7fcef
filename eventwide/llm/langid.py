"""Language identification by sparse multinomial logistic regression on character n-grams.

A text's features are its hashed runs of one to three characters, weighted by TF-IDF and scaled to
length 1. Document frequencies cover every training document. The weights are learned by the
follow-the-regularised-leader rule with elastic-net penalties on ``SAMPLE_PER_LANGUAGE`` documents
of each language; a part of these is held back to fit the temperature of the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from eventwide.llm.staging import free_name

UNDETERMINED = "und"
# Hashed n-grams that a model tells apart.
BUCKETS = 1 << 17
# Labelled documents of each language that the weights are fitted on (all if there are fewer).
SAMPLE_PER_LANGUAGE = 1000
# Every so many of them fits the temperature instead.
HELD_BACK = 5
EPOCHS = 3
# The learning rate's two parameters and the penalties on the weights' sizes and squares.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 2e-3, 1e-3

_LETTER = regex.compile(r"\p{L}").search
_LOWER = np.arange(1 << 16, dtype=np.uint32)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class LanguageModel:
    """Languages, inverse document frequencies, weights (n-gram by language) and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's hashed n-grams and how often each occurs."""
    c = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    c = np.where(c < 1 << 16, _LOWER[np.minimum(c, (1 << 16) - 1)], c)
    pairs = c[:-1] * np.uint32(0x9E3779B1) + c[1:]
    triples = pairs[:-1] * np.uint32(0x85EBCA6B) + c[2:]
    grams = np.concatenate((c, pairs, triples))
    grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    grams = np.sort(grams >> np.uint32(32 - (BUCKETS.bit_length() - 1)))
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    return grams[first], np.diff(np.concatenate((first, [len(grams)])))


def _features(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grams, counts = ngram_counts(text)
    values = (1 + np.log(counts)) * idf[grams]
    size = np.sqrt(values @ values)
    return grams, values / size if size else values


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each task: its number of texts and in how many of them each n-gram occurs."""
    seen, texts = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            seen[ngram_counts(text.as_py())[0]] += 1
            texts += 1
    used = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(used, -1), pa.int32()), pa.array(np.append(seen[used], texts), pa.int64())],
        names=["gram", "n"],
    )


def _fit(texts: list[str], labels: list[int], k: int, idf: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights by follow-the-regularised-leader, and the temperature that suits the rest."""
    rows = [_features(t, idf) for t in texts]
    z, n = np.zeros((BUCKETS, k)), np.zeros((BUCKETS, k))

    def weights(at=slice(None)):
        part = z[at]
        shrunk = np.sign(part) * np.maximum(np.abs(part) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    held = [i for i in range(len(rows)) if i % HELD_BACK == HELD_BACK - 1]
    order = np.random.default_rng(0)
    learned = [i for i in range(len(rows)) if i % HELD_BACK != HELD_BACK - 1]
    for _ in range(EPOCHS):
        for i in order.permutation(learned):
            grams, values = rows[i]
            w = weights(grams)
            error = _softmax(values @ w)
            error[labels[i]] -= 1
            g = values[:, None] * error
            more = n[grams] + g * g
            z[grams] += g - (np.sqrt(more) - np.sqrt(n[grams])) / ALPHA * w
            n[grams] = more
    w = weights()
    if not held:
        return w, 1.0
    scores = np.array([rows[i][1] @ w[rows[i][0]] for i in held])
    right = np.array([labels[i] for i in held])
    steps = np.geomspace(0.05, 5, 60)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(held)), right] + 1e-12).mean() for t in steps]
    return w, float(steps[int(np.argmin(loss))])


def fit_language_model(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``docs(doc_id, text, lang)``; rows without language or letters are left out."""
    docs = docs.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string")).where(
        "lang is not null and text rlike '\\\\p{L}'"
    )
    frequencies = (
        docs.select("text").mapInArrow(_document_frequencies, "gram int, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    ).toArrow()
    df = np.zeros(BUCKETS + 1)
    df[frequencies["gram"].to_numpy()] = frequencies["n"].to_numpy()
    idf = np.log((1 + df[-1]) / (1 + df[:-1])) + 1
    languages = sorted(r.lang for r in docs.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0)), 1.0)
    number = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = docs.select("doc_id", "lang").withColumn("number", number).where(F.col("number") <= sample)
    # At most ``sample`` rows of each language.
    sampled = docs.join(F.broadcast(chosen.select("doc_id", "number")), "doc_id").select(F.lit(0).alias("all"), "number", "lang", "text")

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by([("number", "ascending"), ("lang", "ascending"), ("text", "ascending")])
        labels = [languages.index(x) for x in table["lang"].to_pylist()]
        w, temperature = _fit(table["text"].to_pylist(), labels, len(languages), idf)
        return pa.table({"weights": [w.astype(np.float32).tobytes()], "temperature": [temperature]})

    fitted = sampled.groupBy("all").applyInArrow(train, "weights binary, temperature double").first()
    weights = np.frombuffer(fitted.weights, np.float32).reshape(BUCKETS, len(languages))
    return LanguageModel(languages, idf.astype(np.float32), weights, fitted.temperature)


def with_language(docs: DataFrame, model: LanguageModel, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the predicted language of ``text`` and its probability in two more columns.

    Columns that already have these names are replaced. A text that is null or has no letter gets
    ``und`` with score 0, and so does every text if the model knows no language. Only ``text`` is read.
    """
    docs = docs.drop(language, score)
    at = docs.columns.index("text")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        for batch in batches:
            names, scores = [], []
            for text in batch.column(at):
                text = text.as_py()
                if text is None or not m.languages or not _LETTER(text):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                grams, values = _features(text, m.idf)
                p = _softmax(values @ m.weights[grams] / m.temperature)
                best = int(p.argmax())
                names.append(m.languages[best])
                scores.append(min(1.0, float(p[best])))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, language, score],
            )

    schema = StructType([*docs.schema.fields, StructField(language, StringType()), StructField(score, DoubleType())])
    return docs.mapInArrow(run, schema)


def in_known_language(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language the model can tell with a probability of ``least``."""
    language = free_name(docs, "lang_pred")
    score = free_name(docs, "lang_score")
    told = (F.col(language) != UNDETERMINED) & (F.col(score) >= least)
    return with_language(docs, model, language, score).where(told).drop(language, score)
