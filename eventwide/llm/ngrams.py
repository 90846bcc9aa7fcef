"""Language-model scores of texts by a weighted backoff automaton over words.

Every word that training saw is a state, and so is the end of a text, which comes before the first
word of the next. A state's own arcs carry the smoothed counts of the tokens that followed it. For
every other token its failure arc leads, at a cost, to the root, whose arcs carry the smoothed counts
of all tokens. One traversal from left to right adds up the logarithms. All words that training never
saw are one event, ``unknown``, which gets the probability that smoothing takes from the others, and
the root is the state after them; so each state's probabilities sum to 1.

The automaton grows with the corpus, so it never goes to one machine as a whole: its counts are a
table, documents are dealt into chunks, and each chunk gets the counts of its own words and pairs by
a join. Tokens and pairs are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwide.llm.shingles import words
from eventwide.llm.staging import written

# Text bytes that one task counts or scores at a time.
CHUNK_BYTES = 24_000_000
# The token after the last word. White space, so it never equals a word.
END = b"\n"
# In a pair, the id that stands for any token.
ANY = 0


@dataclass(frozen=True)
class BackoffModel:
    """The counts, the number of tokens and of different ones, and what smoothing takes.

    ``counts`` has ``before``, ``word`` (ids of two tokens in a row) and ``n``, how often they occur.
    Where ``before`` is ``ANY``, ``n`` is how often the word occurs at all; where ``word`` is ``ANY``,
    it is the sum that smoothing takes from the pairs that start with ``before``.
    ``discounts[c]`` is what smoothing takes from a token's count of ``c``, ``pair_discounts[c]`` from
    a pair's; the last entry holds for all higher counts. ``unknown`` is the probability of the words
    never seen.
    """

    counts: DataFrame
    n_tokens: int
    n_types: int
    discounts: np.ndarray
    pair_discounts: np.ndarray
    unknown: float


def _coded(texts: Iterable[pa.StringScalar]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of the texts as numbers.

    Returns the ids of the different tokens in ascending order, each token's place among them, each
    token's pair with the one before it (``place before * number of ids + place``), and the texts'
    numbers of tokens. The ids and the set of pairs don't depend on the order of the texts' words.
    """
    codes: defaultdict[bytes, int] = defaultdict()
    codes.default_factory = codes.__len__
    found = []
    for text in texts:
        tokens = [*words(text.as_py()), END]
        found.append(np.fromiter(map(codes.__getitem__, tokens), np.int64, len(tokens)))
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, codes), np.uint64, len(codes)).view(np.int64)
    order = np.argsort(ids)
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    own = place[np.concatenate(found)]
    # The last token is an end, like the one before every text.
    return ids[order], own, np.concatenate((own[-1:], own[:-1])) * len(ids) + own, np.array([len(f) for f in found])


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """The first columns of several batches at a time, of about ``CHUNK_BYTES`` together."""
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch.column(0))
            size += held[-1].nbytes
        if size > CHUNK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in _portions(batches):
        ids, _, pairs, _ = _coded(chain.from_iterable(texts))
        pairs, n = np.unique(pairs, return_counts=True)
        for i in range(0, len(pairs), 100_000):
            before, word = np.divmod(pairs[i : i + 100_000], len(ids))
            columns = [pa.array(ids[before]), pa.array(ids[word]), pa.array(n[i : i + 100_000])]
            yield pa.RecordBatch.from_arrays(columns, names=["before", "word", "n"])


def _discounts(of_counts: dict[int, int]) -> np.ndarray:
    """Good-Turing discounts of the counts 1 to 3 from how many words or pairs have each count.

    Half a count is taken where there are too few to tell.
    """
    out = [0.0]
    for c in (1, 2, 3):
        here, above = of_counts.get(c, 0), of_counts.get(c + 1, 0)
        discount = c - (c + 1) * above / here if here else 0.5
        out.append(discount if 0.1 < discount < min(c, 1.5) else 0.5)
    return np.array(out)


def _of_counts(counts: DataFrame) -> tuple[dict[int, int], int]:
    """How many rows have each ``n`` (5 stands for all from 5), and the sum of ``n``."""
    few = counts.groupBy(F.least("n", F.lit(5)).alias("count")).agg(F.count("*").alias("types"), F.sum("n").alias("n"))
    few = few.collect()
    return {r["count"]: r.types for r in few}, sum(r.n for r in few)


def fit_backoff_model(texts: DataFrame) -> BackoffModel:
    """Learn from the column ``text`` of every row; a null text is an empty one."""
    texts = texts.select(F.col("text").cast("string"))
    pairs = texts.mapInArrow(_count_pairs, "before bigint, word bigint, n bigint")
    pairs = written(pairs.groupBy("before", "word").agg(F.sum("n").cast("double").alias("n")), "pair_counts")
    pair_discounts = _discounts(_of_counts(pairs)[0])
    taken = F.element_at(F.array(*map(F.lit, pair_discounts[1:].tolist())), F.least("n", F.lit(3)).cast("int"))
    tokens = written(pairs.groupBy(F.lit(ANY).cast("bigint").alias("before"), "word").agg(F.sum("n").alias("n")), "token_counts")
    freed = pairs.groupBy("before", F.lit(ANY).cast("bigint").alias("word")).agg(F.sum(taken).alias("n"))
    of_counts, n_tokens = _of_counts(tokens)
    discounts = _discounts(of_counts)
    unknown = sum(discounts[min(int(c), 3)] * n for c, n in of_counts.items()) / n_tokens if n_tokens else 1.0
    counts = pairs.union(tokens).union(written(freed, "freed_counts"))
    return BackoffModel(counts, int(n_tokens), sum(of_counts.values()), discounts, pair_discounts, unknown)


def _wanted_counts(table: pa.Table) -> pa.Table:
    """The keys of the counts that a chunk needs: its pairs, its tokens, and what is taken after each."""
    ids, _, pairs, _ = _coded(table["text"])
    before, word = np.divmod(np.unique(pairs), len(ids))
    no_id = np.full(len(ids), ANY)
    before, word = np.concatenate((ids[before], no_id, ids)), np.concatenate((ids[word], ids, no_id))
    chunk = np.full(len(word), table["chunk"][0].as_py(), np.int32)
    place = np.arange(len(word), dtype=np.int32)
    return pa.table({"chunk": chunk, "before": before, "word": word, "place": place})


def _score_chunk(n_tokens: int, n_types: int, discounts: np.ndarray, pair_discounts: np.ndarray, unknown: float):
    def taken(n: np.ndarray, by: np.ndarray) -> np.ndarray:
        return by[np.minimum(n, 3).astype(np.int64)]

    def run(docs: pa.Table, known: pa.Table) -> pa.Table:
        ids, own, pairs, sizes = _coded(docs["text"])
        pairs, pair = np.unique(pairs, return_inverse=True)
        counts = np.zeros(len(pairs) + 2 * len(ids))
        counts[known["place"].to_numpy()] = known["n"].to_numpy()
        together, count, freed = np.split(counts, [len(pairs), len(pairs) + len(ids)])
        at_root = np.where(count > 0, (count - taken(count, discounts)) / max(n_tokens, 1), unknown)
        plain = np.log10(count + 1) - np.log10(n_tokens + n_types + 1)
        before, word = np.divmod(pairs, len(ids))
        # After a word never seen, the state is the root.
        failure = np.where(count > 0, freed / np.maximum(count, 1), 1)
        chance = (together - taken(together, pair_discounts)) / np.maximum(count[before], 1) + failure[before] * at_root[word]
        starts = np.cumsum(sizes) - sizes
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_tokens": sizes,
                "n_known": np.add.reduceat(count[own] > 0, starts, dtype=np.int64),
                "base_score": np.add.reduceat(plain[own], starts),
                "score": np.add.reduceat(np.log10(chance)[pair], starts),
            }
        )

    return run


def score_texts(docs: DataFrame, model: BackoffModel, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Score every row of ``docs(doc_id, text)``; a null text is an empty one.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (of them, those seen in
    training), ``base_score`` (log10 probability by add-one token counts, with one more type for
    unknown words) and ``score`` (the model's).
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // chunk_bytes + 1
    docs = docs.select(F.expr(f"cast(pmod(xxhash64(doc_id), {chunks}) as int)").alias("chunk"), "doc_id", "text")
    key = F.xxhash64("before", "word").alias("key")
    known = (
        docs.groupBy("chunk")
        .applyInArrow(_wanted_counts, "chunk int, before bigint, word bigint, place int")
        .select("chunk", key, "place")
        .join(model.counts.select(key, "n"), "key")
        .select("chunk", "place", "n")
    )
    score = _score_chunk(model.n_tokens, model.n_types, model.discounts, model.pair_discounts, model.unknown)
    return (
        docs.groupBy("chunk")
        .cogroup(known.groupBy("chunk"))
        .applyInArrow(score, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    )
