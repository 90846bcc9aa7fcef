"""Mining fixed phrases of two to four words from whole texts, by language.

The text is seen as a weighted de Bruijn graph: a node is three words in a row, and an edge is four, leading
from its first three words to its last three. Only edges are counted. All shorter counts follow from the
flow: a run of three words occurs as often as edges leave it, plus its occurrences at the end of a piece,
where no edge leaves, and so on down to two words. A node that hands (nearly) all its flow on to one edge
lies inside a fixed longer phrase and is merged into that.

So each word of the corpus gives one row, the up to four words from there on, and they are shuffled once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventwide.llm.staging import written

LONGEST = 4

# Everything that ends a piece of text, as one delimiter.
_PIECES = bytes.maketrans(b".,;:!?\v\f\r", b"\n" * 9)

# Runs of words that a task counts before it passes them on, and about how many meet in one bucket.
_AT_ONCE, _BUCKET = 400_000, 250_000
# Two words that each make up more than one in this many words may begin too many runs for one bucket.
_FREQUENT = 2_000


def pieces(text: str | None) -> Iterator[list[bytes]]:
    """The words of each piece of a text, in UTF-8, with A-Z in lower case."""
    for piece in (text or "").encode("utf-8", "replace").lower().translate(_PIECES).split(b"\n"):
        found = piece.split()
        if found:
            yield found


def _counted(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[str, Counter]]:
    """How often each run of ``longest`` words occurs in some texts of one language, from ``(lang, text)``.

    Runs at the end of a piece are shorter, down to two words.
    """
    for batch in batches:
        found: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            runs = found.setdefault(lang, [])
            for words in pieces(text.as_py()):
                if longest == 1:
                    runs += words
                else:
                    runs += map(b" ".join, zip(*(words[i:] for i in range(longest))))
                    runs += [b" ".join(words[i:]) for i in range(max(0, len(words) - longest + 1), len(words) - 1)]
            if len(runs) > _AT_ONCE:
                yield lang, Counter(found.pop(lang))
        for lang, runs in found.items():
            yield lang, Counter(runs)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, counts in _counted(batches, 1):
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(words), pa.string()), words, pa.array(counts.values(), pa.int64())],
            names=["lang", "gram", "count"],
        )


def _edges(buckets: int, frequent: frozenset[bytes]):
    """The longest runs of some texts, dealt into buckets by their first two words.

    Runs whose first two words are both frequent are dealt by the third as well. All runs of a bucket
    with the same count travel in one row, one a line, which takes far less room than a row for each.
    """

    def bucket(run: bytes) -> int:
        first = run.find(b" ")
        second = run.find(b" ", first + 1)
        if second > 0 and run[:first] in frequent and run[first + 1 : second] in frequent:
            second = run.find(b" ", second + 1)
        return crc32(run[:second] if second > 0 else run) % buckets

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, counted in _counted(batches, LONGEST):
            if not counted:
                continue
            runs = np.array(list(counted), object)
            counts = np.fromiter(counted.values(), np.int64, len(runs))
            places = np.fromiter(map(bucket, counted), np.int64, len(runs))
            order = np.lexsort((counts, places))
            runs, counts, places = runs[order], counts[order], places[order]
            starts = np.flatnonzero(np.concatenate(([True], (np.diff(places) != 0) | (np.diff(counts) != 0))))
            lines = [b"\n".join(runs[a:b]) for a, b in zip(starts, np.append(starts[1:], len(runs)))]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(places[starts]),
                    pa.array([lang] * len(lines), pa.string()),
                    pa.array(counts[starts]),
                    pa.array(lines, pa.binary()).cast(pa.string()),
                ],
                names=["bucket", "lang", "count", "lines"],
            )

    return run


_COUNTS = "lang string, gram string, count bigint"


def _flows(minimum: int, frequent: frozenset[bytes]):
    """Counts of runs of two to four words from the edges of one bucket, where they reach ``minimum``.

    A bucket has all edges of its nodes, so these counts are complete. Only runs of two frequent words may
    have more in other buckets, and are returned with any count.
    """
    spread = pa.array(list(frequent), pa.binary()).cast(pa.string())

    def incomplete(pairs: pa.Array) -> pa.Array:
        words = pc.list_flatten(pc.split_pattern(pairs, " "))
        return pa.array(pc.is_in(words, spread).to_numpy(zero_copy_only=False).reshape(-1, 2).all(axis=1))

    def run(rows: pa.Table) -> pa.Table:
        lines = pc.split_pattern(rows["lines"].combine_chunks(), "\n")
        row = pc.list_parent_indices(lines)
        table = pa.table({"lang": rows["lang"].take(row), "gram": pc.list_flatten(lines), "count": rows["count"].take(row)})
        out = []
        for length in range(LONGEST, 1, -1):
            # Shorter runs at ends wait until the edges are cut to their length.
            table = table.group_by(["lang", "gram"]).aggregate([("count", "sum")]).rename_columns(["lang", "gram", "count"])
            full = pc.equal(pc.count_substring(table["gram"], " "), length - 1)
            found = table.filter(full)
            enough = pc.greater_equal(found["count"], minimum)
            if length == 2:
                enough = pc.or_(enough, incomplete(found["gram"].combine_chunks()))
            out.append(found.filter(enough))
            shorter = pc.replace_substring_regex(table["gram"], r" [^ ]*$", "")
            table = table.set_column(1, "gram", pc.if_else(full, shorter, table["gram"]))
        return pa.concat_tables(out).cast(pa.schema([("lang", pa.string()), ("gram", pa.string()), ("count", pa.int64())]))

    return run


def phrase_counts(docs: DataFrame, words: DataFrame, minimum: int) -> DataFrame:
    """``lang``, ``gram`` and ``count`` of every run of two to four words that occurs ``minimum`` times.

    ``docs`` has ``lang`` and ``text``. ``words`` are the counts of single words, which tell the frequent ones.
    """
    total = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n")).first().n
    # No more than _FREQUENT words can have this share.
    often = words.groupBy("gram").agg(F.sum("count").alias("count")).where(F.col("count") * _FREQUENT > total).collect()
    frequent = frozenset(r.gram.encode() for r in often)
    edges = docs.mapInArrow(_edges(total // _BUCKET + 8, frequent), "bucket bigint, lang string, count bigint, lines string")
    found = edges.groupBy("bucket").applyInArrow(_flows(minimum, frequent), _COUNTS)
    return found.groupBy("lang", "gram").agg(F.sum("count").alias("count")).where(F.col("count") >= minimum)


def _big(column: Column) -> Column:
    return column.cast(T.DecimalType(20, 0))


def _part(words: Column) -> Column:
    """The first words of ``gram``, or the last ones for a negative number."""
    return F.call_function("substring_index", F.col("gram"), F.lit(" "), words)


def fixed_phrases(docs: DataFrame, minimum: int = 30, share: int = 80, top: int = 2000) -> DataFrame:
    """The most firmly joined phrases of each language of ``docs(lang, text)``.

    Words are runs without blanks, in lower case (A-Z only); punctuation and line ends separate pieces, and
    phrases don't cross them. Candidates are the phrases of two to four words with ``minimum`` occurrences
    (``a``), overlapping ones included. Cut in two, their parts occur ``l`` and ``r`` times; the score is
    2,000,000 a / (l + r), rounded down, at the cut where it is lowest, the first of several. A phrase is left
    out if a longer one that contains it has ``share`` per cent of its occurrences.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``
    of the ``top`` phrases, by score, occurrences and text. A null language is ``und``; null and empty texts
    have no words.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    words = written(
        texts.mapInArrow(_words, _COUNTS).groupBy("lang", "gram").agg(F.sum("count").alias("count")), "words"
    )
    phrases = written(phrase_counts(texts, words, minimum), "phrases")
    length = F.regexp_count("gram", F.lit(" ")) + 1
    sized = phrases.withColumn("length", length)

    # Merge nodes into the edge that takes their flow. A longer phrase that takes enough has a part,
    # one word longer than the node, that takes as much, so those suffice.
    longer = sized.where("length > 2").select(
        "lang", "count", F.explode(F.array(_part(F.col("length") - 1), _part(1 - F.col("length")))).alias("gram")
    )
    through = longer.groupBy("lang", "gram").agg(F.max("count").alias("through"))
    kept = sized.join(through, ["lang", "gram"], "left").where(
        F.col("through").isNull() | (_big(F.col("through")) * 100 < _big(F.col("count")) * share)
    )

    cuts = kept.select(
        "lang", "gram", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"), "length"
    ).select(
        "lang",
        F.col("gram").alias("phrase"),
        "a",
        "k",
        _part(F.col("k")).alias("first"),
        _part(F.col("k") - F.col("length")).alias("rest"),
    )
    parts = phrases.unionByName(words.where(F.col("count") >= minimum))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("lang", F.col("gram").alias(part), F.col("count").alias(name)), ["lang", part])
    score = F.expr("cast(2000000 as decimal(10,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r)")
    lowest = (
        cuts.withColumn("score", score)
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    ranked = lowest.withColumn(
        "rank", F.expr("row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)").cast("bigint")
    ).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("count").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
