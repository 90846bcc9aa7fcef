"""Find benchmark items that are contained in documents, exactly or with small changes.

All steps are DataFrame operations on runs of ``WIDTH`` words:

1. A passage that is similar enough to an item shares a run of words with it. Where a document has
   a run of some item, the item's place there gives a *window*: as many words as the item has.
2. Windows and items get a 64-bit SimHash of their words. Two of the same length become candidates
   if they agree in one of ``BLOCKS`` equal parts, which finds every pair with fewer than ``BLOCKS``
   different bits.
3. For candidates, the weighted Jaccard similarity (each run counts as often as it occurs) decides.

Items of fewer than ``WIDTH`` words have no such run. They are searched word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwide.llm.staging import BROADCAST_ROWS, broadcast_when_small, written

WIDTH = 5
BLOCKS = 16
# SimHash counts bits in lanes of 16 bits; each lane adds up the bits of one position.
_LANES = 16
_LANE_MASK = 0x0001000100010001
# Thai, Lao, Myanmar, Khmer, kana and Han characters.
_UNSPACED = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
_WORD = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED}]]++|[\p{{L}}\p{{N}}]\p{{M}}*+"


def word_array(text: Column) -> Column:
    """The text's words in lower case: runs of letters and digits.

    In scripts written without spaces, each character is a word, with the marks that belong to it.
    """
    text = F.lower(text.cast("string"))
    spaced = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.when(text.rlike(f"[{_UNSPACED}]"), F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))).otherwise(spaced)


def run_hashes(words: str, width: int = WIDTH) -> Column:
    """A hash for each run of ``width`` words of the array column ``words``."""
    run = ", ".join(f"{words}[i + {k}]" for k in range(width))
    return F.expr(
        f"if(size({words}) < {width}, array(), transform(sequence(0, size({words}) - {width}), i -> xxhash64({run})))"
    )


def simhash(passages: DataFrame, key: str) -> DataFrame:
    """``(key, fingerprint)``: for each bit, whether most of the words' hashes have it."""
    lanes = [F.sum(F.expr(f"shiftrightunsigned(h, {j}) & {_LANE_MASK}L")).alias(f"lane{j}") for j in range(_LANES)]
    sums = (
        passages.select(key, F.explode("words").alias("word"))
        .select(key, F.xxhash64("word").alias("h"))
        .groupBy(key)
        .agg(F.count("*").alias("n"), *lanes)
    )
    bits = [
        f"if(2 * (shiftrightunsigned(lane{j}, {16 * k}) & 65535) > n, shiftleft(1L, {16 * k + j}), 0L)"
        for j in range(_LANES)
        for k in range(4)
    ]
    return sums.select(key, F.expr(" | ".join(bits)).alias("fingerprint"))


def _with_blocks(passages: DataFrame) -> DataFrame:
    width = 64 // BLOCKS
    blocks = F.array(
        *(F.expr(f"cast(shiftrightunsigned(fingerprint, {width * b}) & {(1 << width) - 1} as int)") for b in range(BLOCKS))
    )
    return passages.select("*", F.posexplode(blocks).alias("block", "value"))


def _run_counts(passages: DataFrame, key: str, count: str) -> DataFrame:
    return passages.select(key, F.explode(run_hashes("words")).alias("run")).groupBy(key, "run").agg(F.count("*").alias(count))


def _short_items(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """Every place where a document has all words of an item of fewer than ``WIDTH`` words."""
    items = items.where(F.col("n_words") < WIDTH)
    found = None
    for n in sorted(r.n_words for r in items.select("n_words").distinct().collect()):
        sought = items.where(F.col("n_words") == n).select("item_id", run_hashes("words", n)[0].alias("run"))
        places = (
            texts.select("doc_id", F.posexplode(run_hashes("words", n)).alias("first_word", "run"))
            .join(broadcast_when_small(sought), "run")
            .select("doc_id", "item_id", "first_word", F.lit(n).alias("n_words"), F.lit(1.0).alias("similarity"), F.lit(0).alias("different_bits"))
        )
        found = places if found is None else found.union(places)
    return found


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and ``text``; other columns
    are ignored. Returns ``doc_id``, ``item_id``, ``first_word`` (from 0) and ``n_words`` of the most
    similar window (the first of equals), ``similarity`` and ``different_bits`` of the fingerprints.
    Words are runs of letters and digits without regard to case. Null and empty texts contain
    nothing. Items of fewer than five words are found only where all their words stand in a row.
    """
    items = benchmark.select("item_id", word_array(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = written(items.dropDuplicates().withColumn("n_words", F.size("words")), "items")
    all_items, items = items, items.where(F.col("n_words") >= WIDTH)
    runs = items.select("item_id", "n_words", F.posexplode(run_hashes("words")).alias("offset", "run"))
    # Items of one length with the run at one place give the same window.
    runs = broadcast_when_small(runs.select("run", "offset", "n_words").distinct())
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), word_array(F.col("text")).alias("words"))
    places = written(
        texts.select("doc_id", F.posexplode(run_hashes("words")).alias("at", "run"))
        .join(runs, "run")
        .select("doc_id", F.greatest(F.lit(0), F.col("at") - F.col("offset")).alias("first_word"), "n_words")
        .distinct(),
        "places",
    )
    by_doc = places.groupBy("doc_id").agg(F.collect_set(F.struct("first_word", "n_words")).alias("places"))
    # The number of places, not of documents, bounds what is sent to the executors.
    by_doc = F.broadcast(by_doc) if places.count() <= BROADCAST_ROWS else by_doc
    windows = written(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .join(by_doc, "doc_id")
        .select("doc_id", word_array(F.col("text")).alias("all"), F.explode("places").alias("place"))
        .select("doc_id", "place.*", F.expr("slice(all, place.first_word + 1, place.n_words)").alias("words"))
        .withColumn("window", F.xxhash64("words")),
        "windows",
    )
    # Equal windows of many documents are compared once.
    passages = windows.groupBy("window", "n_words").agg(F.first("words").alias("words"))
    passages = written(passages, "passages")
    left = passages.select("window", "n_words").join(simhash(passages.dropDuplicates(["window"]), "window"), "window")
    right = items.select("item_id", "n_words").join(simhash(items, "item_id"), "item_id")
    candidates = (
        _with_blocks(left)
        .join(_with_blocks(right).withColumnRenamed("fingerprint", "of_item"), ["n_words", "block", "value"])
        .select("window", "n_words", "item_id", F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("of_item"))).alias("different_bits"))
        .where(F.col("different_bits") < BLOCKS)
        .distinct()
    )
    common = (
        candidates.join(_run_counts(passages.dropDuplicates(["window"]), "window", "here"), "window")
        .join(_run_counts(items, "item_id", "there"), ["item_id", "run"])
        .groupBy("window", "n_words", "item_id", "different_bits")
        .agg(F.sum(F.least("here", "there")).alias("common"))
    )
    runs_here = passages.select("window", "n_words", F.size("words").alias("length"))
    similar = (
        common.join(runs_here, ["window", "n_words"])
        .withColumn(
            "similarity",
            F.col("common") / (F.col("n_words") + F.col("length") - 2 * (WIDTH - 1) - F.col("common")),
        )
        .where(F.col("similarity") >= threshold)
        .select("window", "n_words", "item_id", "similarity", "different_bits")
    )
    best = F.max_by(
        F.struct("first_word", "n_words", "similarity", "different_bits"), F.struct("similarity", -F.col("first_word"))
    )
    found = (
        windows.select("doc_id", "window", "n_words", "first_word")
        .join(similar, ["window", "n_words"])
        .select("doc_id", "item_id", "first_word", "n_words", "similarity", "different_bits")
    )
    short = _short_items(texts, all_items)
    found = found if short is None else found.union(short)
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item."""
    found = find_benchmark_passages(docs, benchmark).select("doc_id").distinct()
    found = written(found, "contaminated")
    return docs.join(broadcast_when_small(found), "doc_id", "left_anti").select(docs.columns)
