"""Deal documents into shards of equal row counts that keep equal texts together.

Balanced label propagation: documents with equal texts are linked, and start in shards by chance.
The texts with the most copies, one for each shard, choose first, one after the other: each goes to the
shard with the most room left, and is split only if no shard has room for all of it. All other groups then
ask for the shard in which most of their documents are, and move there as far as it has room. Those
refused choose again in the same way, among the shards with room. Documents without links then fill the shards to the
same count. Only DataFrame operations are used, and no step puts a whole group or shard into one task:
rows are numbered in small buckets whose sizes are added up.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventwide.llm.staging import written

# A numbering's buckets for each key: by text, and for each text that chose by itself.
_TEXT_BUCKETS, _DOCUMENT_BUCKETS = 64, 8
# Rows of one bucket; where a key has more, it gets more buckets.
BUCKET_ROWS = 1_000_000
# Texts that choose one after the other in each round after the first.
SINGLY = 1000


def numbered(df: DataFrame, key: str, name: str, rows: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Number the rows of each ``key`` (about ``rows`` each) from 0 without gaps, equal texts together.

    ``df`` has ``text_id``, ``doc_id`` and ``turn``: a number for each text with so many copies that they
    are spread over several buckets, otherwise null; these come last, by their numbers. Each bucket is
    numbered by itself, then moved up by the rows of the buckets before it.
    """
    more = -(-rows // bucket_rows)
    of_text, of_document = max(_TEXT_BUCKETS, more), max(_DOCUMENT_BUCKETS, more)
    bucket = F.expr(
        f"if(turn is null, pmod(text_id, {of_text}), {of_text} + turn * {of_document} + pmod(xxhash64(doc_id), {of_document}))"
    )
    df = df.withColumn("bucket", bucket)
    before = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(key, "bucket").agg(F.count("*").alias("n"))
        .select(key, "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    within = F.row_number().over(Window.partitionBy(key, "bucket").orderBy("text_id", "doc_id")) - 1
    # At most as many rows as buckets: a few thousand, or one for every 15,000 rows.
    return df.withColumn("within", within).join(F.broadcast(starts), [key, "bucket"]).withColumn(
        name, F.col("start") + F.col("within")
    ).drop("bucket", "within", "start")


def _with_text_facts(rows: DataFrame, facts: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``facts``, which has a row for each text, so that a text with many copies is split."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(_DOCUMENT_BUCKETS - 1)))
    part = F.expr(f"cast(pmod(xxhash64(doc_id), {_DOCUMENT_BUCKETS}) as int)")
    return rows.withColumn("part", part).join(facts.withColumn("part", parts), ["text_id", "part"], how).drop("part")


def _pieces(free: list[int], copies: int) -> list[tuple[int, int]]:
    """Take room for a text from ``free``: ``(shard, rows)``, several only if it fits no shard."""
    pieces = []
    while copies:
        shard = max(range(len(free)), key=free.__getitem__)
        n = min(copies, free[shard])
        free[shard] -= n
        copies -= n
        pieces.append((shard, n))
    return pieces


def _asked(groups: DataFrame, free: list[int], rows: int, bucket_rows: int) -> DataFrame:
    """``groups(text_id, copies, wanted)`` with ``fits``: whether the wanted shard has room for it.

    Groups get room by size, the largest first, so that little room is left where one is refused.
    """
    buckets = max(_TEXT_BUCKETS, -(-rows // bucket_rows))
    groups = groups.withColumn("bucket", F.expr(f"pmod(text_id, {buckets}) - cast(log2(copies) as int) * {buckets}"))
    before = Window.partitionBy("wanted").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        groups.groupBy("wanted", "bucket").agg(F.sum("copies").alias("n"))
        .select("wanted", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    within = F.sum("copies").over(Window.partitionBy("wanted", "bucket").orderBy(F.desc("copies"), "text_id"))
    room = F.element_at(F.array(*map(F.lit, free)), F.col("wanted") + 1)
    return groups.withColumn("within", within).join(F.broadcast(starts), ["wanted", "bucket"]).select(
        "text_id", "copies", "wanted", (F.col("start") + F.col("within") <= room).alias("fits")
    )


def _by_room(free: list[int]) -> Column:
    """A shard for each text by chance, in proportion to the room left."""
    at = F.expr(f"pmod(xxhash64(text_id, {sum(free)}L), {max(1, sum(free))}L)")
    shard, start = F.lit(0), 0
    for s, n in enumerate(free):
        shard = F.when(at >= start, F.lit(s)).otherwise(shard) if n else shard
        start += n
    return shard


def assign_shards(
    docs: DataFrame, shards: int = 24, bucket_rows: int = BUCKET_ROWS, singly: int = SINGLY
) -> DataFrame:
    """Put every row of ``docs(doc_id, text)`` into one of ``shards`` shards.

    Row counts differ by one at most. Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8),
    ``text_crc32``, ``shard`` and ``slot`` (from 0 without gaps in each shard). A null text has no
    bytes and counts as equal to an empty one. A text is split only if no shard has room for all its
    copies when its turn comes; it then takes up as few shards as it can.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = written(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            (F.octet_length(text) + 8).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text, F.octet_length(text)).alias("text_id"),
        ),
        "texts",
    )
    total = rows.count()
    room = total // shards
    free = [room + (s < total % shards) for s in range(shards)]
    start = F.expr(f"cast(pmod(xxhash64(doc_id), {shards}) as int)").alias("shard")
    main = F.max_by("shard", F.struct("n", F.xxhash64("text_id", "shard"))).alias("wanted")
    waiting = (
        rows.groupBy("text_id", start).agg(F.count("*").alias("n"))
        .groupBy("text_id").agg(F.sum("n").alias("copies"), main).where("copies > 1")
    )
    waiting = written(waiting, "groups")
    # Rows of whole groups in each shard, and the pieces of the split ones by their turns.
    whole, split = [0] * shards, []
    chosen, moved = [], []
    turns = min(shards, singly)
    while first := waiting.orderBy(F.desc("copies"), "text_id").limit(turns).collect():
        for r in first:
            pieces = _pieces(free, r.copies)
            if len(pieces) == 1:
                whole[pieces[0][0]] += r.copies
            else:
                split += pieces
            chosen.append((r.text_id, pieces[0][0] if len(pieces) == 1 else None, len(chosen)))
        if len(first) < turns:
            break
        turns = singly
        last = first[-1]
        others = waiting.where((F.col("copies") < last.copies) | ((F.col("copies") == last.copies) & (F.col("text_id") > last.text_id)))
        asked = written(_asked(others, free, room, bucket_rows), "asked")
        # Groups smaller than a refused one wait, so that they don't take the room it needs elsewhere.
        refused = asked.where("not fits").agg(F.max("copies")).first()[0] or 0
        goes = F.col("fits") & (F.col("copies") >= refused)
        moved.append(asked.where(goes).select("text_id", F.col("wanted").alias("shard"), F.lit(None).cast("int").alias("turn")))
        for r in asked.where(goes).groupBy("wanted").agg(F.sum("copies").alias("n")).collect():
            whole[r.wanted] += r.n
            free[r.wanted] -= r.n
        waiting = asked.where(~goes).select("text_id", "copies", _by_room(free).alias("wanted"))
    columns = zip(*chosen) if chosen else ([], [], [])
    kinds = {"text_id": pa.int64(), "shard": pa.int32(), "turn": pa.int32()}
    places = rows.sparkSession.createDataFrame(pa.table({n: pa.array(c, k) for (n, k), c in zip(kinds.items(), columns)}))
    for groups in moved:
        places = places.union(groups)
    places = written(places, "places")
    linked = _with_text_facts(rows, places)
    kept = numbered(linked.where("shard is not null"), "shard", "slot", room, bucket_rows)
    # The others fill what is left of each shard, in the order of their numbers; split texts come last.
    single = _with_text_facts(rows, places.select("text_id"), "left_anti").withColumn("turn", F.lit(None).cast("int"))
    columns = [*rows.columns, "turn"]
    others = single.select(columns).union(linked.where("shard is null").select(columns))
    others = numbered(others.withColumn("all", F.lit(0)), "all", "number", total, bucket_rows)
    shard, slot, start = F.lit(None).cast("int"), F.lit(None).cast("bigint"), 0
    for s, n in [*enumerate(free), *split]:
        here = (F.col("number") >= start) & (F.col("number") < start + n)
        shard = F.when(here, F.lit(s)).otherwise(shard)
        slot = F.when(here, F.col("number") - start + whole[s]).otherwise(slot)
        start += n
        whole[s] += n
    return kept.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("bigint")).union(
        others.select("doc_id", "size", "text_crc32", shard.alias("shard"), slot.cast("bigint").alias("slot"))
    )
