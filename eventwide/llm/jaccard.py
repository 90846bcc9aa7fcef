"""Exact near-duplicate groups by the Jaccard similarity of word shingles.

Two texts link when their shingle sets have a Jaccard similarity of at least ``threshold``.
The search treats the sets as points of the Jaccard metric space and splits that space in two
steps, without comparing all pairs:

1. *Pivots and regions.* A set linked to another differs from it by at most a fifth (for 0.8) of
   its shingles. So of any two linked sets, the lowest shingles in hash order (``PREFIX`` of each)
   have at least ``SHARED`` of the smaller set's size in common. Every shingle names the smallest
   set that has it as its pivot, and a set belongs to the regions of its shingles' pivots. A set
   near a boundary belongs to several regions. It may leave those that hold so few of its
   shingles that, by the triangle inequality of set differences, every partner is also met in
   another one. Most sets share too little with any other and leave the search here.
2. *Joins within regions.* The whole sets of a region are compared exactly. Sets that are already
   connected need no further comparison, so a group of many near copies costs few of them. A
   region too large for one task is dealt into blocks, and each block is joined with itself. If
   few sets are then left outside the region's main group, they are joined with all blocks.
   If many are, they met for a passage that they share with texts that are otherwise different. Such
   a region is split anew, by pivots that its rare shingles name, and its smaller regions are
   joined in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventwide.llm.components import connected_components
from eventwide.llm.shingles import shingle_set
from eventwide.llm.staging import broadcast_when_small, free_name, written

# Shingles of one block; two blocks of sets (8 bytes a shingle) fit a small executor's task.
BLOCK_SHINGLES = 1_000_000
# Shingles that more than one in so many rows have get their pivots by aggregation instead of a window.
FREQUENT = 5_000
# How often a region is split anew before all of its blocks are joined.
SPLITS = 3


def _shares(threshold: float) -> tuple[float, float, float]:
    """Of a set's size: the prefix to look at, what a partner shares of it, what may be left out.

    Of linked sets, each lacks at most ``1 - threshold`` of the other, so with a prefix longer by
    ``extra``, the first ``extra`` shared shingles (of the smaller set's size) lie in both prefixes.
    Sizes differ by ``threshold`` at most; each side may ignore less than half of what is shared.
    """
    extra = (1 - threshold) / 2
    return 1 - threshold + extra, extra * threshold, extra * threshold / 2


def _set_id(shingles: np.ndarray) -> int:
    x = xxhash.xxh3_64_intdigest(shingles.tobytes())
    return x - (1 << 64) if x >> 63 else x


def _signatures(width: int, prefix: float):
    """Per document: set size, set id, and its lowest shingles (once for equal sets of a task)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, sets, lows = [], [], []
            for text in batch.column(1):
                found = shingle_set(text.as_py(), width)
                key = _set_id(found) if len(found) else None
                fresh = key is not None and key not in seen
                if fresh:
                    seen.add(key)
                sizes.append(len(found))
                sets.append(key)
                lows.append(found[: math.ceil(prefix * len(found)) + 1].view(np.int64) if fresh else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(sets, pa.int64()),
                    pa.array(lows, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_id", "lowest"],
            )

    return run


def _whole_sets(width: int):
    """The shingles of each text, unless its set isn't the wanted one (a doc_id may repeat)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [(i.as_py(), shingle_set(t.as_py(), width)) for i, t in zip(*part.columns)]
                found = [(i, s.tobytes()) for i, s in found if len(s) and _set_id(s) == i]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _ in found], pa.int64()), pa.array([s for _, s in found], pa.binary())],
                    names=["set_id", "shingles"],
                )

    return run


def _linked(sets: list[np.ndarray], threshold: float, group: list[int]) -> list[int]:
    """The group of each set after linking every similar pair; ``group`` has the groups so far.

    A set is compared with all others at once. Those of the largest group that are left at the
    end need no comparison: any pair of two groups has a set that was compared. Neither do sets with
    so many shingles of their own that what is left is too little for a partner.
    """
    sizes = np.array([len(s) for s in sets])
    found, ids = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    group = np.array(group)
    alone = np.add.reduceat(np.bincount(ids)[ids] == 1, starts, dtype=np.int64)
    waiting = sizes - alone >= threshold * sizes - 1e-9
    has = np.zeros(len(found), bool)
    count = np.bincount(group, minlength=len(sets))
    while True:
        left = np.flatnonzero(waiting)
        if not len(left):
            break
        largest = int(count.argmax())
        left = left[group[left] != largest]
        if not len(left):
            break
        x = left[0]
        waiting[x] = False
        own = ids[starts[x] : starts[x] + sizes[x]]
        has[own] = True
        both = np.add.reduceat(has[ids], starts, dtype=np.int64)
        has[own] = False
        near = both >= threshold * (sizes + sizes[x] - both) - 1e-9
        for g in np.unique(group[near]):
            if g != group[x]:
                count[group[x]] += count[g]
                count[g] = 0
                group[group == g] = group[x]
    return group.tolist()


def _links_of_block(threshold: float):
    """Links each set of a block to the smallest set of its group there."""

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_pylist()
        sets = [np.frombuffer(b, np.uint64) for b in table.column("shingles").to_pylist()]
        known = table.column("known").to_pylist()
        first: dict[int, int] = {}
        before = [first.setdefault(k, i) for i, k in enumerate(known)]
        groups = _linked(sets, threshold, before)
        low: dict[int, int] = {}
        for g, x in zip(groups, ids):
            low[g] = min(low.get(g, x), x)
        return pa.table({"a": pa.array([low[g] for g in groups], pa.int64()), "b": pa.array(ids, pa.int64())})

    return run


def _with_pivots(rows: DataFrame) -> DataFrame:
    """``(set_id, pivot, last)``: the smallest and the largest set that has the shingle of each row.

    A window puts all rows of a shingle into one task. Shingles of passages that very many texts
    share are therefore found first and reduced before the shuffle; there are fewer than ``FREQUENT``.
    """
    top = rows.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(shingle, {FREQUENT}, {8 * FREQUENT})").alias("top")).first()
    frequent = [t["item"] for t in top.top or [] if t["count"] * FREQUENT > top.n]
    is_frequent = F.col("shingle").isin(frequent)
    by_shingle = Window.partitionBy("shingle")
    pivot, last = F.min("set_id"), F.max("set_id")
    others = rows.where(~is_frequent).select(
        "set_id", pivot.over(by_shingle).alias("pivot"), last.over(by_shingle).alias("last")
    )
    if not frequent:
        return others
    shared = rows.where(is_frequent)
    # One row for each frequent shingle, so they fit into the expression.
    ends = shared.groupBy("shingle").agg(pivot.alias("pivot"), last.alias("last")).collect()
    if not ends:
        return others
    known = F.create_map(
        *[x for e in ends for x in (F.lit(e.shingle), F.struct(F.lit(e.pivot).alias("pivot"), F.lit(e.last).alias("last")))]
    )
    return others.union(shared.select("set_id", F.element_at(known, F.col("shingle")).alias("ends")).select("set_id", "ends.*"))


def _regions(signatures: DataFrame, threshold: float) -> DataFrame:
    """``(pivot, set_id, n_shingles)``: the regions in which each set has to be compared."""
    _, shared, spared = _shares(threshold)
    by_set = Window.partitionBy("set_id")
    size = signatures.where("lowest is not null").groupBy("set_id").agg(F.max("n_shingles").alias("n_shingles"))
    rows = signatures.where("lowest is not null").select("set_id", F.explode("lowest").alias("shingle"))
    met = (
        _with_pivots(rows)
        .where("pivot <> last")
        .groupBy("set_id", "pivot")
        .agg(F.count("*").alias("n"))
        .join(size, "set_id")
    )
    smaller = by_set.orderBy("n", "pivot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        met.withColumn("in_all", F.sum("n").over(by_set))
        .withColumn("so_far", F.sum("n").over(smaller))
        .where((F.col("in_all") >= shared * F.col("n_shingles")) & (F.col("so_far") >= spared * F.col("n_shingles")))
        .select("pivot", "set_id", "n_shingles")
    )


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Group the documents that similar texts connect, directly or through others.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored. Returns one row per
    row of ``docs``: ``doc_id``, ``n_shingles`` (size of its shingle set) and ``component_id`` (the
    smallest doc_id of its group). Words are split at ASCII white space, A-Z in lower case; a text
    of fewer than ``width`` words counts as one shingle. A null, empty or blank text has no
    shingles and is a group of its own. Shingles and sets are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prefix, _, _ = _shares(threshold)
    signatures = written(
        docs.mapInArrow(
            _signatures(width, prefix), "doc_id bigint, n_shingles bigint, set_id bigint, lowest array<bigint>"
        ),
        "signatures",
    )
    regions = written(_regions(signatures, threshold), "regions")
    members = written(_in_blocks(regions.withColumn("known", F.col("set_id")), block_shingles), "members")
    # One document stands for all with the same set.
    holders = (
        signatures.where("lowest is not null")
        .join(members.select("set_id").distinct(), "set_id", "left_semi")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    holders = written(holders, "holders")
    sets = written(
        docs.join(broadcast_when_small(holders), "doc_id")
        .select("set_id", "text")
        .mapInArrow(_whole_sets(width), "set_id bigint, shingles binary"),
        "sets",
    )
    links = _links_within_blocks(members, sets, threshold)
    groups = connected_components(links)
    for splits_left in reversed(range(SPLITS + 1)):
        if members.where("blocks > 1").isEmpty():
            break
        unsettled = _unsettled(members, groups, block_shingles)
        large = unsettled.where("outer_blocks > 1")
        split = splits_left > 0 and not large.isEmpty()
        links = links.union(_links_between_blocks(unsettled, sets, threshold, 1 if split else None))
        if split:
            members = written(_in_blocks(_smaller_regions(large, sets, threshold), block_shingles), "members")
            links = links.union(_links_within_blocks(members, sets, threshold))
        groups = connected_components(links)
        if not split:
            break
    return _with_groups(signatures, groups)


def _in_blocks(regions: DataFrame, block_shingles: int) -> DataFrame:
    """Deal each region into ``blocks``; regions whose sets are all connected are settled and go."""
    loads = (
        regions.groupBy("pivot")
        .agg(F.min("known").alias("low"), F.max("known").alias("high"), F.sum("n_shingles").alias("load"))
        .where("low <> high")
        .select("pivot", F.ceil(F.col("load") / block_shingles).cast("int").alias("blocks"))
    )
    return regions.join(loads, "pivot").withColumn("block", F.expr("cast(pmod(xxhash64(set_id), blocks) as int)"))


def _links_within_blocks(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    links = (
        members.select("pivot", "block", "set_id", "known")
        .join(sets, "set_id")
        .groupBy("pivot", "block")
        .applyInArrow(_links_of_block(threshold), "a bigint, b bigint")
    )
    return written(links.where("a <> b").distinct(), "block_links")


def _unsettled(members: DataFrame, groups: DataFrame, block_shingles: int) -> DataFrame:
    """The members of regions of several blocks that have sets outside the region's main group.

    ``known`` is each set's group so far, ``main`` the region's largest, and ``outer_blocks`` how many
    blocks the sets outside it fill.
    """
    now = (
        members.where("blocks > 1")
        .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("known", F.coalesce("component", "known"))
        .drop("component")
    )
    main = (
        now.groupBy("pivot", "known").agg(F.count("*").alias("n"))
        .groupBy("pivot").agg(F.max_by("known", F.struct("n", "known")).alias("main"))
    )
    now = written(now.join(main, "pivot"), "grouped")
    loads = now.where("known <> main").groupBy("pivot").agg(
        F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("outer_blocks")
    )
    return written(now.join(loads, "pivot"), "unsettled")


def _links_between_blocks(unsettled: DataFrame, sets: DataFrame, threshold: float, most: int | None) -> DataFrame:
    """Compare the sets outside the main group of each region with all of its sets.

    With ``most``, only in regions where those sets fill at most so many blocks.
    """
    if most is not None:
        unsettled = unsettled.where(F.col("outer_blocks") <= most)
    inner = unsettled.select(
        "pivot", "set_id", "known", F.explode(F.sequence(F.lit(0), F.col("outer_blocks") - 1)).alias("outer_block"), "block"
    )
    outer = unsettled.where("known <> main").select(
        "pivot",
        "set_id",
        "known",
        F.expr("cast(pmod(xxhash64(set_id, 1), outer_blocks) as int)").alias("outer_block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
    )
    return written(
        inner.union(outer)
        .distinct()
        .join(sets, "set_id")
        .groupBy("pivot", "outer_block", "block")
        .applyInArrow(_links_of_block(threshold), "a bigint, b bigint")
        .where("a <> b")
        .distinct(),
        "cross_links",
    )


def _common_shingles(table: pa.Table) -> pa.Table:
    """The shingles that several sets of one block have, ascending, and how many have each."""
    found, counts = np.unique(
        np.concatenate([np.frombuffer(b, np.uint64) for b in table["shingles"].to_pylist()]), return_counts=True
    )
    common = counts > 1
    return pa.table(
        {
            "pivot": table["pivot"][:1],
            "blocks": table["blocks"][:1],
            "common": pa.array([found[common].tobytes()], pa.binary()),
            "counts": pa.array([counts[common].astype(np.int64).tobytes()], pa.binary()),
        }
    )


def _rarest(prefix: float):
    """Each set's rarest shingles by the counts of the region's first block, told apart by region."""

    def run(table: pa.Table, sample: pa.Table) -> pa.Table:
        common, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if sample.num_rows:
            common = np.frombuffer(sample["common"][0].as_py(), np.uint64)
            counts = np.frombuffer(sample["counts"][0].as_py(), np.int64)
        lows = []
        for pivot, shingles in zip(table["pivot"].to_pylist(), table["shingles"].to_pylist()):
            own = np.frombuffer(shingles, np.uint64)
            often = np.zeros(len(own), np.int64)
            if len(common):
                at = np.minimum(np.searchsorted(common, own), len(common) - 1)
                often = np.where(common[at] == own, counts[at], 0)
            rare = own[np.lexsort((own, often))[: math.ceil(prefix * len(own)) + 1]]
            lows.append(rare.view(np.int64) ^ np.int64(pivot))
        return table.select(["pivot", "set_id", "known", "n_shingles"]).append_column(
            "lowest", pa.array(lows, pa.list_(pa.int64()))
        )

    return run


def _smaller_regions(large: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Split each region anew: ``(pivot, set_id, n_shingles, known)`` of the smaller regions.

    The bounds on what linked sets share hold for the lowest shingles in any order that the sets have
    in common. Here the region's rare shingles come first, so a passage that made the sets meet
    no longer does. The counts come from one block, a random part of the region; they decide only how
    small the new regions are, not what is found.
    """
    members = large.select("pivot", "block", "blocks", "set_id", "known", "n_shingles").join(sets, "set_id")
    sample = written(
        members.where("block = 0")
        .groupBy("pivot")
        .applyInArrow(_common_shingles, "pivot bigint, blocks int, common binary, counts binary"),
        "common_shingles",
    ).select("pivot", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "common", "counts")
    rarest = (
        members.groupBy("pivot", "block")
        .cogroup(sample.groupBy("pivot", "block"))
        .applyInArrow(
            _rarest(_shares(threshold)[0]),
            "pivot bigint, set_id bigint, known bigint, n_shingles bigint, lowest array<bigint>",
        )
    )
    # A set may be in several of the large regions, and is told apart there.
    rarest = written(rarest.withColumn("member", F.xxhash64("pivot", "set_id")), "rarest")
    regions = _regions(rarest.select(F.col("member").alias("set_id"), "n_shingles", "lowest"), threshold)
    return (
        regions.withColumnRenamed("set_id", "member")
        .join(rarest.select("member", "set_id", "known"), "member")
        .select("pivot", "set_id", "n_shingles", "known")
    )


def _with_groups(signatures: DataFrame, groups: DataFrame) -> DataFrame:
    """Put the smallest doc_id of each group on every document."""
    labelled = signatures.select("doc_id", "n_shingles", "set_id").join(
        groups.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    labelled = labelled.select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("label"))
    lowest = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("lowest"))
    return labelled.join(lowest, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, and all rows that are in none.

    Rows are told apart by a number of their own, so repeated rows, repeated ids and null ids are
    treated like any others. A text without words is like no other, and stays.
    """
    row = free_name(docs, "row")
    numbered = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicate_groups(numbered.select(F.col(row).alias("doc_id"), "text"))
    extra = written(groups.where("component_id <> doc_id").select(F.col("doc_id").alias(row)), "near_duplicates")
    return numbered.join(broadcast_when_small(extra), row, "left_anti").select(docs.columns)
