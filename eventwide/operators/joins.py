"""Matching a new delivery against stored events by their identity columns.

The insert-only load adds a delivered row only when no stored row equals it on the event
identity. Plain equality is the default: NULL equals nothing, so a row with a NULL identity
column is always added (and added again on every rerun). ``null_safe=True`` compares NULL
as equal to NULL, which makes reruns add nothing.

For equality, both sides are shuffled on the identity (a sort-merge anti/semi join) unless the stored side
is small enough for adaptive execution to broadcast it; only the identity columns of the
stored side are read. Other comparators need no comparison of all pairs either. Joined by ``or``, the
smallest and the largest stored values decide. Joined by ``and``, an inequality is answered by sorting
(``_dominated``), and ``<>`` by a few stored rows that stand for all others (``_witnesses``).
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from eventwide.session import named, shared_dir
from eventwide.spec import IDENTITY

_COMPARATORS = {
    "=": operator.eq,
    "==": operator.eq,
    "<=>": lambda a, b: a.eqNullSafe(b),
    "!=": operator.ne,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def identity_of_log(log: DataFrame) -> DataFrame:
    """The identity columns of a nested log (``id`` is ``app_info.id``)."""
    return log.select(
        "user_pseudo_id", F.col("app_info.id").alias("id"), "platform", "event_name", "event_timestamp"
    )


def with_identity(log: DataFrame) -> DataFrame:
    """A nested log with ``id`` lifted next to its other identity columns."""
    return log.withColumn("id", F.col("app_info.id"))


_EQUAL = ("=", "==", "<=>")


def _any_of(parts: Sequence[Column]) -> Column:
    return F.coalesce(reduce(lambda a, b: F.coalesce(a, F.lit(False)) | F.coalesce(b, F.lit(False)), parts), F.lit(False))


def _meets_bounds(comparator: str, low: Column, high: Column, value: Column) -> Column:
    """Whether some number of a set with these bounds stands in this relation to ``value``."""
    compare = _COMPARATORS[comparator]
    if comparator in ("<", "<="):
        return compare(low, value)
    if comparator in (">", ">="):
        return compare(high, value)
    return (low != value) | (high != value)


def _match_any_column(source: DataFrame, target: DataFrame, columns: Sequence[str], comparator: str) -> DataFrame:
    """``source`` with ``__matched``: whether the target matches in at least one column."""
    if comparator not in _EQUAL:
        parts = []
        for c in columns:
            low, high = target.select(F.min(named(c))).scalar(), target.select(F.max(named(c))).scalar()
            parts.append(_meets_bounds(comparator, low, high, named(c)))
        return source.withColumn("__matched", _any_of(parts))
    found = source
    for i, c in enumerate(columns):
        values = target.select(named(c).alias(f"__value_{i}")).distinct().withColumn(f"__found_{i}", F.lit(True))
        found = found.join(values, _COMPARATORS[comparator](values[f"__value_{i}"], found[f"`{c}`"]), "left")
    return found.withColumn("__matched", _any_of([F.col(f"__found_{i}") for i in range(len(columns))]))


def _witnesses(target: DataFrame, columns: Sequence[str]) -> list[Row]:
    """Target rows of which one differs from a row in every column if any target row does.

    A row that doesn't differ everywhere from the first witness shares a value with it. For each column in
    which that can be, the next witness is any target row without this value there, and so on. Each step
    fixes one column more, so the number of witnesses depends on that of the columns only (326 for five).
    Any row will do, so they are looked for among a thousand rows first, and elsewhere only if none is there.
    """
    rows = target.select(*[named(c).alias(f"_{i}") for i, c in enumerate(columns)]).na.drop()
    names = rows.columns
    some = rows.sparkSession.createDataFrame(rows.limit(1_000).collect(), rows.schema)

    def without(df: DataFrame, values: Sequence[frozenset]) -> list[Row | None]:
        others = [reduce(operator.and_, [F.col(n) != F.lit(v) for n, v in shared], F.lit(True)) for shared in values]
        return list(df.agg(*[F.min(F.when(o, F.struct(*names))).alias(f"pick_{i}") for i, o in enumerate(others)]).first())

    found, asked = [], [frozenset()]
    while asked:
        picks = dict(zip(asked, without(some, asked)))
        missing = [shared for shared, pick in picks.items() if pick is None]
        if missing:
            picks |= zip(missing, without(rows, missing))
        more = {}
        for shared, pick in picks.items():
            if pick is not None:
                found.append(pick)
                taken = {n for n, _ in shared}
                more |= {shared | {(n, pick[n])}: None for n in names if n not in taken}
        asked = list(more)
    return list(dict.fromkeys(found))


def _match_by_witnesses(source: DataFrame, target: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``source`` with ``__matched``: whether one target row differs from it in all columns."""
    rows = _witnesses(target, columns)
    if not rows:
        return source.withColumn("__matched", F.lit(False))
    kinds = [source.select(named(c)).schema[0].dataType for c in columns]
    known = F.array(*[F.struct(*[F.lit(v).cast(k).alias(f"_{i}") for i, (v, k) in enumerate(zip(r, kinds))]) for r in rows])
    differs = F.exists(known, lambda t: reduce(operator.and_, [t[f"_{i}"] != named(c) for i, c in enumerate(columns)]))
    return source.withColumn("__matched", F.coalesce(differs, F.lit(False)))


def _in_parts(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``rows`` dealt into tasks by ranges of ``order``, with the task's number as ``part``.

    The checkpoint keeps the ranges, which another run would draw elsewhere.
    """
    return rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()


def _with_rank(values: DataFrame, descending: bool) -> DataFrame:
    """Distinct ``value``s with their ``rank`` from 0, without sorting all in one task."""
    by = F.col("value").desc() if descending else F.col("value").asc()
    parts = _in_parts(values, [by])
    # One row for each part, so a single task can order them.
    before = parts.groupBy("part").count().select(
        "part", F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")
    )
    place = F.row_number().over(Window.partitionBy("part").orderBy(by)) - 1
    return parts.withColumn("place", place).join(before, "part").select("value", (F.col("place") + F.col("before")).alias("rank"))


def _dominated(asked: DataFrame, target: DataFrame, comparator: str) -> DataFrame:
    """The rows of ``asked`` for which one ``target`` row satisfies an inequality in every column.

    Both have the same two or more columns, without NULLs. All but the last two are answered by ranges:
    the values of a column are ranked, and the ranks below any limit are made up of few ranges of 1, 2, 4, ...
    ranks that begin at a multiple of their length. Each target row joins the ranges it lies in, and each
    asked row those that make up its limit. Within equal ranges, rows are sorted by the last column but
    one, and the best last value so far tells whether the asked row is met.

    Rows are copied for each range, so the columns with the fewest values go first: a column with d values
    copies a row at most log2(d) + 1 times.
    """
    up, strict = comparator in ("<", "<="), comparator in ("<", ">")
    names = asked.columns
    sizes = target.agg(*[F.approx_count_distinct(n).alias(n) for n in names]).first()
    *leading, first, second = sorted(names, key=lambda n: sizes[n])
    best = F.min if up else F.max
    held, wanted, ranges = target, asked, []
    for name in leading:
        ranks = _with_rank(target.select(F.col(name).alias("value")).union(asked.select(F.col(name).alias("value"))).distinct(), not up)
        levels = (ranks.agg(F.coalesce(F.max("rank"), F.lit(0)).alias("top")).first().top + 1).bit_length()
        ranks = ranks.withColumnRenamed("value", name)
        limit = F.col("rank") if strict else F.col("rank") + 1
        steps = F.sequence(F.lit(0), F.lit(levels))

        def number(rank: Column, level: Column) -> Column:
            return F.call_function("shiftright", rank, level.cast("int"))

        lies = F.transform(steps, lambda i: number(F.col("rank"), i) * 64 + i)
        makes = F.transform(F.filter(steps, lambda i: number(limit, i) % 2 == 1), lambda i: (number(limit, i) - 1) * 64 + i)
        ranges.append(f"range_{name}")
        # Only ranges that begin at an even multiple are ever asked for.
        held = held.join(ranks, name).withColumn(ranges[-1], F.explode(F.filter(lies, lambda n: F.floor(n / 64) % 2 == 0))).drop("rank", name)
        wanted = wanted.join(ranks, name).withColumn(ranges[-1], F.explode(makes)).drop("rank")
    held = held.groupBy(*ranges, first).agg(best(second).alias("held"))
    none = F.lit(None).cast(held.schema["held"].dataType)
    # A target row counts for the asked rows after it. With equal values it does unless the comparison is strict.
    rows = held.withColumn("asks", F.lit(0 if not strict else 1)).unionByName(
        wanted.withColumn("asks", F.lit(1 if not strict else 0)).withColumn("held", none), allowMissingColumns=True
    )
    by = [*map(F.col, ranges), F.col(first).asc() if up else F.col(first).desc(), F.col("asks")]
    parts = _in_parts(rows, [*by, F.col(second)])
    within = Window.partitionBy("part", *ranges).orderBy(*by[len(ranges):]).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*ranges).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.groupBy("part", *ranges).agg(best("held").alias("held")).withColumn("carried", best("held").over(earlier)).drop("held")
    compare = _COMPARATORS[comparator]
    met = _any_of([compare(F.col("so_far"), F.col(second)), compare(F.col("carried"), F.col(second))])
    return (
        parts.withColumn("so_far", best("held").over(within)).where(F.col("asks") == (0 if strict else 1))
        .join(carried, ["part", *ranges]).where(met).select(*names).distinct()
    )


# So many target rows, and combinations of leading values, are compared with each other directly.
_FEW = 10_000


def _best_rows(rows: DataFrame, within: Sequence[Column], first: str, second: str, up: bool) -> DataFrame:
    """``rows`` without those that another row with equal ``within`` makes needless for an inequality.

    A row is needless if another one is as good in both ``first`` and ``second``: lower, or higher if not ``up``.
    """
    best, by = (F.min, [F.col(first).asc(), F.col(second).asc()]) if up else (F.max, [F.col(first).desc(), F.col(second).desc()])
    so_far = best(second).over(Window.partitionBy(*within).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1))
    better = F.col(second) < F.col("so_far") if up else F.col(second) > F.col("so_far")
    return rows.withColumn("so_far", so_far).where(F.col("so_far").isNull() | better).drop("so_far")


def _match_all_columns(source: DataFrame, target: DataFrame, columns: Sequence[str], comparator: str) -> DataFrame:
    """``source`` with ``__matched``: whether one target row satisfies an inequality in all columns.

    Of target rows that agree in all but the two columns with the most values, only the best matter. They are
    mostly few. Then each combination of the other columns' values gets the best rows that it meets, and
    source rows are compared with those where they are. Otherwise ``_dominated`` sorts both sides.
    """
    shared_dir(source.sparkSession)
    keys, up, compare = [f"key_{i}" for i in range(len(columns))], comparator in ("<", "<="), _COMPARATORS[comparator]
    asked, held = (df.select(*[named(c).alias(k) for c, k in zip(columns, keys)]).na.drop() for df in (source, target))
    sizes = held.agg(*[F.approx_count_distinct(k).alias(k) for k in keys]).first()
    *leading, first, second = sorted(keys, key=lambda k: sizes[k])
    # Chunks let many tasks share one combination's rows.
    chunk = F.pmod(F.xxhash64(first, second), F.lit(64))
    held = _best_rows(held, [*map(F.col, leading), chunk], first, second, up).checkpoint()
    groups = asked.select(*leading).distinct()
    if held.count() <= _FEW * 10:
        held = _best_rows(held, [*map(F.col, leading)], first, second, up).checkpoint()
    if max(held.count(), groups.limit(_FEW + 1).count()) <= _FEW:
        theirs = held.select(*[F.col(k).alias(f"held_{k}") for k in leading], first, second)
        meets = reduce(operator.and_, [compare(F.col(f"held_{k}"), F.col(k)) for k in leading], F.lit(True))
        best = _best_rows(groups.join(theirs, meets), [*map(F.col, leading)], first, second, up)
        steps = best.groupBy(*leading).agg(F.collect_list(F.struct(first, second)).alias("__steps")).checkpoint()
        steps = steps.select(*[F.col(k).alias(f"__{k}") for k in leading], "__steps")
        one, two = (named(columns[keys.index(k)]) for k in (first, second))
        equal = reduce(operator.and_, [named(columns[keys.index(k)]) == F.col(f"__{k}") for k in leading], F.lit(True))
        met = F.exists("__steps", lambda s: compare(s[first], one) & compare(s[second], two))
        return source.join(F.broadcast(steps), equal, "left").withColumn("__matched", F.coalesce(met, F.lit(False)))
    found = _dominated(asked.distinct(), held, comparator).select(*[F.col(k).alias(f"__{k}") for k in keys], F.lit(True).alias("__found"))
    joined = source.join(found, reduce(operator.and_, [named(c) == F.col(f"__{k}") for c, k in zip(columns, keys)]), "left")
    return joined.withColumn("__matched", F.col("__found").isNotNull())


def match_on_columns(
    source: DataFrame,
    target: DataFrame,
    columns: Sequence[str] = IDENTITY,
    comparator: str = "=",
    combine: str = "and",
    how: str = "left_semi",
) -> DataFrame:
    """Rows of ``source`` that some ``target`` row matches (``left_semi``) or none does (``left_anti``).

    A target row matches if ``target.c <comparator> source.c`` holds for all ``columns`` (``and``) or
    for at least one (``or``). Each source row appears at most once, however many target rows match;
    its columns are kept unchanged. A comparison with NULL is never satisfied, except by ``<=>``.

    Works at any size of both tables, without comparing all pairs. Inequalities of many columns that all have
    many values, joined by ``and``, take the most room (see ``_dominated``).
    """
    if comparator not in _COMPARATORS:
        raise ValueError(f"unknown comparator {comparator!r}")
    if combine not in ("and", "or"):
        raise ValueError("combine must be 'and' or 'or'")
    if how not in ("left_semi", "left_anti"):
        raise ValueError("how must be 'left_semi' or 'left_anti'")
    if comparator in _EQUAL and combine == "and":
        keyed = target.select(*[named(c).alias(f"__t_{i}") for i, c in enumerate(columns)])
        parts = [_COMPARATORS[comparator](keyed[f"__t_{i}"], source[f"`{c}`"]) for i, c in enumerate(columns)]
        return source.join(keyed, reduce(operator.and_, parts), how)
    if combine == "or" or len(columns) == 1:
        found = _match_any_column(source, target, columns, comparator)
    elif comparator in ("<>", "!="):
        found = _match_by_witnesses(source, target, columns)
    else:
        found = _match_all_columns(source, target, columns, comparator)
    wanted = F.col("__matched") if how == "left_semi" else ~F.col("__matched")
    return found.where(wanted).select(*[named(c) for c in source.columns])


_BLOCK_BITS = 32_768
# At most 16 MB of bits reach each executor, however large a delivery is.
_MOST_BLOCKS = 4_096


def may_match(target: DataFrame, source: DataFrame, columns: Sequence[str], source_rows: int) -> DataFrame:
    """The rows of ``target`` that can equal a ``source`` row on ``columns``, with a few others.

    The source's keys become a table of bits, which is sent to every executor. So rows of a large
    target that match nothing are left out before any shuffle. ``source_rows`` only sets the table's size.
    """
    blocks = max(1, min(_MOST_BLOCKS, -(-source_rows * 16 // _BLOCK_BITS)))
    key = F.xxhash64(*[named(c) for c in columns])
    block, bit = F.pmod(key, F.lit(blocks)), F.pmod(F.shiftrightunsigned(key, 24), F.lit(_BLOCK_BITS))
    bits = source.select(block.alias("__block"), bit.alias("__bit")).groupBy("__block").agg(F.bitmap_construct_agg("__bit").alias("__bits"))
    joined = target.withColumn("__key_block", block).withColumn("__bit", bit).join(F.broadcast(bits), F.col("__key_block") == F.col("__block"))
    byte = F.ascii(F.decode(F.substring("__bits", (F.shiftright("__bit", 3) + 1).cast("int"), F.lit(1)), "ISO-8859-1"))
    is_set = F.call_function("shiftright", byte, (F.col("__bit") % 8).cast("int")).bitwiseAND(F.lit(1)) == 1
    return joined.where(is_set).select(*[named(c) for c in target.columns])


def anti_join_new_events(
    source: DataFrame,
    target: DataFrame,
    columns: Sequence[str] = IDENTITY,
    null_safe: bool = False,
) -> DataFrame:
    """Rows of ``source`` whose identity no ``target`` row has; duplicates in ``source`` stay."""
    return match_on_columns(source, target, columns, "<=>" if null_safe else "=", "and", "left_anti")
