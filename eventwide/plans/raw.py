"""Raw layer jobs: build an event's wide table, and load later deliveries into it.

build: scan -> event filter (pushed to Parquet) -> one projection -> ranges of date and clustering
columns -> sorted files.

load: the delivery's rows of the event, flattened the same way -> anti-join with the
table's identity columns -> append. Existing rows are never changed. With
``same_date_identity=True`` the date joins the match keys, and only the stored dates that the
delivery has are read. The result is the same when an event's date follows from its timestamp;
an event stored under another date only is inserted again.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwide.operators.flatten import flatten_event
from eventwide.operators.joins import anti_join_new_events, may_match
from eventwide.operators.manifest import ParamColumn
from eventwide.plans.tables import TableStore, append_by_name, create_table
from eventwide.session import named
from eventwide.spec import IDENTITY, RAW_CLUSTER, LoaderSpec

# Last sort key within a file: rows of one clustering key are written in time order.
RAW_TIEBREAK = ("event_timestamp",)


@dataclass(frozen=True)
class LoadResult:
    """Rows before and inserted, and the dates (ISO) that gained rows."""

    table: str
    rows_before: int
    rows_inserted: int
    dates: tuple[str, ...] = ()

    @property
    def rows_after(self) -> int:
        return self.rows_before + self.rows_inserted


def raw_rows(log: DataFrame, event_name: str, spec: LoaderSpec, columns: Sequence[ParamColumn]) -> DataFrame:
    """The wide rows of one event, as its raw table stores them."""
    return flatten_event(log, event_name, spec, columns)


def build_raw_table(
    store: TableStore,
    log: DataFrame,
    event_name: str,
    spec: LoaderSpec,
    columns: Sequence[ParamColumn],
) -> str:
    """Create the raw table of one event from the log; fails if it exists. Returns its name.

    Excluded events get no table (raises).
    """
    if event_name in spec.excluded_events:
        raise ValueError(f"event {event_name!r} is excluded from the raw layer")
    table = store.name("raw", event_name)
    create_table(raw_rows(log, event_name, spec, columns), table, RAW_CLUSTER, RAW_TIEBREAK)
    return table


def _on_dates_of(rows: DataFrame) -> Column:
    """Condition on ``event_date``: one of the dates that ``rows`` has. It prunes partitions."""
    dates = [r.event_date for r in rows.select("event_date").distinct().collect()]
    known = F.col("event_date").isin([d for d in dates if d is not None])
    return known | F.col("event_date").isNull() if None in dates else known


def new_raw_rows(
    store: TableStore,
    table: str,
    delivery: DataFrame,
    event_name: str,
    spec: LoaderSpec,
    columns: Sequence[ParamColumn],
    null_safe: bool = False,
    same_date_identity: bool = False,
) -> DataFrame:
    """The delivery's wide rows of one event that the table does not hold yet.

    A stored row can only match a delivered row with the same ``event_timestamp``, so the
    stored side is first limited to the delivery's timestamp range (plus NULL timestamps
    when NULL matches NULL). Row groups outside the range are skipped from their Parquet
    statistics. Of the rest, only rows that may match are shuffled (``may_match``). The result is the
    same as matching against the whole table.
    """
    incoming = store.without_erased(raw_rows(delivery, event_name, spec, columns))
    keys = list(IDENTITY) + (["event_date"] if same_date_identity else [])
    stored = store.read(table).select(*keys)
    if stored.isEmpty():
        return incoming
    bounds = incoming.agg(
        F.min("event_timestamp").alias("lo"), F.max("event_timestamp").alias("hi"), F.count("*").alias("rows")
    ).first()
    in_range = F.col("event_timestamp").between(bounds.lo, bounds.hi) if bounds.lo is not None else F.lit(False)
    if null_safe:
        in_range = in_range | F.col("event_timestamp").isNull()
    if same_date_identity:
        in_range = in_range & _on_dates_of(incoming)
    return anti_join_new_events(incoming, may_match(stored.where(in_range), incoming, keys, bounds.rows), keys, null_safe)


def _delivery_key(event_name: str, delivery_id: str) -> str:
    return hashlib.sha256(f"{event_name}\0{delivery_id}".encode()).hexdigest()[:20]


def is_loaded(store: TableStore, table: str, event_name: str, delivery_id: str) -> bool:
    """Whether the table remembers a finished load of this delivery."""
    key = f"load.{_delivery_key(event_name, delivery_id)}"
    return any(r.key == key for r in store.spark.sql(f"SHOW TBLPROPERTIES {table}").collect())


def begin_load(store: TableStore, table: str, event_name: str, delivery_id: str, fresh: DataFrame, incoming: DataFrame) -> str:
    """Keep what a delivery adds to a table, before anything is added; returns the kept table's name.

    ``fresh`` are the rows to add, ``incoming`` all rows of the delivery. A new row without a full identity
    can equal a stored one, so such stored rows are kept too (``__stored``): together they tell how often each
    row must be in the table in the end. Columns that the table lacks are kept with new rows only. A second
    call returns what the first one kept.
    """
    prefix = f"load_{_delivery_key(event_name, delivery_id)}_"
    begun = store.tables(prefix)
    if begun:
        return begun[0]
    partly = reduce(lambda a, b: a | b, [named(c).isNull() for c in IDENTITY])
    held = [c for c in fresh.columns if c in store.read(table).columns]
    doubtful = incoming.where(partly).select(*map(named, held)).distinct()
    alike = doubtful.select(*[named(c).alias(f"__{i}") for i, c in enumerate(held)])
    stored = store.read(table, held).where(partly & _on_dates_of(doubtful))
    same = reduce(lambda a, b: a & b, [named(c).eqNullSafe(alike[f"__{i}"]) for i, c in enumerate(held)])
    known = stored.join(alike, same, "left_semi").withColumn("__stored", F.lit(True))
    rows = fresh.withColumn("__stored", F.lit(False)).unionByName(known, allowMissingColumns=True)
    # The catalog lists the table only when all its rows are written, so each attempt has a name of its own.
    name = f"{table.rsplit('.', 1)[0]}.`{prefix}{uuid.uuid4().hex[:8]}`"
    rows.write.saveAsTable(name)
    return name


def missing_rows(store: TableStore, table: str, kept: DataFrame) -> DataFrame:
    """The rows of a begun load that the table doesn't hold yet, each as often as it is missing."""
    # A commit that stopped may have left files of new dates that the catalog doesn't know.
    store.spark.catalog.recoverPartitions(table)
    wanted = kept.drop("__stored")
    return wanted.exceptAll(store.read(table, wanted.columns).where(_on_dates_of(wanted)))


def load_raw_incremental(
    store: TableStore,
    table: str,
    delivery: DataFrame,
    event_name: str,
    spec: LoaderSpec,
    columns: Sequence[ParamColumn],
    null_safe: bool = False,
    same_date_identity: bool = False,
    count: bool = False,
    delivery_id: str | None = None,
    then: Callable[[Sequence[str]], None] | None = None,
) -> LoadResult | None:
    """Insert-only merge of a delivery into an event's raw table.

    A delivered row is appended when no stored row has its identity; repeats within the
    delivery are all appended. With ``count=True`` the table's rows of each date are counted
    before and after, so the new rows are neither computed twice nor stored in between.

    ``delivery_id`` names the delivery, so that a load that stopped anywhere can be run again: the rest of
    its rows is added, whether NULLs are equal or not, and a finished load is not repeated. ``then`` gets the
    dates (ISO) of all rows that the delivery adds, before the load counts as finished. The result counts
    what this run added.
    """
    if event_name in spec.excluded_events:
        raise ValueError(f"event {event_name!r} is excluded from the raw layer")
    if delivery_id is not None and is_loaded(store, table, event_name, delivery_id):
        _forget_load(store, event_name, delivery_id)
        return LoadResult(table, store.read(table).count(), 0) if count else None
    fresh = new_raw_rows(store, table, delivery, event_name, spec, columns, null_safe, same_date_identity)
    if delivery_id is None:
        if not count and then is None:
            append_by_name(fresh, table, RAW_CLUSTER, RAW_TIEBREAK)
            return None
        before = _rows_per_date(store, table)
        append_by_name(fresh, table, RAW_CLUSTER, RAW_TIEBREAK)
        gained = {d: n - before.get(d, 0) for d, n in _rows_per_date(store, table).items() if n > before.get(d, 0)}
        dates = tuple(sorted(d.isoformat() for d in gained if d is not None))
        if then is not None:
            then(dates)
        return LoadResult(table, sum(before.values()), sum(gained.values()), dates)
    begun = bool(store.tables(f"load_{_delivery_key(event_name, delivery_id)}_"))
    incoming = store.without_erased(raw_rows(delivery, event_name, spec, columns))
    kept = store.read(begin_load(store, table, event_name, delivery_id, fresh, incoming))
    added = kept.where("not __stored").drop("__stored")
    if begun:
        with store.kept(missing_rows(store, table, kept)) as rows:
            result = _append_counted(store, table, rows, added, then)
    else:
        result = _append_counted(store, table, added, added, then)
    finish_load(store, table, event_name, delivery_id)
    return result if count else None


def _rows_per_date(store: TableStore, table: str) -> dict[date | None, int]:
    """The table's rows of each date; no column is read for it."""
    return {r.event_date: r["count"] for r in store.read(table).groupBy("event_date").count().collect()}


def _append_counted(
    store: TableStore, table: str, rows: DataFrame, added: DataFrame, then: Callable[[Sequence[str]], None] | None
) -> LoadResult:
    """Append ``rows``, which are what is left of ``added``, and pass on the dates of ``added``."""
    before = store.read(table).count()
    per_date = {r.event_date: r["count"] for r in rows.groupBy("event_date").count().collect()}
    append_by_name(rows, table, RAW_CLUSTER, RAW_TIEBREAK)
    touched = per_date if rows is added else [r.event_date for r in added.select("event_date").distinct().collect()]
    dates = tuple(sorted(d.isoformat() for d in touched if d is not None))
    if then is not None:
        then(dates)
    return LoadResult(table, before, sum(per_date.values()), dates)


def finish_load(store: TableStore, table: str, event_name: str, delivery_id: str) -> None:
    """Let the table remember a begun load as finished, and drop its kept rows."""
    store.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('load.{_delivery_key(event_name, delivery_id)}' = 'finished')")
    _forget_load(store, event_name, delivery_id)


def _forget_load(store: TableStore, event_name: str, delivery_id: str) -> None:
    """Drop the kept rows of a finished load."""
    for name in store.tables(f"load_{_delivery_key(event_name, delivery_id)}_"):
        store.spark.sql(f"DROP TABLE IF EXISTS {name}")
