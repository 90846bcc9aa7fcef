"""Erase one user from stored raw tables and reports, as a privacy request demands.

Only the dates on which the user appears are rewritten, and stored raw rows keep their order, so they are not
shuffled. Reports come first, so a run that stopped still
finds the user's dates in the raw table and can be started again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwide.operators.manifest import ParamColumn
from eventwide.plans.raw import raw_rows
from eventwide.plans.report import only_dates, report_from_flat, report_plan
from eventwide.plans.tables import SCRATCH, TableStore, clear_replaced, open_files, replace_dates_at_once
from eventwide.session import named
from eventwide.spec import REPORT_CLUSTER, LoaderSpec

# Dates that one task may write side by side. Beyond them, it sorts its rows by date.
MOST_DATES = 1_000


def _erase_from_loads(store: TableStore, user: str) -> None:
    """Take the user out of the rows kept for loads that stopped, and drop what stopped jobs left behind."""
    for table in store.tables(SCRATCH):
        store.spark.sql(f"DROP TABLE IF EXISTS {table}")
    for table in store.tables("load_"):
        rows = store.read(table)
        if not rows.where(F.col("user_pseudo_id") == user).isEmpty():
            with store.kept(rows.where(~F.col("user_pseudo_id").eqNullSafe(user))) as others:
                others.write.insertInto(table, overwrite=True)


def erase_user(
    store: TableStore,
    user: str,
    log: DataFrame,
    spec: LoaderSpec,
    manifest: Mapping[str, Sequence[ParamColumn]],
    parallelism: int = 4,
) -> DataFrame:
    """Remove the rows of ``user`` from every raw table and recompute the report dates they touch.

    Rows without a user stay. A report is recomputed from the event's raw table, or from ``log`` where
    the event has none. Returns ``event_name``, ``layer``, ``rows_before``, ``rows_after``,
    ``events_before`` and ``events_after`` (events with a user) for each table. Erasing a user again
    changes nothing. The user is also taken out of loads that haven't finished, and of all later ones. Copies
    of the log outside the store's tables are the caller's to clear.
    """
    spark = store.spark
    # First of all, so that a load that begins now leaves the user out.
    if not store.exists(store.erased_users):
        spark.createDataFrame([], "user_pseudo_id string").write.saveAsTable(store.erased_users)
    if store.read(store.erased_users).where(F.col("user_pseudo_id") == user).isEmpty():
        spark.createDataFrame([(user,)], "user_pseudo_id string").write.insertInto(store.erased_users)
    _erase_from_loads(store, user)

    def size(table: str, events: Column) -> tuple[int, int]:
        return tuple(store.read(table).agg(F.count("*"), F.coalesce(events, F.lit(0))).first())

    def erase(event: str) -> list[tuple]:
        raw, report = store.name("raw", event), store.name("report", event)
        has_raw = store.exists(raw)
        rows = store.read(raw) if has_raw else raw_rows(log, event, spec, manifest[event])
        found = rows.where(F.col("user_pseudo_id") == user).select("event_date").distinct().collect()
        dates = sorted(r.event_date.isoformat() for r in found)
        others = only_dates(rows, dates).where(~F.col("user_pseudo_id").eqNullSafe(user))
        out = []
        if store.exists(report):
            plan = report_plan(event, spec, manifest[event])
            events = F.sum(named(plan.times_column))
            before = size(report, events)
            replace_dates_at_once(store, report_from_flat(others, plan), report, dates, REPORT_CLUSTER, keep_old=False)
            out.append((event, "report", before, size(report, events)))
            clear_replaced(store, report)
        if has_raw:
            clear_replaced(store, raw)
            events = F.count("user_pseudo_id")
            before = size(raw, events)
            replace_dates_at_once(store, others, raw, dates, keep_old=False, as_read=True)
            out.append((event, "raw", before, size(raw, events)))
        return [(e, layer, b[0], a[0], b[1], a[1]) for e, layer, b, a in out]

    with open_files(spark, MOST_DATES), ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        changes = [row for rows in pool.map(erase, sorted(manifest)) for row in rows]
    return log.sparkSession.createDataFrame(
        changes,
        "event_name string, layer string, rows_before bigint, rows_after bigint, events_before bigint, events_after bigint",
    )
