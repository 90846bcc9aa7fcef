"""Load a delivery into tables that exist already, and refresh the report days it touches.

The tables live in a store that the caller names. A table that is missing is created empty first, so
the first delivery and every later one take the same way. Stored raw rows never change.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from eventwide.operators.manifest import ParamColumn
from eventwide.plans.raw import LoadResult, load_raw_incremental, raw_rows
from eventwide.plans.report import refresh_report_from_raw, report_from_flat, report_plan
from eventwide.plans.tables import TableStore, create_table
from eventwide.sources.event_log import EVENT_LOG_SCHEMA
from eventwide.spec import RAW_CLUSTER, REPORT_CLUSTER, LoaderSpec


def empty_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], EVENT_LOG_SCHEMA)


def ensure_raw_table(
    store: TableStore, event_name: str, spec: LoaderSpec, columns: Sequence[ParamColumn]
) -> str:
    """The event's raw table, created empty (with its full schema) when it does not exist."""
    table = store.name("raw", event_name)
    if not store.exists(table):
        create_table(raw_rows(empty_log(store.spark), event_name, spec, columns), table, RAW_CLUSTER)
    return table


def ensure_report_table(
    store: TableStore, event_name: str, spec: LoaderSpec, columns: Sequence[ParamColumn]
) -> str:
    """The event's report table, created empty when it does not exist."""
    table = store.name("report", event_name)
    if not store.exists(table):
        plan = report_plan(event_name, spec, columns)
        rows = report_from_flat(raw_rows(empty_log(store.spark), event_name, spec, columns), plan)
        create_table(rows, table, REPORT_CLUSTER)
    return table


def load_delivery(
    store: TableStore,
    delivery: DataFrame,
    spec: LoaderSpec,
    manifest: Mapping[str, Sequence[ParamColumn]],
    events: Sequence[str],
    null_safe: bool = False,
    parallelism: int = 4,
    delivery_id: str | None = None,
) -> dict[str, LoadResult]:
    """Insert the delivery's new rows of each event, then recompute the report dates that gained rows.

    Reports are computed from the raw tables, for the events that have a report. With a ``delivery_id``, a
    load that stopped can be run again, and a finished one changes nothing.
    """

    def load(event: str) -> LoadResult:
        table = ensure_raw_table(store, event, spec, manifest[event])
        if spec.report(event) is not None:
            ensure_report_table(store, event, spec, manifest[event])

        def refresh(dates: Sequence[str]) -> None:
            if spec.report(event) is not None:
                refresh_report_from_raw(store, event, spec, manifest[event], dates)

        return load_raw_incremental(
            store, table, delivery, event, spec, manifest[event], null_safe, count=True, delivery_id=delivery_id, then=refresh
        )

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(zip(events, pool.map(load, events)))
