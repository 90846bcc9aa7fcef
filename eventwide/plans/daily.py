"""The daily incremental run: merge a delivery into every raw table, refresh every report.

For each catalogued event that is not excluded, the delivery's new rows (by event identity)
are appended to its raw table. For each report event, the dates the new rows fall on are then
recomputed from that table, and replaced in its report; an event without a raw table has them
recomputed from the log merged with its new rows. Events are independent, so their jobs run
concurrently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwide.operators.joins import anti_join_new_events, identity_of_log, with_identity
from eventwide.operators.manifest import ParamColumn
from eventwide.plans.raw import load_raw_incremental
from eventwide.plans.report import refresh_report, refresh_report_from_raw
from eventwide.plans.tables import TableStore
from eventwide.spec import IDENTITY, LoaderSpec


def new_log_rows(log: DataFrame, delivery: DataFrame, event_name: str, null_safe: bool = False) -> DataFrame:
    """The delivery's rows of one event whose identity the log does not hold (nested form)."""
    incoming = with_identity(delivery.where(F.col("event_name") == F.lit(event_name)))
    stored = identity_of_log(log.where(F.col("event_name") == F.lit(event_name)))
    return anti_join_new_events(incoming, stored, IDENTITY, null_safe).select(*delivery.columns)


def new_rows_without_table(
    log: DataFrame, delivery: DataFrame, spec: LoaderSpec, manifest: Mapping[str, Sequence[ParamColumn]]
) -> DataFrame:
    """The delivery's new rows (NULL equal to NULL) of events that have a report but no raw table."""
    events = [e for e in sorted(manifest) if e in spec.excluded_events and spec.report(e) is not None]
    return reduce(DataFrame.unionByName, [new_log_rows(log, delivery, e, True) for e in events], delivery.limit(0))


def incremental_run(
    store: TableStore,
    log: DataFrame,
    delivery: DataFrame,
    spec: LoaderSpec,
    manifest: Mapping[str, Sequence[ParamColumn]],
    parallelism: int = 4,
    null_safe: bool = False,
) -> DataFrame:
    """Load ``delivery`` into the store's raw tables and refresh its reports.

    The store must hold the raw and report tables built from ``log`` (see ``fan_out``).
    Returns (event_name, layer, rows_before, rows_after) per table.
    """

    def load(event: str) -> list[tuple[str, str, int, int]]:
        columns, changes = manifest[event], []
        in_raw = event not in spec.excluded_events
        if in_raw:
            result = load_raw_incremental(
                store, store.name("raw", event), delivery, event, spec, columns, null_safe, count=True
            )
            changes.append((event, "raw", result.rows_before, result.rows_after))
        if spec.report(event) is not None:
            table = store.name("report", event)
            before = store.read(table).count()
            if in_raw:
                refresh_report_from_raw(store, event, spec, columns, result.dates)
            else:
                with store.kept(new_log_rows(log, store.without_erased(delivery), event, null_safe)) as fresh:
                    dates = sorted(r.event_date.isoformat() for r in fresh.select("event_date").distinct().collect())
                    refresh_report(store, table, log.unionByName(fresh), event, spec, columns, dates)
            changes.append((event, "report", before, store.read(table).count()))
        return changes

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = [row for changes in pool.map(load, sorted(manifest)) for row in changes]
    return log.sparkSession.createDataFrame(
        rows, "event_name string, layer string, rows_before bigint, rows_after bigint"
    )
