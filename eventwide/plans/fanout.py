"""Split one log into raw and report tables for every catalogued event.

The log is read once: its rows of catalogued events are written, partitioned by event name,
to a staging table in the shared folder. Each event's raw table then reads only its own partition
of it, and its report reads the raw table, or the partition if the event has none. Staging also
cuts the lineage, so a lost executor costs a re-read of staged files, not of the source.

Every plan is built, and so checked for clashing column names, before anything is written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwide.operators.manifest import ParamColumn
from eventwide.plans.raw import build_raw_table, raw_rows
from eventwide.plans.report import build_report, build_report_from_raw, report_rows
from eventwide.plans.tables import TableStore, open_files
from eventwide.sources.event_log import read_event_log
from eventwide.spec import LoaderSpec


def stage_by_event(
    store: TableStore, log: DataFrame, events: Sequence[str], name: str = "staged_log"
) -> DataFrame:
    """Write the log's rows of ``events`` once, partitioned by event name; read them back.

    Each task writes the rows it reads, into one open file per event, so that rows are neither shuffled nor
    sorted. Later filters on one event read only that event's folder, so jobs over many events
    scan the source once instead of once per event.
    """
    path = f"{store.location}/{name}"
    with open_files(log.sparkSession, len(events)):
        log.where(F.col("event_name").isin(list(events))).write.mode("errorifexists").partitionBy("event_name").parquet(path, compression="zstd")
    return read_event_log(log.sparkSession, path)


def check_plans(log: DataFrame, spec: LoaderSpec, manifest: Mapping[str, Sequence[ParamColumn]]) -> None:
    """Build every raw and report plan without running it, so a clash of column names or a
    measure named like a dimension raises before anything is written."""
    for event in sorted(manifest):
        cols = manifest[event]
        if event not in spec.excluded_events:
            raw_rows(log, event, spec, cols)
        if spec.report(event) is not None:
            report_rows(log, event, spec, cols)


def fan_out_events(
    store: TableStore,
    log: DataFrame,
    spec: LoaderSpec,
    manifest: Mapping[str, Sequence[ParamColumn]],
    drift: DataFrame,
    parallelism: int = 4,
    staged: bool = False,
) -> DataFrame:
    """Build every catalogued event's raw table (unless excluded) and report (if it has one).

    Writes the drift list as the table ``drift``. Returns (event_name, layer, rows): rows
    written per table, all of the event's rows for ``raw`` and its groups for ``report``.
    Events missing from ``manifest`` get nothing, even when the log holds them. With
    ``staged=True`` the log is already staged by event (see ``stage_by_event``).
    """
    events = sorted(manifest)
    check_plans(log, spec, manifest)
    staged = log if staged else stage_by_event(store, log, events)
    drift.write.mode("errorifexists").saveAsTable(store.name("audit", "drift"))

    def write(event: str) -> list[tuple[str, str, int]]:
        cols, tables = manifest[event], []
        in_raw = event not in spec.excluded_events
        if in_raw:
            tables.append(("raw", build_raw_table(store, staged, event, spec, cols)))
        if spec.report(event) is not None:
            # A raw table is flat already, so each row's parameters are taken out of the bag once only.
            tables.append(
                ("report", build_report_from_raw(store, event, spec, cols) if in_raw else build_report(store, staged, event, spec, cols))
            )
        return [(event, layer, store.read(table).count()) for layer, table in tables]

    # Events are independent: their jobs run concurrently, so small events do not leave the
    # cluster idle while one large table is written.
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        written = [row for rows in pool.map(write, events) for row in rows]
    return log.sparkSession.createDataFrame(written, "event_name string, layer string, rows bigint")
