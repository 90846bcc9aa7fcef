"""Streaming loads of the raw layer, and the report refresh that follows them.

The export arrives as files of nested event rows. Each micro-batch is handled by a
``foreachBatch`` sink, which reuses the batch jobs:

1. keep one row per event identity (NULL equal to NULL), the earliest received;
2. per event, flatten those rows and append the ones whose identity the event's raw table
   does not hold yet (a NULL-safe anti-join), so every identity is stored exactly once;
3. optionally, recompute the report of every date the batch's rows fall on, from all stored
   rows of those dates, and replace those dates of the report.

Rerunning a micro-batch after a restart is harmless: the anti-join skips rows a previous
attempt stored, and reports are recomputed from stored rows, never from the batch alone.
No per-user state is kept in the streaming engine; the tables are the state.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventwide.operators.joins import with_identity
from eventwide.operators.manifest import ParamColumn
from eventwide.plans.deliveries import ensure_raw_table, ensure_report_table
from eventwide.plans.raw import load_raw_incremental
from eventwide.plans.report import refresh_report_from_raw
from eventwide.plans.tables import TableStore
from eventwide.sources.event_log import EVENT_LOG_SCHEMA
from eventwide.spec import IDENTITY, LoaderSpec
from eventwide.streaming.checks import require_sound_files


def read_event_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The export as a stream: Parquet files landing in ``folder``, oldest first.

    Without ``files_per_batch``, one micro-batch takes all files that have landed.
    """
    source = spark.readStream.schema(EVENT_LOG_SCHEMA)
    if files_per_batch is not None:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    return source.parquet(folder)


def earliest_per_identity(rows: DataFrame) -> DataFrame:
    """One row per event identity (NULL equal to NULL): the one received first.

    An aggregation rather than a window, so repeats of one identity are reduced on the map
    side. Rows tied on ``received_at`` are told apart by their other columns, so the choice
    does not depend on row order.
    """
    keyed = with_identity(rows)
    first = F.min(F.struct(F.col("received_at").alias("__received"), *[F.col(c) for c in rows.columns]))
    return keyed.groupBy(*IDENTITY).agg(first.alias("__row")).select(
        *[F.col(f"__row.{c}").alias(c) for c in rows.columns]
    )


class RawLoadSink:
    """``foreachBatch`` sink: load each micro-batch into its events' raw tables, once per identity.

    With ``report_events``, also replace the report dates each batch touches, recomputed
    from the stored rows of those dates.
    """

    def __init__(
        self,
        store: TableStore,
        spec: LoaderSpec,
        manifest: Mapping[str, Sequence[ParamColumn]],
        events: Sequence[str],
        report_events: Sequence[str] = (),
        parallelism: int = 4,
    ):
        self.store = store
        self.spec = spec
        self.manifest = manifest
        self.events = list(events)
        self.report_events = list(report_events)
        self.parallelism = max(1, parallelism)
        self.tables = {e: ensure_raw_table(store, e, spec, manifest[e]) for e in self.events}
        self.reports = {e: ensure_report_table(store, e, spec, manifest[e]) for e in self.report_events}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        require_sound_files(batch)
        rows = earliest_per_identity(batch.where(F.col("event_name").isin(self.events))).persist()
        try:
            touched = (
                {
                    (r.event_name, r.event_date.isoformat())
                    for r in rows.where(F.col("event_name").isin(self.report_events))
                    .select("event_name", "event_date")
                    .distinct()
                    .collect()
                }
                if self.report_events
                else set()
            )

            def load(event: str) -> None:
                load_raw_incremental(
                    self.store, self.tables[event], rows, event, self.spec, self.manifest[event], null_safe=True
                )

            def refresh(event: str) -> None:
                dates = sorted(d for e, d in touched if e == event)
                refresh_report_from_raw(self.store, event, self.spec, self.manifest[event], dates)

            # Events write separate tables, so their jobs run concurrently.
            with ThreadPoolExecutor(max_workers=self.parallelism) as pool:
                list(pool.map(load, self.events))
                list(pool.map(refresh, self.report_events))
        finally:
            rows.unpersist()


def run_raw_stream(
    source: DataFrame,
    sink: RawLoadSink,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the load stream; with ``available_now`` it processes what has landed and stops."""
    writer = source.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
