"""Jobs on tables that exist already: load deliveries into them and keep their reports up to date."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwide.jobs.inputs import Inputs
from eventwide.jobs.raw import inserted_rows
from eventwide.plans.deliveries import load_delivery
from eventwide.plans.fanout import stage_by_event
from eventwide.plans.raw import RAW_TIEBREAK, begin_load, build_raw_table, load_raw_incremental, new_raw_rows, raw_rows
from eventwide.plans.report import build_report_from_raw, report_plan
from eventwide.plans.state import build_report_with_state, update_report
from eventwide.plans.tables import TableStore, append_by_name
from eventwide.session import named
from eventwide.spec import RAW_CLUSTER


def _raw_events(inp: Inputs) -> list[str]:
    return [e for e in inp.catalogued_events if e not in inp.spec.excluded_events]


def load_tables(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Load the folder's ``event_log`` as a delivery into the store's raw tables and reports.

    Missing tables are created; stored rows stay, and known events are not added again. Returns the
    rows of each event's raw table before and after, and how many report dates were recomputed.
    """
    inp = Inputs(spark, data_dir)
    inp.require_valid_logs(("event_log",))
    events = _raw_events(inp)
    # Staged apart from the store, whose folder outlives this run.
    delivery = stage_by_event(TableStore.fresh(spark, "delivery"), inp.log, events)
    results = load_delivery(store, delivery, inp.spec, inp.manifest, events)
    rows = [
        (event, r.rows_before, r.rows_inserted, r.rows_after, len(r.dates) if inp.spec.report(event) else 0)
        for event, r in results.items()
    ]
    return spark.createDataFrame(
        rows,
        "event_name string, rows_before bigint, rows_inserted bigint, rows_after bigint, dates_refreshed bigint",
    )


def load_daily_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log, then the later delivery day by day of its arrival; rows added on each day."""
    inp = Inputs(spark, data_dir)
    inp.require_valid_logs()
    store = TableStore.fresh(spark, "deliveries")
    events = _raw_events(inp)
    batch = stage_by_event(store, inp.batch, events, "staged_batch")
    load_delivery(store, stage_by_event(store, inp.log, events), inp.spec, inp.manifest, events)
    arrived = F.col("received_at").cast("date")
    counts = inp.batch.groupBy(arrived.alias("day"), "event_name").count().where("day is not null").collect()
    delivered = {(r.day, r.event_name): r["count"] for r in counts}
    rows = []
    for day in sorted({r.day for r in counts}):
        results = load_delivery(store, batch.where(arrived == F.lit(day)), inp.spec, inp.manifest, events)
        for event, r in results.items():
            refreshed = len(r.dates) if inp.spec.report(event) else 0
            rows.append((day, event, delivered.get((day, event), 0), r.rows_inserted, r.rows_after, refreshed))
    return spark.createDataFrame(
        rows,
        "delivery_date date, event_name string, delivered bigint, inserted bigint, rows_after bigint, "
        "dates_refreshed bigint",
    )


def resume_default_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the later delivery into all raw tables, stop halfway, and start the same load again.

    At the stop, each table has the delivery's Android rows only. Returns the rows of each event and date
    before the load, at the stop and in the end, which are those of a load that never stopped.
    """
    inp = Inputs(spark, data_dir)
    inp.require_valid_logs()
    store = TableStore.fresh(spark, "resume")
    events = _raw_events(inp)
    log = stage_by_event(store, inp.log, events, "staged_log")
    batch = stage_by_event(store, inp.batch, events, "staged_batch")

    def run(event: str) -> list[tuple]:
        columns = inp.columns(event)
        table = build_raw_table(store, log, event, inp.spec, columns)

        def sizes() -> dict:
            return {r.event_date: r["count"] for r in store.read(table).groupBy("event_date").count().collect()}

        before = sizes()
        fresh = new_raw_rows(store, table, batch, event, inp.spec, columns)
        kept = begin_load(store, table, event, "event_batch", fresh, raw_rows(batch, event, inp.spec, columns))
        stored = store.read(kept).where("not __stored and platform = 'ANDROID'").drop("__stored")
        append_by_name(stored, table, RAW_CLUSTER, RAW_TIEBREAK)
        stopped = sizes()
        load_raw_incremental(store, table, batch, event, inp.spec, columns, delivery_id="event_batch")
        after = sizes()
        return [(event, d, before.get(d, 0), stopped.get(d, 0), n) for d, n in after.items()]

    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = [row for found in pool.map(run, events) for row in found]
    return spark.createDataFrame(
        rows, "event_name string, event_date date, rows_before bigint, rows_at_stop bigint, rows_after bigint"
    )


# The columns of all reports together, in the order of the combined table.
REPORT_COLUMNS = (
    "event_date", "id", "platform", "currency", "method", "screen_name", "play_type_0", "play_type_1",
    "ad_unit_id_0", "ad_unit_id_1", "group_id", "group_id_0", "group_id_1", "country", "times",
    "revenue_cents", "users", "avg_amount", "max_level", "engagement_ms",
)


def _together(store: TableStore, inp: Inputs, events: list[str]) -> DataFrame:
    """The reports of several events in one table; a column that a report lacks is NULL."""
    parts = []
    for event in events:
        plan = report_plan(event, inp.spec, inp.columns(event))
        columns = [named(c).alias("times" if c == plan.times_column else c) for c in plan.output_columns]
        parts.append(store.read(store.name("report", event)).select(F.lit(event).alias("event_name"), *columns))
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    others = [c for c in together.columns if c not in ("event_name", *REPORT_COLUMNS)]
    return together.select("event_name", *[c for c in REPORT_COLUMNS if c in together.columns], *map(named, others))


def report_from_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report, computed from the event's raw table instead of the log, in one table."""
    inp = Inputs(spark, data_dir)
    inp.require_valid_logs(("event_log",))
    store = TableStore.fresh(spark, "raw-reports")
    events = [e for e in _raw_events(inp) if inp.spec.report(e) is not None]
    log = stage_by_event(store, inp.log, events)
    for event in events:
        build_raw_table(store, log, event, inp.spec, inp.columns(event))
        build_report_from_raw(store, event, inp.spec, inp.columns(event))
    return _together(store, inp, events)


def update_reports_from_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report after the later delivery, updated from stored partial results instead of past events."""
    inp = Inputs(spark, data_dir)
    inp.require_valid_logs()
    store = TableStore.fresh(spark, "state")
    events = [e for e in inp.spec.report_events if e in inp.manifest]
    log = stage_by_event(store, inp.log, events, "staged_log")
    batch = stage_by_event(store, inp.batch, events, "staged_batch")

    def run(event: str) -> None:
        plan = report_plan(event, inp.spec, inp.columns(event))
        build_report_with_state(store, raw_rows(log, event, inp.spec, inp.columns(event)), plan)
        new = inserted_rows(log, batch, [event])
        update_report(store, raw_rows(new, event, inp.spec, inp.columns(event)), plan, "event_batch")

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(run, events))
    return _together(store, inp, events)
