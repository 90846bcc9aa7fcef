"""Jobs of the report layer: build, refresh and reconcile daily reports; fan out all tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventwide.jobs.inputs import Inputs
from eventwide.jobs.raw import inserted_rows
from eventwide.operators.flatten import select_report_events
from eventwide.operators.manifest import audit_param_drift
from eventwide.plans.daily import incremental_run
from eventwide.plans.fanout import fan_out_events as fan_out_op
from eventwide.plans.fanout import check_plans, stage_by_event
from eventwide.plans.report import build_report, only_dates, refresh_report, report_plan, report_rows
from eventwide.plans.tables import TableStore, drop_dates, publish_dates, write_dates
from eventwide.spec import REPORT_CLUSTER


def build_report_event(spark: SparkSession, data_dir: str, event_name: str) -> DataFrame:
    """Build one event's report table from the log and return its rows."""
    inp = Inputs(spark, data_dir)
    inp.require_valid_logs(("event_log",))
    cols = inp.columns(event_name)
    plan = report_plan(event_name, inp.spec, cols)
    store = TableStore.fresh(spark, "report")
    table = build_report(store, inp.log, event_name, inp.spec, cols)
    return store.read(table, plan.output_columns)


def build_report_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily purchases, revenue, buyers and mean amount by app, platform, currency, group, country."""
    return build_report_event(spark, data_dir, "purchase")


def build_report_level_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily level-ups and highest level by app, platform, first group and first country."""
    return build_report_event(spark, data_dir, "level_up")


def build_report_ad_show(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ad impressions by app, platform, both SDK spellings, group and country."""
    return build_report_event(spark, data_dir, "ad_show")


def build_report_sign_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sign-ups and new users by app, platform, method, both group columns and country."""
    return build_report_event(spark, data_dir, "sign_up")


def build_report_screen_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily screen views and engagement time by app, platform, screen, group and country."""
    return build_report_event(spark, data_dir, "screen_view")


def _refresh(
    inp: Inputs, store: TableStore, event_name: str, stop_after_clear: bool = False, reruns: int = 0
) -> tuple[str, list[str]]:
    """Build a report from the log, then refresh the dates the delivery touches.

    The merged log is the log plus the delivery rows the default load would insert; the
    dates are those of the inserted rows. Returns (table, refreshed dates).
    """
    inp.require_valid_logs()
    cols = inp.columns(event_name)
    table = build_report(store, inp.log, event_name, inp.spec, cols)
    fresh = inserted_rows(inp.log, inp.batch, [event_name]).checkpoint(eager=True)
    merged = inp.log.unionByName(fresh)
    dates = sorted(r.event_date.isoformat() for r in fresh.select("event_date").distinct().collect())
    refresh_report(store, table, merged, event_name, inp.spec, cols, dates)
    if stop_after_clear:
        drop_dates(inp.spark, table, dates)
    for _ in range(reruns):
        refresh_report(store, table, merged, event_name, inp.spec, cols, dates)
    return table, dates


def refresh_report_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase report after replacing the dates the later delivery touches."""
    inp = Inputs(spark, data_dir)
    store = TableStore.fresh(spark, "refresh")
    table, _ = _refresh(inp, store, "purchase")
    return store.read(table, report_plan("purchase", inp.spec, inp.columns("purchase")).output_columns)


def refresh_report_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """A purchase refresh, a stop after clearing its dates, and a rerun: the same report."""
    inp = Inputs(spark, data_dir)
    store = TableStore.fresh(spark, "refresh")
    table, _ = _refresh(inp, store, "purchase", stop_after_clear=True, reruns=1)
    return store.read(table, report_plan("purchase", inp.spec, inp.columns("purchase")).output_columns)


def refresh_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every report for the dates the later delivery touches; rows per date before/after.

    The log and the delivery are staged by event once; reports are refreshed concurrently.
    """
    inp = Inputs(spark, data_dir)
    inp.require_valid_logs()
    store = TableStore.fresh(spark, "refresh-all")
    events = [e for e in inp.spec.report_events if e in inp.manifest]
    log = stage_by_event(store, inp.log, events, "staged_log")
    batch = stage_by_event(store, inp.batch, events, "staged_batch")

    def run(event: str) -> list[tuple[str, str, int, int]]:
        cols = inp.columns(event)
        table = build_report(store, log, event, inp.spec, cols)
        fresh = inserted_rows(log, batch, [event]).checkpoint(eager=True)
        dates = sorted(r.event_date.isoformat() for r in fresh.select("event_date").distinct().collect())
        if not dates:
            return []

        def per_date() -> dict[str, int]:
            counts = only_dates(store.read(table), dates).groupBy("event_date").count()
            return {r.event_date.isoformat(): r["count"] for r in counts.collect()}

        before = per_date()
        refresh_report(store, table, log.unionByName(fresh), event, inp.spec, cols, dates)
        after = per_date()
        return [(event, d, before.get(d, 0), after.get(d, 0)) for d in dates]

    with ThreadPoolExecutor(max_workers=4) as pool:
        out = [row for rows in pool.map(run, events) for row in rows]
    return spark.createDataFrame(out, "event_name string, event_date string, rows_before bigint, rows_after bigint").select(
        "event_name", F.col("event_date").cast("date").alias("event_date"), "rows_before", "rows_after"
    )


def _open_reader(store: TableStore, table: str, times: str) -> DataFrame:
    """Rows and events of each date, from the files that the table has now, whenever they are counted."""
    report = store.read(table)
    files = report.inputFiles()
    if not files:
        rows = report.limit(0).select("event_date", F.col(f"`{times}`").alias("times"))
    else:
        day = F.regexp_extract("_metadata.file_path", "event_date=([^/]+)/[^/]*$", 1).cast("date")
        schema = T.StructType([f for f in report.schema if f.name != "event_date"])
        rows = store.spark.read.schema(schema).parquet(*files).select(day.alias("event_date"), F.col(f"`{times}`").alias("times"))
    return rows.groupBy("event_date").agg(F.count("*").alias("rows"), F.sum("times").cast("bigint").alias("times"))


def publish_reports_without_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every report for the later delivery while readers are at work; what each of them finds.

    They read before the refresh, while its rows are written, from before until after they are published,
    and afterwards.
    """
    inp = Inputs(spark, data_dir)
    inp.require_valid_logs()
    store = TableStore.fresh(spark, "publish")
    events = [e for e in inp.spec.report_events if e in inp.manifest]
    log = stage_by_event(store, inp.log, events, "staged_log")
    batch = stage_by_event(store, inp.batch, events, "staged_batch")

    def run(event: str) -> list[tuple]:
        cols = inp.columns(event)
        times = report_plan(event, inp.spec, cols).times_column
        table = build_report(store, log, event, inp.spec, cols)
        found = []

        def read(reader: str, rows: DataFrame) -> None:
            found.extend((reader, event, r.event_date, r.rows, r.times) for r in rows.collect())

        read("before", _open_reader(store, table, times))
        with store.kept(inserted_rows(log, batch, [event])) as fresh:
            dates = [r.event_date for r in fresh.select("event_date").distinct().collect()]
            rows = report_rows(log.unionByName(fresh), event, inp.spec, cols, dates)
            new = write_dates(store, rows, table, dates, REPORT_CLUSTER)
        read("writing", _open_reader(store, table, times))
        across = _open_reader(store, table, times)
        publish_dates(store, new)
        read("across", across)
        read("after", _open_reader(store, table, times))
        return found

    with ThreadPoolExecutor(max_workers=4) as pool:
        out = [row for rows in pool.map(run, events) for row in rows]
    return spark.createDataFrame(out, "reader string, event_name string, event_date date, rows bigint, times bigint")


def reconcile_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report event and date: events with a user in the log against the report's count.

    The log is staged by event once; each report reads its own event's rows, and the logged
    counts come from one aggregation over all of them.
    """
    inp = Inputs(spark, data_dir)
    inp.require_valid_logs(("event_log",))
    events = [e for e in inp.spec.report_events if e in inp.manifest]
    if not events:
        return spark.createDataFrame(
            [], "event_name string, event_date date, logged bigint, reported bigint, matches boolean"
        )
    store = TableStore.fresh(spark, "reconcile")
    log = stage_by_event(store, inp.log, inp.spec.report_events, "staged_log")
    reported = None
    for event in events:
        cols = inp.columns(event)
        plan = report_plan(event, inp.spec, cols)
        part = (
            report_rows(log, event, inp.spec, cols)
            .groupBy("event_date")
            .agg(F.sum(plan.times_column).alias("reported"))
            .select(F.lit(event).alias("event_name"), "event_date", "reported")
        )
        reported = part if reported is None else reported.unionByName(part)
    logged = (
        select_report_events(log, inp.spec)
        .groupBy("event_name", "event_date")
        .agg(F.count("user_pseudo_id").alias("logged"))
    )
    return logged.join(reported, ["event_name", "event_date"], "left").select(
        "event_name",
        "event_date",
        "logged",
        F.coalesce("reported", F.lit(0)).cast("bigint").alias("reported"),
        (F.col("logged") == F.coalesce("reported", F.lit(0))).alias("matches"),
    )


def fan_out_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and report tables for every catalogued event, plus the drift list."""
    inp = Inputs(spark, data_dir)
    inp.require_valid_logs(("event_log",))
    store = TableStore.fresh(spark, "fan-out")
    drift = audit_param_drift(inp.catalog, inp.spec)
    return fan_out_op(store, inp.log, inp.spec, inp.manifest, drift)


def daily_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every table from the log, then merge the later delivery into all raw tables and
    refresh all reports; rows per table before and after the merge."""
    inp = Inputs(spark, data_dir)
    inp.require_valid_logs()
    check_plans(inp.log, inp.spec, inp.manifest)
    store = TableStore.fresh(spark, "daily")
    events = sorted(inp.manifest)
    log = stage_by_event(store, inp.log, events, "staged_log")
    batch = stage_by_event(store, inp.batch, events, "staged_batch")
    fan_out_op(store, log, inp.spec, inp.manifest, audit_param_drift(inp.catalog, inp.spec), staged=True)
    return incremental_run(store, log, batch, inp.spec, inp.manifest)
