"""Jobs that change stored tables as a whole: erase a user, and add columns for new parameter keys."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwide.jobs.inputs import Inputs
from eventwide.operators.manifest import audit_param_drift, collect_manifest, column_manifest
from eventwide.plans import erase
from eventwide.plans.daily import incremental_run, new_rows_without_table
from eventwide.plans.deliveries import empty_log
from eventwide.plans.fanout import fan_out_events, stage_by_event
from eventwide.plans.raw import build_raw_table
from eventwide.plans.tables import TableStore
from eventwide.plans.widen import added_columns, widen_raw_table
from eventwide.session import named
from eventwide.spec import LoaderSpec

# The internal test device, which sends about a tenth of all events.
QA_DEVICE = "5F3C9A1E7B2D4C6A8E0F1A2B3C4D5E6F"


def erase_user(spark: SparkSession, data_dir: str, user: str = QA_DEVICE) -> DataFrame:
    """Build all raw tables and reports from the log, then erase one user; sizes before and after."""
    inp = Inputs(spark, data_dir)
    inp.require_valid_logs(("event_log",))
    store = TableStore.fresh(spark, "erase")
    log = stage_by_event(store, inp.log, sorted(inp.manifest))
    fan_out_events(store, log, inp.spec, inp.manifest, audit_param_drift(inp.catalog, inp.spec), staged=True)
    changes = erase.erase_user(store, user, log, inp.spec, inp.manifest)
    # The staged copy of the log still has the user's rows.
    empty_log(spark).write.mode("overwrite").parquet(f"{store.location}/staged_log")
    return changes


def keep_user_erased(spark: SparkSession, data_dir: str, user: str = QA_DEVICE) -> DataFrame:
    """Load the log and the later delivery, erase one user, and load the delivery again; rows after each step."""
    inp = Inputs(spark, data_dir)
    inp.require_valid_logs()
    store = TableStore.fresh(spark, "erased")
    events = sorted(inp.manifest)

    # A later load looks an event up in its raw table, and in the log only where it has none.
    without_table = [e for e in events if e in inp.spec.excluded_events]

    def stage(step: int, log_events: list[str]) -> tuple[DataFrame, DataFrame]:
        sources = (("log", inp.log, log_events), ("batch", inp.batch, events))
        return tuple(stage_by_event(store, store.without_erased(df), kept, f"staged_{n}_{step}") for n, df, kept in sources)

    def sizes() -> dict[tuple[str, str], int]:
        tables = [(e, layer) for e in events for layer in ("raw", "report") if store.exists(store.name(layer, e))]
        return {(e, layer): store.read(store.name(layer, e)).count() for e, layer in tables}

    log, batch = stage(1, events)
    fan_out_events(store, log, inp.spec, inp.manifest, audit_param_drift(inp.catalog, inp.spec), staged=True)
    incremental_run(store, log, batch, inp.spec, inp.manifest, null_safe=True)
    loaded = sizes()
    more = stage_by_event(store, new_rows_without_table(log, batch, inp.spec, inp.manifest), events, "staged_more_1")
    erase.erase_user(store, user, log.unionByName(more), inp.spec, inp.manifest)
    for name in ("log", "batch", "more"):
        empty_log(spark).write.mode("overwrite").parquet(f"{store.location}/staged_{name}_1")
    erased = sizes()
    incremental_run(store, *stage(2, without_table), inp.spec, inp.manifest, null_safe=True)
    again = sizes()
    rows = [(*table, n, erased[table], again[table]) for table, n in loaded.items()]
    return spark.createDataFrame(
        rows, "event_name string, layer string, rows_loaded bigint, rows_erased bigint, rows_redelivered bigint"
    )


def with_drift_approved(inp: Inputs) -> LoaderSpec:
    """The settings with every undecided key allowed, in the catalog's order."""
    keys = inp.catalog.join(audit_param_drift(inp.catalog, inp.spec), "key").groupBy("key").agg(F.min("line_no").alias("line"))
    new = [r.key for r in keys.orderBy("line").collect()]
    return replace(inp.spec, allowed_params=(*inp.spec.allowed_params, *new))


def approve_drift_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all raw tables, then widen them by the keys that the settings don't know yet.

    Returns each parameter column of the widened tables, whether it was added, the table's rows and
    how many of them have a value.
    """
    inp = Inputs(spark, data_dir)
    inp.require_valid_logs(("event_log",))
    spec = with_drift_approved(inp)
    manifest = collect_manifest(column_manifest(inp.catalog, spec))
    store = TableStore.fresh(spark, "widen")
    events = [e for e in inp.catalogued_events if e not in spec.excluded_events]
    log = stage_by_event(store, inp.log, events)

    def widen(event: str) -> list[tuple]:
        old, new = inp.columns(event), manifest[event]
        table = build_raw_table(store, log, event, inp.spec, old)
        widen_raw_table(store, log, event, spec, old, new)
        added = {c.column_name for c in added_columns(old, new)}
        rows, *filled = store.read(table).agg(F.count("*"), *[F.count(named(c.column_name)) for c in new]).first()
        return [(event, c.column_name, c.key, c.value_type, c.column_name in added, rows, n) for c, n in zip(new, filled)]

    with ThreadPoolExecutor(max_workers=4) as pool:
        columns = [row for rows in pool.map(widen, events) for row in rows]
    return spark.createDataFrame(
        columns,
        "event_name string, column_name string, key string, value_type string, added boolean, rows bigint, filled bigint",
    )
