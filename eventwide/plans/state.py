"""Reports kept up to date from stored partial results, so that past events are not read again.

For each report, the store holds one state table by date. It has a row for each user-day, with the first known
value of every filled column and its time, and a row for each user-day and combination of the other
dimensions, with partial measures. A delivery's new rows are reduced in the same way and merged into the dates
they fall on. A late row that holds its user-day's earliest value then moves all events of the user-day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwide.operators.aggregate import Partials, ReportPlan, partial_measures
from eventwide.operators.fill import null_safe_join
from eventwide.plans.tables import PARTITION, TableStore, create_table, replace_dates_at_once
from eventwide.session import named
from eventwide.spec import REPORT_CLUSTER, USER_DAY

_STATE_CLUSTER = ("id", "platform", "user_pseudo_id")


def _steps(flat: DataFrame, plan: ReportPlan) -> Partials:
    steps = partial_measures(flat, plan, USER_DAY)
    if steps is None:
        raise ValueError(f"report {plan.event_name!r} has a measure that can't be merged from partial results")
    return steps


def _fills(flat: DataFrame, plan: ReportPlan) -> list[str]:
    return [c for c in plan.fill_columns if c in flat.columns]


def _reduced(flat: DataFrame, plan: ReportPlan) -> DataFrame:
    """The state of some wide rows."""
    steps, fills = _steps(flat, plan), _fills(flat, plan)
    parts = flat.groupBy(*steps.by).agg(*steps.partial).withColumn("__first", F.lit(False))
    # One row for each combination of values first, so that a user-day with very many rows is small.
    seen = flat.groupBy(*[named(c) for c in dict.fromkeys((*USER_DAY, *fills))]).agg(F.min("ts").alias("__ts"))
    known = [
        F.min(F.when(named(c).isNotNull(), F.struct(F.col("__ts").alias("at"), named(c).alias("value")))).alias(f"__v{i}")
        for i, c in enumerate(fills)
    ]
    firsts = seen.groupBy(*USER_DAY).agg(F.count("*").alias("__rows"), *known).withColumn("__first", F.lit(True))
    return parts.unionByName(firsts, allowMissingColumns=True)


def _merged(state: DataFrame, steps: Partials, fills: Sequence[str]) -> DataFrame:
    """States of the same dates as one."""
    groups = [c for c in state.columns if c in USER_DAY or not c.startswith("__") or c.startswith("__d")]
    parts = state.where("not __first").groupBy(*map(named, groups)).agg(*steps.merge).withColumn("__first", F.lit(False))
    values = [F.min(f"__v{i}").alias(f"__v{i}") for i in range(len(fills))]
    firsts = state.where("__first").groupBy(*USER_DAY).agg(F.sum("__rows").alias("__rows"), *values).withColumn("__first", F.lit(True))
    return parts.unionByName(firsts, allowMissingColumns=True)


def _report(state: DataFrame, plan: ReportPlan, steps: Partials, fills: Sequence[str]) -> DataFrame:
    """Report rows from a state."""
    groups = state.where("not __first").drop(*fills, *[f"__v{i}" for i in range(len(fills))])
    if fills:
        firsts = state.where("__first").select(*USER_DAY, *[F.col(f"__v{i}.value").alias(c) for i, c in enumerate(fills)])
        groups, _ = null_safe_join(groups, firsts, USER_DAY)
    return groups.groupBy(*map(named, plan.dimensions)).agg(*steps.final)


def build_report_with_state(store: TableStore, flat: DataFrame, plan: ReportPlan) -> str:
    """Create a report and its state from an event's wide rows; returns the report's table."""
    state, report = store.name("state", plan.event_name), store.name("report", plan.event_name)
    rows = _reduced(flat, plan).withColumn("__delivery", F.lit(None).cast("string"))
    create_table(rows, state, _STATE_CLUSTER)
    create_table(_report(store.read(state), plan, _steps(flat, plan), _fills(flat, plan)), report, REPORT_CLUSTER)
    return report


def update_report(store: TableStore, new: DataFrame, plan: ReportPlan, delivery_id: str) -> list[str]:
    """Add new wide rows to a report through its state; returns the dates (ISO) that changed.

    ``new`` must hold only rows that the report doesn't count yet. A date remembers the last delivery that it
    took, so an update that stopped can be run again before the next one.
    """
    state, steps, fills = store.name("state", plan.event_name), _steps(new, plan), _fills(new, plan)
    with store.kept(_reduced(new, plan)) as added:
        dates = [r[0] for r in added.select(PARTITION).distinct().collect() if r[0] is not None]
        if not dates:
            return []

        def stored(days: Sequence) -> DataFrame:
            return store.read(state).where(F.col(PARTITION).isin([F.lit(d) for d in days]))

        done = {r[0] for r in stored(dates).where(F.col("__delivery") == delivery_id).select(PARTITION).distinct().collect()}
        left = [d for d in dates if d not in done]
        if left:
            both = stored(left).drop("__delivery").unionByName(added.where(F.col(PARTITION).isin([F.lit(d) for d in left])))
            merged = _merged(both, steps, fills).withColumn("__delivery", F.lit(delivery_id))
            replace_dates_at_once(store, merged, state, left, _STATE_CLUSTER)
        replace_dates_at_once(store, _report(stored(dates), plan, steps, fills), store.name("report", plan.event_name), dates, REPORT_CLUSTER)
    return sorted(d.isoformat() for d in dates)
