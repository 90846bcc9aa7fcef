"""Report layer jobs: build an event's daily report, and refresh chosen dates of it.

Report rows come from the event log, not the raw table (the raw layer may exclude the event
or not yet hold a late delivery). Per event:

scan -> event filter -> projection of the needed columns -> first-value fill per user-day
(partial aggregate + equi-join) -> partial aggregate -> shuffle by dimensions -> final
aggregate -> ranges of date and clustering columns -> files sorted by the clustering columns -> write.

Days are independent: the date is in both the user-day and the grouping. A refresh
therefore recomputes whole dates from the log's rows of those dates and replaces them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwide.operators.aggregate import (
    ReportPlan,
    aggregate_report,
    aggregate_report_by_user_day,
    plan_report,
)
from eventwide.operators.fill import fill_first_value
from eventwide.operators.flatten import flatten_event
from eventwide.operators.manifest import ParamColumn
from eventwide.plans.tables import TableStore, create_table, replace_dates_at_once
from eventwide.session import named
from eventwide.spec import REPORT_CLUSTER, USER_DAY, LoaderSpec


def report_plan(event_name: str, spec: LoaderSpec, columns: Sequence[ParamColumn]) -> ReportPlan:
    return plan_report(event_name, [c.column_name for c in columns], spec)


def report_rows(
    log: DataFrame,
    event_name: str,
    spec: LoaderSpec,
    columns: Sequence[ParamColumn],
    dates: Iterable[date | str] | None = None,
) -> DataFrame:
    """The report rows of one event, optionally only for some dates."""
    plan = report_plan(event_name, spec, columns)
    return report_from_flat(flatten_event(only_dates(log, dates), event_name, spec, columns), plan)


def only_dates(df: DataFrame, dates: Iterable[date | str] | None) -> DataFrame:
    """Rows of the given dates (all rows when ``dates`` is None); prunes date partitions."""
    if dates is None:
        return df
    wanted = sorted({d if isinstance(d, str) else d.isoformat() for d in dates})
    return df.where(F.col("event_date").isin([F.lit(d).cast("date") for d in wanted]))


def report_from_flat(flat: DataFrame, plan: ReportPlan) -> DataFrame:
    """Report rows from wide rows of one event (such as a raw table's rows).

    When every measure merges from partial results, rows are first reduced per user-day and
    dimension (``aggregate_report_by_user_day``); otherwise each row is filled (aggregate +
    join) and then aggregated.
    """
    needed = list(dict.fromkeys([*USER_DAY, "ts", *plan.inputs]))
    rows = flat.select(*[named(c) for c in needed])
    merged = aggregate_report_by_user_day(rows, plan, USER_DAY, "ts")
    if merged is not None:
        return merged
    filled = fill_first_value(rows, plan.fill_columns, USER_DAY, "ts")
    return aggregate_report(filled, plan)


def build_report(
    store: TableStore,
    log: DataFrame,
    event_name: str,
    spec: LoaderSpec,
    columns: Sequence[ParamColumn],
) -> str:
    """Create the report table of one event from the log; fails if it exists."""
    table = store.name("report", event_name)
    create_table(report_rows(log, event_name, spec, columns), table, REPORT_CLUSTER)
    return table


def build_report_from_raw(
    store: TableStore, event_name: str, spec: LoaderSpec, columns: Sequence[ParamColumn]
) -> str:
    """Create the report table of one event from its raw table, which holds all of its rows."""
    table = store.name("report", event_name)
    stored = store.read(store.name("raw", event_name))
    create_table(report_from_flat(stored, report_plan(event_name, spec, columns)), table, REPORT_CLUSTER)
    return table


def refresh_report_from_raw(
    store: TableStore, event_name: str, spec: LoaderSpec, columns: Sequence[ParamColumn], dates: Iterable[date | str]
) -> None:
    """Replace the given dates of a report with rows recomputed from the event's raw table."""
    dates = list(dates)
    if not dates:
        return
    stored = only_dates(store.read(store.name("raw", event_name)), dates)
    fresh = report_from_flat(stored, report_plan(event_name, spec, columns))
    replace_dates_at_once(store, fresh, store.name("report", event_name), dates, REPORT_CLUSTER)


def refresh_report(
    store: TableStore,
    table: str,
    log: DataFrame,
    event_name: str,
    spec: LoaderSpec,
    columns: Sequence[ParamColumn],
    dates: Iterable[date | str],
) -> None:
    """Replace the given dates of a report with rows recomputed from the log's rows of them.

    The dates are explicit; each is replaced as a whole, so a date left without events ends up
    empty. Rerunning is the recovery after any stop. The recomputed rows are written before the table
    changes, so a failure leaves the report as it was, and readers never find a date half written.
    """
    dates = sorted({d if isinstance(d, str) else d.isoformat() for d in dates})
    if not dates:
        return
    replace_dates_at_once(store, report_rows(log, event_name, spec, columns, dates), table, dates, REPORT_CLUSTER)
