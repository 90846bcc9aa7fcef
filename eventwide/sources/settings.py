"""Reading the loader settings and report measures from their tables into a ``LoaderSpec``.

Both tables are configuration of fixed size (tens of rows), so they are collected to the
driver, where they shape the plans of the jobs.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from eventwide.spec import LoaderSpec, Measure, ReportSpec

SETTINGS_DDL = (
    "entry_id bigint, setting string, position int, event_name string, name string, "
    "slot string, type_name string"
)
MEASURES_DDL = (
    "measure_id bigint, event_name string, label string, column string, agg_column string, "
    "aggfunc string, is_distinct boolean, dtype string"
)


def read_settings_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SETTINGS_DDL).parquet(path)


def read_measures_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MEASURES_DDL).parquet(path)


def spec_from_tables(settings: DataFrame, measures: DataFrame) -> LoaderSpec:
    """Build a ``LoaderSpec`` from a settings table and a measures table.

    Entries of one setting are ordered by ``position`` (then ``entry_id``); measures of one
    report by ``measure_id``. Unknown settings are ignored here and reported by
    ``operators.audit.validate_loader_spec``.
    """
    rows = sorted(
        settings.collect(),
        key=lambda r: (r.setting, r.position if r.position is not None else 0, r.entry_id),
    )
    lists: dict[str, list] = defaultdict(list)
    pops: dict[str, list[str]] = defaultdict(list)
    report_events: list[str] = []
    for r in rows:
        if r.setting == "pinned_params":
            lists[r.setting].append((r.name, r.slot))
        elif r.setting == "param_types":
            lists[r.setting].append((r.name, r.type_name))
        elif r.setting == "report_events":
            event = r.event_name if r.event_name is not None else r.name
            if event not in report_events:
                report_events.append(event)
        elif r.setting == "report_pop":
            pops[r.event_name].append(r.name)
        else:
            lists[r.setting].append(r.name)

    by_event: dict[str, list[Measure]] = defaultdict(list)
    for m in sorted(measures.collect(), key=lambda r: r.measure_id):
        by_event[m.event_name].append(
            Measure(
                column=m.column,
                agg_column=m.agg_column,
                aggfunc=m.aggfunc,
                distinct=bool(m.is_distinct),
                dtype=m.dtype,
            )
        )

    reports = tuple(
        ReportSpec(event_name=e, pop=tuple(pops.get(e, ())), measures=tuple(by_event.get(e, ())))
        for e in report_events
    )
    return LoaderSpec(
        allowed_params=tuple(lists["allowed_params"]),
        pinned_params=tuple(lists["pinned_params"]),
        ignored_params=tuple(lists["ignored_params"]),
        param_types=tuple(lists["param_types"]),
        excluded_events=tuple(lists["excluded_events"]),
        leading_columns=tuple(lists["leading_columns"]) or LoaderSpec().leading_columns,
        context_paths=tuple(lists["context_paths"]),
        report_columns=tuple(lists["report_columns"]) or LoaderSpec().report_columns,
        fill_columns=tuple(lists["fill_columns"]),
        non_dimension_params=tuple(lists["non_dimension_params"]),
        measure_only_columns=tuple(lists["measure_only_columns"]),
        reports=reports,
    )
