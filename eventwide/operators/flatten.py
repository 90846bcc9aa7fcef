"""Flattening one event type of the nested log into a wide, typed row.

The wide row is: the leading columns (SQL expressions over the log, usually plain names),
one column per manifest entry (a key's slot, strictly cast), then the context columns
(nested fields named by their leaf). It is a projection after the event filter, so it
keeps the row count, needs no shuffle, and the filter and the column pruning reach the
Parquet scan. The bag is read once per row: its selected entries become a map.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwide.functions.params import param_column, selected_params
from eventwide.operators.manifest import ParamColumn
from eventwide.spec import LoaderSpec, leaf_name


def filter_event(log: DataFrame, event_name: str) -> DataFrame:
    """Rows of one event type, by exact name."""
    return log.where(F.col("event_name") == F.lit(event_name))


def exclude_events(log: DataFrame, excluded: Iterable[str]) -> DataFrame:
    """Rows whose event type is not in ``excluded``."""
    excluded = list(excluded)
    if not excluded:
        return log
    return log.where(~F.col("event_name").isin(excluded))


def select_report_events(log: DataFrame, spec: LoaderSpec) -> DataFrame:
    """Rows of the event types that have a report."""
    return log.where(F.col("event_name").isin(list(spec.report_events)))


def leading_columns(spec: LoaderSpec) -> list[Column]:
    """The configured leading columns; each entry is a SQL expression (often a plain name)."""
    return [F.expr(e) for e in spec.leading_columns]


def context_columns(paths: Sequence[str]) -> list[Column]:
    """Nested fields lifted to top-level columns named by their leaf (``geo.city`` -> ``city``)."""
    return [F.col(p).alias(leaf_name(p)) for p in paths]


def flatten_rows(log: DataFrame, spec: LoaderSpec, columns: Sequence[ParamColumn]) -> DataFrame:
    """Leading, parameter and context columns of every row of ``log`` (no event filter).

    The row's selected parameters are gathered into a map once; each column looks its key up
    there. Raises when two output columns share a name, before anything runs.
    """
    selected = "__selected_params"
    staged = log
    if columns:
        staged = log.select("*", selected_params([c.key for c in columns]).alias(selected))
    params = [
        param_column(c.key, c.value_type, c.column_type, c.column_name, F.col(selected)) for c in columns
    ]
    wide = staged.select(*leading_columns(spec), *params, *context_columns(spec.context_paths))
    names = wide.columns
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"wide table would have columns sharing a name: {clashes}")
    return wide


def flatten_event(
    log: DataFrame, event_name: str, spec: LoaderSpec, columns: Sequence[ParamColumn]
) -> DataFrame:
    """The wide rows of one event type: filter, then one projection."""
    return flatten_rows(filter_event(log, event_name), spec, columns)
