"""Report shape and aggregation: dimensions, the event count and the extra measures.

A report groups an event's flattened rows, after first-value filling, by

    report columns + remaining parameter columns + filled columns

minus the columns kept out of the grouping: parameters listed as non-dimensions (matched
snake-cased and exactly, so suffixed columns stay), the report's own exclusions (same rule),
and measure-only columns (any column, matched as written). Every report counts
``<event>_times``, the rows with a non-NULL user, and adds its measures. NULL is a group of
its own.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventwide.functions.params import snake_case
from eventwide.operators.fill import fill_by_prefix
from eventwide.session import named, quote_identifier
from eventwide.spec import LoaderSpec, Measure, spark_type

_FUNCTION_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_.]*$")
_ALIAS = re.compile(r"\s+as\s+(`[^`]+`|\w+)\s*$", re.IGNORECASE)


@dataclass(frozen=True)
class ReportPlan:
    """The shape of one event's report, decided from its parameter columns and the settings."""

    event_name: str
    inputs: tuple[str, ...]
    fill_columns: tuple[str, ...]
    dimensions: tuple[str, ...]
    measures: tuple[Measure, ...]

    @property
    def times_column(self) -> str:
        return f"{self.event_name}_times"

    @property
    def output_columns(self) -> tuple[str, ...]:
        return (*self.dimensions, self.times_column, *(m.name for m in self.measures))


def base_column_names(spec: LoaderSpec) -> tuple[str, ...]:
    """Names of the leading and context columns of a wide row.

    A leading entry is a SQL expression: its name is its alias (``... AS name``), or the
    expression itself when it is a plain column name.
    """
    names = []
    for e in spec.leading_columns:
        m = _ALIAS.search(e)
        names.append(m.group(1).strip("`") if m else e.strip().strip("`"))
    return (*names, *spec.context_columns)


def report_shape(
    event_name: str, param_names: Sequence[str], spec: LoaderSpec
) -> tuple[tuple[str, ...], tuple[str, ...], tuple[str, ...]]:
    """(input columns, filled columns, dimensions) of an event's report; never raises."""
    report = spec.report(event_name)
    filled, remaining = fill_by_prefix(list(param_names), spec.fill_columns, base_column_names(spec))
    dropped = {snake_case(k) for k in spec.non_dimension_params}
    if report:
        dropped |= {snake_case(k) for k in report.pop}
    params = [c for c in remaining if c not in dropped]
    candidates = list(dict.fromkeys([*spec.report_columns, *params, *filled]))
    dimensions = tuple(c for c in candidates if c not in set(spec.measure_only_columns))
    inputs = tuple(dict.fromkeys([*spec.report_columns, *remaining, *filled]))
    return inputs, tuple(filled), dimensions


def plan_report(event_name: str, param_names: Sequence[str], spec: LoaderSpec) -> ReportPlan:
    """Decide a report's filled columns, dimensions and measures.

    Raises when a measure's name equals a dimension, the event count or another measure, or
    when a measure reads a column the report's rows do not have.
    """
    report = spec.report(event_name)
    measures = report.measures if report else ()
    inputs, filled, dimensions = report_shape(event_name, param_names, spec)
    plan = ReportPlan(event_name, inputs, filled, dimensions, tuple(measures))
    names = list(plan.output_columns)
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"report {event_name!r} has output columns sharing a name: {clashes}")
    missing = sorted({m.column for m in measures if m.column not in inputs})
    if missing:
        raise ValueError(f"report {event_name!r} measures read unknown columns: {missing}")
    return plan


def measure_input(m: Measure) -> Column:
    """The column a measure reads, cast to its type if it names one."""
    return named(m.column).cast(spark_type(m.dtype)) if m.dtype else named(m.column)


def measure_column(m: Measure) -> Column:
    """``aggfunc([DISTINCT] cast(column as dtype)) AS name`` for one measure."""
    fn = m.function
    if not _FUNCTION_NAME.match(fn):
        raise ValueError(f"not an aggregate function name: {fn!r}")
    arg = measure_input(m)
    if not m.distinct:
        return F.call_function(fn, arg).alias(m.name)
    lowered = fn.lower()
    if lowered == "count":
        return F.count_distinct(arg).alias(m.name)
    if lowered == "sum":
        return F.sum_distinct(arg).alias(m.name)
    typed = quote_identifier(m.column)
    if m.dtype:
        typed = f"CAST({typed} AS {spark_type(m.dtype)})"
    return F.expr(f"{fn}(DISTINCT {typed})").alias(m.name)


def aggregate_report(filled: DataFrame, plan: ReportPlan) -> DataFrame:
    """Group filled rows by the plan's dimensions and compute the count and measures."""
    return filled.groupBy(*[named(c) for c in plan.dimensions]).agg(
        F.count("user_pseudo_id").alias(plan.times_column),
        *[measure_column(m) for m in plan.measures],
    )


_NUMBERS = {"tinyint", "smallint", "int", "bigint", "float", "double"}
_MERGEABLE = {"sum", "count", "min", "max", "avg", "mean", "approx_count_distinct"}


def _merge_plan(plan: ReportPlan, flat: DataFrame) -> list[tuple[Measure, str]] | None:
    """How each measure merges from per-group partial results; None when one cannot.

    Mergeable: sum, count, min, max and avg (avg over integral or floating inputs), plain or
    distinct (distinct inputs are kept as grouping columns of the partial step), and
    approx_count_distinct, by sketches. Partial sums,
    minima and maxima merge with the same function; partial counts merge by summing. A sum or mean
    over a filled column multiplies its value by the rows that have it, so it needs a plain number.
    """
    types = dict(flat.dtypes)
    out = []
    for m in plan.measures:
        fn = m.function.lower()
        if fn not in _MERGEABLE or m.column not in types:
            return None
        input_type = spark_type(m.dtype) if m.dtype else types[m.column]
        if fn in ("avg", "mean") and (m.distinct or input_type.startswith("decimal")):
            return None
        if fn == "approx_count_distinct" and m.distinct:
            return None
        if fn in ("sum", "avg", "mean") and m.column in plan.fill_columns and input_type not in _NUMBERS:
            return None
        out.append((m, "avg" if fn == "mean" else fn))
    return out


def _of_filled(m: Measure, fn: str) -> Column:
    """A measure over a filled column, from groups that each stand for ``__rows`` rows of one value."""
    arg = measure_input(m)
    if m.distinct:
        return {"count": F.count_distinct, "sum": F.sum_distinct, "min": F.min, "max": F.max}[fn](arg)
    known = F.sum(F.when(arg.isNotNull(), F.col("__rows")).otherwise(0))
    if fn == "count":
        return known
    if fn == "sum":
        return F.sum(arg * F.col("__rows"))
    if fn == "avg":
        return F.when(known > 0, F.sum(arg * F.col("__rows")).cast("double") / known)
    return F.call_function(fn, arg)


@dataclass(frozen=True)
class Partials:
    """How a report is computed from groups per user-day: grouping columns, partial measures, how those merge, the end."""

    by: tuple[Column, ...]
    partial: tuple[Column, ...]
    merge: tuple[Column, ...]
    final: tuple[Column, ...]


def partial_measures(flat: DataFrame, plan: ReportPlan, keys: Sequence[str]) -> Partials | None:
    """The steps of ``aggregate_report_by_user_day`` for this report; None when a measure does not merge."""
    merges = _merge_plan(plan, flat)
    if merges is None:
        return None
    fills = [c for c in plan.fill_columns if c in flat.columns]
    by = [named(c) for c in dict.fromkeys([*keys, *plan.dimensions]) if c not in fills]
    partial: list[Column] = [F.count("user_pseudo_id").alias("__times"), F.count("*").alias("__rows")]
    merge: list[Column] = [F.sum("__times").alias("__times"), F.sum("__rows").alias("__rows")]
    final: list[Column] = [F.sum("__times").alias(plan.times_column)]
    for i, (m, fn) in enumerate(merges):
        arg = measure_input(m)
        if m.column in fills:
            final.append(_of_filled(m, fn).alias(m.name))
        elif m.distinct:
            name = f"__d{i}"
            by.append(arg.alias(name))
            if fn == "count":
                final.append(F.count_distinct(name).alias(m.name))
            elif fn == "sum":
                final.append(F.sum_distinct(name).alias(m.name))
            else:
                final.append(F.call_function(fn, F.col(name)).alias(m.name))
        elif fn == "avg":
            partial += [F.sum(arg).alias(f"__s{i}"), F.count(arg).alias(f"__c{i}")]
            merge += [F.sum(c).alias(c) for c in (f"__s{i}", f"__c{i}")]
            total = F.sum(f"__c{i}")
            final.append(F.when(total > 0, F.sum(f"__s{i}").cast("double") / total).alias(m.name))
        elif fn == "count":
            partial.append(F.count(arg).alias(f"__m{i}"))
            merge.append(F.sum(f"__m{i}").alias(f"__m{i}"))
            final.append(F.sum(f"__m{i}").cast("bigint").alias(m.name))
        elif fn == "approx_count_distinct":
            partial.append(F.hll_sketch_agg(arg.cast("string")).alias(f"__m{i}"))
            merge.append(F.hll_union_agg(f"__m{i}").alias(f"__m{i}"))
            final.append(F.hll_sketch_estimate(F.hll_union_agg(f"__m{i}")).alias(m.name))
        else:
            partial.append(F.call_function(fn, arg).alias(f"__m{i}"))
            merge.append(F.call_function(fn, F.col(f"__m{i}")).alias(f"__m{i}"))
            final.append(F.call_function(fn, F.col(f"__m{i}")).alias(m.name))
    return Partials(tuple(by), tuple(partial), tuple(merge), tuple(final))


def aggregate_report_by_user_day(flat: DataFrame, plan: ReportPlan, keys: Sequence[str], order: str) -> DataFrame | None:
    """Filled and aggregated report rows, with every shuffle on partial aggregates.

    1. Group rows by user-day, the report's dimensions and the filled columns (plus distinct-measure
       inputs), combining on the map side: row counts, partial measures and the earliest ``order``.
       Nearly all buffers are fixed-width, so this is a hash aggregation.
    2. Give each user-day's groups its earliest known values (smallest on ties) by a window over them.
    3. Group by the report's dimensions, merging the partial measures. Measures over filled
       columns are computed here, from the filled value and the number of rows it stands for.

    The result equals filling every row and then aggregating, but rows are never shuffled:
    only one row per group. Returns None when a measure does not merge.
    """
    steps = partial_measures(flat, plan, keys)
    if steps is None:
        return None
    fills = [c for c in plan.fill_columns if c in flat.columns]
    groups = flat.groupBy(*steps.by, *map(named, fills)).agg(*steps.partial, F.min(order).alias("__first"))
    if fills:
        user_day = Window.partitionBy(*map(named, keys))
        known = {c: F.when(named(c).isNotNull(), F.struct(F.col("__first").alias("o"), named(c).alias("v"))) for c in fills}
        groups = groups.withColumns({c: F.min(k).over(user_day)["v"] for c, k in known.items()})
    return groups.groupBy(*[named(c) for c in plan.dimensions]).agg(*steps.final)
