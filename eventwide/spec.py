"""Settings of the raw and report jobs.

A ``LoaderSpec`` says which catalogued parameters become columns, how they are typed and
ordered, which base fields lead and trail each raw table, and how each report groups and
measures its rows. It can be built in code or read from a settings table (see
``sources.settings``). All names compare exactly and case-sensitively.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Identity of one event occurrence: an insert-only load adds a row only when no stored row
# has the same values in these columns. ``id`` is the application id (``app_info.id``).
IDENTITY = ("user_pseudo_id", "id", "platform", "event_name", "event_timestamp")

# A user-day: the window over which report columns are filled with their first known value.
USER_DAY = ("user_pseudo_id", "id", "platform", "event_date")

# The slots of a parameter value and the Spark type each one holds.
SLOT_TYPES = {"string_value": "string", "int_value": "bigint", "double_value": "double"}

# Type names the settings may use that Spark SQL does not accept as written, and the Spark
# type each one means. Any other name is passed to Spark as a DDL type string.
TYPE_ALIASES = {
    "int64": "bigint",
    "int32": "int",
    "float64": "double",
    "float32": "float",
    "bool": "boolean",
    "bytes": "binary",
    "datetime": "timestamp_ntz",
    "numeric": "decimal(38,9)",
}

# The settings a loader spec table may hold, one entry per row.
SETTING_NAMES = (
    "allowed_params",
    "pinned_params",
    "ignored_params",
    "param_types",
    "excluded_events",
    "leading_columns",
    "context_paths",
    "report_columns",
    "fill_columns",
    "non_dimension_params",
    "measure_only_columns",
    "report_events",
    "report_pop",
)

# Columns that order rows within each date of a raw and of a report table.
RAW_CLUSTER = ("user_pseudo_id", "id", "platform", "country")
REPORT_CLUSTER = ("id", "platform", "country", "group_id")


def spark_type(name: str | None) -> str:
    """The Spark type a settings type name stands for (``int64`` -> ``bigint``)."""
    if name is None:
        return "string"
    return TYPE_ALIASES.get(name.strip().lower(), name.strip())


def leaf_name(path: str) -> str:
    """The column name of a dotted context path: its last segment (``geo.city`` -> ``city``)."""
    return path.rsplit(".", 1)[-1]


@dataclass(frozen=True)
class Measure:
    """One extra aggregate of a report: ``aggfunc([DISTINCT] cast(column as dtype))``."""

    column: str
    agg_column: str | None = None
    aggfunc: str | None = None
    distinct: bool = False
    dtype: str | None = None

    @property
    def name(self) -> str:
        return self.agg_column or self.column

    @property
    def function(self) -> str:
        return (self.aggfunc or "sum").strip()


@dataclass(frozen=True)
class ReportSpec:
    """A report of one event: parameters kept out of its grouping, and its extra measures."""

    event_name: str
    pop: tuple[str, ...] = ()
    measures: tuple[Measure, ...] = ()


@dataclass(frozen=True)
class LoaderSpec:
    """All settings of the raw and report jobs.

    allowed_params: parameter keys that may become columns, in column order.
    pinned_params: (key, slot) pairs put first in every event's table, in reverse order.
    ignored_params: keys dropped without being reported as drift.
    param_types: key (as spelled in the catalog) -> type of its column; default string.
    excluded_events: events that get no raw table (reports ignore this list).
    leading_columns: SQL expressions for the columns ahead of the parameters.
    context_paths: dotted paths of nested fields appended after the parameters, by leaf.
    report_columns: columns carried into every report ahead of the parameter dimensions.
    fill_columns: prefixes of columns filled with the user-day's first known value.
    non_dimension_params: keys whose columns are never grouped by (matched snake-cased).
    measure_only_columns: any column names never grouped by.
    reports: the events that get a report, with their own exclusions and measures.
    """

    allowed_params: tuple[str, ...] = ()
    pinned_params: tuple[tuple[str, str], ...] = ()
    ignored_params: tuple[str, ...] = ()
    param_types: tuple[tuple[str, str], ...] = ()
    excluded_events: tuple[str, ...] = ()
    leading_columns: tuple[str, ...] = (
        "event_date",
        "ts",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "platform",
    )
    context_paths: tuple[str, ...] = ()
    report_columns: tuple[str, ...] = ("event_date", "id", "platform", "user_pseudo_id")
    fill_columns: tuple[str, ...] = ()
    non_dimension_params: tuple[str, ...] = ()
    measure_only_columns: tuple[str, ...] = ()
    reports: tuple[ReportSpec, ...] = field(default_factory=tuple)

    @property
    def type_overrides(self) -> dict[str, str]:
        return {key: spark_type(t) for key, t in self.param_types}

    @property
    def report_events(self) -> tuple[str, ...]:
        return tuple(r.event_name for r in self.reports)

    def report(self, event_name: str) -> ReportSpec | None:
        for r in self.reports:
            if r.event_name == event_name:
                return r
        return None

    @property
    def context_columns(self) -> tuple[str, ...]:
        return tuple(leaf_name(p) for p in self.context_paths)
