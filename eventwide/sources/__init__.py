"""Readers for the event log, the parameter catalog and the settings tables."""

from eventwide.sources.catalog import read_param_catalog, read_param_catalog_csv
from eventwide.sources.event_log import (
    EVENT_LOG_SCHEMA,
    check_schema,
    read_event_log,
    require_schema,
    table_schemas,
)
from eventwide.sources.settings import (
    read_measures_table,
    read_settings_table,
    spec_from_tables,
)

__all__ = [
    "EVENT_LOG_SCHEMA",
    "check_schema",
    "read_event_log",
    "read_measures_table",
    "read_param_catalog",
    "read_param_catalog_csv",
    "read_settings_table",
    "require_schema",
    "spec_from_tables",
    "table_schemas",
]
