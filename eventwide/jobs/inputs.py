"""The input tables of a run, read from one folder of Parquet files.

The folder holds ``event_log``, ``event_batch`` (a later delivery of the same export),
``param_catalog``, ``loader_spec`` and ``report_measures``, each as ``<name>.parquet``.
The catalog may be the CSV file ``param_catalog.csv`` instead.
Settings are read once per run and shape the plans; the logs are only ever read lazily.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from eventwide.operators.manifest import ParamColumn, collect_manifest, column_manifest
from eventwide.plans.staging import path_exists
from eventwide.sources.catalog import read_param_catalog, read_param_catalog_csv
from eventwide.sources.event_log import check_schema, read_event_log, require_schema, table_schemas
from eventwide.sources.settings import read_measures_table, read_settings_table, spec_from_tables
from eventwide.spec import LoaderSpec


class Inputs:
    """Lazily read inputs of one run."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    @cached_property
    def log(self) -> DataFrame:
        return read_event_log(self.spark, self.path("event_log"))

    @cached_property
    def batch(self) -> DataFrame:
        return read_event_log(self.spark, self.path("event_batch"))

    @cached_property
    def catalog(self) -> DataFrame:
        if path_exists(self.spark, self.path("param_catalog")):
            return read_param_catalog(self.spark, self.path("param_catalog"))
        return read_param_catalog_csv(self.spark, f"{self.data_dir}/param_catalog.csv")

    @cached_property
    def settings(self) -> DataFrame:
        return read_settings_table(self.spark, self.path("loader_spec"))

    @cached_property
    def measures(self) -> DataFrame:
        return read_measures_table(self.spark, self.path("report_measures"))

    @cached_property
    def spec(self) -> LoaderSpec:
        return spec_from_tables(self.settings, self.measures)

    @cached_property
    def manifest_frame(self) -> DataFrame:
        return column_manifest(self.catalog, self.spec)

    @cached_property
    def manifest(self) -> dict[str, list[ParamColumn]]:
        return collect_manifest(self.manifest_frame)

    def require_valid_logs(self, names: tuple[str, ...] = ("event_log", "event_batch")) -> None:
        """Stop before any write when a log's files differ from the declared schema."""
        found = {name: table_schemas(self.spark, self.path(name)) for name in names}
        require_schema(check_schema(self.spark, found))

    def columns(self, event_name: str) -> list[ParamColumn]:
        """The parameter columns of a catalogued event; raises for an uncatalogued one."""
        if event_name not in self.manifest:
            raise KeyError(f"event {event_name!r} is not in the parameter catalog")
        return self.manifest[event_name]

    @cached_property
    def catalogued_events(self) -> list[str]:
        return sorted(r.event_name for r in self.catalog.select("event_name").distinct().collect())

    def manifest_rows(self) -> DataFrame:
        """The collected manifest as a small DataFrame (its size is known on the driver)."""
        rows = [
            (event, c.position, c.key, c.value_type, c.column_name, c.column_type)
            for event, cols in sorted(self.manifest.items())
            for c in cols
        ]
        return self.spark.createDataFrame(
            rows,
            "event_name string, position int, key string, value_type string, column_name string, column_type string",
        )
