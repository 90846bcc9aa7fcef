"""Reading the nested event log, and checking its files against the declared schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The event log as delivered: one row per event occurrence, every event type in one table.
EVENT_LOG_SCHEMA = _struct(
    ("event_name", T.StringType()),
    ("event_date", T.DateType()),
    ("ts", T.TimestampNTZType()),
    ("event_timestamp", T.LongType()),
    ("user_pseudo_id", T.StringType()),
    ("platform", T.StringType()),
    ("app_info", _struct(("id", T.StringType()), ("version", T.StringType()))),
    ("geo", _struct(("country", T.StringType()), ("city", T.StringType()))),
    (
        "device",
        _struct(
            ("mobile_brand_name", T.StringType()),
            ("mobile_model_name", T.StringType()),
            ("language", T.StringType()),
        ),
    ),
    (
        "event_params",
        T.ArrayType(
            _struct(
                ("key", T.StringType()),
                (
                    "value",
                    _struct(
                        ("string_value", T.StringType()),
                        ("int_value", T.LongType()),
                        ("double_value", T.DoubleType()),
                    ),
                ),
            ),
            True,
        ),
    ),
    ("received_at", T.TimestampNTZType()),
)


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read event log files (Parquet) with the declared nested schema.

    Declaring the schema keeps every job's types fixed whatever the files carry, lets Spark
    skip schema inference, and prunes unused nested fields at the scan.
    """
    rows = spark.read.schema(EVENT_LOG_SCHEMA).parquet(path)
    # A date-partitioned export puts its partition column last; keep the declared order.
    return rows.select(*EVENT_LOG_SCHEMA.fieldNames())


def schema_paths(schema: T.StructType) -> list[tuple[str, str]]:
    """Every column and nested field of a schema as (dotted path, Spark type name).

    Array elements are looked through, so the key of ``event_params`` is
    ``event_params.key``.
    """
    out: list[tuple[str, str]] = []

    def walk(prefix: str, dtype: T.DataType) -> None:
        while isinstance(dtype, T.ArrayType):
            dtype = dtype.elementType
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                path = f"{prefix}.{f.name}"
                out.append((path, f.dataType.simpleString()))
                walk(path, f.dataType)

    for f in schema.fields:
        out.append((f.name, f.dataType.simpleString()))
        walk(f.name, f.dataType)
    return out


def check_schema(
    spark: SparkSession,
    found: Mapping[str, T.StructType | Sequence[T.StructType]],
    expected: T.StructType = EVENT_LOG_SCHEMA,
) -> DataFrame:
    """Compare the schemas read from each table's files with the declared one, field by field.

    Returns (table_name, path, expected_type, found_type, ok): one row per declared path and
    per extra path found. ``found_type`` is NULL for a field that some file lacks, ``expected_type`` NULL
    for an extra one. Where files differ, the type that isn't expected is shown. The comparison covers
    schemas only, so it runs on the driver.
    """
    rows = []
    want = dict(schema_paths(expected))
    for table, schemas in found.items():
        files = [dict(schema_paths(s)) for s in ([schemas] if isinstance(schemas, T.StructType) else schemas)]
        for path, etype in want.items():
            ftype = next((have.get(path) for have in files if have.get(path) != etype), etype if files else None)
            rows.append((table, path, etype, ftype, ftype == etype))
        extra = {path: ftype for have in files for path, ftype in have.items() if path not in want}
        rows += [(table, path, None, ftype, False) for path, ftype in extra.items()]
    return spark.createDataFrame(
        rows,
        "table_name string, path string, expected_type string, found_type string, ok boolean",
    )


def file_schemas(spark: SparkSession, files: Iterable[str], parallelism: int = 8) -> list[T.StructType]:
    """The schema of each Parquet file by itself, in the order of ``files``.

    A merged schema would hide a column that only some files lack, which then reads as NULL. Only the
    files' footers are read.
    """
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda file: spark.read.parquet(file).schema, files))


def table_schemas(spark: SparkSession, path: str) -> list[T.StructType]:
    """The schema of each file of a table; a column that names a folder (``event_date=...``) counts for all."""
    rows = spark.read.parquet(path)
    files = rows.inputFiles()
    if not files:
        return [rows.schema]
    schemas = file_schemas(spark, files)
    inside = {f.name for s in schemas for f in s.fields}
    folders = [f for f in rows.schema.fields if f.name not in inside and f"/{f.name}=" in files[0]]
    return [T.StructType([*s.fields, *folders]) for s in schemas]


def first_fault(schema: T.StructType, expected: T.StructType = EVENT_LOG_SCHEMA) -> str | None:
    """The first declared column or nested field that a file lacks or holds with another type."""
    have = dict(schema_paths(schema))
    return next((path for path, kind in schema_paths(expected) if have.get(path) != kind), None)


class SchemaMismatch(ValueError):
    """Raised before any write when input files do not match the declared schema."""


def require_schema(report: DataFrame) -> None:
    """Stop the run when any row of a ``check_schema`` report is not ok."""
    bad = report.where(~F.col("ok")).collect()
    if bad:
        details = ", ".join(f"{r.table_name}.{r.path}: {r.found_type} != {r.expected_type}" for r in bad)
        raise SchemaMismatch(f"input schema differs from the declared one: {details}")
