"""Reading the parameter catalog: which keys each event sends, and in which slot.

The catalog is appended to over time, so file order matters: when an (event, key) pair is
listed more than once, the line that comes last decides the slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwide.session import named

CATALOG_DDL = "line_no bigint, event_name string, key string, value_type string"


def read_param_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog table stored as Parquet with a ``line_no`` column."""
    return spark.read.schema(CATALOG_DDL).parquet(path)


def read_param_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one catalog CSV file: ``event_name`` by its header; of the others, first the key, then the slot.

    ``line_no`` is the record's number, with the header as 1. Text stays as it is, quoted line breaks
    and empty text included; quotes within quoted text are doubled. One task reads the file from
    start to end, since a quoted text may have line breaks, so the rows' ids count them in order.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )
    others = [c for c in raw.columns if c != "event_name"]
    if "event_name" not in raw.columns or len(others) < 2:
        raise ValueError("catalog CSV needs an event_name column and two more columns")
    return raw.select(
        (F.monotonically_increasing_id() + 2).alias("line_no"),
        F.col("event_name"),
        named(others[0]).alias("key"),
        named(others[1]).alias("value_type"),
    )
