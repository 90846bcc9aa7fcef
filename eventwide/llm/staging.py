"""Written intermediate tables, and size checks before a side is sent to every executor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwide.session import run_folder

# Rows of one or two numbers that may be broadcast: about 32 MB on each executor.
BROADCAST_ROWS = 2_000_000


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a new Parquet table in the session's shared folder, read back.

    This cuts the lineage and survives lost executors, because every machine sees the folder.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_when_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows; otherwise unchanged,
    so that a join shuffles both sides. Use it on narrow rows only."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
