"""Merge the small files that many loads leave in a table's dates.

Each load adds files of its own to every date it has rows for. They overlap in the clustering columns, so a
reader of an old date opens them all. Compaction writes such a date anew, in few files that follow each other
in clustering order, and puts them in place in one step. Dates that are in order already stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventwide.plans.tables import PARTITION, TableStore, publish_dates, write_dates
from eventwide.session import named
from eventwide.spec import RAW_CLUSTER

ROWS_PER_FILE = 100_000


def scattered_dates(store: TableStore, table: str, cluster_by: Sequence[str], rows_per_file: int) -> list[str]:
    """The dates (ISO) with more files than their rows need, with too large ones, or with ones that overlap."""
    rows = store.read(table)
    key = F.struct(*[named(c) for c in cluster_by if c in rows.columns])
    files = rows.where(F.col(PARTITION).isNotNull()).groupBy(PARTITION, F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("rows"), F.min(key).alias("first"), F.max(key).alias("last")
    )
    before = F.max("last").over(Window.partitionBy(PARTITION).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1))
    dates = files.withColumn("overlaps", F.coalesce(before > F.col("first"), F.lit(False))).groupBy(PARTITION).agg(
        F.count("*").alias("files"), F.sum("rows").alias("rows"), F.max("rows").alias("largest"), F.max("overlaps").alias("overlaps")
    )
    needed = F.ceil(F.col("rows") / rows_per_file)
    found = dates.where((F.col("files") > needed) | (F.col("largest") > 2 * rows_per_file) | F.col("overlaps")).select(PARTITION)
    return sorted(r[0].isoformat() for r in found.collect())


def compact_table(
    store: TableStore,
    table: str,
    cluster_by: Sequence[str] = RAW_CLUSTER,
    tiebreak: Sequence[str] = (),
    rows_per_file: int = ROWS_PER_FILE,
) -> list[str]:
    """Write the table's scattered dates anew; returns them. Rows stay the same, repeats included.

    The table must get no new rows meanwhile. A run that stops loses nothing: a date changes only when all of
    its rows are written.
    """
    dates = scattered_dates(store, table, cluster_by, rows_per_file)
    if dates:
        publish_dates(store, write_dates(store, store.read(table), table, dates, cluster_by, tiebreak, rows_per_file))
    return dates
