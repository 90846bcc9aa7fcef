"""Add parameter columns to a raw table that exists, filled for the rows it already holds.

The added values come from the event log. A stored row and a log row belong together when all
columns that the table has are equal; equal rows are numbered, so each finds one partner and the
number of rows stays. A stored row that the log no longer has keeps NULL in the added columns.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventwide.operators.manifest import ParamColumn
from eventwide.plans.raw import RAW_CLUSTER, RAW_TIEBREAK, raw_rows
from eventwide.plans.tables import PARTITION, TableStore, clustered
from eventwide.session import named
from eventwide.spec import LoaderSpec

_MATCH = (PARTITION, "_hash_1", "_hash_2")


def _hashed(rows: DataFrame, shared: Sequence[str]) -> DataFrame:
    """Add two hashes of the shared columns."""
    # Hashes pass over NULLs, so which columns are NULL is hashed too.
    values = [named(c) for c in shared] + [named(c).isNull() for c in shared]
    return rows.withColumn("_hash_1", F.xxhash64(*values)).withColumn("_hash_2", F.xxhash64(F.lit(1), *values))


def _with_added(stored: DataFrame, fresh: DataFrame, shared: Sequence[str], added: Sequence[str]) -> DataFrame:
    """``stored`` with the ``added`` columns of its partners in ``fresh``; rows without a date have none.

    Both are dealt by the hashes once. Equal rows of each side are numbered there, and those with the same
    number belong together.
    """
    log = _hashed(fresh, shared).select(*_MATCH, *map(named, added)).withColumn("_stored", F.lit(False))
    both = _hashed(stored, shared).withColumn("_stored", F.lit(True)).unionByName(log, allowMissingColumns=True).repartition(*_MATCH)
    equal = Window.partitionBy(*_MATCH, "_stored").orderBy(*map(named, added))
    partners = Window.partitionBy(*_MATCH, "_copy")
    found = F.first(F.when(~F.col("_stored") & F.col(PARTITION).isNotNull(), F.struct(*map(named, added))), ignorenulls=True)
    return (
        both.withColumn("_copy", F.row_number().over(equal)).withColumn("_found", found.over(partners)).where("_stored")
        .select(*[F.col("_found")[c].alias(c) if c in added else named(c) for c in fresh.columns])
    )


def added_columns(old: Sequence[ParamColumn], new: Sequence[ParamColumn]) -> list[ParamColumn]:
    """The columns of ``new`` whose key and slot ``old`` doesn't read."""
    known = {(c.key, c.value_type) for c in old}
    return [c for c in new if (c.key, c.value_type) not in known]


def widen_raw_table(
    store: TableStore,
    log: DataFrame,
    event_name: str,
    spec: LoaderSpec,
    old: Sequence[ParamColumn],
    new: Sequence[ParamColumn],
) -> bool:
    """Give the event's raw table the parameter columns ``new`` instead of ``old``; keep all else.

    ``new`` must read every key and slot of ``old``, but may name their columns differently. All rows
    are first written to a table ``widened_...`` of the same store, which holds them until the raw
    table is complete again. Returns whether anything had to change.
    """
    if [c.column_name for c in old] == [c.column_name for c in new]:
        return False
    name_now = {(c.key, c.value_type): c.column_name for c in new}
    lost = [c.column_name for c in old if (c.key, c.value_type) not in name_now]
    if lost:
        raise ValueError(f"columns of {event_name!r} that the new settings drop: {lost}")
    added = [c.column_name for c in added_columns(old, new)]
    fresh = raw_rows(log, event_name, spec, new)
    shared = [c for c in fresh.columns if c not in added]
    renamed = {c.column_name: name_now[c.key, c.value_type] for c in old}
    table = store.name("raw", event_name)
    stored = store.read(table)
    stored = stored.select(*[named(c).alias(renamed.get(c, c)) for c in stored.columns])
    complete = store.name(f"widened_{uuid.uuid4().hex[:8]}", event_name)
    _with_added(stored, fresh, shared, added).write.saveAsTable(complete)
    clustered(store.read(complete), RAW_CLUSTER, RAW_TIEBREAK).write.mode("overwrite").partitionBy(PARTITION).saveAsTable(table)
    store.spark.sql(f"DROP TABLE {complete}")
    return True
