"""Load a folder into which an export's files are delivered.

Each file is checked by itself when it first appears, or appears changed. A faulty file is held back whole;
the others are loaded into the raw tables, once. What happened to each file is kept in the store's table
``audit_landed_files``, and is written before any row, so a run that stopped is taken up again with the
same files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwide.operators.manifest import ParamColumn
from eventwide.plans.deliveries import ensure_raw_table
from eventwide.plans.raw import RAW_CLUSTER, RAW_TIEBREAK, begin_load, finish_load, is_loaded, missing_rows, new_raw_rows, raw_rows
from eventwide.plans.tables import TableStore, append_by_name
from eventwide.sources.event_log import EVENT_LOG_SCHEMA, file_schemas, first_fault
from eventwide.spec import LoaderSpec

_FILES = "run int, path string, modified timestamp, length bigint, problem string, rows bigint"
_SOURCE = "__file"


def _landed(store: TableStore, folder: str) -> DataFrame:
    """Path, time of change and length of every Parquet file below the folder; no file is opened."""
    files = store.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True).load(folder)
    return files.select("path", F.col("modificationTime").alias("modified"), "length")


def _take_up(store: TableStore, table: str, folder: str, run: int) -> None:
    """Check the folder's new and changed files, and note them as taken up by ``run``."""
    spark = store.spark
    known = store.read(table).select("path", "modified", "length")
    new = _landed(store, folder).join(known, ["path", "modified", "length"], "left_anti").orderBy("path").collect()
    if not new:
        return
    paths = [r.path for r in new]
    problems = [first_fault(s) for s in file_schemas(spark, paths)]
    with ThreadPoolExecutor(max_workers=8) as pool:
        sizes = list(pool.map(lambda path: spark.read.parquet(path).count(), paths))
    rows = [(run, r.path, r.modified, r.length, problem, size) for r, problem, size in zip(new, problems, sizes)]
    spark.createDataFrame(rows, _FILES).coalesce(1).write.insertInto(table)


def load_landing_folder(
    store: TableStore,
    folder: str,
    spec: LoaderSpec,
    manifest: Mapping[str, Sequence[ParamColumn]],
    events: Sequence[str],
    null_safe: bool = False,
    parallelism: int = 4,
) -> DataFrame:
    """Load the folder's new files into the raw tables of ``events``.

    A file whose schema lacks a declared column, or holds one with another type, is held back until it is
    delivered anew. Returns ``run``, ``path``, ``problem`` (the faulty column, NULL if loaded), ``rows`` and
    ``inserted`` for each file that this run took up. Without new files it returns no rows. After a stop,
    ``inserted`` leaves out the events whose load had finished before.
    """
    spark = store.spark
    table = store.name("audit", "landed_files")
    if not store.exists(table):
        spark.createDataFrame([], _FILES).write.saveAsTable(table)
    last = store.read(table).agg(F.coalesce(F.max("run"), F.lit(0)).alias("run")).first().run
    done = store.name("audit", "landing_runs")
    if not store.exists(done):
        spark.createDataFrame([], "run int, path string, inserted bigint").write.saveAsTable(done)
    stopped = last > 0 and store.read(done).where(F.col("run") == last).isEmpty()
    run = last if stopped else last + 1
    if not stopped:
        _take_up(store, table, folder, run)
    taken = store.read(table).where(F.col("run") == run)
    sound = [r.path for r in taken.where("problem is null").select("path").orderBy("path").collect()]
    inserted: dict[str, int] = {}
    if sound:
        rows = spark.read.schema(EVENT_LOG_SCHEMA).parquet(*sound).select("*", F.col("_metadata.file_path").alias(_SOURCE))
        with_source = replace(spec, leading_columns=(*spec.leading_columns, _SOURCE))

        def load(event: str) -> dict[str, int]:
            raw, delivery = ensure_raw_table(store, event, spec, manifest[event]), f"landing {run}"
            if is_loaded(store, raw, event, delivery):
                return {}
            fresh = new_raw_rows(store, raw, rows, event, with_source, manifest[event], null_safe)
            kept = store.read(begin_load(store, raw, event, delivery, fresh, raw_rows(rows, event, with_source, manifest[event])))
            added = kept.where("not __stored")
            missing = missing_rows(store, raw, kept.drop(_SOURCE)) if stopped else added.drop("__stored", _SOURCE)
            with store.kept(missing) as left:
                append_by_name(left, raw, RAW_CLUSTER, RAW_TIEBREAK)
            found = {r[_SOURCE]: r["count"] for r in added.groupBy(_SOURCE).count().collect()}
            finish_load(store, raw, event, delivery)
            return found

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            for found in pool.map(load, events):
                for path, count in found.items():
                    inserted[path] = inserted.get(path, 0) + count
    files = [r.path for r in taken.select("path").collect()]
    if files:
        spark.createDataFrame([(run, f, inserted.get(f, 0)) for f in files], "run int, path string, inserted bigint").coalesce(1).write.insertInto(done)
    counts = store.read(done).where(F.col("run") == run).select("path", "inserted")
    return taken.join(counts, "path").select("run", "path", "problem", "rows", "inserted")
