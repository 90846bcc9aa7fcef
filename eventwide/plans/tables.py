"""Date-partitioned Parquet tables: create, append by name, and replace whole dates.

Tables are managed tables of a Spark SQL database whose location is a folder on shared
storage, so they can be read back by name, carry their partition list in the catalog, and
survive the loss of any executor. Each table is partitioned by ``event_date`` and its rows
are ordered within each date by the table's clustering columns.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventwide.session import named, quote_identifier, run_folder

PARTITION = "event_date"
# What the names of tables begin with that live only as long as one step of a job.
SCRATCH = "scratch_"


def table_suffix(event_name: str) -> str:
    """The event's part of a table name: different for different events, and always a valid name.

    Table names ignore case and allow letters, digits and underscores only. An event name with
    anything else gets a digest of it at the end.
    """
    if re.fullmatch(r"[a-z0-9_]+", event_name):
        return event_name
    plain = re.sub(r"[^a-z0-9_]", "_", event_name.lower())
    return f"{plain}_{hashlib.sha256(event_name.encode()).hexdigest()[:12]}"


class TableStore:
    """A database of date-partitioned tables, located in one folder.

    An existing database keeps its folder; a new one without ``location`` lies in the warehouse.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        create = f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}"
        if location is not None:
            create += f" LOCATION '{location.replace(chr(39), chr(92) + chr(39))}'"
        spark.sql(create)
        self.location = spark.catalog.getDatabase(database).locationUri.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "tables") -> TableStore:
        """A new, empty store in a new folder below the session's shared folder."""
        folder = run_folder(spark, label)
        name = folder.rsplit("/", 1)[-1].replace("-", "_")
        return cls(spark, name, folder)

    def name(self, layer: str, event_name: str) -> str:
        """Qualified name of an event's table in a layer (``raw``, ``report``, ...)."""
        return f"{quote_identifier(self.database)}.{quote_identifier(f'{layer}_{table_suffix(event_name)}')}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(table)

    def tables(self, prefix: str) -> list[str]:
        """Qualified names of the tables whose own names begin with ``prefix``."""
        found = self.spark.catalog.listTables(self.database, f"{prefix}*")
        return sorted(f"{quote_identifier(self.database)}.{quote_identifier(t.name)}" for t in found)

    @contextmanager
    def kept(self, df: DataFrame) -> Iterator[DataFrame]:
        """``df``, computed once and stored as a table of this database for as long as it is used.

        Unlike a checkpoint, nothing of its rows stays behind.
        """
        name = f"{quote_identifier(self.database)}.{quote_identifier(f'{SCRATCH}{uuid.uuid4().hex}')}"
        try:
            df.write.saveAsTable(name)
            yield self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    @property
    def erased_users(self) -> str:
        """The table of users that may never be stored again."""
        return self.name("audit", "erased_users")

    def without_erased(self, rows: DataFrame) -> DataFrame:
        """``rows`` without those of erased users; rows without a user stay."""
        if not self.exists(self.erased_users):
            return rows
        erased = self.read(self.erased_users).distinct().withColumnRenamed("user_pseudo_id", "__erased")
        return rows.join(erased, F.col("user_pseudo_id") == F.col("__erased"), "left_anti")

    def read(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a table back, with its columns in ``columns`` order when given.

        The table's cached file listing is refreshed first: a streaming sink writes through
        the micro-batch's own session, which this session's cache does not see.
        """
        self.spark.catalog.refreshTable(table)
        df = self.spark.table(table)
        return df.select(*[named(c) for c in columns]) if columns else df


@contextmanager
def open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Let each task keep up to ``most`` files open at once, instead of sorting its rows by file first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(most))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def clustered(df: DataFrame, cluster_by: Sequence[str], tiebreak: Sequence[str] = ()) -> DataFrame:
    """Deal rows into tasks by ranges of date, clustering columns and ``tiebreak``, each sorted by them.

    A large date is spread over several tasks whose files follow each other in clustering order, so
    a reader that wants one value of a clustering column can skip most of them. With ``tiebreak``,
    even one clustering value's rows may spread. ``spark.sql.shuffle.partitions`` bounds the number
    of tasks; adaptive execution merges small ones.
    """
    order = [named(c) for c in dict.fromkeys([PARTITION, *cluster_by, *tiebreak]) if c in df.columns]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def create_table(
    df: DataFrame, table: str, cluster_by: Sequence[str] = (), tiebreak: Sequence[str] = ()
) -> None:
    """Write ``df`` as a new table partitioned by date; fails if the table already exists."""
    (
        clustered(df, cluster_by, tiebreak)
        .write.format("parquet")
        .option("compression", "zstd")
        .mode("errorifexists")
        .partitionBy(PARTITION)
        .saveAsTable(table)
    )


def align_to_table(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Columns of ``df`` in the table's order, by name; absent columns become typed NULLs.

    Raises when ``df`` has a column the table lacks.
    """
    target = spark.table(table).schema
    names = [f.name for f in target.fields]
    unknown = sorted(set(df.columns) - set(names))
    if unknown:
        raise ValueError(f"columns not in {table}: {unknown}")
    return df.select(
        *[
            named(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )


def append_by_name(
    df: DataFrame, table: str, cluster_by: Sequence[str] = (), tiebreak: Sequence[str] = ()
) -> None:
    """Append rows to an existing partitioned table, matching columns by name.

    Existing rows and files are never touched: new files are added to the dates the rows
    belong to.
    """
    spark = df.sparkSession
    aligned = align_to_table(spark, clustered(df, cluster_by, tiebreak), table)
    aligned.write.insertInto(table)


def _date_literal(d: date | str) -> str:
    return f"DATE'{d.isoformat() if isinstance(d, date) else str(d)}'"


def drop_dates(spark: SparkSession, table: str, dates: Iterable[date | str]) -> None:
    """Remove every row of the given dates from a table (their partitions are dropped)."""
    dates = sorted({d if isinstance(d, str) else d.isoformat() for d in dates})
    if not dates:
        return
    specs = ", ".join(f"PARTITION ({PARTITION} = {_date_literal(d)})" for d in dates)
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def replace_dates(
    df: DataFrame,
    table: str,
    dates: Iterable[date | str],
    cluster_by: Sequence[str] = (),
) -> None:
    """Clear the given dates of a table completely, then insert ``df``'s rows of those dates.

    A date for which ``df`` has no rows ends up empty. Rerunning with the same input gives
    the same table, so a rerun is the recovery after a stop between the two steps.
    """
    spark = df.sparkSession
    dates = sorted({d if isinstance(d, str) else d.isoformat() for d in dates})
    if not dates:
        return
    drop_dates(spark, table, dates)
    rows = df.where(F.col(PARTITION).isin([F.lit(d).cast("date") for d in dates]))
    append_by_name(rows, table, cluster_by)


@dataclass(frozen=True)
class NewDates:
    """New rows of some dates, written beside a table and not yet part of it."""

    table: str
    folder: str
    dates: tuple[str, ...]
    filled: frozenset[str]


def _table_folder(store: TableStore, table: str) -> str:
    return f"{store.location}/{table.rsplit('.', 1)[1].strip('`')}"


def _date_folders(rows: DataFrame) -> dict[str, str]:
    """The folder of each date whose files ``rows`` reads."""
    found = {}
    for file in map(unquote, rows.inputFiles()):
        folder = file.rsplit("/", 1)[0]
        found[folder.rsplit(f"{PARTITION}=", 1)[1]] = folder
    return found


def _in_files(parts: DataFrame, order: Sequence[str], rows_per_file: int) -> DataFrame:
    """Rows dealt into tasks by the file that they belong in, counted through each date in ``order``.

    ``parts`` follow each other in that order, so rows are counted within a part only, and parts by
    their sizes.
    """
    so_far = Window.partitionBy(PARTITION).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy(PARTITION, "__part").count().withColumn("__before", F.coalesce(F.sum("count").over(so_far), F.lit(0)))
    within = Window.partitionBy(PARTITION, "__part").orderBy(*map(named, order))
    place = F.col("__before") + F.row_number().over(within) - 1
    return (
        parts.join(F.broadcast(before.drop("count")), [PARTITION, "__part"])
        .withColumn("__file", F.floor(place / rows_per_file)).repartition(PARTITION, "__file")
        .sortWithinPartitions(PARTITION, "__file", *map(named, order)).drop("__part", "__before", "__file")
    )


def write_dates(
    store: TableStore,
    df: DataFrame,
    table: str,
    dates: Iterable[date | str],
    cluster_by: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    rows_per_file: int | None = None,
    as_read: bool = False,
) -> NewDates:
    """Write ``df``'s rows of the given dates beside the table; ``df`` may read the table itself.

    The table doesn't change before ``publish_dates``. Rows of other dates are left out. With
    ``rows_per_file``, every file of a date has that many rows, but for the last. With ``as_read``, each
    task writes the rows that it reads, in their order: for stored rows, which are clustered already. That
    needs ``open_files``.
    """
    dates = tuple(sorted({d if isinstance(d, str) else d.isoformat() for d in dates}))
    folder = f"{_table_folder(store, table)}/_version_{uuid.uuid4().hex[:12]}"
    if not dates:
        return NewDates(table, folder, (), frozenset())
    rows = df.where(F.col(PARTITION).isin([F.lit(d).cast("date") for d in dates]))
    ordered = rows if as_read else clustered(rows, cluster_by, tiebreak)
    if rows_per_file is None:
        aligned = align_to_table(store.spark, ordered, table)
        aligned.write.partitionBy(PARTITION).parquet(folder)
    else:
        # Kept as a table, since another run would draw the ranges elsewhere.
        with store.kept(ordered.withColumn("__part", F.spark_partition_id())) as parts:
            filed = _in_files(parts, [c for c in (*cluster_by, *tiebreak) if c in df.columns], rows_per_file)
            aligned = align_to_table(store.spark, filed, table)
            aligned.write.option("maxRecordsPerFile", rows_per_file).partitionBy(PARTITION).parquet(folder)
    written = store.spark.read.schema(store.read(table).schema).parquet(folder)
    return NewDates(table, folder, dates, frozenset(_date_folders(written)))


def publish_dates(store: TableStore, new: NewDates, keep_old: bool = True) -> None:
    """Put written dates in the place of the table's rows of these dates.

    Each date changes in one step of the catalog, so a reader finds it wholly old or wholly new. A date without
    new rows ends up empty. The old files stay until the table's next change, so that readers can
    finish; with ``keep_old=False`` they go at once.
    """
    spark, table = store.spark, new.table
    clear_replaced(store, table)
    if not new.dates:
        return
    on_dates = F.col(PARTITION).isin([F.lit(d).cast("date") for d in new.dates])
    old = _date_folders(store.read(table).where(on_dates))
    stored = {r.partition.split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for day in new.dates:
        spec, place = f"PARTITION ({PARTITION} = {_date_literal(day)})", text_literal(f"{new.folder}/{PARTITION}={day}")
        if day in stored:
            spark.sql(f"ALTER TABLE {table} {spec} SET LOCATION {place}")
        elif day in new.filled:
            spark.sql(f"ALTER TABLE {table} ADD {spec} LOCATION {place}")
    # These dates have no files any more, so that dropping them removes none.
    drop_dates(spark, table, [d for d in new.dates if d in stored and d not in new.filled])
    spark.catalog.refreshTable(table)
    if old:
        replaced = _replaced(table)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {replaced} (nothing INT, version STRING, day STRING) USING parquet PARTITIONED BY (version, day)")
        version = uuid.uuid4().hex
        parts = " ".join(f"PARTITION (version = '{version}', day = '{day}') LOCATION {text_literal(place)}" for day, place in old.items())
        spark.sql(f"ALTER TABLE {replaced} ADD {parts}")
    if not keep_old:
        clear_replaced(store, table)


def replace_dates_at_once(
    store: TableStore,
    df: DataFrame,
    table: str,
    dates: Iterable[date | str],
    cluster_by: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    keep_old: bool = True,
    as_read: bool = False,
) -> None:
    """``write_dates``, then ``publish_dates``. A failure while writing leaves the table as it was."""
    publish_dates(store, write_dates(store, df, table, dates, cluster_by, tiebreak, as_read=as_read), keep_old)


def text_literal(value: str) -> str:
    """``value`` as a SQL string."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _replaced(table: str) -> str:
    """The table that owns the replaced files of ``table`` until they go."""
    database, name = table.rsplit(".", 1)
    return f"{database}.{quote_identifier('replaced_' + name.strip('`'))}"


def clear_replaced(store: TableStore, table: str) -> None:
    """Remove the files that earlier changes of the table have replaced."""
    replaced = _replaced(table)
    if not store.exists(replaced):
        return
    parts = [dict(p.split("=", 1) for p in r.partition.split("/")) for r in store.spark.sql(f"SHOW PARTITIONS {replaced}").collect()]
    if parts:
        specs = ", ".join(f"PARTITION (version = '{p['version']}', day = '{p['day']}')" for p in parts)
        store.spark.sql(f"ALTER TABLE {replaced} DROP IF EXISTS {specs}")
