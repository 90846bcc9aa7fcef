"""Streaming daily event counts and parameter drift alerts.

Both keep their running result in tables and merge each micro-batch into them from a
``foreachBatch`` sink. The merged result of batch ``n`` is staged under the query's
checkpoint folder before the tables change (see ``staging``), so a restart that reruns
batch ``n`` neither loses nor double-counts rows. No late row is dropped: there is no
watermark, and a late row's date is simply merged again.

Daily counts keep every (date, event, app, platform, user) key of each batch, append-only, with whether
the batch was the first to have it. So exact distinct users grow by the keys that are new; row and event
counts are additive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventwide.functions.params import bag_keys
from eventwide.operators.fill import null_safe_join
from eventwide.plans.tables import TableStore, create_table, replace_dates, text_literal
from eventwide.plans.staging import stage_once
from eventwide.streaming.checks import require_sound_files

GRAIN = ("event_date", "event_name", "id", "platform", "user_pseudo_id")
DAY = ("event_date", "event_name", "id", "platform")


def user_grain(rows: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Rows, events (rows with a user) and whether the user is new, per date, event, app, platform and user.

    A user is new to a key that ``seen`` doesn't have. Both go through one aggregation, so ``rows`` are
    reduced before the only shuffle.
    """
    keys = rows.select("event_date", "event_name", F.col("app_info.id").alias("id"), "platform", "user_pseudo_id", F.lit(1).alias("__row"))
    if seen is not None:
        keys = keys.unionByName(seen.select(*GRAIN, F.lit(0).alias("__row")))
    count = F.sum("__row").cast("bigint")
    has_user = F.col("user_pseudo_id").isNotNull()
    return (
        keys.groupBy(*GRAIN)
        .agg(count.alias("rows"), F.min("__row").alias("__new"))
        .where("rows > 0")
        .select(*GRAIN, "rows", F.when(has_user, F.col("rows")).otherwise(0).alias("events"), (has_user & (F.col("__new") == 1)).alias("new"))
    )


def day_counts(grain: DataFrame) -> DataFrame:
    """Daily rows, events and new users from the per-user grain."""
    return grain.groupBy(*DAY).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("events").cast("bigint").alias("events"),
        F.count_if("new").alias("users"),
    )


class DailyCountsSink:
    """``foreachBatch`` sink maintaining the ``counts_daily`` table.

    Exact distinct users need every (date, event, app, platform, user) seen so far. They are kept in
    ``counts_user_keys``, whose files are the staged counts of all batches. Per micro-batch:

    1. the batch's per-user counts are staged, with whether an earlier batch has the user (only the stored
       keys of the batch's dates are read), and become partitions of ``counts_user_keys``;
    2. the new counts of the touched dates - stored counts plus the batch's - are staged;
    3. the touched dates of ``counts_daily`` are replaced.

    Writes are proportional to the batch, not to the days it touches; a rerun after any stop
    reuses what was staged and ends with the same tables.
    """

    def __init__(self, store: TableStore, checkpoint: str):
        self.store = store
        self.staging = f"{checkpoint}/staging"
        self.keys_table = store.name("counts", "user_keys")
        self.counts_table = store.name("counts", "daily")
        spark = store.spark
        empty = user_grain(
            spark.createDataFrame(
                [],
                "event_date date, event_name string, app_info struct<id:string,version:string>, "
                "platform string, user_pseudo_id string",
            )
        )
        if not store.exists(self.keys_table):
            spark.sql(
                f"CREATE TABLE {self.keys_table} (event_name STRING, id STRING, platform STRING, user_pseudo_id STRING, rows BIGINT, "
                "events BIGINT, new BOOLEAN, batch BIGINT, event_date DATE) USING parquet PARTITIONED BY (batch, event_date) "
                f"LOCATION {text_literal(f'{self.staging}/keys')}"
            )
        if not store.exists(self.counts_table):
            create_table(day_counts(empty), self.counts_table, ("event_name", "id", "platform"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        require_sound_files(batch)
        spark = self.store.spark
        dates = sorted(r.event_date.isoformat() for r in batch.select("event_date").distinct().collect())
        if not dates:
            return
        on_dates = F.col("event_date").isin([F.lit(d).cast("date") for d in dates])

        def keys() -> DataFrame:
            earlier = self.store.read(self.keys_table).where((F.col("batch") < batch_id) & on_dates & F.col("new"))
            return user_grain(batch, earlier)

        stage_once(spark, f"{self.staging}/keys/batch={batch_id}", keys, partition_by="event_date")
        parts = " ".join(f"PARTITION (batch = {batch_id}, event_date = DATE'{d}')" for d in dates)
        spark.sql(f"ALTER TABLE {self.keys_table} ADD IF NOT EXISTS {parts}")

        def merged_counts() -> DataFrame:
            stored = self.store.read(self.counts_table).where(on_dates).select(*DAY, "rows", "events", "users")
            added = day_counts(self.store.read(self.keys_table).where(F.col("batch") == batch_id))
            return stored.unionByName(added).groupBy(*DAY).agg(*[F.sum(c).cast("bigint").alias(c) for c in ("rows", "events", "users")])

        counts = stage_once(spark, f"{self.staging}/daily/batch={batch_id}", merged_counts)
        replace_dates(counts, self.counts_table, dates, ("event_name", "id", "platform"))


def unknown_key_rows(rows: DataFrame, known: Sequence[str]) -> DataFrame:
    """Per row, each distinct key that is in neither list, with the row's received_at."""
    keyed = rows.select("event_name", "received_at", F.explode(bag_keys()).alias("key"))
    known = sorted(set(known))
    return keyed.where(~F.col("key").isin(known)) if known else keyed


class DriftAlertSink:
    """``foreachBatch`` sink maintaining ``drift_keys`` (one row per event and unknown key, with
    its first arrival and rows carrying it) and appending newly seen keys to ``drift_alerts``."""

    def __init__(self, store: TableStore, checkpoint: str, known: Sequence[str]):
        self.store = store
        self.staging = f"{checkpoint}/staging"
        self.known = list(known)
        self.keys_table = store.name("drift", "keys")
        self.alerts_table = store.name("drift", "alerts")
        spark = store.spark
        schema = "event_name string, key string, first_received_at timestamp_ntz, rows bigint"
        for table in (self.keys_table, self.alerts_table):
            if not store.exists(table):
                spark.createDataFrame([], schema).write.saveAsTable(table)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        require_sound_files(batch)
        spark = self.store.spark
        incoming = (
            unknown_key_rows(batch, self.known)
            .groupBy("event_name", "key")
            .agg(F.min("received_at").alias("first_received_at"), F.count("*").alias("rows"))
        )

        def merged() -> DataFrame:
            both = self.store.read(self.keys_table).unionByName(incoming)
            return both.groupBy("event_name", "key").agg(
                F.min("first_received_at").alias("first_received_at"),
                F.sum("rows").cast("bigint").alias("rows"),
            )

        keys = stage_once(spark, f"{self.staging}/keys/batch={batch_id}", merged)
        alerted, _ = null_safe_join(keys, self.store.read(self.alerts_table), ["event_name", "key"], "left_anti")
        new = stage_once(spark, f"{self.staging}/alerts/batch={batch_id}", lambda: alerted)
        keys.write.insertInto(self.keys_table, overwrite=True)
        fresh, _ = null_safe_join(new, self.store.read(self.alerts_table), ["event_name", "key"], "left_anti")
        fresh.write.insertInto(self.alerts_table)


def run_stream(source: DataFrame, sink, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a stream into a sink; with ``available_now`` it processes what has landed and stops."""
    writer = source.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
