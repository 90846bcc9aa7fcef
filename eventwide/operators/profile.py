"""Profiles of the log: volumes, users, parameters actually sent, lateness and repeats.

Every profile is an aggregation that combines partially before its shuffle, so a hot key
(one device sending a tenth of all rows) is reduced on the map side. Joins with the catalog
or the manifest happen after aggregation, against small tables whose size is known.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventwide.functions.params import PARAMS, bag_keys, extract_param
from eventwide.operators.fill import earliest_known, null_safe_join
from eventwide.session import named
from eventwide.spec import IDENTITY, SLOT_TYPES

DAY_KEYS = ("event_date", "event_name", "id", "platform")


def _app_id(log: DataFrame) -> Column:
    return F.col("app_info.id").alias("id")


def daily_event_counts(log: DataFrame) -> DataFrame:
    """Per date, event, app and platform: all rows, rows with a user, distinct users."""
    return (
        log.select("event_date", "event_name", _app_id(log), "platform", "user_pseudo_id")
        .groupBy(*DAY_KEYS)
        .agg(
            F.count("*").alias("rows"),
            F.count("user_pseudo_id").alias("events"),
            F.count_distinct("user_pseudo_id").alias("users"),
        )
    )


def daily_active_users(log: DataFrame) -> DataFrame:
    """Exact distinct users per date, app and platform, over every event type."""
    return (
        log.select("event_date", _app_id(log), "platform", "user_pseudo_id")
        .groupBy("event_date", "id", "platform")
        .agg(F.count_distinct("user_pseudo_id").alias("users"))
    )


def approx_daily_active_users(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct users per date, app and platform, estimated with HyperLogLog++.

    Each group keeps a fixed-size sketch instead of its set of users, so the cost does not
    grow with the number of users. ``rsd`` is the relative standard deviation.
    """
    return (
        log.select("event_date", _app_id(log), "platform", "user_pseudo_id")
        .groupBy("event_date", "id", "platform")
        .agg(F.approx_count_distinct("user_pseudo_id", rsd).alias("users"))
    )


def _entries(log: DataFrame) -> DataFrame:
    """One row per bag entry: event_name, key, value (NULL and empty bags give none)."""
    return log.select("event_name", F.explode(PARAMS).alias("p")).select(
        "event_name", F.col("p.key").alias("key"), F.col("p.value").alias("value")
    )


def _slot_rows(entries: DataFrame) -> DataFrame:
    """One row per non-NULL slot of each entry, with the slot's name and typed value."""
    parts = [
        F.when(
            F.col(f"value.{slot}").isNotNull(),
            F.struct(
                F.lit(slot).alias("value_type"),
                *[
                    (F.col(f"value.{s}") if s == slot else F.lit(None).cast(t)).alias(s)
                    for s, t in SLOT_TYPES.items()
                ],
            ),
        )
        for slot in SLOT_TYPES
    ]
    return entries.select(
        "event_name", "key", F.inline(F.filter(F.array(*parts), lambda s: s.isNotNull()))
    )


def discover_param_catalog(log: DataFrame) -> DataFrame:
    """Every (event, key, slot) actually sent with a non-NULL value, with its entry count."""
    return (
        _slot_rows(_entries(log))
        .groupBy("event_name", "key", "value_type")
        .agg(F.count("*").alias("entries"))
    )


def param_profile(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``discover_param_catalog`` plus an estimate of each slot's distinct values."""
    return (
        _slot_rows(_entries(log))
        .groupBy("event_name", "key", "value_type")
        .agg(
            F.count("*").alias("entries"),
            sum(
                (F.approx_count_distinct(s, rsd) for s in SLOT_TYPES),
                F.lit(0),
            ).alias("distinct_values"),
        )
    )


def unknown_log_keys(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keys the log carries that the catalog does not list for that event, with row counts.

    A key twice in one row counts once. Counting happens before the anti-join, which then
    runs against the catalog's pairs.
    """
    counts = (
        log.select("event_name", F.explode(bag_keys()).alias("key"))
        .groupBy("event_name", "key")
        .agg(F.count("*").alias("rows"))
    )
    known = catalog.select("event_name", "key").distinct()
    return counts.join(known, ["event_name", "key"], "left_anti")


def lost_param_values(log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Values the wide tables turn into NULL because they arrive in another slot.

    ``manifest`` has one row per parameter column with event_name, key, value_type and
    column_name. Entries are counted by key and filled slots before they meet it.
    """
    columns = manifest.select("event_name", "key", F.col("value_type").alias("read_slot"), "column_name")
    slots = F.filter(
        F.array(*[F.when(F.col(f"value.{s}").isNotNull(), F.lit(s)) for s in SLOT_TYPES]), lambda s: s.isNotNull()
    )
    counts = (
        _entries(log)
        .select("event_name", "key", slots.alias("slots"))
        .groupBy("event_name", "key", "slots")
        .agg(F.count("*").alias("entries"))
    )
    return (
        counts.join(columns, ["event_name", "key"])
        .where(~F.array_contains("slots", F.col("read_slot")))
        .select("event_name", "column_name", F.explode("slots").alias("sent_slot"), "read_slot", "entries")
        .groupBy("event_name", "column_name", "sent_slot", "read_slot")
        .agg(F.sum("entries").alias("entries"))
    )


def uncatalogued_events(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Event types in the log that the catalog lacks, with their rows and date range."""
    per_event = log.groupBy("event_name").agg(
        F.count("*").alias("rows"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    known = catalog.select("event_name").distinct()
    return per_event.join(known, "event_name", "left_anti")


def late_arrival_profile(log: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per event date: rows, rows received more than ``late_after_hours`` after ``ts``, and
    the largest delay in whole seconds (rounded down; negative if received before ``ts``)."""
    delay_us = F.expr("timestampdiff(MICROSECOND, ts, received_at)")
    return (
        log.select("event_date", delay_us.alias("delay_us"))
        .groupBy("event_date")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("delay_us") > F.lit(late_after_hours * 3600 * 1_000_000)).alias("late_rows"),
            F.max("delay_us").alias("max_delay_us"),
        )
        .select(
            "event_date",
            "rows",
            "late_rows",
            F.floor(F.col("max_delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        )
    )


def _identity_columns(log: DataFrame) -> list[Column]:
    return [F.col("app_info.id").alias("id") if c == "id" else F.col(c) for c in IDENTITY]


def duplicate_events(log: DataFrame) -> DataFrame:
    """Event identities held by two or more rows, with copies and distinct rows among them.

    Identities compare NULL-safely. Repeated identities are found first from the identity
    columns alone; only their rows are then compared in full, so the wide rows of the many
    unique events are never shuffled.
    """
    keyed = log.withColumn("id", F.col("app_info.id"))
    repeated = (
        keyed.groupBy(*IDENTITY).agg(F.count("*").alias("copies")).where(F.col("copies") > 1)
    )
    rows, _ = null_safe_join(keyed, repeated.select(*IDENTITY), list(IDENTITY), "left_semi")
    distinct_rows = (
        rows.groupBy(*keyed.columns)
        .agg(F.count("*").alias("n"))
        .groupBy(*IDENTITY)
        .agg(F.sum("n").alias("copies"), F.count("*").alias("distinct_rows"))
    )
    return distinct_rows.select(*IDENTITY, "copies", "distinct_rows")


def null_identity_events(log: DataFrame) -> DataFrame:
    """Per event and date, rows with a NULL identity column, and those without a user."""
    any_null = None
    for c in _identity_columns(log):
        cond = c.isNull()
        any_null = cond if any_null is None else any_null | cond
    return (
        log.where(any_null)
        .groupBy("event_name", "event_date")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("user_pseudo_id").isNull()).alias("no_user"),
        )
    )


USER_DAY_OF_EVENT = ("event_name", "user_pseudo_id", "id", "platform", "event_date")


def top_user_days(log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` user-days with the most rows, over all event types, ranked from 1.

    Counting is a partial aggregation; the top ``n`` is taken per partition and merged, so
    only ``n`` rows per partition reach the final step.
    """
    order = [
        F.col("rows").desc(),
        *[F.col(c).asc_nulls_first() for c in USER_DAY_OF_EVENT],
    ]
    counts = (
        log.select("event_name", "user_pseudo_id", _app_id(log), "platform", "event_date")
        .groupBy(*USER_DAY_OF_EVENT)
        .agg(F.count("*").alias("rows"))
    )
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *USER_DAY_OF_EVENT,
        "rows",
    )


def user_day_first_attributes(log: DataFrame) -> DataFrame:
    """Per event type and user-day: its rows and first known integer group and country.

    Rows are reduced per user-day and (group, country) pair first, with counts and earliest
    ``ts``; the first known values come from that reduced set.
    """
    rows = log.select(
        *USER_DAY_OF_EVENT[:2],
        _app_id(log),
        "platform",
        "event_date",
        "ts",
        extract_param("group_id", "int_value").alias("group_id"),
        F.col("geo.country").alias("country"),
    )
    pairs = rows.groupBy(*USER_DAY_OF_EVENT, "group_id", "country").agg(
        F.count("*").alias("n"), F.min("ts").alias("first_ts")
    )
    return pairs.groupBy(*USER_DAY_OF_EVENT).agg(
        F.sum("n").cast("bigint").alias("rows"),
        earliest_known(F.col("group_id"), F.col("first_ts")).alias("first_group_id"),
        earliest_known(F.col("country"), F.col("first_ts")).alias("first_country"),
    )


def overwritten_fill_values(log: DataFrame) -> DataFrame:
    """Per event and date: how many rows first-value attribution rewrites or fills.

    Rows are first reduced to one row per user-day and distinct (group, country) pair, with
    its count and earliest ``ts``; the fill values come from that reduced table, and so does
    the comparison. The full rows are never shuffled.
    """
    rows = log.select(
        *USER_DAY_OF_EVENT[:2],
        _app_id(log),
        "platform",
        "event_date",
        "ts",
        extract_param("group_id", "int_value").alias("group_id"),
        F.col("geo.country").alias("country"),
    )
    pairs = rows.groupBy(*USER_DAY_OF_EVENT, "group_id", "country").agg(
        F.count("*").alias("n"), F.min("ts").alias("first_ts")
    )
    fills = pairs.groupBy(*USER_DAY_OF_EVENT).agg(
        earliest_known(F.col("group_id"), F.col("first_ts")).alias("fill_group_id"),
        earliest_known(F.col("country"), F.col("first_ts")).alias("fill_country"),
    )
    joined, _ = null_safe_join(pairs, fills, list(USER_DAY_OF_EVENT))

    def changed(own: str, fill: str) -> Column:
        return F.when(F.col(own).isNotNull() & (F.col(own) != F.col(fill)), F.col("n")).otherwise(0)

    return joined.groupBy("event_name", "event_date").agg(
        F.sum("n").alias("rows"),
        F.sum(changed("country", "fill_country")).cast("bigint").alias("country_changed"),
        F.sum(changed("group_id", "fill_group_id")).cast("bigint").alias("group_changed"),
        F.sum(
            F.when(F.col("country").isNull() & F.col("fill_country").isNotNull(), F.col("n")).otherwise(0)
        )
        .cast("bigint")
        .alias("country_filled"),
    )


def user_retention(log: DataFrame) -> DataFrame:
    """Per app, date of first appearance and days since: distinct active users, and all users of that date.

    A user counts once a day however many events, platforms or repeats there are, so rows are reduced
    to one for each app, user and date before anything else. Rows without a user count nowhere.
    """
    days = log.where(F.col("user_pseudo_id").isNotNull()).select(
        F.col("app_info.id").alias("id"), "user_pseudo_id", "event_date"
    ).distinct()
    first = F.min("event_date").over(Window.partitionBy("id", "user_pseudo_id"))
    active = days.withColumn("cohort_date", first).groupBy(
        "id", "cohort_date", F.date_diff("event_date", "cohort_date").alias("days_after")
    ).agg(F.count("*").alias("users"))
    cohort = F.max(F.when(F.col("days_after") == 0, F.col("users"))).over(Window.partitionBy("id", "cohort_date"))
    return active.withColumn("cohort_users", cohort)


def latest_before(rows: DataFrame, others: DataFrame, keys: Sequence[str], order: str, prefix: str) -> DataFrame:
    """Every row of ``rows`` with the latest of ``others`` that has its keys and isn't later.

    The columns of ``others`` except the keys get ``prefix``; they are NULL where none is found. NULL keys
    equal nothing. Of several others at the same time, the one with the smallest values counts, NULL last.
    Both sides are sorted together by key and time, so no row meets more than one other.
    """
    values = [c for c in others.columns if c not in keys]
    known = reduce(lambda a, b: a & b, [named(k).isNotNull() for k in keys])
    smallest = F.min(F.struct(*[x for c in values for x in (named(c).isNull().alias(f"no_{c}"), named(c).alias(c))])).alias("found")
    at = others.where(known).groupBy(*map(named, keys), named(order).alias("at")).agg(smallest)
    asked = rows.where(known).select("*", named(order).alias("at"), F.lit(1).alias("asks"))
    both = asked.unionByName(at.withColumn("asks", F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy(*map(named, keys)).orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("found", F.last("found", ignorenulls=True).over(so_far)).where("asks = 1")
    missing = rows.where(~known).select("*", F.lit(None).cast(at.schema["found"].dataType).alias("found"))
    columns = [*[named(c) for c in rows.columns], *[F.col("found")[c].alias(f"{prefix}{c}") for c in values]]
    return found.select(*columns).union(missing.select(*columns))
