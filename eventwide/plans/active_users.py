"""Weekly and monthly active users from daily summaries that merge.

A summary is a sketch of one date's distinct users in an app and platform. Sketches of several dates merge
into one that counts each user once, so neither a later delivery nor a longer period reads past events again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwide.plans.tables import PARTITION, TableStore, create_table, replace_dates_at_once

# Sketches of 2^14 cells are within 2% of the exact count nearly always.
_CELLS = 14
_GROUP = (PARTITION, "id", "platform")


def add_to_summaries(store: TableStore, log: DataFrame) -> str:
    """Add the events of ``log`` to the store's daily summaries; returns the table's name.

    Only the summaries of the dates that ``log`` has are read and replaced. Adding events twice changes nothing.
    """
    table = store.name("users", "daily")
    new = log.groupBy(PARTITION, F.col("app_info.id").alias("id"), "platform").agg(
        F.hll_sketch_agg("user_pseudo_id", F.lit(_CELLS)).alias("users")
    )
    if not store.exists(table):
        create_table(new, table, ("id", "platform"))
        return table
    with store.kept(new) as added:
        dates = [r[0] for r in added.select(PARTITION).distinct().collect() if r[0] is not None]
        stored = store.read(table, added.columns).where(F.col(PARTITION).isin([F.lit(d) for d in dates]))
        merged = stored.union(added).groupBy(*_GROUP).agg(F.hll_union_agg("users").alias("users"))
        replace_dates_at_once(store, merged, table, dates, ("id", "platform"))
    return table


def rolling_users(summaries: DataFrame, periods: tuple[int, ...] = (7, 28)) -> DataFrame:
    """For each summary's date, app and platform: about how many users the days up to then had, as ``users_<n>d``."""
    days = summaries.select("*", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("ago"))
    merged = days.groupBy(F.date_add(PARTITION, F.col("ago")).alias(PARTITION), "id", "platform").agg(
        F.max(F.col("ago") == 0).alias("seen"),
        *[
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("users")))), F.lit(0)).alias(f"users_{n}d")
            for n in periods
        ],
    )
    return merged.where("seen").drop("seen")
