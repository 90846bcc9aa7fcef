"""Jobs that profile the event log: volumes, users, attribution, parameters and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventwide.functions.params import extract_param as extract_param_expr
from eventwide.jobs.inputs import Inputs
from eventwide.operators import profile
from eventwide.operators.fill import fill_first_value as fill_first_value_op
from eventwide.operators.flatten import filter_event, flatten_event
from eventwide.plans.active_users import add_to_summaries, rolling_users
from eventwide.plans.tables import TableStore
from eventwide.spec import USER_DAY


def extract_param(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integer ``group_id`` parameter of every event in the log."""
    log = Inputs(spark, data_dir).log
    return log.select(
        "event_name",
        "event_timestamp",
        "user_pseudo_id",
        extract_param_expr("group_id", "int_value").alias("group_id"),
    )


def fill_first_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every screen view with the first known country of its user-day."""
    log = Inputs(spark, data_dir).log
    rows = filter_event(log, "screen_view").select(
        "event_date",
        F.col("app_info.id").alias("id"),
        "platform",
        "user_pseudo_id",
        "ts",
        F.col("geo.country").alias("country"),
    )
    return fill_first_value_op(rows, ["country"], USER_DAY, "ts")


def user_day_first_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per user-day and event type with its first known group and country."""
    return profile.user_day_first_attributes(Inputs(spark, data_dir).log)


def overwritten_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows first-value attribution rewrites or fills, per event and date."""
    return profile.overwritten_fill_values(Inputs(spark, data_dir).log)


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows, rows with a user, and distinct users per event type, app and platform."""
    return profile.daily_event_counts(Inputs(spark, data_dir).log)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily active users per app and platform."""
    return profile.daily_active_users(Inputs(spark, data_dir).log)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active users per app and platform, estimated with HyperLogLog++."""
    return profile.approx_daily_active_users(Inputs(spark, data_dir).log)


def discover_param_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parameter catalog as the log actually sends it, with entry counts."""
    return profile.discover_param_catalog(Inputs(spark, data_dir).log)


def param_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry counts and estimated distinct values of every event, key and slot."""
    return profile.param_profile(Inputs(spark, data_dir).log)


def unknown_log_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys the log carries that the catalog does not list for their event."""
    inp = Inputs(spark, data_dir)
    return profile.unknown_log_keys(inp.log, inp.catalog)


def lost_param_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values the wide tables turn into NULL because they arrive in another slot."""
    inp = Inputs(spark, data_dir)
    return profile.lost_param_values(inp.log, inp.manifest_rows())


def uncatalogued_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event types in the log that the catalog lacks."""
    inp = Inputs(spark, data_dir)
    return profile.uncatalogued_events(inp.log, inp.catalog)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: rows, late rows and the largest delay in seconds."""
    return profile.late_arrival_profile(Inputs(spark, data_dir).log)


def top_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty largest user-days over all event types."""
    return profile.top_user_days(Inputs(spark, data_dir).log, 20)


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event identities held by more than one row of the log."""
    return profile.duplicate_events(Inputs(spark, data_dir).log)


def null_identity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the later delivery that a plain-equality load re-inserts on every run."""
    return profile.null_identity_events(Inputs(spark, data_dir).batch)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many users each app and platform had in the 7 and 28 days up to each date.

    The log is summarised first; the later delivery is then added to the stored summaries.
    """
    inp = Inputs(spark, data_dir)
    inp.require_valid_logs()
    store = TableStore.fresh(spark, "active-users")
    for rows in (inp.log, inp.batch):
        table = add_to_summaries(store, rows)
    return rolling_users(store.read(table)).select("event_date", "id", "platform", "users_7d", "users_28d")


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first seen in an app on a date, how many are active each number of days later."""
    inp = Inputs(spark, data_dir)
    return profile.user_retention(inp.log.unionByName(inp.batch))


def attribute_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every ad click, the latest impression that its user saw before, with its ad units."""
    inp = Inputs(spark, data_dir)
    inp.require_valid_logs(("event_log",))
    clicks, shows = (flatten_event(inp.log, e, inp.spec, inp.columns(e)) for e in ("ad_click", "ad_show"))
    return profile.latest_before(
        clicks.select("event_date", "ts", "user_pseudo_id", "id", "platform"),
        shows.select("ts", "user_pseudo_id", "id", "platform", "ad_unit_id_0", "ad_unit_id_1"),
        ("user_pseudo_id", "id", "platform"),
        "ts",
        "show_",
    )
