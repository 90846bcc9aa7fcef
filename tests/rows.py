"""Builders of small nested event rows for tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventwide.sources.event_log import EVENT_LOG_SCHEMA

BASE_TS = dt.datetime(2026, 9, 1, 12, 0, 0)


def param(key, s=None, i=None, d=None):
    return {"key": key, "value": {"string_value": s, "int_value": i, "double_value": d}}


def event(
    name="purchase",
    *,
    day=1,
    minute=0,
    user="U1",
    app="app.one",
    platform="IOS",
    country="US",
    params=(),
    received_minute=None,
    micros=None,
):
    ts = BASE_TS.replace(day=day) + dt.timedelta(minutes=minute)
    received = ts + dt.timedelta(minutes=received_minute or 0)
    stamp = micros if micros is not None else int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    return (
        name,
        ts.date(),
        ts,
        stamp,
        user,
        platform,
        {"id": app, "version": "1.0"},
        {"country": country, "city": "Town"},
        {"mobile_brand_name": "Brand", "mobile_model_name": "Model", "language": "en"},
        None if params is None else list(params),
        received,
    )


def log(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), EVENT_LOG_SCHEMA)


def catalog(spark: SparkSession, rows) -> DataFrame:
    """Catalog rows of (event_name, key, value_type); line numbers follow the list order."""
    return spark.createDataFrame(
        [(i + 2, e, k, v) for i, (e, k, v) in enumerate(rows)],
        "line_no bigint, event_name string, key string, value_type string",
    )
