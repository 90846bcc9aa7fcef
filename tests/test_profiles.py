"""Queries with no exact reference: approximations against exact counts, and the schema check."""

from pyspark.sql import functions as F

from eventwide.jobs import profiles
from eventwide.operators import profile
from tests import rows as made


def within(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_approximate_daily_users_are_within_tolerance(spark, data_root):
    d = f"{data_root}/sf0.01"
    keys = ["event_date", "id", "platform"]
    approx = profiles.approx_daily_active_users(spark, d).withColumnRenamed("users", "approx")
    exact = profiles.daily_active_users(spark, d)
    rows = approx.join(exact, keys, "full").collect()
    assert rows and all(r.approx is not None and r.users is not None for r in rows)
    assert all(within(r.approx, r.users) for r in rows)


def test_param_profile_counts_are_exact_and_distincts_close(spark, data_root):
    d = f"{data_root}/sf0.01"
    keys = ["event_name", "key", "value_type"]
    prof = profiles.param_profile(spark, d)
    catalog = profiles.discover_param_catalog(spark, d).withColumnRenamed("entries", "exact_entries")
    joined = prof.join(catalog, keys, "full").collect()
    assert all(r.entries == r.exact_entries for r in joined)
    log = spark.read.parquet(f"{d}/event_log.parquet")
    entries = log.select("event_name", F.explode("event_params").alias("p"))
    exact = []
    for slot in ("string_value", "int_value", "double_value"):
        exact.append(
            entries.where(F.col(f"p.value.{slot}").isNotNull())
            .groupBy("event_name", F.col("p.key").alias("key"))
            .agg(F.count_distinct(f"p.value.{slot}").alias("exact"))
            .withColumn("value_type", F.lit(slot))
        )
    truth = exact[0].unionByName(exact[1]).unionByName(exact[2])
    rows = prof.join(truth, keys).collect()
    assert len(rows) == len(joined)
    assert all(within(r.distinct_values, r.exact) for r in rows)


def test_rolling_users_are_close_to_exact_counts(spark, small_dir):
    from eventwide.jobs.profiles import rolling_active_users
    from tests.compare import duckdb_rows

    exact = """
        WITH days AS (SELECT DISTINCT event_date AS d, app_info.id AS i, platform AS p, user_pseudo_id AS u
          FROM (FROM event_log UNION ALL BY NAME FROM event_batch))
        SELECT a.d, a.i, a.p, count(DISTINCT b.u) FILTER (b.d > a.d - 7), count(DISTINCT b.u)
        FROM (SELECT DISTINCT d, i, p FROM days) a
        JOIN days b ON b.i IS NOT DISTINCT FROM a.i AND b.p = a.p AND b.d BETWEEN a.d - 27 AND a.d GROUP BY ALL"""
    want = {r[:3]: r[3:] for r in duckdb_rows(exact, small_dir)[1]}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rolling_active_users(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    assert all(abs(a - b) <= max(2, 0.05 * b) for key in want for a, b in zip(got[key], want[key]))


def test_lost_values_are_counted_before_they_meet_the_manifest(spark):
    log = made.log(spark, [made.event(params=[made.param("a", i=n), made.param("a", s="x", d=1.0)]) for n in range(3)])
    manifest = spark.createDataFrame([("purchase", "a", "string_value", "a_0")], "event_name string, key string, value_type string, column_name string")
    lost = profile.lost_param_values(log, manifest)
    assert [tuple(r) for r in lost.collect()] == [("purchase", "a_0", "int_value", "string_value", 3)]
    plan = lost._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate") > plan.index("Join")
