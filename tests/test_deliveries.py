from eventwide.__main__ import main
from eventwide.jobs.deliveries import report_from_raw_tables
from eventwide.jobs.reports import build_report_purchase


def test_two_loads_from_the_command_line_add_to_the_same_tables(spark, small_dir, tmp_path):
    days = spark.read.parquet(f"{small_dir}/event_log.parquet").where("event_name = 'purchase' and user_pseudo_id is not null")
    days = days.where("app_info.id is not null and platform is not null and event_timestamp is not null").dropDuplicates(
        ["event_timestamp", "user_pseudo_id"]
    )
    catalog = spark.read.parquet(f"{small_dir}/param_catalog.parquet").where("event_name = 'purchase'").orderBy("line_no")
    first = days.where("pmod(event_timestamp, 2) = 0")
    for name, rows in (("first", first), ("second", days)):
        rows.write.parquet(f"{tmp_path}/{name}/event_log.parquet")
        for table in ("loader_spec", "report_measures"):
            spark.read.parquet(f"{small_dir}/{table}.parquet").coalesce(1).write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        # The catalog as a CSV file instead of a table.
        catalog.coalesce(1).select("event_name", "key", "value_type").write.option("header", True).csv(
            f"{tmp_path}/{name}/param_catalog.csv"
        )
        main(["load_tables", f"{tmp_path}/{name}", "--database", "shop", "--location", f"{tmp_path}/shop",
              "--output", f"{tmp_path}/{name}/result"])
    results = [spark.read.parquet(f"{tmp_path}/{n}/result").first() for n in ("first", "second")]
    half, whole = first.count(), days.count()
    assert 0 < half < whole
    assert [(r.rows_before, r.rows_inserted, r.rows_after) for r in results] == [(0, half, half), (half, whole - half, whole)]
    assert spark.table("shop.raw_purchase").count() == whole
    assert spark.table("shop.report_purchase").selectExpr("sum(purchase_times)").first()[0] == whole


def test_reports_from_raw_tables_equal_those_from_the_log(spark, small_dir):
    want = build_report_purchase(spark, small_dir).withColumnRenamed("purchase_times", "times")
    got = report_from_raw_tables(spark, small_dir).where("event_name = 'purchase'").select(want.columns)
    rounded = [[tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()] for df in (got, want)]
    assert sorted(rounded[0], key=repr) == sorted(rounded[1], key=repr)
