from pyspark.sql import functions as F
from eventwide.operators.joins import match_on_columns
from eventwide.sources.catalog import read_param_catalog_csv
from eventwide.spec import LoaderSpec
from tests.rows import catalog, event, log, param

SPEC = LoaderSpec(allowed_params=("n", "g"), param_types=(("n", "int64"),))
CATALOG = [("e", "n", "string_value"), ("e", "g", "int_value")]


def test_match_on_columns_with_other_comparators(spark):
    source = spark.createDataFrame([(1, 10), (5, 50), (9, None)], "a int, b int")
    target = spark.createDataFrame([(3, 40)], "a int, b int")
    below = match_on_columns(source, target, ["a"], comparator=">")
    assert sorted(r.a for r in below.collect()) == [1]
    either = match_on_columns(source, target, ["a", "b"], comparator="<", combine="or")
    assert sorted(r.a for r in either.collect()) == [5, 9]
    none_match = match_on_columns(source, target, ["a"], how="left_anti")
    assert none_match.count() == 3


def test_catalog_csv_keeps_file_order(spark, tmp_path):
    path = tmp_path / "catalog.csv"
    path.write_text("event_name,key,value_type\ne,level,string_value\ne,level,int_value\ne,g,int_value\n")
    cat = read_param_catalog_csv(spark, str(path))
    latest = cat.groupBy("key").agg(F.max_by("value_type", "line_no").alias("slot")).collect()
    assert {r.key: r.slot for r in latest} == {"level": "int_value", "g": "int_value"}


def test_schema_mismatch_stops_the_run(spark):
    import pytest
    from pyspark.sql import types as T

    from eventwide.sources.event_log import EVENT_LOG_SCHEMA, SchemaMismatch, check_schema, require_schema

    fields = [
        T.StructField("event_timestamp", T.StringType()) if f.name == "event_timestamp" else f
        for f in EVENT_LOG_SCHEMA.fields
        if f.name != "received_at"
    ]
    wrong = T.StructType(fields + [T.StructField("extra", T.IntegerType())])
    report = check_schema(spark, {"event_log": wrong})
    bad = sorted((r.path, r.expected_type, r.found_type) for r in report.where(~F.col("ok")).collect())
    assert bad == [
        ("event_timestamp", "bigint", "string"),
        ("extra", None, "int"),
        ("received_at", "timestamp_ntz", None),
    ]
    with pytest.raises(SchemaMismatch):
        require_schema(report)
    require_schema(check_schema(spark, {"event_log": EVENT_LOG_SCHEMA}))


def test_event_filters_compare_names_exactly(spark):
    from eventwide.operators.flatten import exclude_events, filter_event, select_report_events
    from eventwide.spec import ReportSpec

    rows = log(spark, [event("a"), event("A"), event("b"), event("c")])
    assert [r.event_name for r in filter_event(rows, "a").collect()] == ["a"]
    assert sorted(r.event_name for r in exclude_events(rows, ["a", "b"]).collect()) == ["A", "c"]
    spec = LoaderSpec(reports=(ReportSpec("b"), ReportSpec("c")))
    assert sorted(r.event_name for r in select_report_events(rows, spec).collect()) == ["b", "c"]


def test_a_file_that_lacks_a_column_is_noticed_among_others(spark, tmp_path):
    from eventwide.sources.event_log import check_schema, first_fault, table_schemas

    path = str(tmp_path / "log")
    rows = log(spark, [event("a")]).coalesce(1)
    rows.write.parquet(path)
    rows.drop("user_pseudo_id").write.mode("append").parquet(path)
    rows.write.mode("append").parquet(path)
    schemas = table_schemas(spark, path)
    assert sorted(map(str, map(first_fault, schemas))) == ["None", "None", "user_pseudo_id"]
    bad = check_schema(spark, {"log": schemas}).where(~F.col("ok")).collect()
    assert [(r.path, r.found_type) for r in bad] == [("user_pseudo_id", None)]
    dated = str(tmp_path / "dated")
    rows.write.partitionBy("event_date").parquet(dated)
    assert check_schema(spark, {"log": table_schemas(spark, dated)}).where(~F.col("ok")).count() == 0
