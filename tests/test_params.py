import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from eventwide.functions.params import extract_param, param_column, snake_case, snake_case_col
from tests.rows import event, log, param


def test_snake_case_rule():
    assert snake_case("adUnitId") == "ad_unit_id"
    assert snake_case("Level") == "_level"
    assert snake_case("adID") == "ad_i_d"
    assert snake_case("player's_choice") == "player's_choice"
    assert snake_case("ギフトName1") == "ギフト_name1"


def test_snake_case_expression_matches_python(spark):
    keys = ["adUnitId", "Level", "adID", "player's_choice", "ギフトName1", "a B", "x"]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = {r.key: r.c for r in df.select("key", snake_case_col(F.col("key")).alias("c")).collect()}
    assert got == {k: snake_case(k) for k in keys}


def test_missing_empty_null_bags_and_wrong_slot_give_null(spark):
    rows = log(
        spark,
        [
            event(params=[param("other", i=1)]),
            event(params=[]),
            event(params=None),
            event(params=[param("group_id", s="7")]),
            event(params=[param("group_id", i=7)]),
            event(params=[param("group_id")]),
        ],
    )
    got = [r.g for r in rows.select(extract_param("group_id", "int_value").alias("g")).collect()]
    assert got == [None, None, None, None, 7, None]


def test_repeated_selected_key_fails_but_other_repeats_do_not(spark):
    rows = log(spark, [event(params=[param("group_id", i=1), param("group_id", i=2), param("x", i=1), param("x", i=1)])])
    assert rows.select(extract_param("x", "int_value")).count() == 1
    with pytest.raises(PySparkException):
        rows.select(extract_param("group_id", "int_value")).collect()


def test_bad_cast_fails_and_good_cast_converts(spark):
    good = log(spark, [event(params=[param("n", s=" 12")])])
    assert good.select(param_column("n", "string_value", "bigint", "n")).first().n == 12
    bad = log(spark, [event(params=[param("n", s="x")])])
    with pytest.raises(PySparkException):
        bad.select(param_column("n", "string_value", "bigint", "n")).collect()


def test_integer_as_text_and_quote_in_key(spark):
    rows = log(spark, [event(params=[param("it's", i=5)])])
    assert rows.select(param_column("it's", "int_value", "string", "c")).first().c == "5"


def test_flatten_fails_on_a_repeated_selected_key_only(spark):
    from eventwide.operators.flatten import flatten_rows
    from eventwide.operators.manifest import ParamColumn
    from eventwide.spec import LoaderSpec

    spec = LoaderSpec(leading_columns=("event_timestamp",))
    cols = [ParamColumn(0, "g", "int_value", "g", "bigint"), ParamColumn(1, "s", "string_value", "s", "string")]
    fine = log(spark, [event(params=[param("g", i=1), param("x", i=1), param("x", i=2), param("s", s="a")]), event(params=None)])
    assert [(r.g, r.s) for r in flatten_rows(fine, spec, cols).collect()] == [(1, "a"), (None, None)]
    twice = log(spark, [event(params=[param("g", i=1), param("g", i=1)])])
    with pytest.raises(PySparkException, match="more than once"):
        flatten_rows(twice, spec, cols).collect()


def test_event_log_reader_handles_a_date_partitioned_folder(spark, tmp_path):
    from eventwide.sources.event_log import EVENT_LOG_SCHEMA, read_event_log

    rows = log(spark, [event(day=1), event(day=2), event(day=2, params=None)])
    rows.write.partitionBy("event_date").parquet(str(tmp_path / "export"))
    back = read_event_log(spark, str(tmp_path / "export"))
    assert back.schema == EVENT_LOG_SCHEMA
    assert sorted(r.event_date.day for r in back.collect()) == [1, 2, 2]
    assert back.where("event_date = DATE'2026-09-02'").count() == 2
