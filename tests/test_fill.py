from eventwide.operators.fill import fill_by_prefix, fill_first_value

DDL = "user_pseudo_id string, id string, platform string, event_date date, ts timestamp_ntz, c string"


def day(spark, rows):
    import datetime as dt

    base = dt.datetime(2026, 9, 1, 10, 0)
    return spark.createDataFrame(
        [(u, "app", "IOS", base.date(), base + dt.timedelta(minutes=m), c) for u, m, c in rows], DDL
    )


def filled(df):
    return [r.c for r in fill_first_value(df, ["c"]).orderBy("user_pseudo_id", "ts").collect()]


def test_first_known_value_overwrites_later_values(spark):
    assert filled(day(spark, [("u", 0, None), ("u", 1, "A"), ("u", 2, "B")])) == ["A", "A", "A"]


def test_nothing_to_fill_from_stays_null(spark):
    assert filled(day(spark, [("u", 0, None), ("u", 1, None)])) == [None, None]


def test_tied_timestamps_take_the_smallest_value(spark):
    assert filled(day(spark, [("u", 0, "B"), ("u", 0, "A"), ("u", 5, "C")])) == ["A", "A", "A"]


def test_null_users_of_one_app_platform_and_day_share_a_group(spark):
    got = fill_first_value(day(spark, [(None, 3, "X"), (None, 1, "Y"), ("u", 0, "Z")]), ["c"]).collect()
    assert sorted((r.user_pseudo_id or "", r.c) for r in got) == [("", "Y"), ("", "Y"), ("u", "Z")]


def test_rows_and_column_order_are_kept(spark):
    df = day(spark, [("u", i, str(i)) for i in range(5)])
    out = fill_first_value(df, ["c"])
    assert out.columns == df.columns
    assert out.count() == 5


def test_prefix_fill_matches_every_column_once():
    filled_cols, rest = fill_by_prefix(["session_id", "play_type_0", "play_type_1", "level"], ["play_type", "country"])
    assert filled_cols == ["play_type_0", "play_type_1", "country"]
    assert rest == ["session_id", "level"]


def test_exact_and_longer_prefix_matches_are_all_filled():
    filled_cols, rest = fill_by_prefix(["group_id", "x", "group_id_extra"], ["group_id"])
    assert filled_cols == ["group_id", "group_id_extra"]
    assert rest == ["x"]
