from eventwide.operators.manifest import (
    audit_param_drift,
    catalog_conflicts,
    collect_manifest,
    column_manifest,
    select_params,
)
from eventwide.spec import LoaderSpec
from tests.rows import catalog


def columns(spark, rows, spec):
    man = collect_manifest(column_manifest(catalog(spark, rows), spec))
    return {e: [(c.column_name, c.key, c.value_type, c.column_type) for c in cols] for e, cols in man.items()}


AD_SHOW = [
    ("ad_show", "playType", "string_value"),
    ("ad_show", "play_type", "int_value"),
    ("ad_show", "adUnitId", "int_value"),
    ("ad_show", "ad_unit_id", "int_value"),
    ("ad_show", "group_id", "int_value"),
]


def test_colliding_spellings_get_suffixes_in_column_order(spark):
    spec = LoaderSpec(allowed_params=("playType", "play_type", "adUnitId", "ad_unit_id", "group_id"))
    got = columns(spark, AD_SHOW, spec)["ad_show"]
    assert [c[0] for c in got] == ["play_type_0", "play_type_1", "ad_unit_id_0", "ad_unit_id_1", "group_id"]
    assert all(c[3] == "string" for c in got)


def test_pins_go_first_in_reverse_order_for_every_event(spark):
    spec = LoaderSpec(allowed_params=("c",), pinned_params=(("a", "int_value"), ("b", "int_value")))
    got = columns(spark, [("e1", "c", "string_value"), ("e2", "z", "string_value")], spec)
    assert [c[0] for c in got["e1"]] == ["b", "a", "c"]
    assert [c[0] for c in got["e2"]] == ["b", "a"]


def test_pin_with_another_slot_keeps_both_columns(spark):
    spec = LoaderSpec(allowed_params=("g",), pinned_params=(("g", "int_value"),))
    got = columns(spark, [("e", "g", "string_value")], spec)["e"]
    assert got == [("g_0", "g", "int_value", "string"), ("g_1", "g", "string_value", "string")]


def test_pin_with_the_same_slot_replaces_the_catalog_entry(spark):
    spec = LoaderSpec(allowed_params=("x", "g"), pinned_params=(("g", "int_value"),))
    got = columns(spark, [("e", "x", "string_value"), ("e", "g", "int_value")], spec)["e"]
    assert [c[0] for c in got] == ["g", "x"]


def test_later_catalog_line_decides_the_slot_and_repeats_collapse(spark):
    rows = [("e", "level", "int_value"), ("e", "level", "string_value"), ("e", "level", "string_value")]
    got = columns(spark, rows, LoaderSpec(allowed_params=("level",)))["e"]
    assert got == [("level", "level", "string_value", "string")]
    conflicts = catalog_conflicts(catalog(spark, rows)).collect()
    assert [(r.lines, r.slots, r.chosen_slot) for r in conflicts] == [(3, 2, "string_value")]


def test_similar_names_compare_whole_names(spark):
    rows = [("e", "levelup", "string_value"), ("e", "level", "int_value"), ("e", "Level", "int_value")]
    spec = LoaderSpec(allowed_params=("levelup", "level", "Level"))
    got = [c[0] for c in columns(spark, rows, spec)["e"]]
    assert got == ["levelup", "level", "_level"]
    rows = [("e", "levelup", "string_value"), ("e", "level", "int_value"), ("e", "level", "string_value")]
    spec = LoaderSpec(allowed_params=("levelup", "level"), pinned_params=(("level", "int_value"),))
    got = [c[0] for c in columns(spark, rows, spec)["e"]]
    assert sorted(got) == ["level_0", "level_1", "levelup"]


def test_type_overrides_use_the_original_spelling(spark):
    rows = [("e", "priceCents", "int_value"), ("e", "amount", "double_value")]
    spec = LoaderSpec(allowed_params=("priceCents", "amount"), param_types=(("priceCents", "int64"), ("amount", "float64")))
    got = columns(spark, rows, spec)["e"]
    assert got == [("price_cents", "priceCents", "int_value", "bigint"), ("amount", "amount", "double_value", "double")]


def test_allow_list_beats_ignore_list_and_drift_is_exact(spark):
    rows = [("e", "a", "string_value"), ("e", "b", "string_value"), ("x", "playType", "string_value"), ("e", "pin", "int_value")]
    spec = LoaderSpec(allowed_params=("a", "play_type"), ignored_params=("a", "b"), pinned_params=(("pin", "int_value"),))
    assert [c[0] for c in columns(spark, rows, spec)["e"]] == ["pin", "a"]
    drift = sorted(r.key for r in audit_param_drift(catalog(spark, rows), spec).collect())
    assert drift == ["pin", "playType"]


def test_select_params_ranks_before_pins(spark):
    rows = [("e", "b", "string_value"), ("e", "a", "int_value"), ("e", "p", "int_value")]
    spec = LoaderSpec(allowed_params=("a", "b"), pinned_params=(("p", "int_value"),))
    got = sorted((r.key, r.allow_rank) for r in select_params(catalog(spark, rows), spec).collect())
    assert got == [("a", 0), ("b", 1)]


def test_no_allowed_keys_and_no_pins_gives_no_columns(spark):
    got = columns(spark, [("e", "k", "string_value")], LoaderSpec())
    assert got == {}
