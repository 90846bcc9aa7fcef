"""Erasing a user and widening raw tables, held against tables built afresh. All rows are made up here."""

import glob
import os
from dataclasses import replace

from eventwide.jobs.upkeep import keep_user_erased
from eventwide.operators.manifest import collect_manifest, column_manifest
from eventwide.plans import tables
from eventwide.plans.erase import erase_user
from eventwide.plans.raw import begin_load, build_raw_table, load_raw_incremental, new_raw_rows, raw_rows
from eventwide.plans.report import build_report
from eventwide.plans.tables import TableStore
from eventwide.plans.widen import widen_raw_table
from eventwide.session import shared_dir
from eventwide.spec import LoaderSpec, Measure, ReportSpec
from tests.rows import catalog, event, log, param

SPEC = LoaderSpec(
    allowed_params=("groupId", "amount"),
    context_paths=("app_info.id", "geo.country"),
    fill_columns=("country",),
    excluded_events=("level_up",),
    reports=tuple(ReportSpec(e, measures=(Measure("country", "countries", "count", True),)) for e in ("purchase", "level_up")),
)
CATALOG = [
    (e, k, s)
    for e in ("purchase", "level_up")
    for k, s in (("groupId", "int_value"), ("amount", "double_value"), ("group_id", "string_value"), ("coupon", "string_value"))
]


def rows_of(df):
    return sorted(map(repr, df.select(sorted(df.columns)).collect()))


def made_up_log(spark):
    rows = []
    for name in ("purchase", "level_up"):
        for day in (1, 2, 3):
            for minute, user in enumerate(["U1", "U2", None] if day < 3 else ["U2"]):
                bag = [param("groupId", i=day), param("group_id", s=f"g{minute}")]
                rows.append(event(name, day=day, minute=minute, user=user, params=bag))
        rows.append(event(name, day=4, user="U1", params=None))
        # Equal but for a key that no column reads yet, once even in that.
        rows += [event(name, day=2, minute=9, params=[param("coupon", s=c)]) for c in ("a", "b", "b", None)]
    return log(spark, rows)


def test_erased_tables_equal_those_built_without_the_user(spark):
    events = made_up_log(spark)
    manifest = collect_manifest(column_manifest(catalog(spark, CATALOG), SPEC))

    def build(rows):
        store = TableStore.fresh(spark, "erase-test")
        build_raw_table(store, rows, "purchase", SPEC, manifest["purchase"])
        for name in manifest:
            build_report(store, rows, name, SPEC, manifest[name])
        return store

    store, want = build(events), build(events.where("user_pseudo_id is null or user_pseudo_id <> 'U1'"))
    changes = {(r.event_name, r.layer): tuple(r)[2:] for r in erase_user(store, "U1", events, SPEC, manifest).collect()}
    assert changes["purchase", "raw"] == (12, 5, 10, 3)
    assert changes["purchase", "report"][2:] == changes["level_up", "report"][2:] == (10, 3)
    names = [("raw", "purchase"), ("report", "purchase"), ("report", "level_up")]
    for layer, name in names:
        assert rows_of(store.read(store.name(layer, name))) == rows_of(want.read(want.name(layer, name)))
    # No file that is still in the table's folder has the user's rows.
    assert spark.read.parquet(f"{store.location}/raw_purchase").where("user_pseudo_id = 'U1'").isEmpty()
    again = erase_user(store, "U1", events, SPEC, manifest).collect()
    assert all(r.rows_before == r.rows_after and r.events_before == r.events_after for r in again)


def test_an_erased_user_stays_out_of_every_file_and_later_load(spark):
    events = made_up_log(spark)
    columns = collect_manifest(column_manifest(catalog(spark, CATALOG), SPEC))["purchase"]
    store = TableStore.fresh(spark, "erase-test")
    table = build_raw_table(store, events.where("event_date <> '2026-09-02'"), "purchase", SPEC, columns)
    # A load that stopped before it added anything still holds the user's rows.
    fresh = new_raw_rows(store, table, events, "purchase", SPEC, columns)
    begin_load(store, table, "purchase", "day 2", fresh, raw_rows(events, "purchase", SPEC, columns))
    erase_user(store, "U1", events, SPEC, {"purchase": columns})

    for delivery in ("day 2", "day 3"):
        load_raw_incremental(store, table, events, "purchase", SPEC, columns, True, delivery_id=delivery)
        assert store.read(table).where("user_pseudo_id = 'U1'").isEmpty()
    files = [os.path.join(d, f) for d, _, names in os.walk(store.location.removeprefix("file:")) for f in names if f.endswith(".parquet")]
    holding = [f for f in files if "user_pseudo_id" in (r := spark.read.parquet(f)).columns and not r.where("user_pseudo_id = 'U1'").isEmpty()]
    assert {os.path.basename(os.path.dirname(f)) for f in holding} == {"audit_erased_users"}
    assert store.read(table).where("user_pseudo_id = 'U2'").count() == events.where("event_name = 'purchase' and user_pseudo_id = 'U2'").count()


def test_erasing_deals_no_stored_raw_row_anew(spark, monkeypatch):
    events = made_up_log(spark)
    columns = collect_manifest(column_manifest(catalog(spark, CATALOG), SPEC))["purchase"]
    store = TableStore.fresh(spark, "erase-test")
    table = build_raw_table(store, events, "purchase", SPEC, columns)
    dealt = []
    monkeypatch.setattr(tables, "clustered", lambda df, *by: dealt.append(df) or df)
    erase_user(store, "U1", events, SPEC, {"purchase": columns})
    assert dealt == []
    for file in store.read(table).inputFiles():
        users = [r.user_pseudo_id or "" for r in spark.read.parquet(file).collect()]
        assert users == sorted(users)


def test_a_redelivery_stages_the_log_only_for_events_without_a_raw_table(spark, small_dir):
    before = set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/erased-*"))
    rows = keep_user_erased(spark, small_dir).collect()
    assert all(r.rows_redelivered == r.rows_erased for r in rows)
    (folder,) = set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/erased-*")) - before
    with_raw = {r.event_name for r in rows if r.layer == "raw"}
    staged = {os.path.basename(f).split("=")[1] for f in glob.glob(f"{folder}/staged_log_2/event_name=*")}
    assert with_raw and not staged & with_raw


def test_widened_table_equals_one_built_afresh(spark):
    events = made_up_log(spark)
    wide = replace(SPEC, allowed_params=(*SPEC.allowed_params, "group_id", "coupon"))
    old, new = (collect_manifest(column_manifest(catalog(spark, CATALOG), s))["purchase"] for s in (SPEC, wide))
    # The new key's column collides with an old one, which changes its name.
    assert [c.column_name for c in old] == ["group_id", "amount"]
    assert [c.column_name for c in new] == ["group_id_0", "amount", "group_id_1", "coupon"]
    store, want = TableStore.fresh(spark, "widen-test"), TableStore.fresh(spark, "widen-test")
    table = build_raw_table(store, events, "purchase", SPEC, old)
    assert widen_raw_table(store, events, "purchase", wide, old, new)
    built = want.read(build_raw_table(want, events, "purchase", wide, new))
    assert store.read(table).columns == built.columns
    assert rows_of(store.read(table)) == rows_of(built)
    assert built.count() == 12
    assert not widen_raw_table(store, events, "purchase", wide, new, new)


def test_rows_that_the_log_lost_stay_without_new_values(spark):
    events = made_up_log(spark)
    wide = replace(SPEC, allowed_params=(*SPEC.allowed_params, "coupon"))
    old, new = (collect_manifest(column_manifest(catalog(spark, CATALOG), s))["purchase"] for s in (SPEC, wide))
    store = TableStore.fresh(spark, "widen-test")
    table = build_raw_table(store, events, "purchase", SPEC, old)
    widen_raw_table(store, events.where("event_date <> '2026-09-02'"), "purchase", wide, old, new)
    assert store.read(table).count() == 12
    assert store.read(table).where("coupon is not null").isEmpty()
