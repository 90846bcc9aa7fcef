"""Loads and reports move no more rows than they have to."""

from eventwide.plans.fanout import stage_by_event
from eventwide.plans.raw import build_raw_table, load_raw_incremental
from eventwide.plans.report import report_rows
from eventwide.plans.tables import TableStore
from eventwide.spec import LoaderSpec, ReportSpec
from tests import rows

SPEC = LoaderSpec(context_paths=("app_info.id", "geo.country"), fill_columns=("country",), reports=(ReportSpec("purchase"),))


def test_staging_keeps_rows_where_they_are_read(spark):
    made = [rows.event(name, day=d, user=f"U{d}") for d in range(1, 25) for name in ("purchase", "level_up")]
    staged = stage_by_event(TableStore.fresh(spark, "staging"), rows.log(spark, made).coalesce(1), ["purchase", "level_up"])
    users = [r.user_pseudo_id for r in staged.where("event_name = 'purchase'").collect()]
    assert users == [f"U{d}" for d in range(1, 25)]


def test_a_counted_load_writes_new_rows_once(spark, monkeypatch):
    store = TableStore.fresh(spark, "counted")
    table = build_raw_table(store, rows.log(spark, [rows.event(day=1)]), "purchase", SPEC, [])
    monkeypatch.delattr(TableStore, "kept")
    delivery = rows.log(spark, [rows.event(day=1), rows.event(day=1, minute=5), rows.event(day=3), rows.event(day=3)])
    loaded = load_raw_incremental(store, table, delivery, "purchase", SPEC, [], count=True)
    assert (loaded.rows_before, loaded.rows_inserted, loaded.dates) == (1, 3, ("2026-09-01", "2026-09-03"))


def test_first_values_need_no_join(spark):
    log = rows.log(spark, [rows.event(country=None), rows.event(country="FR", minute=2), rows.event(country="US", minute=1)])
    report = report_rows(log, "purchase", SPEC, [])
    assert "Join" not in report._jdf.queryExecution().optimizedPlan().toString()
    assert report.count() == 1
