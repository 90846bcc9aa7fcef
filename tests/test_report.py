import random

import pytest

from eventwide.operators.aggregate import plan_report
from eventwide.operators.manifest import collect_manifest, column_manifest
from eventwide.plans.raw import raw_rows
from eventwide.plans.report import report_from_flat, report_plan, report_rows
from eventwide.plans.state import build_report_with_state, update_report
from eventwide.plans.tables import TableStore
from eventwide.spec import LoaderSpec, Measure, ReportSpec
from tests.rows import catalog, event, log, param

CONTEXT = ("app_info.id", "geo.country")


def spec_for(**kw):
    base = dict(
        allowed_params=("group_id", "n", "playType", "play_type"),
        context_paths=CONTEXT,
        fill_columns=("group_id", "country"),
        measure_only_columns=("user_pseudo_id",),
    )
    base.update(kw)
    return LoaderSpec(**base)


def run(spark, rows, spec, cat_rows):
    man = collect_manifest(column_manifest(catalog(spark, cat_rows), spec))
    return report_rows(log(spark, rows), "e", spec, man["e"])


def test_null_user_group_is_kept_with_zero_count(spark):
    spec = spec_for(reports=(ReportSpec("e"),))
    out = run(spark, [event("e", user=None, params=[param("group_id", s="g")])], spec, [("e", "group_id", "string_value")])
    rows = out.collect()
    assert out.columns == ["event_date", "id", "platform", "group_id", "country", "e_times"]
    assert [(r.group_id, r.e_times) for r in rows] == [("g", 0)]


def test_cast_happens_before_distinct(spark):
    spec = spec_for(
        non_dimension_params=("n",),
        reports=(ReportSpec("e", measures=(Measure("n", "total", "sum", True, "int64"),)),),
    )
    rows = [event("e", minute=i, params=[param("n", s=v)]) for i, v in enumerate(["1", "01", "2"])]
    out = run(spark, rows, spec, [("e", "n", "string_value")]).collect()
    assert [r.total for r in out] == [3]


def test_exclusion_misses_suffixed_columns(spark):
    spec = spec_for(reports=(ReportSpec("e", pop=("playType",)),))
    plan = plan_report("e", ["play_type_0", "play_type_1"], spec)
    assert "play_type_0" in plan.dimensions and "play_type_1" in plan.dimensions


def test_measure_named_like_a_dimension_is_rejected():
    spec = spec_for(reports=(ReportSpec("e", measures=(Measure("n", "country", "max"),)),))
    with pytest.raises(ValueError, match="sharing a name"):
        plan_report("e", ["n"], spec)


def test_report_without_parameters_uses_base_fields(spark):
    spec = spec_for(allowed_params=(), reports=(ReportSpec("e"),), fill_columns=("country",))
    plan = plan_report("e", [], spec)
    assert plan.dimensions == ("event_date", "id", "platform", "country")


def test_measures_and_fill_together(spark):
    spec = spec_for(
        non_dimension_params=("n",),
        reports=(ReportSpec("e", measures=(Measure("n", "n_sum", "sum", False, "int64"), Measure("user_pseudo_id", "users", "count", True))),),
    )
    rows = [
        event("e", minute=0, user="a", country=None, params=[param("n", s="5")]),
        event("e", minute=1, user="a", country="FR", params=[param("n", s="7"), param("group_id", s="g1")]),
        event("e", minute=2, user="b", country="DE", params=[param("n", s="1")]),
    ]
    cat = [("e", "n", "string_value"), ("e", "group_id", "string_value")]
    got = sorted((r.group_id or "", r.country, r.e_times, r.n_sum, r.users) for r in run(spark, rows, spec, cat).collect())
    assert got == [("", "DE", 1, 1, 1), ("g1", "FR", 2, 12, 1)]


def test_one_file_with_a_renamed_column_stops_a_report(spark, small_dir, tmp_path):
    from eventwide.jobs.reports import build_report_purchase
    from eventwide.sources.event_log import SchemaMismatch

    for name in ("param_catalog", "loader_spec", "report_measures"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    log = spark.read.parquet(f"{small_dir}/event_log.parquet")
    log.write.parquet(f"{tmp_path}/event_log.parquet")
    log.limit(5).withColumnRenamed("user_pseudo_id", "user_id").write.mode("append").parquet(f"{tmp_path}/event_log.parquet")
    with pytest.raises(SchemaMismatch, match="user_id"):
        build_report_purchase(spark, str(tmp_path))


def test_measures_read_the_filled_values(spark):
    measures = (
        Measure("country", "known", "count"),
        Measure("country", "countries", "count", True),
        Measure("n", "n_sum", "sum", False, "int64"),
        Measure("n", "n_avg", "avg", False, "int64"),
    )
    spec = spec_for(
        fill_columns=("country", "n"),
        measure_only_columns=("user_pseudo_id", "country", "n"),
        reports=(ReportSpec("e", measures=measures),),
    )
    rows = [
        event("e", minute=i, user="a", country=c, params=[param("n", s=n)])
        for i, (c, n) in enumerate([(None, "4"), ("FR", "5"), ("DE", "6")])
    ]
    got = run(spark, rows, spec, [("e", "n", "string_value")]).collect()
    assert [(r.e_times, r.known, r.countries, r.n_sum, r.n_avg) for r in got] == [(3, 3, 1, 12, 4.0)]


def test_reports_updated_from_state_equal_those_built_anew(spark):
    measures = (
        Measure("amount", "total", "sum"), Measure("amount", "mean", "avg"), Measure("amount", "most", "max"),
        Measure("user_pseudo_id", "users", "count", True), Measure("user_pseudo_id", "about", "approx_count_distinct"),
        Measure("country", "countries", "count", True), Measure("country", "known", "count"),
    )
    spec = LoaderSpec(
        allowed_params=("group", "amount", "kind"), context_paths=("app_info.id", "geo.country"), fill_columns=("group", "country"),
        param_types=(("amount", "int64"),), non_dimension_params=("amount",), measure_only_columns=("user_pseudo_id",),
        reports=(ReportSpec("e", measures=measures),),
    )
    listed = [("e", "group", "string_value"), ("e", "amount", "int_value"), ("e", "kind", "string_value")]
    columns = collect_manifest(column_manifest(catalog(spark, listed), spec))["e"]
    plan, chance = report_plan("e", spec, columns), random.Random(2)

    def delivery(days, n):
        rows = [
            event(
                "e", day=chance.choice(days), minute=chance.randrange(600), user=chance.choice(["a", "b", "c", None]),
                country=chance.choice(["FR", "DE", None]),
                params=[param("group", s=chance.choice(["g", "h", None])), param("amount", i=chance.randrange(9)), param("kind", s=chance.choice("xy"))],
            )
            for _ in range(n)
        ]
        return raw_rows(log(spark, rows), "e", spec, columns)

    store, rows = TableStore.fresh(spark), delivery([1, 2], 40)
    table = build_report_with_state(store, rows, plan)
    for name, days in (("second", [2, 3]), ("third", [1, 3]), ("third", None)):
        if days:
            new = delivery(days, 12)
            rows = rows.union(new)
        update_report(store, new, plan, name)
        want = report_from_flat(rows, plan)
        assert sorted(map(repr, store.read(table, plan.output_columns).collect())) == sorted(map(repr, want.select(*plan.output_columns).collect()))
