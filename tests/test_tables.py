import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eventwide.operators.manifest import collect_manifest, column_manifest
from eventwide.plans.compact import compact_table
from eventwide.plans.deliveries import load_delivery
from eventwide.plans.fanout import fan_out_events, stage_by_event
from eventwide.plans.raw import begin_load, build_raw_table, load_raw_incremental, new_raw_rows, raw_rows
from eventwide.plans.report import build_report, refresh_report
from eventwide.plans.tables import TableStore, append_by_name, drop_dates, publish_dates, replace_dates_at_once, write_dates
from eventwide.spec import LoaderSpec, ReportSpec
from tests.rows import catalog, event, log, param

SPEC = LoaderSpec(
    allowed_params=("group_id",),
    context_paths=("app_info.id", "geo.country"),
    fill_columns=("group_id", "country"),
    measure_only_columns=("user_pseudo_id",),
    reports=(ReportSpec("e"),),
)


@pytest.fixture()
def cols(spark):
    return collect_manifest(column_manifest(catalog(spark, [("e", "group_id", "string_value")]), SPEC))["e"]


def keyed(**kw):
    return event("e", params=[param("group_id", s="g")], **kw)


def test_build_fails_when_the_table_exists(spark, cols):
    store = TableStore.fresh(spark)
    rows = log(spark, [keyed()])
    build_raw_table(store, rows, "e", SPEC, cols)
    with pytest.raises(AnalysisException):
        build_raw_table(store, rows, "e", SPEC, cols)


def test_rerun_inserts_null_identity_rows_again_unless_null_safe(spark, cols):
    target = log(spark, [keyed(user="U1", micros=1), keyed(user=None, micros=2)])
    for null_safe, expected in ((False, 3), (True, 2)):
        store = TableStore.fresh(spark)
        table = build_raw_table(store, target, "e", SPEC, cols)
        load_raw_incremental(store, table, target, "e", SPEC, cols, null_safe=null_safe)
        assert store.read(table).count() == expected


def test_new_duplicates_in_a_delivery_are_all_inserted_and_counted(spark, cols):
    store = TableStore.fresh(spark)
    table = build_raw_table(store, log(spark, [keyed(micros=1)]), "e", SPEC, cols)
    batch = log(spark, [keyed(micros=1), keyed(micros=5), keyed(micros=5)])
    result = load_raw_incremental(store, table, batch, "e", SPEC, cols, count=True)
    assert (result.rows_before, result.rows_inserted, result.rows_after) == (1, 2, 3)
    assert store.read(table).count() == 3


def test_loaded_columns_match_by_name_and_rows_keep_their_dates(spark, cols):
    store = TableStore.fresh(spark)
    table = build_raw_table(store, log(spark, [keyed(day=1, micros=1)]), "e", SPEC, cols)
    load_raw_incremental(store, table, log(spark, [keyed(day=2, micros=9)]), "e", SPEC, cols)
    got = sorted((r.event_date.day, r.group_id) for r in store.read(table).collect())
    assert got == [(1, "g"), (2, "g")]


def test_refresh_clears_a_date_that_no_longer_has_events(spark, cols):
    store = TableStore.fresh(spark)
    before = log(spark, [keyed(day=1), keyed(day=2)])
    table = build_report(store, before, "e", SPEC, cols)
    after = log(spark, [keyed(day=1, country="FR")])
    for _ in range(2):
        refresh_report(store, table, after, "e", SPEC, cols, ["2026-09-02", "2026-09-01"])
        got = sorted((r.event_date.day, r.country, r.e_times) for r in store.read(table).collect())
        assert got == [(1, "FR", 1)]


def test_refresh_leaves_other_dates_unchanged(spark, cols):
    store = TableStore.fresh(spark)
    table = build_report(store, log(spark, [keyed(day=1), keyed(day=2)]), "e", SPEC, cols)
    refresh_report(store, table, log(spark, [keyed(day=2, country="DE")]), "e", SPEC, cols, ["2026-09-02"])
    got = sorted((r.event_date.day, r.country) for r in store.read(table).collect())
    assert got == [(1, "US"), (2, "DE")]


def test_fan_out_fails_before_writing_on_a_measure_named_like_a_dimension(spark, cols):
    from eventwide.spec import Measure

    spec = LoaderSpec(
        allowed_params=SPEC.allowed_params,
        context_paths=SPEC.context_paths,
        fill_columns=SPEC.fill_columns,
        measure_only_columns=SPEC.measure_only_columns,
        reports=(ReportSpec("e", measures=(Measure("group_id", "country", "max"),)),),
    )
    store = TableStore.fresh(spark)
    rows = log(spark, [keyed()])
    with pytest.raises(ValueError, match="sharing a name"):
        fan_out_events(store, rows, spec, {"e": cols}, rows.select("event_name"))
    assert not os.path.exists(f"{store.location.removeprefix('file:')}/staged_log")
    assert spark.catalog.listTables(store.database) == []


@pytest.mark.parametrize("null_safe", [False, True])
def test_a_load_that_stopped_halfway_adds_only_what_is_missing(spark, cols, null_safe):
    first = log(spark, [keyed(micros=1), keyed(user=None, micros=2), keyed(user=None, micros=2)])
    batch = log(
        spark,
        [keyed(micros=1), keyed(micros=5), keyed(micros=5), keyed(day=3, micros=6)]
        + [keyed(user=None, micros=m) for m in (2, 2, 7, 7, 7)],
    )

    def stored(store):
        return sorted((str(r.user_pseudo_id), r.event_timestamp) for r in store.read(store.name("raw", "e")).collect())

    def load(store, **options):
        return load_raw_incremental(store, store.name("raw", "e"), batch, "e", SPEC, cols, null_safe, count=True, **options)

    undisturbed = TableStore.fresh(spark)
    build_raw_table(undisturbed, first, "e", SPEC, cols)
    load(undisturbed)
    want = stored(undisturbed)
    new = len(want) - 3
    for stop in range(new + 1):
        store = TableStore.fresh(spark)
        table = build_raw_table(store, first, "e", SPEC, cols)
        fresh = new_raw_rows(store, table, batch, "e", SPEC, cols, null_safe)
        kept = begin_load(store, table, "e", "day 2", fresh, raw_rows(batch, "e", SPEC, cols))
        rows = [r for r in spark.table(kept).orderBy("event_timestamp", "user_pseudo_id").collect() if not r["__stored"]]
        append_by_name(spark.createDataFrame(rows[:stop], spark.table(kept).schema).drop("__stored"), table)
        assert load(store, delivery_id="day 2").rows_inserted == new - stop
        assert stored(store) == want
        assert load(store, delivery_id="day 2").rows_inserted == 0
        assert stored(store) == want
        assert [t.name for t in spark.catalog.listTables(store.database)] == ["raw_e"]


def test_a_load_within_dates_reads_only_the_dates_of_the_delivery(spark, cols):
    store = TableStore.fresh(spark)
    table = build_raw_table(store, log(spark, [keyed(day=d, micros=d) for d in (1, 2, 3)]), "e", SPEC, cols)
    batch = log(spark, [keyed(day=2, micros=2), keyed(day=2, micros=9)])
    fresh = new_raw_rows(store, table, batch, "e", SPEC, cols, same_date_identity=True)
    assert [r.event_timestamp for r in fresh.collect()] == [9]
    scans = [x for x in fresh._jdf.queryExecution().executedPlan().toString().splitlines() if "PartitionFilters" in x]
    assert any("2026-09-02" in x.split("PartitionFilters")[1].split("]")[0] for x in scans)


def test_files_of_a_large_date_follow_each_other_in_clustering_order(spark, cols):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store = TableStore.fresh(spark)
        rows = log(spark, [keyed(user=f"U{i % 50:02}", micros=i) for i in range(400)])
        table = build_raw_table(store, rows, "e", SPEC, cols)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = store.read(table).groupBy(F.input_file_name().alias("f")).agg(
        F.min("user_pseudo_id").alias("first"), F.max("user_pseudo_id").alias("last")
    )
    spans = sorted((r.first, r.last) for r in files.collect())
    assert len(spans) > 2
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_any_event_name_and_key_gets_tables_that_can_be_loaded(spark):
    names = ["level-up", "Open", "open"]
    spec = LoaderSpec(
        allowed_params=("ad.unit",),
        context_paths=("app_info.id", "geo.country"),
        fill_columns=("country",),
        measure_only_columns=("user_pseudo_id",),
        reports=tuple(ReportSpec(n) for n in names),
    )
    listed = catalog(spark, [(n, "ad.unit", "string_value") for n in names])
    manifest = collect_manifest(column_manifest(listed, spec))
    rows = log(spark, [event(n, params=[param("ad.unit", s=n)]) for n in names])
    store = TableStore.fresh(spark)
    made = fan_out_events(store, rows, spec, manifest, rows.select("event_name"))
    assert sorted(map(tuple, made.collect())) == sorted((n, layer, 1) for n in names for layer in ("raw", "report"))
    more = log(spark, [event(n, day=2, country="FR", params=[param("ad.unit", s="x")]) for n in names])
    results = load_delivery(store, more, spec, manifest, names)
    assert {n: (r.rows_inserted, r.dates) for n, r in results.items()} == {n: (1, ("2026-09-02",)) for n in names}
    for n in names:
        got = store.read(store.name("report", n)).collect()
        assert sorted((r.event_date.day, r["ad.unit"], r.country, r[f"{n}_times"]) for r in got) == [
            (1, n, "US", 1),
            (2, "x", "FR", 1),
        ]


def test_a_large_date_is_staged_in_several_files(spark):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    try:
        rows = log(spark, [event("e", minute=i % 600, user=f"user {i}") for i in range(2000)]).repartition(8)
        staged = stage_by_event(TableStore.fresh(spark), rows, ["e"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert staged.count() == 2000
    assert staged.select(F.input_file_name()).distinct().count() > 1


def test_readers_find_dates_wholly_old_or_new(spark, cols):
    store = TableStore.fresh(spark)
    rows = raw_rows(log(spark, [keyed(day=d, micros=d) for d in (1, 2, 3)]), "e", SPEC, cols)
    table = build_raw_table(store, log(spark, [keyed(day=d, micros=10 * d) for d in (1, 2)]), "e", SPEC, cols)

    def stamps(df):
        return sorted(r.event_timestamp for r in df.collect())

    # Date 1 gets new rows, 2 none, and 3 is new.
    new = write_dates(store, rows.where("event_date <> '2026-09-02'"), table, ["2026-09-01", "2026-09-02", "2026-09-03"])
    assert stamps(store.read(table)) == [10, 20]
    begun = spark.read.parquet(*store.read(table).inputFiles())
    publish_dates(store, new)
    assert stamps(begun) == [10, 20]
    assert stamps(store.read(table)) == [1, 3]
    # Later changes of any kind find the published dates, and the next one removes what was replaced.
    append_by_name(rows.where("event_date = '2026-09-01'").withColumn("event_timestamp", F.lit(7)), table)
    assert stamps(store.read(table)) == [1, 3, 7]
    old = begun.inputFiles()
    assert all(os.path.exists(f.removeprefix("file://")) for f in old)
    replace_dates_at_once(store, store.read(table).where("event_timestamp <> 7"), table, ["2026-09-01"], keep_old=False)
    assert stamps(store.read(table)) == [1, 3]
    left = [f for _, _, files in os.walk(f"{store.location.removeprefix('file:')}/raw_e") for f in files if f.endswith(".parquet")]
    assert len(left) == len(store.read(table).inputFiles())
    drop_dates(spark, table, ["2026-09-01", "2026-09-03"])
    assert stamps(store.read(table)) == []


def test_small_files_of_a_date_are_merged_in_clustering_order(spark, cols):
    store = TableStore.fresh(spark)
    batches = [[keyed(day=1 + i % 2, user=None if i % 17 == 0 else f"U{i % 13:02}", micros=i % 40) for i in range(n, 300, 4)] for n in range(4)]
    table = build_raw_table(store, log(spark, batches[0] + [keyed(day=3)]), "e", SPEC, cols)
    for batch in batches[1:]:
        append_by_name(raw_rows(log(spark, batch), "e", SPEC, cols), table, ("user_pseudo_id",))
    before = sorted(map(repr, store.read(table).collect()))
    assert compact_table(store, table, ("user_pseudo_id",), ("event_timestamp",), 40) == ["2026-09-01", "2026-09-02"]
    assert sorted(map(repr, store.read(table).collect())) == before
    files = store.read(table).where("event_date < '2026-09-03'").select("*", "_metadata.file_path", "_metadata.row_index").collect()
    for day in (1, 2):
        found = {}
        for r in sorted((r for r in files if r.event_date.day == day), key=lambda r: r.row_index):
            found.setdefault(r.file_path, []).append(r.user_pseudo_id or "")
        assert sorted(map(len, found.values())) == [30, 40, 40, 40]
        users = [u for file in sorted(found.values(), key=lambda f: (f[0], f[-1])) for u in file]
        assert users == sorted(users)
    assert compact_table(store, table, ("user_pseudo_id",), ("event_timestamp",), 40) == []


def test_staged_logs_and_new_tables_are_compressed_well(spark, cols):
    store = TableStore.fresh(spark)
    staged = stage_by_event(store, log(spark, [event("e", minute=i) for i in range(3)]), ["e"])
    table = build_raw_table(store, staged, "e", SPEC, cols)
    append_by_name(raw_rows(log(spark, [event("e", day=2)]), "e", SPEC, cols), table)
    files = [*staged.inputFiles(), *store.read(table).inputFiles()]
    codecs = {pq.ParquetFile(f.removeprefix("file://")).metadata.row_group(0).column(0).compression for f in files}
    assert len(files) > 2 and codecs == {"ZSTD"}
