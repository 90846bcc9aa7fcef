import os

import pytest

from eventwide.operators.manifest import collect_manifest, column_manifest
from eventwide.plans.tables import TableStore
from eventwide.spec import LoaderSpec, ReportSpec
from eventwide.streaming.counts import DailyCountsSink, DriftAlertSink, run_stream
from eventwide.streaming.loads import RawLoadSink, read_event_stream, run_raw_stream
from tests.rows import catalog, event, log, param

SPEC = LoaderSpec(
    allowed_params=("group_id",),
    ignored_params=("noise",),
    context_paths=("app_info.id", "geo.country"),
    fill_columns=("group_id", "country"),
    measure_only_columns=("user_pseudo_id",),
    reports=(ReportSpec("e"),),
)


def land(spark, folder, rows, n):
    """Write one landing file of made-up rows, named so files sort in arrival order."""
    scratch = f"{folder}-scratch-{n}"
    log(spark, rows).coalesce(1).write.parquet(scratch)
    local = scratch.removeprefix("file:")
    part = next(p for p in os.listdir(local) if p.endswith(".parquet"))
    os.makedirs(folder.removeprefix("file:"), exist_ok=True)
    target = f"{folder.removeprefix('file:')}/{n:04d}.parquet"
    os.rename(f"{local}/{part}", target)
    os.utime(target, (1_000_000 + n, 1_000_000 + n))


@pytest.fixture()
def manifest(spark):
    return collect_manifest(column_manifest(catalog(spark, [("e", "group_id", "string_value")]), SPEC))


def first_delivery():
    return [
        event("e", user="a", minute=0, params=[param("group_id", s="g1")], received_minute=1),
        event("e", user="a", minute=0, params=[param("group_id", s="g1")], received_minute=2),
        event("e", user=None, minute=3, params=[param("new_key", s="x")], received_minute=1),
    ]


def second_delivery():
    return [
        event("e", user="a", minute=0, params=[param("group_id", s="g1")], received_minute=50),
        event("e", user=None, minute=3, params=[param("new_key", s="x")], received_minute=60),
        event("e", user="b", minute=9, country="FR", params=[param("noise", i=1)], received_minute=61),
    ]


def test_stream_load_keeps_one_row_per_identity_across_a_restart(spark, manifest):
    store = TableStore.fresh(spark)
    landing, checkpoint = f"{store.location}/landing", f"{store.location}/checkpoint"
    sink = RawLoadSink(store, SPEC, manifest, ["e"], report_events=["e"])
    for n, rows in enumerate((first_delivery(), second_delivery())):
        land(spark, landing, rows, n)
        run_raw_stream(read_event_stream(spark, landing), sink, checkpoint).awaitTermination()
    stored = store.read(sink.tables["e"]).collect()
    assert sorted((r.user_pseudo_id or "") for r in stored) == ["", "a", "b"]
    report = sorted((r.country, r.group_id or "", r.e_times) for r in store.read(sink.reports["e"]).collect())
    assert report == [("FR", "", 1), ("US", "", 0), ("US", "g1", 1)]


def test_stream_counts_and_drift_count_every_delivered_row_once(spark):
    store = TableStore.fresh(spark)
    landing = f"{store.location}/landing"
    counts = DailyCountsSink(store, f"{store.location}/counts-checkpoint")
    drift = DriftAlertSink(store, f"{store.location}/drift-checkpoint", ["group_id", "noise"])
    for n, rows in enumerate((first_delivery(), second_delivery())):
        land(spark, landing, rows, n)
        for sink, ck in ((counts, "counts-checkpoint"), (drift, "drift-checkpoint")):
            run_stream(read_event_stream(spark, landing), sink, f"{store.location}/{ck}").awaitTermination()
    got = [(r.rows, r.events, r.users) for r in store.read(counts.counts_table).collect()]
    assert got == [(6, 4, 2)]
    keys = [(r.key, r.rows) for r in store.read(drift.keys_table).collect()]
    assert keys == [("new_key", 2)]
    assert store.read(drift.alerts_table).count() == 1


def test_rerun_of_a_micro_batch_changes_nothing(spark):
    store = TableStore.fresh(spark)
    sink = DailyCountsSink(store, f"{store.location}/checkpoint")
    batch = log(spark, first_delivery())
    sink(batch, 0)
    sink(batch, 0)
    assert [(r.rows, r.events, r.users) for r in store.read(sink.counts_table).collect()] == [(3, 2, 1)]


def test_user_keys_are_written_once(spark):
    store = TableStore.fresh(spark)
    sink = DailyCountsSink(store, f"{store.location}/checkpoint")
    sink(log(spark, first_delivery()), 0)
    sink(log(spark, second_delivery()), 1)
    files = [f"{d}/{f}" for d, _, names in os.walk(store.location.removeprefix("file:")) for f in names if f.endswith(".parquet")]
    holding = [f for f in files if "user_pseudo_id" in (r := spark.read.parquet(f)).columns and not r.where("user_pseudo_id = 'b'").isEmpty()]
    assert len(holding) == 1


def test_rerun_after_a_stop_between_clearing_and_inserting_restores_the_counts(spark):
    from eventwide.plans.tables import drop_dates

    store = TableStore.fresh(spark)
    sink = DailyCountsSink(store, f"{store.location}/checkpoint")
    first, second = log(spark, first_delivery()), log(spark, second_delivery())
    sink(first, 0)
    sink(second, 1)
    drop_dates(spark, sink.counts_table, ["2026-09-01"])
    sink(second, 1)
    assert [(r.rows, r.events, r.users) for r in store.read(sink.counts_table).collect()] == [(6, 4, 2)]


def test_a_stream_stops_before_it_writes_rows_of_a_faulty_file(spark, manifest):
    from pyspark.errors import StreamingQueryException

    store = TableStore.fresh(spark)
    landing = f"{store.location}/landing"
    land(spark, landing, first_delivery(), 0)
    log(spark, second_delivery()).coalesce(1).drop("user_pseudo_id").write.mode("append").parquet(landing)
    for name, sink in (
        ("raw", RawLoadSink(store, SPEC, manifest, ["e"])),
        ("counts", DailyCountsSink(store, f"{store.location}/counts")),
    ):
        with pytest.raises(StreamingQueryException, match="user_pseudo_id"):
            run_stream(read_event_stream(spark, landing), sink, f"{store.location}/{name}").awaitTermination()
    assert store.read(store.name("raw", "e")).isEmpty()
    assert store.read(store.name("counts", "daily")).isEmpty()
