"""Loading a folder of delivered files. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from eventwide.operators.manifest import collect_manifest, column_manifest
from eventwide.plans import landing
from eventwide.plans.tables import TableStore
from eventwide.spec import LoaderSpec
from tests.rows import catalog, event, log

SPEC = LoaderSpec(allowed_params=("level",), context_paths=("app_info.id",))
EVENTS = ["a", "b"]


def test_faulty_files_wait_and_a_stopped_run_is_taken_up_again(spark, tmp_path, monkeypatch):
    manifest = collect_manifest(column_manifest(catalog(spark, [(e, "level", "int_value") for e in EVENTS]), SPEC))
    store, folder = TableStore.fresh(spark), str(tmp_path / "landing")

    def deliver(part, rows):
        rows.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={part}")

    def load():
        found = landing.load_landing_folder(store, folder, SPEC, manifest, EVENTS)
        return sorted(tuple(r) for r in found.select("run", F.regexp_extract("path", "part=([a-z]+)", 1), "problem", "rows", "inserted").collect())

    def stored():
        return sorted((e, str(r.user_pseudo_id), r.event_timestamp) for e in EVENTS for r in store.read(store.name("raw", e)).collect())

    first = log(spark, [event("a", micros=1), event("b", micros=2, user=None), event("c", micros=3)])
    second = log(spark, [event("a", micros=1), event("a", micros=4), event("b", micros=2, user=None)])
    deliver("x", first)
    deliver("y", second.drop("platform"))

    # The first run stops when one event's rows are stored but not yet finished.
    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(landing, "finish_load", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            load()
    deliver("z", second)
    assert [r[:4] for r in load()] == [(1, "x", None, 3), (1, "y", "platform", 3)]
    assert stored() == [("a", "U1", 1), ("b", "None", 2)]
    assert load() == [(2, "z", None, 3, 2)]
    deliver("y", second)
    # Only the row without a user is new again, since NULL equals nothing.
    assert load() == [(3, "y", None, 3, 1)]
    assert load() == []
    assert stored() == [("a", "U1", 1), ("a", "U1", 4), ("b", "None", 2), ("b", "None", 2), ("b", "None", 2)]
