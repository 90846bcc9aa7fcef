from eventwide.__main__ import available_jobs, main
from eventwide.jobs.reference_sql import load_reference_sql


def test_every_job_with_reference_sql_can_be_run_by_name():
    assert set(load_reference_sql()) <= set(available_jobs())


def test_main_writes_the_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "users")
    main(["daily_active_users", small_dir, "--output", out])
    assert spark.read.parquet(out).count() > 0
