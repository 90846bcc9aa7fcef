"""Run one job from the command line: ``python -m eventwide JOB DATA_DIR``, or on a cluster

    zip -r eventwide.zip eventwide
    spark-submit --py-files eventwide.zip --conf spark.checkpoint.dir=/shared/eventwide \\
        eventwide/__main__.py build_report_purchase /data/export --output /shared/out/report

``load_tables`` adds a delivery to the tables of a database, which the session's catalog must keep
from one run to the next (a Hive metastore, for example):

    spark-submit ... eventwide/__main__.py load_tables /data/today --database events --location /shared/events

Without ``--output`` the first rows of the result are printed. Settings such as the master,
shuffle partitions and the shared folder come from the Spark configuration.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from eventwide.jobs import catalog, deliveries, profiles, quality, raw, reports, upkeep
from eventwide.plans.tables import TableStore


def available_jobs() -> dict:
    """Every job function of ``eventwide.jobs``, by name."""
    out = {}
    for module in (catalog, deliveries, profiles, quality, raw, reports, upkeep):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"] and set(params[2:]) <= {"store"}:
                out[name] = fn
    return dict(sorted(out.items()))


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="eventwide", description="Run one eventwide job.")
    parser.add_argument("job", choices=sorted(jobs), metavar="job", help="job name: " + ", ".join(jobs))
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--database", help="database of existing tables to work on (for load_tables)")
    parser.add_argument("--location", help="folder of that database, if it is new")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    on_tables = "store" in inspect.signature(jobs[args.job]).parameters
    if on_tables != bool(args.database):
        parser.error(f"{args.job} {'needs' if on_tables else 'takes no'} --database")

    spark = SparkSession.builder.appName(f"eventwide-{args.job}").getOrCreate()
    stores = [TableStore(spark, args.database, args.location)] if on_tables else []
    result = jobs[args.job](spark, args.data_dir, *stores)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
