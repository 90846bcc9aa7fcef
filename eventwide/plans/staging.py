"""Per-micro-batch staging that makes a ``foreachBatch`` sink safe to rerun.

Structured Streaming re-executes a micro-batch with the same input after a restart when its
commit was not recorded. A sink that merges the batch into a table must then produce the
same table again. ``stage_once`` writes the merged result of batch ``n`` to a folder keyed
by ``n`` (inside the query's checkpoint folder) and, on a rerun, reads that folder instead
of merging again, so a rerun after a partial update neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system ``path`` names.

    Resolving a reader over a missing path fails at analysis, before any job runs.
    """
    try:
        spark.read.text(path)
    except AnalysisException:
        return False
    return True


def stage_once(spark: SparkSession, path: str, compute: Callable[[], DataFrame], partition_by: str | None = None) -> DataFrame:
    """The rows staged at ``path``; computed and written there first when not yet complete.

    Completeness is the ``_SUCCESS`` marker the Parquet writer leaves after its commit; a
    folder without it (an interrupted write) is written again.
    """
    if not path_exists(spark, f"{path}/_SUCCESS"):
        compute().write.mode("overwrite").parquet(path, partitionBy=partition_by)
    return spark.read.parquet(path)
