"""Where jobs keep the tables and checkpoints they write.

Every table a job writes, and every streaming checkpoint, lives below the folder the
session names as its checkpoint directory (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``). On a cluster that folder is on shared storage that all
executors and the driver can reach, so written tables survive the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When the session names none, a ``_checkpoints`` folder below the SQL warehouse (where
    the cluster keeps its tables) becomes the session's checkpoint folder.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            folder = f"{warehouse}/_checkpoints"
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder name below the shared folder, unique to one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def quote_identifier(name: str) -> str:
    """Quote a Spark SQL identifier, doubling any backtick inside it."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """The column of exactly this name, whatever characters it has (a dot names no field)."""
    return F.col(quote_identifier(name))
