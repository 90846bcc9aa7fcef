"""Checking the files of a micro-batch before any of its rows is written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwide.sources.event_log import check_schema, file_schemas, require_schema


def require_sound_files(batch: DataFrame) -> None:
    """Stop the stream if one of the batch's files lacks a declared column or has another type in it.

    The stream reads with the declared schema, so such a column would pass as NULL. The file stays
    unread, and the stream takes it up again when it is started anew.
    """
    files = sorted(r[0] for r in batch.select(F.input_file_name()).distinct().collect() if r[0])
    if files:
        require_schema(check_schema(batch.sparkSession, {"landed file": file_schemas(batch.sparkSession, files)}))
