"""Runnable jobs, each a function of ``(spark, data_dir)`` that returns its result DataFrame.

``data_dir`` holds the input tables as Parquet (see ``jobs.inputs``). Jobs that write tables
put them in a new folder below the session's shared folder (``spark.checkpoint.dir``) and
return what they wrote, read back by name.
"""
