"""Spark jobs that turn a nested app event log into wide per-event tables and daily reports.

The log holds every event type in one table, with a repeated key/value parameter bag per row.
A parameter catalog and a small set of settings decide, per event type, which parameters
become typed columns of a date-partitioned "raw" table, how new deliveries are merged into
it (insert only, by event identity), and how daily reports attribute each user's day to their
first known attributes before aggregating.

Modules:

- ``spec``: the settings as frozen dataclasses, read from settings tables or built in code.
- ``sources``: readers for the event log, the catalog and the settings; schema checks.
- ``functions``: column expressions for parameter lookup, strict casts and column naming.
- ``operators``: DataFrame-to-DataFrame steps (column manifest, flattening, first-value
  fill, report aggregation, identity joins, profiles and audits).
- ``plans``: the end-to-end jobs that write and refresh tables.
- ``streaming``: the same loads and refreshes driven by Structured Streaming.
- ``jobs``: one function per runnable job, taking ``(spark, data_dir)``.
"""
