"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the jobs.

Each ``<job>.sql`` file beside the job modules reads the input tables as views named
``event_log``, ``event_batch``, ``param_catalog``, ``loader_spec`` and ``report_measures``.
"""

from __future__ import annotations

from importlib import resources


def load_reference_sql() -> dict[str, str]:
    """``{job name: SQL}`` for every reference query shipped beside the jobs."""
    out = {}
    for item in resources.files("eventwide.jobs").iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
