"""Plan shape: the event filter reaches the scan, flattening does not shuffle, no Python UDFs."""

from eventwide.jobs.inputs import Inputs
from eventwide.operators.flatten import flatten_event
from eventwide.plans.report import report_rows


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_filter_and_columns_reach_the_scan(spark, small_dir):
    inp = Inputs(spark, small_dir)
    flat = flatten_event(inp.log, "purchase", inp.spec, inp.columns("purchase"))
    text = plan_text(flat)
    assert "PushedFilters: [IsNotNull(event_name), EqualTo(event_name,purchase)]" in text
    assert "received_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_flattening_has_no_exchange(spark, small_dir):
    inp = Inputs(spark, small_dir)
    flat = flatten_event(inp.log, "ad_show", inp.spec, inp.columns("ad_show"))
    assert "Exchange" not in plan_text(flat)


def test_reports_shuffle_only_partial_aggregates(spark, small_dir):
    inp = Inputs(spark, small_dir)
    rows = report_rows(inp.log, "purchase", inp.spec, inp.columns("purchase"))
    rows.collect()
    text = plan_text(rows)
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "SortAggregate" not in text
    lines = [line.strip(" +-:*") for line in text.splitlines()]
    deepest = max(i for i, line in enumerate(lines) if line.startswith("Exchange"))
    below = next(line for line in lines[deepest + 1 :] if line and not line.startswith("AQE"))
    assert below.startswith("HashAggregate")
