"""Plan shape: single parses, pushed-down scans and no Python in the models."""

from __future__ import annotations

from tidewater.plans import workspace


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_task_pages_are_parsed_once(spark, sf001):
    text = plan_text(workspace.workspace_tasks(spark, sf001))
    assert text.count("parseJson(") == 1
