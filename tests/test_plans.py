"""Physical plans stay JVM-side, push filters down, prune columns and avoid pairwise joins."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from strata.operators import gold
from strata.operators.silver import silver_events
from strata.plans.inputs import load_inputs
from strata.plans import queries
from strata.plans.queries import current_silver

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_silver_plan_pushes_filters_and_broadcasts_small_dimensions(spark, medium_dir):
    raw = load_inputs(spark, medium_dir)
    plan = plan_text(silver_events(raw.logs, raw.users, raw.reputation))
    assert "PushedFilters: [IsNotNull(user_id), Not(EqualTo(user_id,))]" in plan
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.M)) == 2
    assert not any(word in plan for word in FORBIDDEN)
    assert "source_file" not in plan.split("ReadSchema:")[1].splitlines()[0]


@pytest.mark.parametrize("name", list(gold.GOLD_TABLES))
def test_gold_plans(spark, medium_dir, name):
    plan = plan_text(gold.GOLD_TABLES[name](current_silver(spark, medium_dir)))
    assert not any(word in plan for word in FORBIDDEN), name
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        assert not spec.strip().startswith(("specifiedwindowframe", "ROWS", "RANGE")), spec
    read_schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read_schemas and all("user_agent" not in s or name == "server_errors_analysis"
                                for s in read_schemas), read_schemas
    if name in ("server_errors_analysis", "user_journey_metrics"):
        assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["executive_daily_kpis", "weekly_trends"])
def test_kpis_are_sums_over_stored_days(spark, medium_dir, name):
    plan = plan_text(getattr(queries, name)(spark, medium_dir))
    assert "/daily_activity" in plan and "enriched_events" not in plan and "Expand" not in plan
    assert "Expand" not in plan_text(gold.daily_activity(current_silver(spark, medium_dir)))
