"""Physical plans: no Python in the hot path, no pair explosion, top-k without a global sort."""

from __future__ import annotations

import pytest

from flowmart.plans import mart, reports, sessions
from tests.frames import plan_text

JOBS = {
    "session_mart": mart.session_mart,
    "recent_closed_sessions": mart.recent_closed_sessions,
    "session_finalize": sessions.session_finalize,
    "top_subscribers_by_traffic": reports.top_subscribers_by_traffic,
    "mode_difference_audit": reports.mode_difference_audit,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_cartesian(spark, sf0001, name):
    plan = plan_text(spark, JOBS[name](spark, sf0001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, (name, banned)


def test_top_k_is_not_a_global_sort(spark, sf0001):
    plan = plan_text(spark, mart.recent_closed_sessions(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = plan_text(spark, mart.subscriber_lookup(spark, sf0001).where("idOnPSX = 9000042"))
    assert "PushedFilters: [IsNotNull(idOnPSX), EqualTo(idOnPSX,9000042)]" in plan
    assert "ReadSchema: struct<idClient:string,idOnPSX:bigint,status:string,created_at:timestamp>" in plan
