"""Physical plans: filters reach the scan, no Python in the hot path, no pairwise products."""

import pytest

from datasets import sf_dir
from rollcall.plans import reach, reasons, subscriptions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        reach.reachable_count,
        reach.reachable_count_by_group,
        reasons.reason_subjects_all_groups,
        subscriptions.covered_contacts,
        subscriptions.backfill_preview,
        subscriptions.nearest_join_offset,
        subscriptions.pending_count_by_group,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_and_no_pairwise_join(spark, query):
    plan = _plan(query(spark, sf_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_group_filter_is_pushed_to_the_scan(spark):
    df = reach.reachable_count(spark, sf_dir("sf0.01"))
    plan = _plan(df)
    assert "EqualTo(group_id,42)" in plan and "EqualTo(status,Added)" in plan
    assert "ReadSchema: struct<group_id:bigint,contact_id:bigint,status:string>" in plan
