"""With automatic broadcasts off, as for tables far too large to broadcast, results stay the same.

Every join then runs as a shuffle join, the plan a large cluster gets.
"""

import pytest

from datasets import sf_dir
from oracle import spark_rows
from rollcall.plans import cleanup, quality, reach, reasons, subscriptions

CASES = [
    (reach, "reachable_count_by_group"),
    (reasons, "reason_subjects_all_groups"),
    (subscriptions, "covered_contacts"),
    (subscriptions, "nearest_join_offset"),
    (subscriptions, "backfill_preview"),
    (subscriptions, "pending_count_by_group"),
    (subscriptions, "membership_drift"),
    (quality, "table_quality_report"),
    (cleanup, "cleanup_job"),
]


@pytest.fixture
def auto_broadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    yield lambda limit: spark.conf.set(key, limit or old)
    spark.conf.set(key, old)


@pytest.mark.parametrize("case", CASES, ids=[c[1] for c in CASES])
def test_shuffle_joins_give_same_rows(spark, auto_broadcast, case):
    module, name = case
    expected = spark_rows(getattr(module, name)(spark, sf_dir("odd")))
    auto_broadcast("-1")
    df = getattr(module, name)(spark, sf_dir("odd"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan or name == "cleanup_job"
    assert spark_rows(df) == expected
