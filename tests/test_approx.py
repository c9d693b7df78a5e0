"""Approximate queries stay within their stated error of the exact answers."""

import bisect

import pytest
from pyspark.sql import functions as F

from datasets import sf_dir
from rollcall.plans import reach, subscriptions
from rollcall.sources.tables import load_tables


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_reachable_estimates_within_five_percent(spark, dataset):
    exact = {r.group_id: r.member_count for r in reach.reachable_count_by_group(spark, sf_dir(dataset)).collect()}
    approx = {r.group_id: r.approx_members for r in reach.approx_reachable_count_by_group(spark, sf_dir(dataset)).collect()}
    assert approx.keys() == exact.keys()
    for group, value in exact.items():
        assert abs(approx[group] - value) <= 0.05 * value


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_monthly_subscriber_estimates_within_five_percent(spark, dataset):
    history = load_tables(spark, sf_dir(dataset)).subscription_history
    exact = {
        (r.group_id, r.month): r.n
        for r in history.where("status = 'Added' AND date IS NOT NULL")
        .groupBy("group_id", F.trunc(F.to_date("date"), "month").alias("month"))
        .agg(F.count_distinct("contact_id").alias("n"))
        .collect()
    }
    approx = {(r.group_id, r.month): r.approx_subscribers
              for r in subscriptions.approx_subscribers_by_month(spark, sf_dir(dataset)).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_offset_quantiles_within_rank_error(spark):
    location = sf_dir("sf0.01")
    values = sorted(
        r.nearest_seconds
        for r in subscriptions.nearest_join_offset(spark, location).collect()
        if r.nearest_seconds is not None
    )
    got = subscriptions.join_offset_quantiles(spark, location).orderBy("q").collect()
    assert [r.q for r in got] == [0.5, 0.9, 0.99]
    assert [r.seconds for r in got] == sorted(r.seconds for r in got)
    n = len(values)
    for row in got:
        assert row.seconds in values
        low = bisect.bisect_left(values, row.seconds) / n
        high = bisect.bisect_right(values, row.seconds) / n
        assert low - 0.01 <= row.q <= high + 0.01


def test_sketch_path_on_large_counts(spark):
    from rollcall.operators.sketches import approx_distinct_count

    rows = spark.range(0, 400_000).select((F.col("id") % 4).alias("k"), (F.col("id") * 7).alias("v"))
    got = {r.k: r.n for r in approx_distinct_count(rows, ["k"], "v", "n").collect()}
    assert set(got) == {0, 1, 2, 3}
    assert all(abs(n - 100_000) <= 0.05 * 100_000 for n in got.values())
