"""A contact holding most of the history does not turn time matching into a per-contact product.

Made-up data: contact 1 has 200,000 Added events and 50,000 Join activities
spread over months; a join on the contact alone would compare 10^10 pairs.
The time-bucketed operators finish in seconds and agree with an exact
computation done with sorted arrays.
"""

import time

import numpy as np
from pyspark.sql import functions as F

from rollcall.operators import history as ops

EVENTS, ACTIVITIES = 200_000, 50_000
EVENT_STEP, ACTIVITY_STEP, ACTIVITY_SHIFT = 97, 997, 30


def _frames(spark):
    start = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    hot_events = spark.range(EVENTS).select(
        (F.col("id") + 1).alias("id"),
        F.lit(42).cast("long").alias("group_id"),
        F.lit(1).cast("long").alias("contact_id"),
        (start + F.make_dt_interval(secs=F.col("id") * EVENT_STEP)).alias("date"),
    )
    cold_events = spark.range(1_000).select(
        (F.col("id") + 1 + EVENTS).alias("id"),
        F.lit(42).cast("long").alias("group_id"),
        (F.col("id") + 2).alias("contact_id"),
        start.alias("date"),
    )
    hot_acts = spark.range(ACTIVITIES).select(
        (F.col("id") + 1).alias("activity_id"),
        F.lit(1).cast("long").alias("contact_id"),
        (start + F.make_dt_interval(secs=F.col("id") * ACTIVITY_STEP + ACTIVITY_SHIFT)).alias(
            "activity_date_time"
        ),
    )
    cold_acts = spark.range(1_000).select(
        (F.col("id") + 1 + ACTIVITIES).alias("activity_id"),
        (F.col("id") + 2).alias("contact_id"),
        (start + F.make_dt_interval(secs=F.lit(61))).alias("activity_date_time"),
    )
    return hot_events.unionByName(cold_events), hot_acts.unionByName(cold_acts)


def test_hot_contact_time_matching(spark):
    events, acts = _frames(spark)
    started = time.monotonic()
    covered = ops.covered_contacts(events, acts).collect()
    assert [r.contact_id for r in covered] == [1]

    near = ops.nearest_activity_seconds(events.where("contact_id = 1"), acts)
    got = np.array(sorted((r.id, r.nearest_seconds) for r in near.select("id", "nearest_seconds").collect()))
    elapsed = time.monotonic() - started

    event_times = np.arange(EVENTS) * EVENT_STEP
    act_times = np.arange(ACTIVITIES) * ACTIVITY_STEP + ACTIVITY_SHIFT
    pos = np.searchsorted(act_times, event_times)
    before = np.abs(event_times - act_times[np.clip(pos - 1, 0, ACTIVITIES - 1)])
    after = np.abs(act_times[np.clip(pos, 0, ACTIVITIES - 1)] - event_times)
    expected = np.minimum(before, after)
    assert len(got) == EVENTS
    assert np.array_equal(got[:, 1], expected)
    assert elapsed < 120
