"""The cleanup job: remove members with a reason to leave and log every removal.

One run picks a batch of members of a group that have at least one removal
reason (see :mod:`rollcall.operators.reasons`), freezes it, and from that one
batch derives every change:

* ``group_contact``: all of a batch contact's rows in the group become
  ``Removed``, whatever their old status; other groups are untouched;
* ``subscription_history``: one row per contact, dated at the run time, method
  ``Admin``, status ``Removed``;
* ``option_value``: the Leave activity type, added when missing (even for an
  empty batch);
* ``activity`` and ``activity_contact``: one completed Leave activity per
  contact with its reasons as subject, linked to it as source contact.

The job returns the new tables; :func:`rollcall.sources.publish.publish_changes`
saves them together.  The location-level functions below run the job over a
table location, publish into a fresh folder and report from what was
published.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.model import (
    ACTIVITY_TYPE_GROUP,
    ADMIN_METHOD,
    CLEANUP_DEFAULT_LIMIT,
    LEAVE_TYPE_NAME,
    MEMBER_GROUP_ID,
    REMOVED,
    SOURCE_ROLE,
    RunResult,
    Tables,
)
from rollcall.operators import reasons as reason_ops
from rollcall.operators import writes
from rollcall.operators.ids import next_activity_id, next_ids
from rollcall.operators.reach import reachable_count as count_reachable
from rollcall.plans.reasons import subjects
from rollcall.runtime import fresh_location, freeze, run_timestamp, scalar, stored_parts
from rollcall.sources.publish import (
    Series,
    publish_run,
    publish_series,
    publish_step,
    read_published,
    run_in_store,
    run_until_done,
)
from rollcall.settings import leave_type_name, member_group
from rollcall.sources.tables import load_tables

# Run time the location-level reports use, so that their output is repeatable.
REPORT_RUN_TS = "2024-06-01 12:00:00"

CHANGED_TABLES = (
    "group_contact",
    "subscription_history",
    "option_value",
    "activity",
    "activity_contact",
)


def leave_type(option_value: DataFrame, name: str) -> tuple[DataFrame, int]:
    """The option_value table with the named activity type ensured, and its value."""
    new_option_value, found = writes.ensure_activity_types(option_value, [name])
    return new_option_value, int(found.select("value").first()[0])


def _first_ids(tables: Tables) -> tuple[int, int]:
    """The next free ids of the history and of activities."""
    firsts = next_ids(
        {
            "subscription_history": (tables.subscription_history, ["id"]),
            "activity": (tables.activity, ["id"]),
            "activity_link": (tables.activity_contact, ["activity_id"]),
        }
    )
    return firsts["subscription_history"], max(firsts["activity"], firsts["activity_link"])


def cleanup(
    tables: Tables,
    group_id: int | None = MEMBER_GROUP_ID,
    limit: int | None = CLEANUP_DEFAULT_LIMIT,
    activity_type_name: str = LEAVE_TYPE_NAME,
    run_ts=None,
) -> RunResult:
    """Run one cleanup over ``tables``.

    ``limit`` caps the contacts of the batch: ``None`` takes every candidate, 0
    means the default of 100 and a negative value is an error.  With
    ``group_id=None`` every group is cleaned at once: each member with a reason
    is removed from each group where it is Added, with one history row and one
    Leave activity per group.  ``run_ts`` (whole seconds, no zone) dates the
    history rows and activities; by default the clock is read once.
    """
    started = time.monotonic()
    reason_ops.cleanup_limit(limit)
    spark = tables.contact.sparkSession
    ts = run_timestamp(spark, run_ts)
    keys = ["contact_id"] if group_id is not None else ["group_id", "contact_id"]
    batch = writes.freeze_batch(reason_ops.cleanup_batch(subjects(tables, group_id), limit), keys)
    count = int(scalar(writes.run_summary(batch), 0))
    group_contact = writes.mark_removed(tables.group_contact, batch, group_id)
    first_history, first_activity = _first_ids(tables)
    new_history = writes.append_removal_history(
        tables.subscription_history, batch, group_id, ts, first_history
    )
    option_value, type_id = leave_type(tables.option_value, activity_type_name)
    new_activities = writes.append_leave_activities(batch, type_id, ts, first_activity)
    links = writes.link_activity_contacts(new_activities)
    additions = {
        "subscription_history": new_history,
        "activity": writes.activity_rows(new_activities),
        "activity_contact": links,
    }
    new_tables = tables.with_changes(
        group_contact=group_contact,
        subscription_history=tables.subscription_history.unionByName(new_history),
        option_value=option_value,
        activity=tables.activity.unionByName(additions["activity"]),
        activity_contact=tables.activity_contact.unionByName(links),
    )
    return RunResult(
        tables=new_tables,
        changed=CHANGED_TABLES,
        count=count,
        seconds=time.monotonic() - started,
        batch=batch,
        first_new_ids={"subscription_history": first_history, "activity": first_activity},
        appended={"subscription_history": new_history, "activity": new_activities},
        additions=additions,
        regrouped={} if group_id is None else {"group_contact": (group_id, writes.group_after_removal(tables.group_contact, batch, group_id))},
    )


def cleanup_series(
    tables: Tables, folder: str, group_id: int, limit: int, activity_type_name: str, run_ts
) -> Series:
    """Every member of the group with a reason to leave, dealt to runs of ``limit`` in ascending id.

    A removal changes nobody else's reasons, so each run handles the contacts that
    :func:`cleanup` would pick from the tables of the run before it.  The group's memberships
    are dealt out too, so that a run rewrites those of its own contacts only.
    """
    spark = tables.contact.sparkSession
    batch = writes.freeze_batch(subjects(tables, group_id), ["contact_id"])
    count = int(scalar(writes.run_summary(batch), 0))
    if not count:
        return Series(0, limit, lambda run: {})
    dealt = batch.withColumn("run", writes.run_of(limit))
    part = stored_parts(dealt, "run", f"{folder}/batches")
    stay = F.lit(-(-count // limit) + 1)
    members = tables.group_contact.where(F.col("group_id") == group_id).join(dealt.select("contact_id", "run"), "contact_id", "left")
    members = members.select(*tables.group_contact.columns, F.coalesce("run", stay).alias("run"))
    waiting = f"{folder}/waiting"
    # A run that rewrites many contacts' rows finds them in one file.
    memberships = stored_parts(members.repartition("run", F.when(F.col("run") == stay, F.col("id") % 100)), "run", waiting)
    first_history, first_activity = _first_ids(tables)
    option_value, type_id = leave_type(tables.option_value, activity_type_name)

    def rows(run: int) -> dict[str, DataFrame]:
        batch, ts = part(run), run_timestamp(spark, run_ts)
        made = writes.append_leave_activities(batch, type_id, ts, first_activity)
        return {
            "group_contact": writes.removed(memberships(run)),
            "subscription_history": writes.append_removal_history(tables.subscription_history, batch, group_id, ts, first_history),
            "activity": writes.activity_rows(made),
            "activity_contact": writes.link_activity_contacts(made),
        }

    return Series(count, limit, rows, {"group_contact": (group_id, waiting)}, {"option_value": option_value})


def cleanup_report(spark: SparkSession, published: str, result: RunResult, group_id: int | None) -> DataFrame:
    """One row per removed contact (and group), read back from the published tables."""
    t = read_published(spark, published)
    keys = ["contact_id"] if group_id is not None else ["group_id", "contact_id"]
    rows = t.group_contact.where(F.col("status") == REMOVED)
    if group_id is not None:
        rows = rows.where(F.col("group_id") == group_id)
    removed_rows = (
        rows.join(result.batch.select(*keys), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("removed_rows"))
    )
    history = t.subscription_history.where(
        F.col("id") >= result.first_new_ids["subscription_history"]
    ).select(*keys, F.col("date").alias("history_date"))
    made = result.appended["activity"].select(*keys, F.col("id").alias("activity_id"))
    activities = made.join(
        t.activity.where(F.col("id") >= result.first_new_ids["activity"]).select(
            F.col("id").alias("activity_id"), "activity_date_time"
        ),
        "activity_id",
        "inner",
    )
    out = (
        result.batch.select(*keys, "subject")
        .join(removed_rows, keys, "left")
        .join(history, keys, "left")
        .join(activities, keys, "left")
    )
    removed = F.coalesce("removed_rows", F.lit(0)).cast("long").alias("removed_rows")
    if group_id is None:
        return out.select("group_id", "contact_id", "subject", removed, "activity_id")
    return out.select(
        "contact_id", "subject", removed, "history_date", "activity_id", "activity_date_time"
    )


def run_and_publish(
    spark: SparkSession,
    location: str,
    group_id: int | None,
    limit: int | None,
    activity_type_name: str,
    run_ts,
    out_dir: str | None = None,
    whole: bool = False,
) -> tuple[RunResult, str]:
    """Run cleanup on ``location`` and publish the result into a fresh folder.

    Only what the run changed is written, or every changed table if ``whole``.
    """
    result = cleanup(load_tables(spark, location), group_id, limit, activity_type_name, run_ts)
    out = out_dir or fresh_location(spark, "cleanup")
    if whole:
        result = replace(result, additions={}, regrouped={})
    return publish_run(spark, result, location, out), out


def cleanup_job(
    spark: SparkSession,
    location: str,
    group_id: int | None = None,
    limit: int | None = None,
    activity_type_name: str | None = None,
    run_ts=REPORT_RUN_TS,
    out_dir: str | None = None,
) -> DataFrame:
    """Clean up the group, publish the changed tables, and list every removal."""
    group_id = member_group(spark, group_id)
    activity_type_name = leave_type_name(spark, activity_type_name)
    result, out = run_and_publish(spark, location, group_id, limit, activity_type_name, run_ts, out_dir)
    return cleanup_report(spark, out, result, group_id)


def cleanup_all_groups(
    spark: SparkSession,
    location: str,
    activity_type_name: str | None = None,
    run_ts=REPORT_RUN_TS,
    out_dir: str | None = None,
) -> DataFrame:
    """Clean up every group in one run and list every (group, contact) removal."""
    activity_type_name = leave_type_name(spark, activity_type_name)
    result, out = run_and_publish(spark, location, None, None, activity_type_name, run_ts, out_dir)
    return cleanup_report(spark, out, result, None)


def resume_cleanup(
    spark: SparkSession,
    base: str,
    store: str,
    group_id: int | None = None,
    limit: int | None = None,
    activity_type_name: str | None = None,
    run_ts=None,
) -> tuple[RunResult, str]:
    """Run cleanup from the run committed last to ``store`` (or ``base``) and commit the next.

    Folders of stopped runs are ignored, so a rerun equals one uninterrupted run
    and never repeats a removal.  A run writes its new rows and the memberships of
    its group; :func:`rollcall.sources.publish.compact` rewrites a long chain whole.
    """
    group_id = member_group(spark, group_id)
    activity_type_name = leave_type_name(spark, activity_type_name)
    return run_in_store(spark, base, store, lambda tables: cleanup(tables, group_id, limit, activity_type_name, run_ts))


def cleanup_until_done(
    spark: SparkSession,
    location: str,
    group_id: int | None = None,
    limit: int | None = CLEANUP_DEFAULT_LIMIT,
    activity_type_name: str | None = None,
    run_ts=REPORT_RUN_TS,
    store: str | None = None,
) -> DataFrame:
    """Repeat limited cleanup runs, each on the previous published run, until one removes nobody.

    One row per run: ``run_no`` and ``removed``.  The members to remove are found once and then
    handled run by run; the last run looks for more in the published tables.
    """
    group_id = member_group(spark, group_id)
    activity_type_name = leave_type_name(spark, activity_type_name)
    store = store or fresh_location(spark, "cleanup-runs")

    def series() -> Iterator[int]:
        size = reason_ops.cleanup_limit(limit)
        if size is None:
            return iter(())
        return publish_series(
            spark, location, store, lambda tables, folder: cleanup_series(tables, folder, group_id, size, activity_type_name, run_ts)
        )

    counts = run_until_done(series, lambda: resume_cleanup(spark, location, store, group_id, limit, activity_type_name, run_ts)[0])
    return spark.createDataFrame(list(enumerate(counts, 1)), "run_no INT, removed BIGINT")


def mark_removed(spark: SparkSession, location: str, group_id: int | None = None) -> DataFrame:
    """Write the group_contact table with every candidate of the group removed, and read it back."""
    group_id = member_group(spark, group_id)
    t = load_tables(spark, location)
    rows = writes.mark_removed(t.group_contact, freeze(subjects(t, group_id)), group_id)
    out = fresh_location(spark, "mark-removed")
    return publish_step(spark, location, {"group_contact": rows}, {}, out).group_contact


def append_removal_history(
    spark: SparkSession, location: str, group_id: int | None = None, run_ts=REPORT_RUN_TS
) -> DataFrame:
    """Append the history rows of an unlimited cleanup of the group, and read them back."""
    group_id = member_group(spark, group_id)
    t = load_tables(spark, location)
    batch = freeze(subjects(t, group_id))
    first = next_ids({"history": (t.subscription_history, ["id"])})["history"]
    rows = writes.append_removal_history(
        t.subscription_history, batch, group_id, run_timestamp(spark, run_ts), first
    )
    out = fresh_location(spark, "removal-history")
    published = publish_step(spark, location, {}, {"subscription_history": rows}, out)
    return published.subscription_history.where(F.col("id") >= first)


def ensure_activity_types(
    spark: SparkSession, location: str, names: tuple[str, ...] | None = None
) -> DataFrame:
    """Add missing activity types to option_value; their values, and whether they were created.

    By default the one type named by the removal activity setting.
    """
    names = names or (leave_type_name(spark),)
    rows, found = writes.ensure_activity_types(load_tables(spark, location).option_value, list(names))
    out = fresh_location(spark, "activity-types")
    published = publish_step(spark, location, {"option_value": rows}, {}, out).option_value
    values = (
        published.where(F.col("option_group_id") == ACTIVITY_TYPE_GROUP)
        .groupBy("name")
        .agg(F.min("value").alias("value"))
    )
    return found.select("name", "created").join(values, "name").select("name", "value", "created")


def append_leave_activities(
    spark: SparkSession,
    location: str,
    group_id: int | None = None,
    activity_type_name: str | None = None,
    run_ts=REPORT_RUN_TS,
) -> DataFrame:
    """Append the Leave activities of an unlimited cleanup and their links, and read them back."""
    group_id = member_group(spark, group_id)
    activity_type_name = leave_type_name(spark, activity_type_name)
    t = load_tables(spark, location)
    batch = freeze(subjects(t, group_id))
    option_value, type_id = leave_type(t.option_value, activity_type_name)
    first = next_activity_id(t.activity, t.activity_contact)
    rows = writes.append_leave_activities(batch, type_id, run_timestamp(spark, run_ts), first)
    new = {"activity": writes.activity_rows(rows), "activity_contact": writes.link_activity_contacts(rows)}
    out = fresh_location(spark, "leave-activities")
    return activities_since(publish_step(spark, location, {"option_value": option_value}, new, out), first)


def activities_since(tables: Tables, first: int) -> DataFrame:
    """Activities from the id ``first`` on, with their source contact."""
    links = tables.activity_contact.where(
        (F.col("activity_id") >= first) & (F.col("record_type_id") == SOURCE_ROLE)
    ).select("activity_id", "contact_id")
    made = tables.activity.where(F.col("id") >= first).withColumnRenamed("id", "activity_id")
    return made.join(links, "activity_id").select(
        "contact_id", "activity_id", "activity_type_id", "subject", "activity_date_time", "status_id", "campaign_id"
    )


def reachable_after_cleanup(spark: SparkSession, location: str, group_id: int | None = None) -> DataFrame:
    """The group's reachable count before and after an unlimited cleanup."""
    group_id = member_group(spark, group_id)
    t = load_tables(spark, location)
    before = scalar(count_reachable(t, group_id), 0)
    result = cleanup(t, group_id, None, leave_type_name(spark), REPORT_RUN_TS)
    after = scalar(count_reachable(result.tables, group_id), 0)
    return spark.createDataFrame(
        [(int(before), int(result.count), int(after))],
        "before_count BIGINT, removed_count BIGINT, after_count BIGINT",
    )


def audit_leave_activities(
    tables: Tables, removed: DataFrame, group_id: int, run_ts: str, activity_type_name: str = LEAVE_TYPE_NAME
) -> DataFrame:
    """Per removed contact: its removal history rows, its Leave activities and Added rows left."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    history = (
        tables.subscription_history.where(
            (F.col("group_id") == group_id)
            & (F.col("date") == ts)
            & (F.col("method") == ADMIN_METHOD)
            & (F.col("status") == REMOVED)
        )
        .groupBy("contact_id")
        .agg(F.count(F.lit(1)).alias("history_rows"))
    )
    types = (
        tables.option_value.where(
            (F.col("option_group_id") == ACTIVITY_TYPE_GROUP) & (F.col("name") == activity_type_name)
        )
        .agg(F.min("value").alias("_type"))
    )
    leave_ids = (
        tables.activity.where(F.col("activity_date_time") == ts)
        .join(F.broadcast(types), F.col("activity_type_id") == F.col("_type"), "inner")
        .select(F.col("id").alias("activity_id"))
    )
    leaves = (
        tables.activity_contact.where(F.col("record_type_id") == SOURCE_ROLE)
        .join(leave_ids, "activity_id", "inner")
        .groupBy("contact_id")
        .agg(F.count_distinct("activity_id").alias("leave_activities"))
    )
    left = (
        tables.group_contact.where((F.col("group_id") == group_id) & (F.col("status") == "Added"))
        .groupBy("contact_id")
        .agg(F.count(F.lit(1)).alias("added_rows_left"))
    )
    out = removed.select("contact_id").join(history, "contact_id", "left").join(
        leaves, "contact_id", "left"
    ).join(left, "contact_id", "left")
    return out.select(
        "contact_id",
        *[
            F.coalesce(c, F.lit(0)).cast("long").alias(c)
            for c in ("history_rows", "leave_activities", "added_rows_left")
        ],
    )


def leave_activity_audit(
    spark: SparkSession, location: str, group_id: int | None = None, run_ts=REPORT_RUN_TS
) -> DataFrame:
    """Check a published unlimited cleanup: one history row and one Leave activity per removal."""
    group_id = member_group(spark, group_id)
    result, out = run_and_publish(spark, location, group_id, None, leave_type_name(spark), run_ts)
    published = read_published(spark, out)
    return audit_leave_activities(
        published, result.batch, group_id, run_timestamp(spark, run_ts), leave_type_name(spark)
    )


def publish_changes_report(spark: SparkSession, location: str, group_id: int | None = None) -> DataFrame:
    """Publish an unlimited cleanup and report the row count of each published table."""
    group_id = member_group(spark, group_id)
    _, out = run_and_publish(
        spark, location, group_id, None, leave_type_name(spark), REPORT_RUN_TS, whole=True
    )
    published = read_published(spark, out).as_dict()
    parts = [
        published[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in CHANGED_TABLES
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


# Reference SQL for group 42, type name Leave and run time 2024-06-01 12:00:00.
LEAVE_TYPE_CTE = """
leave_type AS (
  SELECT coalesce(
    (SELECT min(value) FROM option_value WHERE option_group_id = 'activity_type' AND name = 'Leave'),
    (SELECT max(value) + 1 FROM option_value WHERE option_group_id = 'activity_type')) AS value,
    NOT EXISTS (SELECT 1 FROM option_value
                WHERE option_group_id = 'activity_type' AND name = 'Leave') AS created
)"""


ENSURE_ACTIVITY_TYPES_SQL = "WITH " + LEAVE_TYPE_CTE + " SELECT 'Leave' AS name, value, created FROM leave_type"
