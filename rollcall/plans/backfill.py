"""The Join backfill: give every subscriber without a Join activity one at its first subscription.

One run finds the pending subscribers of a group (see
:mod:`rollcall.operators.history`), takes the ``limit`` lowest contact ids,
freezes that batch with each contact's first Added date and petition campaign,
and appends one Join activity per contact (subject ``updateBySQL``, status 2)
plus its source-contact link.  Current membership, flags and contact rows do not
matter.  Because a new Join lies 0 s from an Added event, repeated runs advance
through the pending contacts and stop creating once none is left.

The location-level functions below run the job over a table location, publish
the two changed tables into a fresh folder and report from what was published.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.model import (
    BACKFILL_DEFAULT_LIMIT,
    JOIN_TYPE_ID,
    MEMBER_GROUP_ID,
    PETITION_PREFIX,
    SOURCE_ROLE,
    TOLERANCE_SECONDS,
    RunResult,
    Tables,
)
from rollcall.operators import history as ops
from rollcall.operators import writes
from rollcall.operators.ids import next_activity_id
from rollcall.plans.cleanup import activities_since
from rollcall.plans.subscriptions import BACKFILL_CTE, pending_of
from rollcall.runtime import fresh_location, freeze, scalar, stored_parts
from rollcall.sources.publish import Series, publish_run, publish_series, read_published, run_in_store, run_until_done
from rollcall.settings import member_group
from rollcall.sources.tables import load_tables

CHANGED_TABLES = ("activity", "activity_contact")


def _append(tables: Tables, batch: DataFrame, activity_type_id: int, started: float) -> RunResult:
    """Append one Join activity and one link per row of the frozen ``batch``."""
    first_activity = next_activity_id(tables.activity, tables.activity_contact)
    new_activities = writes.append_join_activities(batch, activity_type_id, first_activity)
    links = writes.link_activity_contacts(new_activities)
    additions = {"activity": writes.activity_rows(new_activities), "activity_contact": links}
    new_tables = tables.with_changes(
        activity=tables.activity.unionByName(additions["activity"]),
        activity_contact=tables.activity_contact.unionByName(links),
    )
    return RunResult(
        tables=new_tables,
        changed=CHANGED_TABLES,
        count=int(scalar(writes.run_summary(batch), 0)),
        seconds=time.monotonic() - started,
        batch=batch,
        first_new_ids={"activity": first_activity},
        appended={"activity": new_activities},
        additions=additions,
    )


def join_backfill(
    tables: Tables,
    activity_type_id: int,
    group_id: int = MEMBER_GROUP_ID,
    limit: int | None = BACKFILL_DEFAULT_LIMIT,
    prefix: str = PETITION_PREFIX,
    tolerance: int = TOLERANCE_SECONDS,
) -> RunResult:
    """Run one backfill of ``group_id`` over ``tables``.

    ``activity_type_id`` (the Join type) is required.  ``limit`` caps the batch:
    ``None`` takes every pending contact, 0 creates nothing and a negative value
    is an error.  A pending contact whose source matches two campaigns fails the
    run before anything is appended.
    """
    started = time.monotonic()
    ops.backfill_limit(limit)
    batch = _pending_batch(tables, activity_type_id, group_id, limit, prefix, tolerance)
    return _append(tables, batch, activity_type_id, started)


def _pending_batch(
    tables: Tables, activity_type_id: int, group_id: int, limit: int | None, prefix: str = PETITION_PREFIX, tolerance: int = TOLERANCE_SECONDS
) -> DataFrame:
    """The frozen and ranked batch of one backfill: contacts, first Added dates and campaigns."""
    added = ops.added_events(tables.subscription_history, group_id)
    picked = ops.backfill_batch(pending_of(tables, group_id, activity_type_id, tolerance), limit)
    dated = picked.join(ops.first_added(added), "contact_id", "inner")
    return writes.freeze_batch(
        ops.attribute_campaign(dated, tables.contact, tables.campaign, prefix).select(
            "contact_id", "joined_at", "campaign_id"
        ),
        ["contact_id"],
    )


def backfill_series(tables: Tables, folder: str, activity_type_id: int, group_id: int, limit: int) -> Series:
    """All pending contacts, dealt to runs of ``limit`` in ascending id.

    A Join made for one contact never covers another, so each run handles the contacts that
    :func:`join_backfill` would pick from the tables of the run before it.
    """
    batch = _pending_batch(tables, activity_type_id, group_id, None)
    part = stored_parts(batch.withColumn("run", writes.run_of(limit)), "run", f"{folder}/batches")
    first_activity = next_activity_id(tables.activity, tables.activity_contact)

    def rows(run: int) -> dict[str, DataFrame]:
        made = writes.append_join_activities(part(run), activity_type_id, first_activity)
        return {"activity": writes.activity_rows(made), "activity_contact": writes.link_activity_contacts(made)}

    return Series(int(scalar(writes.run_summary(batch), 0)), limit, rows)


def _skipped_groups(edges: DataFrame) -> DataFrame | None:
    """``contact_id`` and ``group_id`` of the subscriptions that a Join made for an earlier group covers.

    ``edges`` names, for a contact, an ``earlier`` group whose Join would cover a
    ``later`` one.  In each pass the groups that nothing left could cover get
    their Join, and the groups covered by it drop out together with the Joins
    they would have got.  The passes number as many as groups in the longest
    chain; without edges there is none.
    """
    skipped, left = [], freeze(edges)
    while left.take(1):
        covered = left.select("contact_id", F.col("later").alias("earlier")).distinct()
        made = left.join(covered, ["contact_id", "earlier"], "left_anti")
        gone = freeze(made.select("contact_id", "later").distinct())
        skipped.append(gone.withColumnRenamed("later", "group_id"))
        still = left.join(gone, ["contact_id", "later"], "left_anti")
        left = freeze(still.join(gone.withColumnRenamed("later", "earlier"), ["contact_id", "earlier"], "left_anti"))
    return reduce(DataFrame.unionByName, skipped) if skipped else None


def join_backfill_every_group(
    tables: Tables,
    activity_type_id: int,
    prefix: str = PETITION_PREFIX,
    tolerance: int = TOLERANCE_SECONDS,
) -> RunResult:
    """Backfill every group as if one group after another, in ascending id, with no limit.

    The result equals running :func:`join_backfill` group by group, where a
    Join made for one group covers the same contact in a later group when it
    lies within the tolerance of one of its Added events there.  It is
    computed for all groups at once: candidates are the (group, contact) pairs
    not covered by existing activities, and a band join on contact and time
    finds the few candidates that a Join made for an earlier group could cover.
    """
    started = time.monotonic()
    added = ops.added_events(tables.subscription_history, None)
    acts = ops.source_activities(tables.activity, tables.activity_contact, activity_type_id)
    covered = ops.covered_contacts(added, acts, tolerance, by_group=True)
    candidates = freeze(
        ops.first_added(added, by_group=True).join(covered, ["group_id", "contact_id"], "left_anti")
    )
    firsts = candidates.select("contact_id", F.col("group_id").alias("activity_id"), F.col("joined_at").alias("activity_date_time"))
    events = added.select("group_id", "contact_id", "date").distinct()
    near = ops.band_matches(events, firsts, tolerance, "inner").where("activity_id < group_id")
    edges = near.select("contact_id", F.col("activity_id").alias("earlier"), F.col("group_id").alias("later")).distinct()
    later = candidates.select("contact_id", F.col("group_id").alias("later"))
    skipped = _skipped_groups(edges.join(later, ["contact_id", "later"], "left_semi"))
    created = candidates if skipped is None else candidates.join(skipped, ["group_id", "contact_id"], "left_anti")
    batch = writes.freeze_batch(
        ops.attribute_campaign(created, tables.contact, tables.campaign, prefix).select(
            "group_id", "contact_id", "joined_at", "campaign_id"
        ),
        ["group_id", "contact_id"],
    )
    return _append(tables, batch, activity_type_id, started)


def backfill_report(spark: SparkSession, published: str, result: RunResult) -> DataFrame:
    """One row per new Join activity, read back from the published tables."""
    t = read_published(spark, published)
    first = result.first_new_ids["activity"]
    made = t.activity.where(F.col("id") >= first).select(
        F.col("id").alias("activity_id"),
        F.col("activity_date_time").alias("joined_at"),
        "campaign_id",
    )
    links = t.activity_contact.where(
        (F.col("activity_id") >= first) & (F.col("record_type_id") == SOURCE_ROLE)
    ).select("activity_id", "contact_id")
    rows = made.join(links, "activity_id", "inner")
    if "group_id" in result.batch.columns:
        groups = result.appended["activity"].select(F.col("id").alias("activity_id"), "group_id")
        return rows.join(groups, "activity_id", "inner").select(
            "group_id", "contact_id", "joined_at", "campaign_id", "activity_id"
        )
    return rows.select("contact_id", "joined_at", "campaign_id", "activity_id")


def run_and_publish(
    spark: SparkSession,
    location: str,
    activity_type_id: int,
    group_id: int,
    limit: int | None,
    out_dir: str | None = None,
) -> tuple[RunResult, str]:
    result = join_backfill(load_tables(spark, location), activity_type_id, group_id, limit)
    out = out_dir or fresh_location(spark, "backfill")
    return publish_run(spark, result, location, out), out


def join_backfill_job(
    spark: SparkSession,
    location: str,
    group_id: int | None = None,
    activity_type_id: int = JOIN_TYPE_ID,
    limit: int | None = BACKFILL_DEFAULT_LIMIT,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill one batch of the group, publish, and list the Join activities created."""
    group_id = member_group(spark, group_id)
    result, out = run_and_publish(spark, location, activity_type_id, group_id, limit, out_dir)
    return backfill_report(spark, out, result)


def join_backfill_all_groups(
    spark: SparkSession,
    location: str,
    activity_type_id: int = JOIN_TYPE_ID,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill every group in ascending order, publish once, and list what was created."""
    result = join_backfill_every_group(load_tables(spark, location), activity_type_id)
    out = out_dir or fresh_location(spark, "backfill")
    return backfill_report(spark, out, publish_run(spark, result, location, out))


def resume_backfill(
    spark: SparkSession,
    base: str,
    store: str,
    group_id: int | None = None,
    activity_type_id: int = JOIN_TYPE_ID,
    limit: int | None = BACKFILL_DEFAULT_LIMIT,
) -> tuple[RunResult, str]:
    """Run the backfill from the run committed last to ``store`` (or ``base``) and commit the next.

    Folders of stopped runs are ignored, so no contact ever gets a second
    backfilled Join for the same date.  Only the new activities and links are
    written; the published tables list the old folders plus the new one.
    """
    group_id = member_group(spark, group_id)
    return run_in_store(spark, base, store, lambda tables: join_backfill(tables, activity_type_id, group_id, limit))


def backfill_until_done(
    spark: SparkSession,
    location: str,
    group_id: int | None = None,
    activity_type_id: int = JOIN_TYPE_ID,
    limit: int | None = BACKFILL_DEFAULT_LIMIT,
    store: str | None = None,
) -> DataFrame:
    """Repeat backfill runs, each on the previous published run, until one creates nothing.

    The pending contacts are found once and then handled run by run; the last run looks for
    more in the published tables.  A pending contact whose source matches two campaigns fails
    the job before its first run.
    """
    group_id = member_group(spark, group_id)
    store = store or fresh_location(spark, "backfill-runs")

    def series() -> Iterator[int]:
        if not ops.backfill_limit(limit):
            return iter(())
        return publish_series(spark, location, store, lambda tables, folder: backfill_series(tables, folder, activity_type_id, group_id, limit))

    counts = run_until_done(series, lambda: resume_backfill(spark, location, store, group_id, activity_type_id, limit)[0])
    return spark.createDataFrame(list(enumerate(counts, 1)), "run_no INT, created BIGINT")


def credit_joins(tables: Tables, activity_type_id: int, prefix: str = PETITION_PREFIX) -> RunResult:
    """Credit backfilled activities without a campaign to the one their contact's source names.

    The backfill never returns to a contact that has its Join, so an activity made before its
    campaign or its contact's source was entered stays without one until this job.  A contact
    whose source matches two campaigns fails the run before anything is written.
    """
    started = time.monotonic()
    credits = freeze(
        ops.late_credits(tables.activity, tables.activity_contact, tables.contact, tables.campaign, activity_type_id, prefix)
    )
    candidate = F.coalesce(ops.uncredited(activity_type_id), F.lit(False))
    named = credits.select(F.col("activity_id").alias("id"), F.col("campaign_id").alias("named"))
    credited = tables.activity.where(candidate).join(named, "id", "left").withColumn("campaign_id", F.col("named"))
    return RunResult(
        tables=tables.with_changes(activity=tables.activity.where(~candidate).unionByName(credited.drop("named"))),
        changed=("activity",),
        count=credits.count(),
        seconds=time.monotonic() - started,
        batch=credits,
        first_new_ids={},
        appended={},
    )


def resume_credits(spark: SparkSession, base: str, store: str, activity_type_id: int = JOIN_TYPE_ID) -> tuple[RunResult, str]:
    """Credit the activities of the run committed last to ``store`` (or ``base``) and commit the next."""
    return run_in_store(spark, base, store, lambda tables: credit_joins(tables, activity_type_id))


def credit_joins_later(
    spark: SparkSession, location: str, activity_type_id: int = JOIN_TYPE_ID, out_dir: str | None = None
) -> DataFrame:
    """Credit backfilled activities that have no campaign, publish, and list those credited."""
    result = credit_joins(load_tables(spark, location), activity_type_id)
    out = out_dir or fresh_location(spark, "credits")
    publish_run(spark, result, location, out)
    saved = read_published(spark, out).activity.select(F.col("id").alias("activity_id"), "campaign_id")
    return saved.join(result.batch, ["activity_id", "campaign_id"], "left_semi").distinct()


def append_join_activities(
    spark: SparkSession,
    location: str,
    group_id: int | None = None,
    activity_type_id: int = JOIN_TYPE_ID,
    limit: int | None = BACKFILL_DEFAULT_LIMIT,
) -> DataFrame:
    """Append the Join activities of one backfill run, and read them back with their contact."""
    group_id = member_group(spark, group_id)
    result, out = run_and_publish(spark, location, activity_type_id, group_id, limit)
    return activities_since(read_published(spark, out), result.first_new_ids["activity"])


def link_activity_contacts(
    spark: SparkSession,
    location: str,
    group_id: int | None = None,
    activity_type_id: int = JOIN_TYPE_ID,
    limit: int | None = BACKFILL_DEFAULT_LIMIT,
) -> DataFrame:
    """Append the Join activities of one backfill run, and read their source-contact links back."""
    group_id = member_group(spark, group_id)
    result, out = run_and_publish(spark, location, activity_type_id, group_id, limit)
    links = read_published(spark, out).activity_contact
    return links.where(F.col("activity_id") >= result.first_new_ids["activity"])


# Reference SQL for group 42, Join type 57 and the default limit of 1000.
_BATCH = """, batch AS (
  SELECT * FROM preview ORDER BY contact_id LIMIT 1000
), made AS (
  SELECT contact_id, joined_at, campaign_id,
         (SELECT greatest(max(a.id), (SELECT max(activity_id) FROM activity_contact)) FROM activity a) + row_number() OVER (ORDER BY contact_id) AS activity_id
  FROM batch
)"""

APPEND_JOIN_ACTIVITIES_SQL = (
    "WITH " + BACKFILL_CTE + _BATCH
    + """ SELECT contact_id, activity_id, CAST(57 AS BIGINT) AS activity_type_id,
       'updateBySQL' AS subject, joined_at AS activity_date_time, 2 AS status_id, campaign_id
FROM made"""
)

LINK_ACTIVITY_CONTACTS_SQL = (
    "WITH " + BACKFILL_CTE + _BATCH
    + " SELECT activity_id, contact_id, 2 AS record_type_id FROM made"
)

JOIN_BACKFILL_JOB_SQL = (
    "WITH " + BACKFILL_CTE + _BATCH + " SELECT contact_id, joined_at, campaign_id, activity_id FROM made"
)

CREDIT_JOINS_LATER_SQL = """
SELECT a.id AS activity_id, min(k.id) AS campaign_id
FROM activity a JOIN activity_contact ac ON ac.activity_id = a.id AND ac.record_type_id = 2
JOIN contact c ON c.id = ac.contact_id
JOIN campaign k ON lower(c.source) = lower('speakout petition ' || k.external_identifier)
WHERE a.activity_type_id = 57 AND a.subject = 'updateBySQL' AND a.campaign_id IS NULL
GROUP BY a.id HAVING count(DISTINCT k.id) = 1 AND min(k.id) > 0
"""

BACKFILL_UNTIL_DONE_SQL = (
    "WITH " + BACKFILL_CTE
    + """, n AS (SELECT count(*) AS k FROM pending)
SELECT CAST(r AS INT) AS run_no,
       CAST(greatest(least(1000, (SELECT k FROM n) - (r - 1) * 1000), 0) AS BIGINT) AS created
FROM generate_series(1, CAST(ceil((SELECT k FROM n) / 1000.0) AS BIGINT) + 1) AS g(r)"""
)
