"""Subscription history, Join activities, coverage and campaign attribution.

An *Added event* of group g is a ``subscription_history`` row of g with status
exactly ``Added`` and a date.  A contact's *source activities* of type t are
activities of that type linked to it in role 2 (source contact).  A subscriber
is *covered* when any of its Added events lies within the tolerance (60 s,
inclusive, either side) of any of its source activities; coverage is per
contact, so one activity covers every group.  Subscribers that are not covered
are *pending* and get a Join activity at their first Added date.

Time matching is written as equi-joins on the contact plus a time bucket, never
as a per-contact cross product, so a contact holding a large share of the
history (an import account, say) is split across many join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.columns import (
    campaign_key,
    epoch_seconds,
    is_added,
    month_start,
    petition_source_key,
    within,
)
from rollcall.model import ADDED, BACKFILL_DEFAULT_LIMIT, BACKFILL_SUBJECT, REMOVED, SOURCE_ROLE, TOLERANCE_SECONDS

# Width of the time buckets that split one contact's events for the nearest
# activity search.
NEAREST_BUCKET_SECONDS = 86_400


def added_events(history: DataFrame, group_id: int | None) -> DataFrame:
    """Added events with a date, repeats kept: ``id``, ``group_id``, ``contact_id``, ``date``.

    Operators that only take minima, distinct contacts or existence use this
    form and skip the shuffle that removing repeated deliveries would cost.
    """
    rows = history.where(is_added() & F.col("date").isNotNull())
    if group_id is not None:
        rows = rows.where(F.col("group_id") == F.lit(group_id))
    return rows.select("id", "group_id", "contact_id", "date")


def added_history(history: DataFrame, group_id: int) -> DataFrame:
    """One row per distinct history id of the group's Added events: ``id``, ``contact_id``, ``date``."""
    return (
        added_events(history, group_id)
        .dropDuplicates(["id"])
        .select("id", "contact_id", "date")
    )


def _by(by_group: bool) -> list[str]:
    return ["group_id", "contact_id"] if by_group else ["contact_id"]


def distinct_subscribers(added: DataFrame, by_group: bool = False) -> DataFrame:
    """Contacts with at least one Added event (per group with ``by_group``)."""
    return added.select(*_by(by_group)).distinct()


def first_added(added: DataFrame, by_group: bool = False) -> DataFrame:
    """Earliest Added date per subscriber: ``contact_id``, ``joined_at``."""
    return added.groupBy(*_by(by_group)).agg(F.min("date").alias("joined_at"))


def source_activities(activity: DataFrame, activity_contact: DataFrame, type_id: int, *more: str) -> DataFrame:
    """Distinct (activity, contact) pairs of type ``type_id`` in role 2, with the activity time and columns ``more``.

    Links to missing activities drop out; repeated links give one row.  The
    join is on ``activity_id``, so the distinct that follows needs no shuffle of
    its own.
    """
    links = activity_contact.where(F.col("record_type_id") == SOURCE_ROLE).select(
        "activity_id", "contact_id"
    )
    acts = activity.where(F.col("activity_type_id") == F.lit(type_id)).select(
        F.col("id").alias("activity_id"), "activity_date_time", *more
    )
    return links.join(acts, "activity_id", "inner").distinct()


def band_matches(
    events: DataFrame,
    activities: DataFrame,
    tolerance: int,
    how: str,
    *more: str,
) -> DataFrame:
    """Join events to activities (and their columns ``more``) of the same contact within ``tolerance`` seconds.

    Activities fall in one bucket of width ``max(2 * tolerance, 1)`` seconds;
    each event probes the one or two buckets its window overlaps.  The join key
    is ``(contact_id, bucket)`` with the exact interval test as a residual, so a
    contact with very many rows is spread over as many keys as it has busy
    time buckets.
    """
    width = max(2 * int(tolerance), 1)
    sec = epoch_seconds("date")
    probes = events.withColumn(
        "_bucket",
        F.explode(
            F.sequence(
                F.floor((sec - tolerance) / width).cast("long"),
                F.floor((sec + tolerance) / width).cast("long"),
            )
        ),
    )
    acts = activities.where(F.col("activity_date_time").isNotNull()).select(
        F.col("contact_id").alias("_a_contact"),
        "activity_id",
        "activity_date_time",
        F.floor(epoch_seconds("activity_date_time") / width).cast("long").alias("_a_bucket"),
        *more,
    )
    cond = (
        (F.col("contact_id") == F.col("_a_contact"))
        & (F.col("_bucket") == F.col("_a_bucket"))
        & within("activity_date_time", "date", tolerance)
    )
    return probes.join(acts, cond, how)


def covered_contacts(
    added: DataFrame,
    activities: DataFrame,
    tolerance: int = TOLERANCE_SECONDS,
    by_group: bool = False,
) -> DataFrame:
    """Subscribers with any Added event within ``tolerance`` of one of their source activities."""
    matched = band_matches(added, activities, tolerance, "left_semi")
    return matched.select(*_by(by_group)).distinct()


def pending_contacts(subscribers: DataFrame, covered: DataFrame) -> DataFrame:
    """Subscribers that are not covered."""
    keys = [c for c in ("group_id", "contact_id") if c in subscribers.columns]
    return subscribers.join(covered, keys, "left_anti")


def history_exact_matches(added: DataFrame, activities: DataFrame) -> DataFrame:
    """Each Added event with the source activities at exactly its second, or one NULL row.

    Columns ``id``, ``contact_id``, ``date``, ``history_id``, ``activity_id``.
    The equi-join is on contact and time, so a busy contact is split by time.
    """
    acts = activities.where(F.col("activity_date_time").isNotNull()).select(
        F.col("contact_id").alias("_a_contact"),
        F.col("activity_date_time").alias("_a_time"),
        "activity_id",
    )
    cond = (F.col("contact_id") == F.col("_a_contact")) & (F.col("date") == F.col("_a_time"))
    joined = added.join(acts, cond, "left")
    return joined.select(
        "id",
        "contact_id",
        "date",
        F.when(F.col("activity_id").isNotNull(), F.col("id")).alias("history_id"),
        "activity_id",
    )


def nearest_activity_seconds(
    events: DataFrame,
    activities: DataFrame,
    bucket_seconds: int = NEAREST_BUCKET_SECONDS,
) -> DataFrame:
    """For each event, whole seconds to the nearest source activity of its contact.

    Adds ``nearest_seconds`` (NULL when the contact has no dated activity) to
    ``events`` (which needs ``contact_id`` and ``date``).  This is an as-of
    search in both directions written with windows in two levels, so no single
    task ever holds one contact's whole history:

    1. events and activities share ``(contact, day bucket)`` windows that give
       the previous and next activity inside the bucket;
    2. a much smaller table of per-bucket activity minima and maxima, windowed
       per contact over buckets, gives the nearest activity in earlier or later
       buckets for events whose own bucket has none on that side.
    """
    width = int(bucket_seconds)
    ev = events.withColumn("_sec", epoch_seconds("date")).withColumn(
        "_b", F.floor(F.col("_sec") / width).cast("long")
    )
    acts = (
        activities.where(F.col("activity_date_time").isNotNull())
        .select("contact_id", epoch_seconds("activity_date_time").alias("_sec"))
        .distinct()
        .withColumn("_b", F.floor(F.col("_sec") / width).cast("long"))
    )
    probe = ev.select("contact_id", "_b", "_sec", F.lit(None).cast("long").alias("_act"), F.lit(True).alias("_is_event"))
    marks = acts.select("contact_id", "_b", "_sec", F.col("_sec").alias("_act"), F.lit(False).alias("_is_event"))
    both = probe.unionByName(marks)
    inside = Window.partitionBy("contact_id", "_b").orderBy("_sec", "_is_event")
    before = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = inside.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    near_in = (
        both.select(
            "contact_id",
            "_b",
            "_sec",
            "_is_event",
            F.last("_act", ignorenulls=True).over(before).alias("_prev"),
            F.first("_act", ignorenulls=True).over(after).alias("_next"),
        )
        .where("_is_event")
        .select("contact_id", "_b", "_sec", "_prev", "_next")
        .distinct()
    )
    per_bucket = (
        acts.groupBy("contact_id", "_b")
        .agg(F.min("_sec").alias("_lo"), F.max("_sec").alias("_hi"))
        .unionByName(
            ev.select(
                "contact_id", "_b", F.lit(None).cast("long").alias("_lo"), F.lit(None).cast("long").alias("_hi")
            ).distinct()
        )
        .groupBy("contact_id", "_b")
        .agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    )
    across = Window.partitionBy("contact_id").orderBy("_b")
    neighbours = per_bucket.select(
        "contact_id",
        "_b",
        F.last("_hi", ignorenulls=True)
        .over(across.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_prev_b"),
        F.first("_lo", ignorenulls=True)
        .over(across.rowsBetween(1, Window.unboundedFollowing))
        .alias("_next_b"),
    )
    nearest = near_in.join(neighbours, ["contact_id", "_b"], "left").select(
        "contact_id",
        "_sec",
        F.least(
            F.col("_sec") - F.coalesce("_prev", "_prev_b"),
            F.coalesce("_next", "_next_b") - F.col("_sec"),
        ).alias("nearest_seconds"),
    )
    return ev.join(nearest, ["contact_id", "_sec"], "left").drop("_sec", "_b")


def petition_contacts(contact: DataFrame, prefix: str) -> DataFrame:
    """Contacts whose source, ignoring case, starts with ``prefix``: ``contact_id``, ``source``."""
    return contact.where(petition_source_key().startswith(prefix.lower())).select(
        F.col("id").alias("contact_id"), "source"
    )


def campaign_keys(campaign: DataFrame, prefix: str) -> DataFrame:
    """Lookup keys of the campaigns: ``_key``, number of campaigns ``_n`` and ``_campaign``."""
    return (
        campaign.where(F.col("external_identifier").isNotNull())
        .select(campaign_key(prefix).alias("_key"), "id")
        .groupBy("_key")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("id").alias("_campaign"))
    )


def named_campaign(
    batch: DataFrame, contact: DataFrame, campaign: DataFrame, prefix: str
) -> DataFrame:
    """Add ``campaign_id``, the campaign that the contact's source names, to ``batch``.

    It is the one whose lower-cased ``prefix + external_identifier`` equals the
    contact's lower-cased source.  No contact row or no match gives NULL.  Two
    matching campaigns fail the query, but only for contacts of the batch.
    """
    sources = petition_contacts(contact, prefix).select(
        "contact_id", petition_source_key().alias("_src")
    )
    keys = campaign_keys(campaign, prefix)
    looked_up = batch.join(sources, "contact_id", "left").join(
        keys, F.col("_src") == F.col("_key"), "left"
    )
    campaign_id = F.when(
        F.col("_n") > 1,
        F.raise_error(
            F.concat(
                F.lit("ambiguous campaign for contact "),
                F.col("contact_id").cast("string"),
                F.lit(": several campaigns match source "),
                F.col("_src"),
            )
        ).cast("long"),
    ).otherwise(F.col("_campaign"))
    return looked_up.select(*batch.columns, campaign_id.alias("campaign_id"))


def attribute_campaign(
    batch: DataFrame, contact: DataFrame, campaign: DataFrame, prefix: str
) -> DataFrame:
    """Add ``campaign_id``, the campaign to credit, to ``batch`` (which has ``contact_id``).

    That is the named campaign (:func:`named_campaign`), or NULL if its id is 0 or less.
    """
    named = named_campaign(batch, contact, campaign, prefix)
    return named.withColumn("campaign_id", F.when(F.col("campaign_id") > 0, F.col("campaign_id")))


def late_credits(
    activity: DataFrame, activity_contact: DataFrame, contact: DataFrame, campaign: DataFrame, activity_type_id: int, prefix: str
) -> DataFrame:
    """``activity_id`` and ``campaign_id`` of the backfilled activities that can be credited now.

    The source contacts of an activity must name one campaign between them, with an id above 0.
    """
    open_ids = activity.where(uncredited(activity_type_id)).select(F.col("id").alias("activity_id")).distinct()
    people = activity_contact.where(F.col("record_type_id") == SOURCE_ROLE).select("activity_id", "contact_id").distinct()
    named = named_campaign(people.join(open_ids, "activity_id"), contact, campaign, prefix)
    return (
        named.groupBy("activity_id")
        .agg(F.min("campaign_id").alias("campaign_id"), F.max("campaign_id").alias("other"))
        .where("campaign_id = other AND campaign_id > 0")
        .drop("other")
    )


def uncredited(activity_type_id: int) -> Column:
    """Activities that the backfill created without a campaign."""
    return (
        (F.col("activity_type_id") == activity_type_id) & (F.col("subject") == BACKFILL_SUBJECT) & F.col("campaign_id").isNull()
    )


def backfill_limit(limit: int | None) -> int | None:
    """Batch size of one backfill run: None is unlimited and 0 creates nothing."""
    if limit is None:
        return None
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    return limit


def backfill_batch(pending: DataFrame, limit: int | None = BACKFILL_DEFAULT_LIMIT) -> DataFrame:
    """The pending contacts one backfill run handles: the ``limit`` lowest ids."""
    n = backfill_limit(limit)
    if n is None:
        return pending
    return pending.orderBy("contact_id").limit(n)


def members_by_month(history: DataFrame, group_id: int) -> DataFrame:
    """Members of a group at each month end according to its history: ``month``, ``members``.

    A contact is a member at a month's end when its latest dated history row of
    the group up to then (latest date, highest id on ties) has status exactly
    ``Added``.  The history is first reduced to each contact's last row per
    month (a partial aggregate, so a busy contact collapses map-side); each
    contact then holds at most one row per month, and a window over those rows
    turns membership spans into +1/-1 changes that a running sum over the
    months adds up.  One row per month from the first to the last dated event.
    """
    events = history.where((F.col("group_id") == group_id) & F.col("date").isNotNull())
    monthly = (
        events.groupBy("contact_id", month_start("date").alias("month"))
        .agg(F.max(F.struct("date", "id", "status")).alias("_last"))
        .select("contact_id", "month", (F.col("_last.status") == F.lit(ADDED)).alias("_added"))
    )
    following = F.lead("month").over(Window.partitionBy("contact_id").orderBy("month"))
    spans = monthly.withColumn("_until", following).where("_added").select("month", "_until")
    changes = (
        spans.select("month", F.lit(1).alias("_delta"))
        .unionByName(
            spans.where(F.col("_until").isNotNull()).select(
                F.col("_until").alias("month"), F.lit(-1).alias("_delta")
            )
        )
        .groupBy("month")
        .agg(F.sum("_delta").alias("_delta"))
    )
    bounds = monthly.agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    months = bounds.select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    # One row per calendar month of the history's span: a small, bounded table.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.join(changes, "month", "left").select(
        "month",
        F.sum(F.coalesce("_delta", F.lit(0))).over(running).cast("long").alias("members"),
    )


def repeated_joins(added: DataFrame, activities: DataFrame, tolerance: int = TOLERANCE_SECONDS) -> DataFrame:
    """Added events with two or more source activities of their contact within the tolerance.

    ``added`` holds distinct events (``id``, ``contact_id``, ``date``).  Adds
    ``join_activities``, the number of distinct such activities.
    """
    matched = band_matches(added.select("id", "contact_id", "date"), activities, tolerance, "inner")
    return (
        matched.groupBy("id", "contact_id", "date")
        .agg(F.count_distinct("activity_id").alias("join_activities"))
        .where(F.col("join_activities") > 1)
    )


def changes_by_month(history: DataFrame) -> DataFrame:
    """Distinct Added and Removed history events per group and calendar month.

    Only dated rows with an exact label count; a repeated delivery counts once.
    """
    dated = history.where(F.col("date").isNotNull() & F.col("status").isin(ADDED, REMOVED))
    return dated.groupBy("group_id", month_start("date").alias("month")).agg(
        F.count_distinct(F.when(F.col("status") == ADDED, F.col("id"))).alias("added_events"),
        F.count_distinct(F.when(F.col("status") == REMOVED, F.col("id"))).alias("removed_events"),
    )


def membership_drift(history: DataFrame, group_contact: DataFrame) -> DataFrame:
    """Group and contact pairs where the history log and the membership table disagree.

    The log says member when the pair's latest dated row (latest date, highest
    id on ties) is exactly ``Added``; the table says member when the pair has a
    row with status exactly ``Added``.  Both sides are reduced to one row per
    pair before a full outer join on the pair.
    """
    latest = (
        history.where(F.col("date").isNotNull())
        .groupBy("group_id", "contact_id")
        .agg(F.max(F.struct("date", "id", "status")).alias("_latest"))
        .select("group_id", "contact_id", F.col("_latest.status").alias("history_status"))
    )
    current = (
        group_contact.where(is_added())
        .select("group_id", "contact_id")
        .distinct()
        .withColumn("current_added", F.lit(True))
    )
    joined = latest.join(current, ["group_id", "contact_id"], "full_outer").select(
        "group_id",
        "contact_id",
        "history_status",
        F.coalesce("current_added", F.lit(False)).alias("current_added"),
    )
    says_member = F.coalesce(F.col("history_status") == F.lit(ADDED), F.lit(False))
    return joined.where(says_member != F.col("current_added"))
