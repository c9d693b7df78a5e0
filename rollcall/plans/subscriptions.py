"""Subscription history reports and the backfill preview, without writing.

Each function takes a Spark session and a table location.  The ``*_SQL``
constants state the same results in plain SQL for an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.columns import month_start
from rollcall.model import (
    BACKFILL_DEFAULT_LIMIT,
    JOIN_TYPE_ID,
    PETITION_PREFIX,
    TOLERANCE_SECONDS,
    Tables,
)
from rollcall.operators import history as ops
from rollcall.operators.reach import active_members as current_members
from rollcall.operators.sketches import approx_distinct_count
from rollcall.runtime import freeze
from rollcall.settings import member_group
from rollcall.sources.tables import load_tables

# Quantile search accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def pending_of(t: Tables, group_id: int, type_id: int, tolerance: int = TOLERANCE_SECONDS) -> DataFrame:
    """Pending subscribers of one group: ``contact_id``."""
    added = ops.added_events(t.subscription_history, group_id)
    acts = ops.source_activities(t.activity, t.activity_contact, type_id)
    covered = ops.covered_contacts(added, acts, tolerance)
    return ops.pending_contacts(ops.distinct_subscribers(added), covered)


def preview_of(
    t: Tables,
    group_id: int,
    type_id: int,
    prefix: str = PETITION_PREFIX,
    tolerance: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Every pending subscriber with its first Added date and campaign."""
    added = ops.added_events(t.subscription_history, group_id)
    pending = pending_of(t, group_id, type_id, tolerance)
    dated = pending.join(ops.first_added(added), "contact_id", "inner")
    return ops.attribute_campaign(dated, t.contact, t.campaign, prefix).select(
        "contact_id", "joined_at", "campaign_id"
    )


# Shared SQL building blocks for group 42 and Join type 57.
BACKFILL_CTE = """
added AS (
  SELECT DISTINCT id, contact_id, date FROM subscription_history
  WHERE group_id = 42 AND status = 'Added' AND date IS NOT NULL
), acts AS (
  SELECT DISTINCT ac.activity_id, ac.contact_id, a.activity_date_time
  FROM activity_contact ac JOIN activity a ON a.id = ac.activity_id
  WHERE ac.record_type_id = 2 AND a.activity_type_id = 57
), subscribers AS (
  SELECT DISTINCT contact_id FROM added
), covered AS (
  SELECT DISTINCT e.contact_id FROM added e JOIN acts a ON a.contact_id = e.contact_id
  AND a.activity_date_time BETWEEN e.date - INTERVAL 60 SECOND AND e.date + INTERVAL 60 SECOND
), pending AS (
  SELECT contact_id FROM subscribers WHERE contact_id NOT IN (SELECT contact_id FROM covered)
), firsts AS (
  SELECT contact_id, min(date) AS joined_at FROM added GROUP BY contact_id
), keys AS (
  SELECT lower('speakout petition ' || external_identifier) AS k, count(*) AS n, max(id) AS cid
  FROM campaign WHERE external_identifier IS NOT NULL GROUP BY 1
), credited AS (
  SELECT p.contact_id,
         CASE WHEN k.n > 1 THEN error('ambiguous campaign') WHEN k.cid > 0 THEN k.cid END AS campaign_id
  FROM pending p LEFT JOIN contact c ON c.id = p.contact_id
  LEFT JOIN keys k ON lower(c.source) = k.k
), preview AS (
  SELECT p.contact_id, f.joined_at, cr.campaign_id
  FROM pending p JOIN firsts f USING (contact_id) JOIN credited cr USING (contact_id)
)"""


def added_history(spark: SparkSession, location: str, group_id: int | None = None) -> DataFrame:
    """The group's dated Added events, one row per history id."""
    group_id = member_group(spark, group_id)
    return ops.added_history(load_tables(spark, location, "subscription_history").subscription_history, group_id)


ADDED_HISTORY_SQL = "WITH " + BACKFILL_CTE + " SELECT id, contact_id, date FROM added"


def petition_contacts(spark: SparkSession, location: str, prefix: str = PETITION_PREFIX) -> DataFrame:
    """Contacts whose source names a petition."""
    return ops.petition_contacts(load_tables(spark, location, "contact").contact, prefix)


PETITION_CONTACTS_SQL = """
SELECT id AS contact_id, source FROM contact
WHERE starts_with(lower(source), 'speakout petition ')
"""


def distinct_subscribers(spark: SparkSession, location: str, group_id: int | None = None) -> DataFrame:
    """Contacts ever added to the group according to its history."""
    group_id = member_group(spark, group_id)
    t = load_tables(spark, location, "subscription_history")
    return ops.distinct_subscribers(ops.added_events(t.subscription_history, group_id))


DISTINCT_SUBSCRIBERS_SQL = "WITH " + BACKFILL_CTE + " SELECT contact_id FROM subscribers"


def source_activities(spark: SparkSession, location: str, type_id: int = JOIN_TYPE_ID) -> DataFrame:
    """Join activities of each contact, linked as source contact."""
    t = load_tables(spark, location, "activity", "activity_contact")
    return ops.source_activities(t.activity, t.activity_contact, type_id)


SOURCE_ACTIVITIES_SQL = "WITH " + BACKFILL_CTE + " SELECT * FROM acts"


def covered_contacts(
    spark: SparkSession, location: str, group_id: int | None = None, type_id: int = JOIN_TYPE_ID
) -> DataFrame:
    """Subscribers who already have a Join activity near one of their Added events."""
    group_id = member_group(spark, group_id)
    t = load_tables(spark, location, "subscription_history", "activity", "activity_contact")
    added = ops.added_events(t.subscription_history, group_id)
    return ops.covered_contacts(added, ops.source_activities(t.activity, t.activity_contact, type_id))


COVERED_CONTACTS_SQL = "WITH " + BACKFILL_CTE + " SELECT contact_id FROM covered"


def pending_contacts(
    spark: SparkSession, location: str, group_id: int | None = None, type_id: int = JOIN_TYPE_ID
) -> DataFrame:
    """Subscribers of the group who still need a Join activity."""
    group_id = member_group(spark, group_id)
    return pending_of(load_tables(spark, location, "subscription_history", "activity", "activity_contact"), group_id, type_id)


PENDING_CONTACTS_SQL = "WITH " + BACKFILL_CTE + " SELECT contact_id FROM pending"


def history_exact_matches(
    spark: SparkSession, location: str, group_id: int | None = None, type_id: int = JOIN_TYPE_ID
) -> DataFrame:
    """Each Added event with the Join activities of its contact at exactly the same second."""
    group_id = member_group(spark, group_id)
    t = load_tables(spark, location, "subscription_history", "activity", "activity_contact")
    added = ops.added_history(t.subscription_history, group_id)
    return ops.history_exact_matches(added, ops.source_activities(t.activity, t.activity_contact, type_id))


HISTORY_EXACT_MATCHES_SQL = (
    "WITH " + BACKFILL_CTE
    + """ SELECT e.id, e.contact_id, e.date,
       CASE WHEN a.activity_id IS NOT NULL THEN e.id END AS history_id, a.activity_id
FROM added e LEFT JOIN acts a
  ON a.contact_id = e.contact_id AND a.activity_date_time = e.date"""
)


def first_added(spark: SparkSession, location: str, group_id: int | None = None) -> DataFrame:
    """Each subscriber's first Added date in the group."""
    group_id = member_group(spark, group_id)
    t = load_tables(spark, location, "subscription_history")
    return ops.first_added(ops.added_events(t.subscription_history, group_id))


FIRST_ADDED_SQL = "WITH " + BACKFILL_CTE + " SELECT * FROM firsts"


def attribute_campaign(
    spark: SparkSession,
    location: str,
    group_id: int | None = None,
    type_id: int = JOIN_TYPE_ID,
    prefix: str = PETITION_PREFIX,
) -> DataFrame:
    """Each pending subscriber with the petition campaign its source names, if exactly one."""
    group_id = member_group(spark, group_id)
    t = load_tables(spark, location, "contact", "campaign", "subscription_history", "activity", "activity_contact")
    return ops.attribute_campaign(pending_of(t, group_id, type_id), t.contact, t.campaign, prefix)


ATTRIBUTE_CAMPAIGN_SQL = "WITH " + BACKFILL_CTE + " SELECT * FROM credited"


def backfill_batch(
    spark: SparkSession,
    location: str,
    group_id: int | None = None,
    type_id: int = JOIN_TYPE_ID,
    limit: int | None = BACKFILL_DEFAULT_LIMIT,
) -> DataFrame:
    """The pending subscribers one backfill run handles, frozen."""
    group_id = member_group(spark, group_id)
    t = load_tables(spark, location, "subscription_history", "activity", "activity_contact")
    return freeze(ops.backfill_batch(pending_of(t, group_id, type_id), limit))


BACKFILL_BATCH_SQL = (
    "WITH " + BACKFILL_CTE + " SELECT contact_id FROM pending ORDER BY contact_id LIMIT 1000"
)


def nearest_offsets(t: Tables, group_id: int, type_id: int) -> DataFrame:
    """Each distinct Added event of the group with the distance to its nearest Join."""
    added = ops.added_history(t.subscription_history, group_id)
    acts = ops.source_activities(t.activity, t.activity_contact, type_id)
    return ops.nearest_activity_seconds(added, acts)


def nearest_join_offset(
    spark: SparkSession,
    location: str,
    group_id: int | None = None,
    type_id: int = JOIN_TYPE_ID,
    tolerance: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """How far each Added event lies from its contact's nearest Join activity."""
    group_id = member_group(spark, group_id)
    near = nearest_offsets(load_tables(spark, location, "subscription_history", "activity", "activity_contact"), group_id, type_id)
    return near.select(
        "id",
        "contact_id",
        F.col("nearest_seconds").cast("long").alias("nearest_seconds"),
        (F.col("nearest_seconds") <= tolerance).alias("within_tolerance"),
    )


NEAREST_JOIN_OFFSET_SQL = (
    "WITH " + BACKFILL_CTE
    + """, near AS (
  SELECT e.id, e.contact_id,
         min(abs(date_diff('second', e.date, a.activity_date_time))) AS nearest_seconds
  FROM added e LEFT JOIN acts a
    ON a.contact_id = e.contact_id AND a.activity_date_time IS NOT NULL
  GROUP BY e.id, e.contact_id
) SELECT id, contact_id, nearest_seconds, nearest_seconds <= 60 AS within_tolerance FROM near"""
)


def members_without_added_history(
    spark: SparkSession, location: str, group_id: int | None = None
) -> DataFrame:
    """Current Added members whose history holds no dated Added event."""
    group_id = member_group(spark, group_id)
    t = load_tables(spark, location, "subscription_history", "group_contact")
    subscribers = ops.distinct_subscribers(ops.added_events(t.subscription_history, group_id))
    return current_members(t.group_contact, group_id).join(subscribers, "contact_id", "left_anti")


MEMBERS_WITHOUT_ADDED_HISTORY_SQL = (
    "WITH " + BACKFILL_CTE
    + """ SELECT DISTINCT contact_id FROM group_contact
WHERE group_id = 42 AND status = 'Added'
  AND contact_id NOT IN (SELECT contact_id FROM subscribers)"""
)


def subscribers_not_members(spark: SparkSession, location: str, group_id: int | None = None) -> DataFrame:
    """Contacts once added by history who are no longer Added members, with their row count."""
    group_id = member_group(spark, group_id)
    t = load_tables(spark, location, "subscription_history", "group_contact")
    subscribers = ops.distinct_subscribers(ops.added_events(t.subscription_history, group_id))
    gone = subscribers.join(current_members(t.group_contact, group_id), "contact_id", "left_anti")
    rows = (
        t.group_contact.where(F.col("group_id") == group_id)
        .groupBy("contact_id")
        .agg(F.count(F.lit(1)).alias("current_rows"))
    )
    return gone.join(rows, "contact_id", "left").select(
        "contact_id", F.coalesce("current_rows", F.lit(0)).cast("long").alias("current_rows")
    )


SUBSCRIBERS_NOT_MEMBERS_SQL = (
    "WITH " + BACKFILL_CTE
    + """ SELECT s.contact_id,
       (SELECT count(*) FROM group_contact g WHERE g.group_id = 42 AND g.contact_id = s.contact_id)
         AS current_rows
FROM subscribers s
WHERE s.contact_id NOT IN (
  SELECT contact_id FROM group_contact WHERE group_id = 42 AND status = 'Added')"""
)


def monthly_new_subscribers(spark: SparkSession, location: str, group_id: int | None = None) -> DataFrame:
    """New subscribers per calendar month, by first Added date."""
    group_id = member_group(spark, group_id)
    t = load_tables(spark, location, "subscription_history")
    firsts = ops.first_added(ops.added_events(t.subscription_history, group_id))
    return firsts.groupBy(month_start("joined_at").alias("month")).agg(
        F.count(F.lit(1)).alias("new_subscribers")
    )


MONTHLY_NEW_SUBSCRIBERS_SQL = (
    "WITH " + BACKFILL_CTE
    + """ SELECT CAST(date_trunc('month', joined_at) AS DATE) AS month, count(*) AS new_subscribers
FROM firsts GROUP BY 1"""
)


def pending_with_existing_join(
    spark: SparkSession, location: str, group_id: int | None = None, type_id: int = JOIN_TYPE_ID
) -> DataFrame:
    """Pending subscribers that already have a Join activity too far from their subscriptions."""
    group_id = member_group(spark, group_id)
    t = load_tables(spark, location, "activity", "activity_contact", "subscription_history")
    pending = pending_of(t, group_id, type_id)
    acts = ops.source_activities(t.activity, t.activity_contact, type_id).where(
        F.col("activity_date_time").isNotNull()
    )
    counts = acts.groupBy("contact_id").agg(
        F.count_distinct("activity_id").alias("join_activities")
    )
    nearest = (
        nearest_offsets(t, group_id, type_id)
        .join(pending, "contact_id", "left_semi")
        .groupBy("contact_id")
        .agg(F.min("nearest_seconds").cast("long").alias("nearest_seconds"))
    )
    return pending.join(counts, "contact_id", "inner").join(nearest, "contact_id", "inner").select(
        "contact_id", "join_activities", "nearest_seconds"
    )


PENDING_WITH_EXISTING_JOIN_SQL = (
    "WITH " + BACKFILL_CTE
    + """ SELECT p.contact_id, count(DISTINCT a.activity_id) AS join_activities,
       min(abs(date_diff('second', e.date, a.activity_date_time))) AS nearest_seconds
FROM pending p JOIN acts a ON a.contact_id = p.contact_id AND a.activity_date_time IS NOT NULL
JOIN added e ON e.contact_id = p.contact_id
GROUP BY p.contact_id"""
)


def history_exact_match_counts(spark: SparkSession, location: str, type_id: int = JOIN_TYPE_ID) -> DataFrame:
    """Per group: distinct dated Added events and how many have a Join at the same second."""
    t = load_tables(spark, location, "subscription_history", "activity", "activity_contact")
    events = ops.added_events(t.subscription_history, None).dropDuplicates(["id"])
    times = (
        ops.source_activities(t.activity, t.activity_contact, type_id)
        .where(F.col("activity_date_time").isNotNull())
        .select("contact_id", F.col("activity_date_time").alias("date"))
        .distinct()
        .withColumn("_exact", F.lit(1))
    )
    return (
        events.join(times, ["contact_id", "date"], "left")
        .groupBy("group_id")
        .agg(
            F.count(F.lit(1)).alias("added_events"),
            F.count("_exact").alias("exact_matches"),
        )
    )


HISTORY_EXACT_MATCH_COUNTS_SQL = """
WITH events AS (
  SELECT DISTINCT id, group_id, contact_id, date FROM subscription_history
  WHERE status = 'Added' AND date IS NOT NULL
), times AS (
  SELECT DISTINCT ac.contact_id, a.activity_date_time AS date
  FROM activity_contact ac JOIN activity a ON a.id = ac.activity_id
  WHERE ac.record_type_id = 2 AND a.activity_type_id = 57 AND a.activity_date_time IS NOT NULL
)
SELECT e.group_id, count(*) AS added_events, count(t.date) AS exact_matches
FROM events e LEFT JOIN times t ON t.contact_id = e.contact_id AND t.date = e.date
GROUP BY e.group_id
"""


def pending_count_by_group(
    spark: SparkSession, location: str, type_id: int = JOIN_TYPE_ID, tolerance: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Per group: subscribers, those covered by a Join activity, and those pending."""
    t = load_tables(spark, location, "subscription_history", "activity", "activity_contact")
    added = ops.added_events(t.subscription_history, None)
    acts = ops.source_activities(t.activity, t.activity_contact, type_id)
    covered = ops.covered_contacts(added, acts, tolerance, by_group=True).withColumn(
        "_covered", F.lit(1)
    )
    subscribers = ops.distinct_subscribers(added, by_group=True)
    return (
        subscribers.join(covered, ["group_id", "contact_id"], "left")
        .groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("subscribers"), F.count("_covered").alias("covered"))
        .select(
            "group_id",
            "subscribers",
            "covered",
            (F.col("subscribers") - F.col("covered")).alias("pending"),
        )
    )


PENDING_COUNT_BY_GROUP_SQL = """
WITH added AS (
  SELECT DISTINCT group_id, contact_id, date FROM subscription_history
  WHERE status = 'Added' AND date IS NOT NULL
), acts AS (
  SELECT DISTINCT ac.contact_id, a.activity_date_time
  FROM activity_contact ac JOIN activity a ON a.id = ac.activity_id
  WHERE ac.record_type_id = 2 AND a.activity_type_id = 57
), subscribers AS (
  SELECT DISTINCT group_id, contact_id FROM added
), covered AS (
  SELECT DISTINCT e.group_id, e.contact_id FROM added e JOIN acts a ON a.contact_id = e.contact_id
  AND a.activity_date_time BETWEEN e.date - INTERVAL 60 SECOND AND e.date + INTERVAL 60 SECOND
)
SELECT s.group_id, count(*) AS subscribers, count(c.contact_id) AS covered,
       count(*) - count(c.contact_id) AS pending
FROM subscribers s LEFT JOIN covered c ON c.group_id = s.group_id AND c.contact_id = s.contact_id
GROUP BY s.group_id
"""


def backfill_preview(
    spark: SparkSession,
    location: str,
    group_id: int | None = None,
    type_id: int = JOIN_TYPE_ID,
    prefix: str = PETITION_PREFIX,
) -> DataFrame:
    """The Join activity an unlimited backfill would create for each pending subscriber."""
    group_id = member_group(spark, group_id)
    return preview_of(load_tables(spark, location, "subscription_history", "activity", "activity_contact", "contact", "campaign"), group_id, type_id, prefix)


BACKFILL_PREVIEW_SQL = "WITH " + BACKFILL_CTE + " SELECT * FROM preview"


def campaign_attribution_counts(
    spark: SparkSession,
    location: str,
    group_id: int | None = None,
    type_id: int = JOIN_TYPE_ID,
    prefix: str = PETITION_PREFIX,
) -> DataFrame:
    """Pending subscribers a full backfill would credit to each campaign (NULL for none)."""
    group_id = member_group(spark, group_id)
    t = load_tables(spark, location, "contact", "campaign", "subscription_history", "activity", "activity_contact")
    credited = ops.attribute_campaign(pending_of(t, group_id, type_id), t.contact, t.campaign, prefix)
    return credited.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("pending_contacts"))


CAMPAIGN_ATTRIBUTION_COUNTS_SQL = (
    "WITH " + BACKFILL_CTE
    + " SELECT campaign_id, count(*) AS pending_contacts FROM credited GROUP BY campaign_id"
)


def ambiguous_campaigns(spark: SparkSession, location: str, prefix: str = PETITION_PREFIX) -> DataFrame:
    """Campaigns whose identifiers collide up to case, with the contacts that name them."""
    t = load_tables(spark, location, "campaign", "contact")
    keyed = t.campaign.where(F.col("external_identifier").isNotNull()).select(
        F.col("id").alias("campaign_id"), F.lower("external_identifier").alias("identifier_key")
    )
    shared = (
        keyed.groupBy("identifier_key")
        .agg(F.count(F.lit(1)).alias("campaigns"))
        .where(F.col("campaigns") > 1)
    )
    lookups = shared.select("identifier_key", F.concat(F.lit(prefix.lower()), "identifier_key").alias("_src"))
    naming = (
        t.contact.select(F.lower("source").alias("_src"))
        .where(F.col("_src").startswith(prefix.lower()))
        .join(lookups, "_src", "inner")
        .groupBy("identifier_key")
        .agg(F.count(F.lit(1)).alias("contacts_naming"))
    )
    return (
        keyed.join(shared, "identifier_key", "inner")
        .join(naming, "identifier_key", "left")
        .select(
            "campaign_id",
            "identifier_key",
            "campaigns",
            F.coalesce("contacts_naming", F.lit(0)).cast("long").alias("contacts_naming"),
        )
    )


AMBIGUOUS_CAMPAIGNS_SQL = """
WITH keyed AS (
  SELECT id AS campaign_id, lower(external_identifier) AS identifier_key FROM campaign
  WHERE external_identifier IS NOT NULL
), shared AS (
  SELECT identifier_key, count(*) AS campaigns FROM keyed GROUP BY 1 HAVING count(*) > 1
)
SELECT k.campaign_id, k.identifier_key, s.campaigns,
       (SELECT count(*) FROM contact c
        WHERE lower(c.source) = 'speakout petition ' || k.identifier_key) AS contacts_naming
FROM keyed k JOIN shared s USING (identifier_key)
"""


def join_offset_quantiles(
    spark: SparkSession,
    location: str,
    group_id: int | None = None,
    type_id: int = JOIN_TYPE_ID,
    probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
) -> DataFrame:
    """Approximate quantiles of the distance from Added events to the nearest Join."""
    group_id = member_group(spark, group_id)
    near = nearest_offsets(load_tables(spark, location, "subscription_history", "activity", "activity_contact"), group_id, type_id).where(
        F.col("nearest_seconds").isNotNull()
    )
    qs = list(probabilities)
    values = near.agg(
        F.percentile_approx("nearest_seconds", qs, QUANTILE_ACCURACY).alias("_v")
    )
    return values.select(
        F.posexplode(F.array(*[F.lit(float(q)) for q in qs])).alias("_i", "q"),
        "_v",
    ).select("q", F.col("_v")[F.col("_i")].cast("double").alias("seconds"))


def approx_subscribers_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct contacts with an Added event per group and calendar month."""
    t = load_tables(spark, location, "subscription_history")
    events = ops.added_events(t.subscription_history, None).withColumn("month", month_start("date"))
    return approx_distinct_count(events, ["group_id", "month"], "contact_id", "approx_subscribers")


def community_size_by_month(spark: SparkSession, location: str, group_id: int | None = None) -> DataFrame:
    """How many contacts the history shows as members of the group at each month end."""
    group_id = member_group(spark, group_id)
    return ops.members_by_month(load_tables(spark, location, "subscription_history").subscription_history, group_id)


COMMUNITY_SIZE_BY_MONTH_SQL = """
WITH ev AS (
  SELECT * FROM subscription_history WHERE group_id = 42 AND date IS NOT NULL
), months AS (
  SELECT CAST(m AS DATE) AS month
  FROM range((SELECT date_trunc('month', min(date)) FROM ev),
             (SELECT date_trunc('month', max(date)) FROM ev) + INTERVAL 1 MONTH,
             INTERVAL 1 MONTH) t(m)
), latest AS (
  SELECT m.month, e.contact_id, e.status,
         row_number() OVER (PARTITION BY m.month, e.contact_id ORDER BY e.date DESC, e.id DESC) AS rn
  FROM months m JOIN ev e ON e.date < m.month + INTERVAL 1 MONTH
)
SELECT m.month, count(l.contact_id) AS members
FROM months m LEFT JOIN latest l ON l.month = m.month AND l.rn = 1 AND l.status = 'Added'
GROUP BY m.month
"""


def join_activity_duplicates(
    spark: SparkSession,
    location: str,
    group_id: int | None = None,
    type_id: int = JOIN_TYPE_ID,
    tolerance: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Added events with more than one Join activity of their contact within the tolerance."""
    group_id = member_group(spark, group_id)
    t = load_tables(spark, location, "subscription_history", "activity", "activity_contact")
    added = ops.added_history(t.subscription_history, group_id)
    acts = ops.source_activities(t.activity, t.activity_contact, type_id)
    return ops.repeated_joins(added, acts, tolerance)


JOIN_ACTIVITY_DUPLICATES_SQL = (
    "WITH " + BACKFILL_CTE
    + """ SELECT e.id, e.contact_id, e.date, count(DISTINCT a.activity_id) AS join_activities
FROM added e JOIN acts a ON a.contact_id = e.contact_id
  AND a.activity_date_time BETWEEN e.date - INTERVAL 60 SECOND AND e.date + INTERVAL 60 SECOND
GROUP BY e.id, e.contact_id, e.date HAVING count(DISTINCT a.activity_id) > 1"""
)


def membership_changes_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Added and Removed events per group and calendar month, for growth and churn charts."""
    return ops.changes_by_month(load_tables(spark, location, "subscription_history").subscription_history)


MEMBERSHIP_CHANGES_BY_MONTH_SQL = """
SELECT group_id, CAST(date_trunc('month', date) AS DATE) AS month,
       count(DISTINCT CASE WHEN status = 'Added' THEN id END) AS added_events,
       count(DISTINCT CASE WHEN status = 'Removed' THEN id END) AS removed_events
FROM subscription_history
WHERE date IS NOT NULL AND status IN ('Added', 'Removed')
GROUP BY 1, 2
"""


def membership_drift(spark: SparkSession, location: str) -> DataFrame:
    """Pairs whose latest history status and current membership disagree about being Added."""
    t = load_tables(spark, location, "subscription_history", "group_contact")
    return ops.membership_drift(t.subscription_history, t.group_contact)


MEMBERSHIP_DRIFT_SQL = """
WITH latest AS (
  SELECT group_id, contact_id, status FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, contact_id ORDER BY date DESC, id DESC) AS rn
    FROM subscription_history WHERE date IS NOT NULL
  ) WHERE rn = 1
), cur AS (
  SELECT DISTINCT group_id, contact_id FROM group_contact WHERE status = 'Added'
)
SELECT coalesce(l.group_id, c.group_id) AS group_id, coalesce(l.contact_id, c.contact_id) AS contact_id,
       l.status AS history_status, c.contact_id IS NOT NULL AS current_added
FROM latest l FULL OUTER JOIN cur c ON l.group_id = c.group_id AND l.contact_id = c.contact_id
WHERE coalesce(l.status = 'Added', false) <> (c.contact_id IS NOT NULL)
"""
