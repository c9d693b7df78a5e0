"""Reports on who belongs to the community, who stays, who leaves and who can be won back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.columns import mailbox, month_start
from rollcall.model import JOIN_TYPE_ID, REASON_SEPARATOR, TOLERANCE_SECONDS
from rollcall.operators import history as ops
from rollcall.operators import people, periods, reach
from rollcall.plans.backfill import join_backfill
from rollcall.plans.cleanup import REPORT_RUN_TS, leave_type, run_and_publish
from rollcall.plans.subscriptions import BACKFILL_CTE
from rollcall.settings import leave_type_name, member_group
from rollcall.sources.publish import read_published
from rollcall.sources.tables import load_tables, table_path


def membership_periods(spark: SparkSession, location: str) -> DataFrame:
    """Every unbroken period for which a contact belonged to a group."""
    return periods.membership_periods(load_tables(spark, location, "subscription_history").subscription_history)


def retention_by_cohort(spark: SparkSession, location: str, group_id: int | None = None) -> DataFrame:
    """Members left in each later month of those who first joined the group in a month."""
    history = load_tables(spark, location, "subscription_history").subscription_history
    return periods.retention_by_cohort(history, member_group(spark, group_id))


def campaign_recruitment(
    spark: SparkSession, location: str, group_id: int | None = None, activity_type_id: int = JOIN_TYPE_ID, tolerance: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Subscribers each campaign's Join activities brought, and how many stayed and can be reached.

    Missing Joins are backfilled first. A subscriber counts once for each campaign that its
    Joins near a subscription name, and for none (NULL) only if they name no campaign.
    """
    group_id = member_group(spark, group_id)
    t = join_backfill(load_tables(spark, location), activity_type_id, group_id, None).tables
    added = ops.added_events(t.subscription_history, group_id)
    joins = ops.source_activities(t.activity, t.activity_contact, activity_type_id, "campaign_id")
    near = ops.band_matches(added.select("contact_id", "date"), joins, tolerance, "inner", "campaign_id")
    named = near.groupBy("contact_id").agg(F.collect_set("campaign_id").alias("campaigns"))
    flagged = lambda contacts, name: contacts.select("contact_id", F.lit(1).alias(name))
    recruits = (
        ops.distinct_subscribers(added)
        .join(named, "contact_id", "left")
        .join(flagged(reach.active_members(t.group_contact, group_id), "member"), "contact_id", "left")
        .join(flagged(reach.reachable_members(t, group_id), "reached"), "contact_id", "left")
        .select("member", "reached", F.explode_outer("campaigns").alias("campaign_id"))
    )
    counts = recruits.groupBy("campaign_id").agg(
        F.count("*").alias("recruited"), F.count("member").alias("still_members"), F.count("reached").alias("reachable")
    )
    titles = t.campaign.select(F.col("id").alias("campaign_id"), "title")
    return counts.join(titles, "campaign_id", "left").select("campaign_id", "title", "recruited", "still_members", "reachable")


def subject_reasons(subject: str = "subject"):
    """Distinct reasons of a Leave subject, or one NULL if it has none."""
    reasons = F.array_distinct(F.array_remove(F.split(subject, REASON_SEPARATOR), ""))
    return F.when(F.size(reasons) > 0, reasons).otherwise(F.array(F.lit(None).cast("string")))


def leave_reasons_by_month(
    spark: SparkSession, location: str, group_id: int | None = None, run_ts=REPORT_RUN_TS, archive: str | None = None
) -> DataFrame:
    """Removals per calendar month and reason, those of a cleanup now and of earlier ones.

    ``archive`` holds the Leave activities of earlier cleanups that are no longer among the
    activities, by default the table ``leave_activity`` of the location.
    """
    group_id, name = member_group(spark, group_id), leave_type_name(spark)
    _, out = run_and_publish(spark, location, group_id, None, name, run_ts)
    t = read_published(spark, out)
    _, type_id = leave_type(t.option_value, name)
    now = t.activity.where(F.col("activity_type_id") == type_id).select("activity_date_time", "subject")
    earlier = spark.read.parquet(archive or table_path(location, "leave_activity")).select("activity_date_time", "subject")
    dated = now.unionByName(earlier).where("activity_date_time IS NOT NULL")
    return (
        dated.select(month_start("activity_date_time").alias("month"), F.explode(subject_reasons()).alias("reason"))
        .groupBy("month", "reason")
        .agg(F.count("*").alias("removals"))
    )


def mailing_recipients(spark: SparkSession, location: str, group_id: int | None = None) -> DataFrame:
    """One address for each mailbox of the group's reachable members.

    A member is written to at its first usable primary address. Addresses that differ in
    case or outer spaces only are one mailbox, and its member with the lowest id is named.
    """
    t = load_tables(spark, location, "contact", "group_contact", "email")
    members = reach.reachable_members(t, member_group(spark, group_id))
    usable = (
        t.email.where("is_primary = 1 AND on_hold = 0")
        .select("contact_id", "id", F.trim("email").alias("address"))
        .where("address != ''")
        .groupBy("contact_id")
        .agg(F.min_by(F.struct("id", "address"), "id").alias("own"))
    )
    boxes = members.join(usable, "contact_id").groupBy(mailbox("own.address").alias("mailbox")).agg(
        F.min(F.struct("contact_id", "own")).alias("first"), F.count("*").alias("members")
    )
    rows = boxes.select("first.contact_id", F.col("first.own.id").alias("email_id"), F.col("first.own.address").alias("address"), "members")
    names = t.contact.select(F.col("id").alias("contact_id"), "display_name")
    return rows.join(names, "contact_id", "left").select("contact_id", "email_id", "address", "display_name", "members")


def same_person_contacts(spark: SparkSession, location: str, group_id: int | None = None) -> DataFrame:
    """Contacts that share email addresses, by person, and how often the group's count includes that person."""
    t = load_tables(spark, location, "contact", "group_contact", "email")
    return people.same_person_contacts(t.contact, t.email, reach.reachable_members(t, member_group(spark, group_id)))


def members_to_win_back(spark: SparkSession, location: str, group_id: int | None = None, archive: str | None = None) -> DataFrame:
    """People whom earlier cleanups removed for address problems only and who can be reached again.

    They have no later history in the group, are no members now, and no address of theirs
    is on hold, so that the next cleanup would leave them in the group.
    """
    group_id = member_group(spark, group_id)
    t = load_tables(spark, location, "contact", "group_contact", "email", "subscription_history")
    removals = spark.read.parquet(archive or table_path(location, "leave_activity")).where("activity_date_time IS NOT NULL")
    last = (
        removals.groupBy("contact_id")
        .agg(F.max(F.struct("activity_date_time", "id", "subject")).alias("last"))
        .select("contact_id", F.col("last.activity_date_time").alias("removed_at"), "last.subject")
        .where(F.col("subject").rlike(r"\A(no_email|on_hold:[0-9]+)(, (no_email|on_hold:[0-9]+))*\z"))
    )
    events = t.subscription_history.where((F.col("group_id") == group_id) & F.col("date").isNotNull())
    latest = events.groupBy("contact_id").agg(F.max("date").alias("latest"))
    held = t.email.where("on_hold > 0").select("contact_id").distinct()
    contactable = reach.contactable_contacts(t.contact).select("contact_id")
    reachable = reach.deliverable_emails(t.email).select("contact_id")
    return (
        last.join(latest, "contact_id", "left")
        .where("latest IS NULL OR latest <= removed_at")
        .join(contactable, "contact_id", "left_semi")
        .join(reachable, "contact_id", "left_semi")
        .join(reach.active_members(t.group_contact, group_id), "contact_id", "left_anti")
        .join(held, "contact_id", "left_anti")
        .select("contact_id", "removed_at", "subject")
    )


# Reference SQL for group 42.
MEMBERSHIP_PERIODS_SQL = """
WITH states AS (
  SELECT contact_id, group_id, date, coalesce(arg_max(coalesce(status, ''), id) = 'Added', false) AS member
  FROM subscription_history WHERE date IS NOT NULL GROUP BY ALL
), changes AS (
  SELECT * FROM states
  QUALIFY member != coalesce(lag(member) OVER (PARTITION BY contact_id, group_id ORDER BY date), false)
), periods AS (
  SELECT *, lead(date) OVER (PARTITION BY contact_id, group_id ORDER BY date) AS ended_at FROM changes
)
SELECT contact_id, group_id, date AS started_at, ended_at FROM periods WHERE member
"""

RETENTION_BY_COHORT_SQL = """
WITH events AS (SELECT * FROM subscription_history WHERE group_id = 42 AND date IS NOT NULL),
firsts AS (SELECT contact_id, CAST(date_trunc('month', min(date)) AS DATE) AS cohort FROM events WHERE status = 'Added' GROUP BY 1),
months AS (
  SELECT f.contact_id, f.cohort, CAST(unnest(generate_series(CAST(cohort AS TIMESTAMP),
         (SELECT date_trunc('month', max(date)) FROM events), INTERVAL 1 MONTH)) AS DATE) AS month FROM firsts f
), states AS (
  SELECT m.contact_id, m.cohort, m.month,
         coalesce((SELECT coalesce(status, '') FROM events e WHERE e.contact_id = m.contact_id AND e.date < m.month + INTERVAL 1 MONTH
                   ORDER BY date DESC, id DESC LIMIT 1) = 'Added', false) AS member
  FROM months m
)
SELECT cohort, CAST(datediff('month', cohort, month) AS INT) AS months_after, count(*) AS cohort_size, count(*) FILTER (WHERE member) AS members
FROM states GROUP BY cohort, month
"""

_REACHABLE = """
usable AS (SELECT * FROM email WHERE is_primary = 1 AND on_hold = 0),
contactable AS (SELECT * FROM contact WHERE is_deleted = 0 AND is_opt_out = 0 AND do_not_email = 0 AND is_deceased = 0
                AND id IN (SELECT contact_id FROM usable)),
members AS (SELECT DISTINCT contact_id FROM group_contact WHERE group_id = 42 AND status = 'Added')
"""

MAILING_RECIPIENTS_SQL = "WITH" + _REACHABLE + """, own AS (
  SELECT contact_id, id AS email_id, trim(email, ' ') AS address FROM usable
  WHERE trim(email, ' ') != '' QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY id) = 1
), boxes AS (
  SELECT o.*, c.display_name, translate(address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mailbox
  FROM own o JOIN members m USING (contact_id) JOIN contactable c ON c.id = o.contact_id
)
SELECT contact_id, email_id, address, display_name, count(*) OVER (PARTITION BY mailbox) AS members
FROM boxes QUALIFY row_number() OVER (PARTITION BY mailbox ORDER BY contact_id) = 1
"""

SAME_PERSON_CONTACTS_SQL = "WITH RECURSIVE" + _REACHABLE + """, owners AS (
  SELECT DISTINCT contact_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mailbox
  FROM email WHERE trim(email, ' ') != '' AND contact_id IN (SELECT id FROM contact)
), links AS (
  SELECT DISTINCT a.contact_id AS one, b.contact_id AS other FROM owners a JOIN owners b USING (mailbox)
), reached AS (
  SELECT one, other FROM links UNION SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other
), persons AS (SELECT one AS contact_id, min(other) AS person_id FROM reached GROUP BY one)
SELECT contact_id, person_id, count(*) OVER same AS contacts,
       count(*) FILTER (WHERE contact_id IN (SELECT contact_id FROM members) AND contact_id IN (SELECT id FROM contactable)) OVER same AS counted
FROM persons WINDOW same AS (PARTITION BY person_id) QUALIFY contacts > 1
"""

MEMBERS_TO_WIN_BACK_SQL = "WITH" + _REACHABLE + """, last AS (
  SELECT contact_id, activity_date_time AS removed_at, subject FROM leave_activity WHERE activity_date_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY activity_date_time DESC, id DESC) = 1
)
SELECT * FROM last l
WHERE len(string_split(subject, ', ')) = len(list_filter(string_split(subject, ', '), lambda p: p = 'no_email' OR regexp_full_match(p, 'on_hold:[0-9]+')))
  AND NOT EXISTS (SELECT 1 FROM subscription_history h WHERE h.contact_id = l.contact_id AND h.group_id = 42 AND h.date > l.removed_at)
  AND contact_id NOT IN (SELECT contact_id FROM members) AND contact_id IN (SELECT id FROM contactable)
  AND contact_id NOT IN (SELECT contact_id FROM email WHERE on_hold > 0)
"""

CAMPAIGN_RECRUITMENT_SQL = "WITH" + BACKFILL_CTE + "," + _REACHABLE + """, joins AS (
  SELECT ac.contact_id, a.activity_date_time AS at, a.campaign_id
  FROM activity_contact ac JOIN activity a ON a.id = ac.activity_id WHERE ac.record_type_id = 2 AND a.activity_type_id = 57
  UNION ALL SELECT contact_id, joined_at, campaign_id FROM preview
), named AS (
  SELECT DISTINCT e.contact_id, j.campaign_id FROM added e JOIN joins j ON j.contact_id = e.contact_id
  AND j.at BETWEEN e.date - INTERVAL 60 SECOND AND e.date + INTERVAL 60 SECOND
), recruits AS (
  SELECT * FROM named n WHERE campaign_id IS NOT NULL
  OR NOT EXISTS (SELECT 1 FROM named o WHERE o.contact_id = n.contact_id AND o.campaign_id IS NOT NULL)
)
SELECT r.campaign_id, any_value(c.title) AS title, count(*) AS recruited,
       count(*) FILTER (WHERE contact_id IN (SELECT contact_id FROM members)) AS still_members,
       count(*) FILTER (WHERE contact_id IN (SELECT contact_id FROM members) AND contact_id IN (SELECT id FROM contactable)) AS reachable
FROM recruits r LEFT JOIN campaign c ON c.id = r.campaign_id GROUP BY r.campaign_id
"""
