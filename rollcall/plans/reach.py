"""Membership and reachability reports over a table location.

Each function takes a Spark session and a table location (see
:func:`rollcall.sources.tables.load_tables`) and returns a DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over views named after
the tables; the tests run them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.model import PETITION_PREFIX
from rollcall.operators import reach as ops
from rollcall.operators.history import attribute_campaign
from rollcall.settings import member_group
from rollcall.sources.tables import load_tables


def active_members(spark: SparkSession, location: str, group_id: int | None = None) -> DataFrame:
    """Contacts holding an Added membership of the group."""
    group_id = member_group(spark, group_id)
    return ops.active_members(load_tables(spark, location, "group_contact").group_contact, group_id)


ACTIVE_MEMBERS_SQL = """
SELECT DISTINCT contact_id FROM group_contact WHERE group_id = 42 AND status = 'Added'
"""


def contactable_contacts(spark: SparkSession, location: str) -> DataFrame:
    """Contacts whose deleted, opt-out, do-not-email and deceased flags are all 0."""
    return ops.contactable_contacts(load_tables(spark, location, "contact").contact)


CONTACTABLE_CONTACTS_SQL = """
SELECT id AS contact_id, source FROM contact
WHERE is_deleted = 0 AND is_opt_out = 0 AND do_not_email = 0 AND is_deceased = 0
"""


def deliverable_emails(spark: SparkSession, location: str) -> DataFrame:
    """Addresses that are primary and not on hold."""
    return ops.deliverable_emails(load_tables(spark, location, "email").email)


DELIVERABLE_EMAILS_SQL = """
SELECT id, contact_id FROM email WHERE is_primary = 1 AND on_hold = 0
"""


def member_contacts(spark: SparkSession, location: str, group_id: int | None = None) -> DataFrame:
    """Contact rows of the group's Added members, flags and source unchanged."""
    group_id = member_group(spark, group_id)
    t = load_tables(spark, location, "contact", "group_contact")
    return ops.member_contacts(t.contact, ops.active_members(t.group_contact, group_id))


MEMBER_CONTACTS_SQL = """
SELECT c.id AS contact_id, c.is_deleted, c.is_opt_out, c.do_not_email, c.is_deceased, c.source
FROM contact c
WHERE c.id IN (SELECT contact_id FROM group_contact WHERE group_id = 42 AND status = 'Added')
"""


def reachable_members(spark: SparkSession, location: str, group_id: int | None = None) -> DataFrame:
    """Members of the group that can be reached by email: the ones the count counts."""
    group_id = member_group(spark, group_id)
    return ops.reachable_members(load_tables(spark, location, "contact", "email", "group_contact"), group_id)


def reachable_count(spark: SparkSession, location: str, group_id: int | None = None) -> DataFrame:
    """One row: how many distinct members of the group can be reached by email."""
    group_id = member_group(spark, group_id)
    return ops.reachable_count(load_tables(spark, location, "contact", "email", "group_contact"), group_id)


def reachable_count_by_group(spark: SparkSession, location: str) -> DataFrame:
    """Reachable members of every group in one pass."""
    return ops.reachable_count_by_group(load_tables(spark, location, "contact", "email", "group_contact"))


def approx_reachable_count_by_group(spark: SparkSession, location: str) -> DataFrame:
    """Estimated reachable members of every group, within a few percent."""
    return ops.approx_reachable_count_by_group(load_tables(spark, location, "contact", "email", "group_contact"))


def distinct_member_count(spark: SparkSession, location: str) -> DataFrame:
    """Distinct Added members of every group."""
    return ops.distinct_member_count(load_tables(spark, location, "group_contact").group_contact)


DISTINCT_MEMBER_COUNT_SQL = """
SELECT group_id, count(DISTINCT contact_id) AS member_count
FROM group_contact WHERE status = 'Added' GROUP BY group_id
"""


def membership_status_counts(spark: SparkSession, location: str) -> DataFrame:
    """Memberships of every group by status, as rows and as distinct contacts."""
    return ops.membership_status_counts(load_tables(spark, location, "group_contact").group_contact)


MEMBERSHIP_STATUS_COUNTS_SQL = """
SELECT group_id, status, count(*) AS row_count, count(DISTINCT contact_id) AS contact_count
FROM group_contact GROUP BY group_id, status
"""


def reachable_by_campaign(
    spark: SparkSession,
    location: str,
    group_id: int | None = None,
    prefix: str = PETITION_PREFIX,
) -> DataFrame:
    """Reachable members of the group split by the petition campaign their source names."""
    group_id = member_group(spark, group_id)
    t = load_tables(spark, location, "contact", "campaign", "email", "group_contact")
    credited = attribute_campaign(ops.reachable_members(t, group_id), t.contact, t.campaign, prefix)
    return credited.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("reachable"))
