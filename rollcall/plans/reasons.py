"""Cleanup previews: which members would leave a group and why, without writing.

Each function takes a Spark session and a table location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.model import CLEANUP_DEFAULT_LIMIT, Tables
from rollcall.operators import reach
from rollcall.operators import reasons as ops
from rollcall.runtime import freeze
from rollcall.settings import member_group
from rollcall.sources.tables import load_tables


def members_of(t: Tables, group_id: int | None) -> DataFrame:
    """Member rows (contact row plus Added membership) of one group or all groups."""
    return reach.member_contacts(t.contact, reach.active_members(t.group_contact, group_id))


def member_reasons(t: Tables, group_id: int | None) -> DataFrame:
    return ops.member_reasons(members_of(t, group_id), t.email)


def subjects(t: Tables, group_id: int | None) -> DataFrame:
    """Members with at least one reason and their Leave subject."""
    return ops.reason_subjects(member_reasons(t, group_id))


def flag_reasons(spark: SparkSession, location: str, group_id: int | None = None) -> DataFrame:
    """One reason per flag equal to 1 of each member."""
    group_id = member_group(spark, group_id)
    return ops.flag_reasons(members_of(load_tables(spark, location, "contact", "group_contact"), group_id))


def on_hold_reasons(spark: SparkSession, location: str, group_id: int | None = None) -> DataFrame:
    """One reason per distinct positive hold code on any address of each member."""
    group_id = member_group(spark, group_id)
    t = load_tables(spark, location, "email", "contact", "group_contact")
    return ops.on_hold_reasons(members_of(t, group_id), t.email)


def no_email_reasons(spark: SparkSession, location: str, group_id: int | None = None) -> DataFrame:
    """``no_email`` for members without any address."""
    group_id = member_group(spark, group_id)
    t = load_tables(spark, location, "email", "contact", "group_contact")
    return ops.no_email_reasons(members_of(t, group_id), t.email)


def removal_reasons(spark: SparkSession, location: str, group_id: int | None = None) -> DataFrame:
    """Every distinct reason of every member to leave the group."""
    group_id = member_group(spark, group_id)
    return ops.removal_reasons(member_reasons(load_tables(spark, location, "contact", "email", "group_contact"), group_id))


def reason_subjects(spark: SparkSession, location: str, group_id: int | None = None) -> DataFrame:
    """Leave subject of each member with a reason."""
    group_id = member_group(spark, group_id)
    return subjects(load_tables(spark, location, "contact", "email", "group_contact"), group_id)


def reason_subjects_all_groups(spark: SparkSession, location: str) -> DataFrame:
    """Leave subjects of every group's leaving members."""
    return subjects(load_tables(spark, location, "contact", "email", "group_contact"), None)


def cleanup_batch(
    spark: SparkSession,
    location: str,
    group_id: int | None = None,
    limit: int | None = CLEANUP_DEFAULT_LIMIT,
) -> DataFrame:
    """The contacts one cleanup run takes, frozen so every read sees the same set."""
    group_id = member_group(spark, group_id)
    t = load_tables(spark, location, "contact", "email", "group_contact")
    return freeze(ops.cleanup_batch(subjects(t, group_id), limit))


def removal_reason_counts(spark: SparkSession, location: str) -> DataFrame:
    """Members per group and reason."""
    return ops.removal_reason_counts(member_reasons(load_tables(spark, location, "contact", "email", "group_contact"), None))


def cleanup_candidates_by_group(spark: SparkSession, location: str) -> DataFrame:
    """Member contacts and cleanup candidates of every group."""
    return ops.cleanup_candidates_by_group(member_reasons(load_tables(spark, location, "contact", "email", "group_contact"), None))


def counted_and_removable(spark: SparkSession, location: str, group_id: int | None = None) -> DataFrame:
    """Members both counted as reachable and removed by cleanup, with their subject."""
    group_id = member_group(spark, group_id)
    t = load_tables(spark, location, "contact", "email", "group_contact")
    reachable = reach.reachable_members(t, group_id)
    return subjects(t, group_id).join(reachable, "contact_id", "left_semi")


def unreachable_unflagged_members(spark: SparkSession, location: str, group_id: int | None = None) -> DataFrame:
    """Members neither counted as reachable nor removed by cleanup."""
    group_id = member_group(spark, group_id)
    t = load_tables(spark, location, "contact", "email", "group_contact")
    reasons = member_reasons(t, group_id)
    reachable = reach.reachable_members(t, group_id)
    return (
        reasons.where("size(reasons) = 0")
        .select("contact_id")
        .join(reachable, "contact_id", "left_anti")
    )
