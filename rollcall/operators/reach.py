"""Who is a member, who can be reached by email, and how many.

A member of group g is a contact id with a ``group_contact`` row of g whose
status is exactly ``Added``.  A member is *reachable* when its contact row has
all four flags equal to 0 and it has at least one primary address with hold
code 0.  Repeated memberships and addresses count once.

Every operator takes ``group_id``; ``None`` means every group at once, in which
case a ``group_id`` column is kept.  Distinct keys are formed before any join so
that a contact holding many rows is collapsed map-side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.columns import flags_clear, is_added
from rollcall.model import Tables
from rollcall.operators.sketches import approx_distinct_count

# Columns of a member row: the contact, its four flags and its source.
MEMBER_COLUMNS = (
    "contact_id", "is_deleted", "is_opt_out", "do_not_email", "is_deceased", "source"
)


def _keys(group_id: int | None) -> list[str]:
    return ["contact_id"] if group_id is not None else ["group_id", "contact_id"]


def active_members(group_contact: DataFrame, group_id: int | None) -> DataFrame:
    """Distinct contacts with an ``Added`` row in the group (or every group)."""
    rows = group_contact.where(is_added())
    if group_id is not None:
        rows = rows.where(F.col("group_id") == F.lit(group_id))
    return rows.select(*_keys(group_id)).distinct()


def contactable_contacts(contact: DataFrame) -> DataFrame:
    """Contacts whose four flags all equal 0: ``contact_id``, ``source``."""
    return contact.where(flags_clear()).select(
        F.col("id").alias("contact_id"), "source"
    )


def deliverable_emails(email: DataFrame) -> DataFrame:
    """Addresses that are primary and not on hold: ``id``, ``contact_id``."""
    return email.where((F.col("is_primary") == 1) & (F.col("on_hold") == 0)).select(
        "id", "contact_id"
    )


def member_contacts(contact: DataFrame, members: DataFrame) -> DataFrame:
    """Contact rows joined to their memberships; memberships without contact drop out.

    ``members`` holds ``contact_id`` and optionally ``group_id``.  One row per
    member (per group), with the four flags and ``source`` unchanged.
    """
    people = contact.select(F.col("id").alias("contact_id"), *MEMBER_COLUMNS[1:])
    if "group_id" in members.columns:
        return members.select("group_id", "contact_id").join(
            people, "contact_id", "inner"
        ).select("group_id", *MEMBER_COLUMNS)
    return people.join(members.select("contact_id"), "contact_id", "left_semi").select(
        *MEMBER_COLUMNS
    )


def reachable_members(tables: Tables, group_id: int | None) -> DataFrame:
    """Members with clear flags and a deliverable primary address (per group if None)."""
    members = active_members(tables.group_contact, group_id)
    # Contacts and addresses are made unique per contact: inner joins then
    # equal semi-joins, and unlike semi-joins they are not pushed below the
    # distinct, so repeated memberships are collapsed before anything is
    # shuffled by contact.
    contactable = contactable_contacts(tables.contact).select("contact_id").distinct()
    deliverable = deliverable_emails(tables.email).select("contact_id").distinct()
    return members.join(contactable, "contact_id", "inner").join(
        deliverable, "contact_id", "inner"
    ).select(*_keys(group_id))


def reachable_count(tables: Tables, group_id: int) -> DataFrame:
    """One row, ``member_count``: reachable members of the group (0 when none)."""
    return reachable_members(tables, group_id).agg(
        F.count(F.lit(1)).alias("member_count")
    )


def reachable_count_by_group(tables: Tables) -> DataFrame:
    """``group_id``, ``member_count`` for every group with a reachable member."""
    return (
        reachable_members(tables, None)
        .groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("member_count"))
    )


def approx_reachable_count_by_group(tables: Tables) -> DataFrame:
    """``group_id``, ``approx_members``: an estimate of the reachable count.

    Members are filtered by the same semi-joins as the exact count but are not
    de-duplicated by a shuffle; a sketch absorbs repeats map-side (see
    :func:`rollcall.operators.sketches.approx_distinct_count`), and every group
    stays within 5 % of its exact value.
    """
    rows = tables.group_contact.where(is_added()).select("group_id", "contact_id")
    contactable = contactable_contacts(tables.contact).select("contact_id")
    deliverable = deliverable_emails(tables.email).select("contact_id").distinct()
    reachable = rows.join(contactable, "contact_id", "left_semi").join(
        deliverable, "contact_id", "left_semi"
    )
    return approx_distinct_count(reachable, ["group_id"], "contact_id", "approx_members")


def distinct_member_count(group_contact: DataFrame) -> DataFrame:
    """``group_id``, ``member_count``: distinct Added members of every group."""
    return (
        group_contact.where(is_added())
        .groupBy("group_id")
        .agg(F.count_distinct("contact_id").alias("member_count"))
    )


def membership_status_counts(group_contact: DataFrame) -> DataFrame:
    """Rows and distinct contacts per group and status as stored (NULL is a status)."""
    return group_contact.groupBy("group_id", "status").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("contact_id").alias("contact_count"),
    )
