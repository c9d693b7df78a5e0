"""Why a member should leave its group, and the Leave subject that says so.

Reasons of a member (a contact row with an ``Added`` membership):

* the name of each flag equal to 1 (``is_opt_out``, ``do_not_email``,
  ``is_deleted``, ``is_deceased``); NULL or 2 is no reason;
* ``on_hold:<code>`` for each distinct positive hold code on *any* of its
  addresses, primary or not;
* ``no_email`` when no address row names it at all.

Cleanup looks at all addresses while the reachable count looks only at primary
ones, so a member can be both counted and removed, or neither.

The reasons of all members are built in one pass: addresses are aggregated per
contact (a partial aggregate, so a contact with many addresses is collapsed
map-side) and joined once to the members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.columns import (
    flag_reason_list,
    no_email_reason,
    on_hold_reason,
    subject_of,
)
from rollcall.model import CLEANUP_DEFAULT_LIMIT


def _keys(members: DataFrame) -> list[str]:
    return ["group_id", "contact_id"] if "group_id" in members.columns else ["contact_id"]


def member_reasons(member_contacts: DataFrame, email: DataFrame) -> DataFrame:
    """Every member with its array of distinct reasons (possibly empty)."""
    mail = email.groupBy("contact_id").agg(
        F.collect_set(F.when(F.col("on_hold") > 0, on_hold_reason())).alias("holds"),
    )
    reasons = F.concat(
        flag_reason_list(),
        F.when(F.col("holds").isNull(), F.array(no_email_reason())).otherwise(
            F.col("holds")
        ),
    )
    return member_contacts.join(mail, "contact_id", "left").select(
        *_keys(member_contacts), reasons.alias("reasons")
    )


def flag_reasons(member_contacts: DataFrame) -> DataFrame:
    """One row per member and flag equal to 1: ``contact_id``, ``reason``."""
    return member_contacts.select(
        *_keys(member_contacts), F.explode(flag_reason_list()).alias("reason")
    )


def on_hold_reasons(member_contacts: DataFrame, email: DataFrame) -> DataFrame:
    """One row per member and distinct positive hold code on any of its addresses."""
    holds = email.where(F.col("on_hold") > 0).select("contact_id", "on_hold").distinct()
    return member_contacts.select(*_keys(member_contacts)).join(
        holds, "contact_id", "inner"
    ).select(*_keys(member_contacts), on_hold_reason().alias("reason"))


def no_email_reasons(member_contacts: DataFrame, email: DataFrame) -> DataFrame:
    """``no_email`` for each member that no address row names."""
    return (
        member_contacts.select(*_keys(member_contacts))
        .join(email.select("contact_id"), "contact_id", "left_anti")
        .select(*_keys(member_contacts), no_email_reason().alias("reason"))
    )


def removal_reasons(reasons: DataFrame) -> DataFrame:
    """One row per member and distinct reason, from :func:`member_reasons`."""
    return reasons.select(*_keys(reasons), F.explode("reasons").alias("reason"))


def reason_subjects(reasons: DataFrame) -> DataFrame:
    """Members with a reason and their subject: reasons sorted as text, joined by ', '."""
    return reasons.where(F.size("reasons") > 0).select(
        *_keys(reasons), subject_of(F.col("reasons")).alias("subject")
    )


def cleanup_limit(limit: int | None) -> int | None:
    """Batch size of one cleanup run: None is unlimited, 0 the default of 100."""
    if limit is None:
        return None
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    return limit or CLEANUP_DEFAULT_LIMIT


def cleanup_batch(subjects: DataFrame, limit: int | None) -> DataFrame:
    """The contacts one cleanup run removes: at most ``limit``, lowest ids first.

    The order is a choice of this library (any candidates are allowed); lowest
    ids make repeated limited runs deterministic.  The top-k keeps at most
    ``limit`` rows per partition before the final merge.
    """
    n = cleanup_limit(limit)
    if n is None:
        return subjects
    return subjects.orderBy(*_keys(subjects)).limit(n)


def removal_reason_counts(reasons: DataFrame) -> DataFrame:
    """``group_id``, ``reason``, ``contact_count`` over all groups' member reasons."""
    return (
        removal_reasons(reasons)
        .groupBy("group_id", "reason")
        .agg(F.count(F.lit(1)).alias("contact_count"))
    )


def cleanup_candidates_by_group(reasons: DataFrame) -> DataFrame:
    """``group_id``, ``member_contacts``, ``candidates`` per group with a member."""
    return reasons.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("member_contacts"),
        F.count(F.when(F.size("reasons") > 0, F.lit(1))).alias("candidates"),
    )
