"""Rows a changing job writes: rewritten memberships, appended history and activities.

Each function returns new rows (or a whole rewritten table for
``group_contact``); the job unions appended rows onto the old table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.model import (
    ACTIVITY_TYPE_GROUP,
    ADMIN_METHOD,
    BACKFILL_SUBJECT,
    COMPLETED_STATUS_ID,
    REMOVED,
    SCHEMAS,
    SOURCE_ROLE,
)
from rollcall.operators.ids import assign_ids, next_id

# Column of a frozen batch holding each row's 0-based rank in key order.
RANK = "_rank"


def _columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]


def mark_removed(group_contact: DataFrame, batch: DataFrame, group_id: int | None) -> DataFrame:
    """Every membership row of a batch contact in the group becomes ``Removed``.

    Whatever the old status, all of the contact's rows in that group change;
    rows of other groups are untouched.  With ``group_id=None`` the batch holds
    ``group_id`` and ``contact_id`` pairs.  Only rows of the affected group are
    joined; the rest pass through without a shuffle.
    """
    if group_id is None:
        hits = batch.select("group_id", "contact_id").distinct().withColumn("_hit", F.lit(True))
        joined = group_contact.join(
            hits, ["group_id", "contact_id"], "left"
        )
        return _removed_where_hit(joined)
    untouched = group_contact.where(~F.coalesce(F.col("group_id") == F.lit(group_id), F.lit(False)))
    return untouched.unionByName(group_after_removal(group_contact, batch, group_id))


def group_after_removal(group_contact: DataFrame, batch: DataFrame, group_id: int) -> DataFrame:
    """All rows of one group, those of batch contacts as ``Removed``."""
    hits = batch.select("contact_id").distinct().withColumn("_hit", F.lit(True))
    return _removed_where_hit(group_contact.where(F.col("group_id") == F.lit(group_id)).join(hits, "contact_id", "left"))


def removed(memberships: DataFrame) -> DataFrame:
    """Membership rows of a batch's contacts, all as ``Removed``."""
    return _removed_where_hit(memberships.withColumn("_hit", F.lit(True)))


def _removed_where_hit(joined: DataFrame) -> DataFrame:
    """Membership columns, with status ``Removed`` on rows the batch hit."""
    status = F.when(F.col("_hit"), F.lit(REMOVED)).otherwise(F.col("status")).alias("status")
    return joined.select(*[status if c == "status" else F.col(c) for c in _columns("group_contact")])


def rank_batch(batch: DataFrame, keys: list[str]) -> DataFrame:
    """Freeze a batch with a dense, 0-based ``_rank`` in ``keys`` order.

    Every table a run appends to numbers its new rows from this one rank, so
    the batch is placed and frozen once however many tables it feeds.
    """
    return assign_ids(batch, keys, 0, RANK)


def freeze_batch(batch: DataFrame, keys: list[str]) -> DataFrame:
    """Store a run's batch once, one row per key, ranked for id assignment.

    Later writes (memberships, history, activities, links) all read this one
    frozen copy, so they see the same contacts even if the inputs change or an
    executor is lost between them.  A repeated key keeps one row.
    """
    return rank_batch(batch.dropDuplicates(keys), keys)


def run_of(limit: int) -> Column:
    """Number, from 1, of the run that handles a row of a ranked batch dealt out by ``limit``."""
    return (F.floor(F.col(RANK) / limit) + 1).cast("int")


def run_summary(batch: DataFrame) -> DataFrame:
    """One row, ``count``: how many contacts (or group and contact pairs) a run handled."""
    return batch.agg(F.count(F.lit(1)).alias("count"))


def _numbered(rows: DataFrame, keys: list[str], first_id: int) -> DataFrame:
    """``rows`` with ``id`` from ``first_id`` in key order, reusing a frozen rank if present."""
    if RANK in rows.columns:
        return rows.withColumn("id", (F.lit(first_id) + F.col(RANK)).cast("long"))
    return assign_ids(rows, keys, first_id)


def append_removal_history(
    history: DataFrame, batch: DataFrame, group_id: int | None, run_ts, first_id: int | None = None
) -> DataFrame:
    """One history row per batch contact (and group): run time, method Admin, status Removed.

    ``batch`` holds one row per contact (per group with ``group_id=None``).
    """
    start = next_id(history) if first_id is None else first_id
    keys = ["contact_id"] if group_id is not None else ["group_id", "contact_id"]
    rows = batch.select(*keys, *([RANK] if RANK in batch.columns else []))
    if group_id is not None:
        rows = rows.withColumn("group_id", F.lit(group_id).cast("long"))
    numbered = _numbered(rows, keys, start)
    return numbered.select(
        "id",
        "contact_id",
        F.col("group_id").cast("long").alias("group_id"),
        F.lit(run_ts).cast("timestamp_ntz").alias("date"),
        F.lit(ADMIN_METHOD).alias("method"),
        F.lit(REMOVED).alias("status"),
    )


def ensure_activity_types(option_value: DataFrame, names: list[str]) -> tuple[DataFrame, DataFrame]:
    """Find activity types by exact name, adding the missing ones as active types.

    Returns ``(new option_value, found)`` where ``found`` has one row per name:
    ``name``, ``value`` and ``created``.  An existing type, active or not, is
    reused (the lowest value when several); a new one takes the next value of
    the activity-type option group and the next row id.  Only one row per
    requested name ever reaches the driver.
    """
    spark = option_value.sparkSession
    wanted = list(dict.fromkeys(names))
    in_group = F.col("option_group_id") == ACTIVITY_TYPE_GROUP
    existing = {
        r["name"]: r["value"]
        for r in option_value.where(in_group & F.col("name").isin(wanted))
        .groupBy("name")
        .agg(F.min("value").alias("value"))
        .collect()
    }
    top = option_value.agg(
        F.max("id").alias("id"),
        F.max(F.when(in_group, F.col("value"))).alias("value"),
        F.max(F.when(in_group, F.col("weight"))).alias("weight"),
    ).first()
    missing = [n for n in wanted if n not in existing]
    rows = [
        (
            (top["id"] or 0) + 1 + i,
            ACTIVITY_TYPE_GROUP,
            name,
            name,
            (top["value"] or 0) + 1 + i,
            1,
            (top["weight"] or 0) + 1 + i,
        )
        for i, name in enumerate(missing)
    ]
    added = spark.createDataFrame(rows, SCHEMAS["option_value"])
    found = spark.createDataFrame(
        [(n, int(existing[n]), False) for n in wanted if n in existing]
        + [(r[2], int(r[4]), True) for r in rows],
        "name STRING, value BIGINT, created BOOLEAN",
    )
    return option_value.unionByName(added), found


def append_leave_activities(
    batch: DataFrame, type_id: int, run_ts, first_id: int, status_id: int = COMPLETED_STATUS_ID
) -> DataFrame:
    """One completed Leave activity per batch row, subject = its reasons, no campaign.

    ``batch`` holds ``contact_id``, ``subject`` and optionally ``group_id``.
    Returns the activity columns plus ``contact_id`` (and ``group_id``) for
    linking.
    """
    keys = ["group_id", "contact_id"] if "group_id" in batch.columns else ["contact_id"]
    ranked = [RANK] if RANK in batch.columns else []
    numbered = _numbered(batch.select(*keys, "subject", *ranked), keys, first_id)
    return numbered.select(
        "id",
        F.lit(type_id).cast("long").alias("activity_type_id"),
        "subject",
        F.lit(run_ts).cast("timestamp_ntz").alias("activity_date_time"),
        F.lit(status_id).cast("int").alias("status_id"),
        F.lit(None).cast("long").alias("campaign_id"),
        F.lit(None).cast("string").alias("details"),
        *keys,
    )


def append_join_activities(batch: DataFrame, type_id: int, first_id: int) -> DataFrame:
    """One Join activity per batch row, dated ``joined_at``, credited to ``campaign_id``.

    ``batch`` holds ``contact_id``, ``joined_at``, ``campaign_id`` and
    optionally ``group_id``.  Returns activity columns plus the keys.
    """
    keys = ["group_id", "contact_id"] if "group_id" in batch.columns else ["contact_id"]
    ranked = [RANK] if RANK in batch.columns else []
    numbered = _numbered(batch.select(*keys, "joined_at", "campaign_id", *ranked), keys, first_id)
    return numbered.select(
        "id",
        F.lit(type_id).cast("long").alias("activity_type_id"),
        F.lit(BACKFILL_SUBJECT).alias("subject"),
        F.col("joined_at").alias("activity_date_time"),
        F.lit(COMPLETED_STATUS_ID).cast("int").alias("status_id"),
        F.col("campaign_id").cast("long").alias("campaign_id"),
        F.lit(None).cast("string").alias("details"),
        *keys,
    )


def link_activity_contacts(new_activities: DataFrame) -> DataFrame:
    """One source-contact link per new activity: ``activity_id``, ``contact_id``, role 2."""
    return new_activities.select(
        F.col("id").alias("activity_id"),
        "contact_id",
        F.lit(SOURCE_ROLE).cast("int").alias("record_type_id"),
    )


def activity_rows(new_activities: DataFrame) -> DataFrame:
    """The new activities with exactly the activity table's columns."""
    return new_activities.select(*_columns("activity"))
