"""Handing the work of the jobs back to the CRM whose tables they ran on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.model import JOIN_TYPE_ID, SOURCE_ROLE
from rollcall.plans.backfill import resume_backfill
from rollcall.plans.cleanup import REPORT_RUN_TS, resume_cleanup
from rollcall.runtime import fresh_location
from rollcall.settings import member_group
from rollcall.sources.changes import read_change_set, write_change_set

REPORT_SCHEMA = "table_name STRING, change STRING, row_id BIGINT, contact_id BIGINT, old_status STRING, new_status STRING"


def change_report(spark: SparkSession, change_set: str) -> DataFrame:
    """One row for each changed row of a change set.

    ``row_id`` is the row's id (of a link, that of its activity) and ``contact_id`` the contact
    it concerns, for an activity its source contact.  Memberships also tell their status before
    and after.
    """
    changes = read_change_set(spark, change_set)
    parts = [spark.createDataFrame([], REPORT_SCHEMA)]
    for name, rows in changes.items():
        status = [F.lit(None).cast("string")] * 2
        if name == "activity" and "activity_contact" in changes:
            links = changes["activity_contact"].where((F.col("record_type_id") == SOURCE_ROLE) & (F.col("change") == "insert"))
            sources = links.groupBy(F.col("activity_id").alias("id")).agg(F.min("contact_id").alias("contact_id"))
            rows = rows.join(sources, "id", "left")
        if name == "group_contact":
            updated = F.col("change") == "update"
            status = [F.when(updated, F.col("before.status")), F.when(updated, F.col("status"))]
        contact = "id" if name == "contact" else "contact_id" if "contact_id" in rows.columns else None
        parts.append(
            rows.select(
                F.lit(name).alias("table_name"),
                "change",
                F.col("activity_id" if name == "activity_contact" else "id").alias("row_id"),
                (F.col(contact) if contact else F.lit(None).cast("long")).alias("contact_id"),
                status[0].alias("old_status"),
                status[1].alias("new_status"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def export_changes(
    spark: SparkSession,
    location: str,
    group_id: int | None = None,
    activity_type_id: int = JOIN_TYPE_ID,
    run_ts=REPORT_RUN_TS,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill and clean up the group on copies, and write what the CRM must add or change.

    The change set goes to ``out_dir``; its rows are listed as by :func:`change_report`.
    """
    group_id, store = member_group(spark, group_id), fresh_location(spark, "export-runs")
    resume_backfill(spark, location, store, group_id, activity_type_id, None)
    _, after = resume_cleanup(spark, location, store, group_id, None, run_ts=run_ts)
    return change_report(spark, write_change_set(spark, location, after, out_dir or fresh_location(spark, "changes")))
