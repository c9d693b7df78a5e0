"""Upkeep of the member group as a scheduler runs it: several jobs in turn, or at once."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.model import JOIN_TYPE_ID, RunResult, Tables
from rollcall.operators.ids import next_activity_id
from rollcall.plans.backfill import join_backfill, resume_backfill
from rollcall.plans.cleanup import REPORT_RUN_TS, activities_since, cleanup, resume_cleanup
from rollcall.plans.reach import reachable_count
from rollcall.runtime import fresh_location
from rollcall.settings import leave_type_name, member_group
from rollcall.sources.publish import latest_published, read_published, run_in_store
from rollcall.sources.tables import load_tables


def scheduled_upkeep(
    spark: SparkSession,
    location: str,
    group_id: int | None = None,
    activity_type_id: int = JOIN_TYPE_ID,
    run_ts=REPORT_RUN_TS,
    store: str | None = None,
) -> DataFrame:
    """Count the reachable members, backfill Joins, clean up and count again.

    Each action works on the tables that the one before it committed.  One row
    per action: ``step``, ``action``, ``count`` and ``time``, the seconds up to
    the commit (NULL for the counts).  An action that fails commits nothing and
    ends the job.
    """
    group_id = member_group(spark, group_id)
    store = store or fresh_location(spark, "upkeep")
    before = int(reachable_count(spark, location, group_id).first()[0])
    joined, _ = resume_backfill(spark, location, store, group_id, activity_type_id, None)
    cleaned, left = resume_cleanup(spark, location, store, group_id, None, run_ts=run_ts)
    after = int(reachable_count(spark, left, group_id).first()[0])
    return spark.createDataFrame(
        [
            (1, "getcount", before, None),
            (2, "join", joined.count, joined.seconds),
            (3, "cleanup", cleaned.count, cleaned.seconds),
            (4, "getcount", after, None),
        ],
        "step INT, action STRING, count BIGINT, time DOUBLE",
    )


def run_together(spark: SparkSession, base: str, store: str, jobs: list[Callable[[Tables], RunResult]]) -> list[tuple[RunResult, str]]:
    """Start ``jobs`` side by side on the same tables of ``store`` and let all of them commit.

    No job commits before every job has worked on the tables they start from.
    Those that another job precedes work again on its tables.
    """
    ready = Barrier(len(jobs))

    def run(job: Callable[[Tables], RunResult]) -> tuple[RunResult, str]:
        first = True

        def work(tables: Tables) -> RunResult:
            nonlocal first
            try:
                result = job(tables)
            except BaseException:
                ready.abort()
                raise
            if first:
                first = False
                ready.wait()
            return result

        return run_in_store(spark, base, store, work)

    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(run), job) for job in jobs]
        return [done.result() for done in started]


def overlapping_runs(
    spark: SparkSession,
    location: str,
    group_id: int | None = None,
    activity_type_id: int = JOIN_TYPE_ID,
    run_ts=REPORT_RUN_TS,
    store: str | None = None,
) -> DataFrame:
    """Two cleanups and a Join backfill of the group at once; the activities that all of them left.

    One row per new activity: its ``kind`` (Leave or Join), contact, id, time,
    subject and campaign.
    """
    group_id, leave = member_group(spark, group_id), leave_type_name(spark)
    store = store or fresh_location(spark, "overlapping-runs")
    given = load_tables(spark, location, "activity", "activity_contact")
    first = next_activity_id(given.activity, given.activity_contact)
    clean = lambda tables: cleanup(tables, group_id, None, leave, run_ts)
    run_together(spark, location, store, [clean, clean, lambda tables: join_backfill(tables, activity_type_id, group_id, None)])
    final = read_published(spark, latest_published(spark, store)["location"])
    kind = F.when(F.col("activity_type_id") == activity_type_id, "Join").otherwise("Leave").alias("kind")
    return activities_since(final, first).select(kind, "contact_id", "activity_id", "activity_date_time", "subject", "campaign_id")
