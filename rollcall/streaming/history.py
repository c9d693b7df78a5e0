"""Structured Streaming jobs that keep results current while subscription history arrives.

The history is read as a stream of Parquet files in the order they were
written.  Rows may arrive late (dated hours or months before rows stored near
them) and may be delivered twice with the same id.  Every job keeps its
progress and operator state in a checkpoint folder below the shared root, and
every sink is idempotent per micro-batch, so a stopped and restarted stream
neither skips nor repeats rows.  Results are kept as updates and snapshots (see
:mod:`rollcall.streaming.results`), so reading them costs what their keys cost,
however long the stream has run.

Late rows are never dropped: no watermark bounds the state.  Operator state is
keyed by history id (for de-duplication) or by the result's key, so it grows
with the number of distinct ids or keys; on large streams configure the RocksDB
state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.columns import is_added
from rollcall.model import (
    BACKFILL_SUBJECT,
    COMPLETED_STATUS_ID,
    JOIN_TYPE_ID,
    PETITION_PREFIX,
    SCHEMAS,
    SOURCE_ROLE,
    TOLERANCE_SECONDS,
    Tables,
)
from rollcall.operators import history as ops
from rollcall.operators import writes
from rollcall.operators.ids import assign_ids, next_activity_id
from rollcall.plans.subscriptions import BACKFILL_CTE
from rollcall.runtime import freeze, fresh_location
from rollcall.settings import member_group
from rollcall.sources.publish import publish_changes, read_published, source_paths
from rollcall.sources.tables import load_tables
from rollcall.streaming.results import Results, new_folder, newest


def history_source(spark: SparkSession, location: str) -> list[str]:
    """Stream paths of a location's history table, plain table folder or published run.

    A file source needs a folder or a glob; bracketing the first letter of the
    last path element gives a glob that matches exactly that entry, whether it
    is a single file or a folder of files.  A published table may span several
    folders; each becomes one source of the stream, and so do the runs of a series.
    """
    globs = []
    for path in source_paths(spark, location)["subscription_history"]:
        if isinstance(path, dict):
            first, last = path["runs"]
            globs.append(f"{path['path']}/run={{{','.join(map(str, range(first, last + 1)))}}}")
            continue
        parent, _, name = path.rstrip("/").rpartition("/")
        globs.append(f"{parent}/[{name[0]}]{name[1:]}")
    return globs


def history_stream(
    spark: SparkSession, source: str | list[str], max_files_per_trigger: int | None = None
) -> DataFrame:
    """Subscription history rows as a stream, with the table's fixed schema.

    ``source`` is a folder or glob, or a list of them read as one stream.
    """
    streams = []
    for path in [source] if isinstance(source, str) else source:
        reader = spark.readStream.schema(SCHEMAS["subscription_history"])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        streams.append(reader.parquet(path))
    out = streams[0]
    for more in streams[1:]:
        out = out.unionByName(more)
    return out


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# Ingest: a clean, de-duplicated copy of the history.


def start_history_ingest(
    spark: SparkSession,
    source: str | list[str],
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Copy the history stream into the Parquet table ``target``, one row per id.

    Late rows, undated rows and odd statuses are kept; a repeated delivery is
    dropped by id.  The file sink commits each micro-batch exactly once.
    """
    rows = history_stream(spark, source, max_files_per_trigger).dropDuplicates(["id"])
    writer = (
        rows.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def history_ingest_stream(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the location's history as a stream and return the ingested table."""
    work = fresh_location(spark, "history-ingest")
    target = f"{work}/history"
    _run(start_history_ingest(spark, history_source(spark, location), target, f"{work}/checkpoint"))
    return spark.read.schema(SCHEMAS["subscription_history"]).parquet(target)


# ---------------------------------------------------------------------------
# Added events per group and day.

DAY_COUNTS = Results("group_id BIGINT, day DATE, added_events BIGINT", ("group_id", "day"), {"added_events": F.max})


def start_added_events_per_day(
    spark: SparkSession,
    source: str | list[str],
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep distinct Added events per group and calendar day; late rows count in their own day.

    Each micro-batch writes the keys it changed with their new totals; totals
    only grow, so the current value of a key is its largest written total.
    """
    counts = (
        history_stream(spark, source, max_files_per_trigger)
        .where(is_added() & F.col("date").isNotNull())
        .dropDuplicates(["id"])
        .groupBy("group_id", F.to_date("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("added_events"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(DAY_COUNTS.writer(target))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def added_events_per_day_view(spark: SparkSession, target: str) -> DataFrame:
    """Current totals from the batches written by :func:`start_added_events_per_day`."""
    return DAY_COUNTS.read(spark, target)


def added_events_per_day_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the location's history and return Added events per group and day."""
    work = fresh_location(spark, "added-per-day")
    target = f"{work}/counts"
    _run(start_added_events_per_day(spark, history_source(spark, location), target, f"{work}/checkpoint"))
    return added_events_per_day_view(spark, target)


# ---------------------------------------------------------------------------
# Latest membership status per contact and group.

LATEST = Results(
    "contact_id BIGINT, group_id BIGINT, latest STRUCT<date: TIMESTAMP_NTZ, id: BIGINT, status: STRING>",
    ("contact_id", "group_id"),
    {"latest": F.max},
)


def start_latest_membership_status(
    spark: SparkSession,
    source: str | list[str],
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep, per contact and group, the dated row with the latest date (highest id on ties).

    The state holds one maximum per key; a late row only wins if its date is
    later, and a repeated delivery changes nothing.
    """
    latest = (
        history_stream(spark, source, max_files_per_trigger)
        .where(F.col("date").isNotNull())
        .groupBy("contact_id", "group_id")
        .agg(F.max(F.struct("date", "id", "status")).alias("latest"))
    )
    writer = (
        latest.writeStream.outputMode("update")
        .foreachBatch(LATEST.writer(target))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_membership_status_view(spark: SparkSession, target: str) -> DataFrame:
    """Current status per contact and group from the written batches."""
    return LATEST.read(spark, target).select(
        "contact_id",
        "group_id",
        F.col("latest.status").alias("status"),
        F.col("latest.date").alias("changed_at"),
    )


def latest_membership_status_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the location's history and return each contact's latest status per group."""
    work = fresh_location(spark, "latest-status")
    target = f"{work}/latest"
    _run(start_latest_membership_status(spark, history_source(spark, location), target, f"{work}/checkpoint"))
    return latest_membership_status_view(spark, target)


# ---------------------------------------------------------------------------
# Continuous Join backfill.

SUBSCRIBERS = Results(
    "contact_id BIGINT, joined_at TIMESTAMP_NTZ, covered BOOLEAN, activity_id BIGINT",
    ("contact_id",),
    {"joined_at": F.min, "covered": F.max, "activity_id": F.min},
)


def start_backfill_stream(
    spark: SparkSession,
    tables: Tables,
    source: str | list[str],
    work: str,
    group_id: int | None = None,
    activity_type_id: int = JOIN_TYPE_ID,
    tolerance: int = TOLERANCE_SECONDS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Track, per subscriber of the group, its earliest Added date and whether it is covered.

    Each Added event is matched against the given Join activities (a
    stream-static band join on contact and time bucket); per contact the state
    keeps the earliest date, whether any event was covered, and the times of the
    first and the latest micro-batch that told of it.  Where these are equal the
    contact is new and, if uncovered, gets an activity id of its own, so a Join
    keeps its id when a late row moves its date.  No micro-batch reads what earlier
    ones wrote, but for the next free id.
    """
    group_id = member_group(spark, group_id)
    acts = ops.source_activities(tables.activity, tables.activity_contact, activity_type_id)
    events = (
        history_stream(spark, source, max_files_per_trigger)
        .where(is_added() & F.col("date").isNotNull() & (F.col("group_id") == group_id))
        .dropDuplicates(["id"])
        .select("id", "contact_id", "date")
    )
    matched = ops.band_matches(events, acts, tolerance, "left")
    per_contact = matched.withColumn("told", F.current_timestamp()).groupBy("contact_id").agg(
        F.min("date").alias("joined_at"),
        F.max(F.col("activity_id").isNotNull()).alias("covered"),
        (F.min("told") == F.max("told")).alias("new"),
    )
    base_id = next_activity_id(tables.activity, tables.activity_contact)
    save = SUBSCRIBERS.writer(f"{work}/subscribers")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = freeze(batch)
        _, last = newest(spark, f"{work}/next-id", batch_id)
        start = spark.read.json(last).first()["id"] if last else base_id
        fresh = batch.where("new AND NOT covered").select("contact_id")
        numbered = assign_ids(fresh, ["contact_id"], start, "activity_id").select("contact_id", "activity_id")
        save(batch.drop("new").join(numbered, "contact_id", "left"), batch_id)
        following = numbered.agg((F.coalesce(F.max("activity_id"), F.lit(start - 1)) + 1).alias("id"))
        following.write.json(new_folder(f"{work}/next-id", batch_id))

    writer = (
        per_contact.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def backfill_stream_view(
    spark: SparkSession, tables: Tables, work: str, prefix: str = PETITION_PREFIX
) -> DataFrame:
    """The Join activity of every pending subscriber seen so far, with its campaign and id.

    Fails like the batch attribution when a pending contact's source matches
    two campaigns.
    """
    dated = SUBSCRIBERS.read(spark, f"{work}/subscribers").where(~F.col("covered")).drop("covered")
    return ops.attribute_campaign(dated, tables.contact, tables.campaign, prefix).select(
        "contact_id", "joined_at", "campaign_id", "activity_id"
    )


def publish_backfill_stream(
    spark: SparkSession,
    tables: Tables,
    parent: str,
    work: str,
    out_dir: str,
    activity_type_id: int = JOIN_TYPE_ID,
) -> str:
    """Publish the given activity tables plus the streamed Join activities and their links.

    Only the new activities and links are written; the published tables list
    the given folders plus the new one.
    """
    view = backfill_stream_view(spark, tables, work)
    new_activities = view.select(
        F.col("activity_id").alias("id"),
        F.lit(activity_type_id).cast("long").alias("activity_type_id"),
        F.lit(BACKFILL_SUBJECT).alias("subject"),
        F.col("joined_at").alias("activity_date_time"),
        F.lit(COMPLETED_STATUS_ID).cast("int").alias("status_id"),
        "campaign_id",
        F.lit(None).cast("string").alias("details"),
        "contact_id",
    )
    additions = {
        "activity": writes.activity_rows(new_activities),
        "activity_contact": writes.link_activity_contacts(new_activities),
    }
    new_tables = tables.with_changes(
        activity=tables.activity.unionByName(additions["activity"]),
        activity_contact=tables.activity_contact.unionByName(additions["activity_contact"]),
    )
    return publish_changes(
        spark, new_tables, ("activity", "activity_contact"), parent, out_dir, appended=additions
    )


def backfill_stream(
    spark: SparkSession,
    location: str,
    group_id: int | None = None,
    activity_type_id: int = JOIN_TYPE_ID,
) -> DataFrame:
    """Stream the location's history through the backfill, publish, and list the Joins."""
    group_id = member_group(spark, group_id)
    tables = load_tables(spark, location)
    work = fresh_location(spark, "backfill-stream")
    _run(start_backfill_stream(spark, tables, history_source(spark, location), work, group_id, activity_type_id))
    out = publish_backfill_stream(spark, tables, location, work, f"{work}/published", activity_type_id)
    return _published_joins(spark, out, tables, work)


def _published_joins(spark: SparkSession, out: str, tables: Tables, work: str) -> DataFrame:
    """The streamed Join activities as published: contact, date, campaign and id."""
    published = read_published(spark, out)
    ids = SUBSCRIBERS.read(spark, f"{work}/subscribers").select("activity_id")
    made = published.activity.select(
        F.col("id").alias("activity_id"),
        F.col("activity_date_time").alias("joined_at"),
        "campaign_id",
    ).join(ids, "activity_id", "left_semi")
    links = published.activity_contact.where(F.col("record_type_id") == SOURCE_ROLE).select(
        "activity_id", "contact_id"
    )
    return made.join(links, "activity_id", "inner").select(
        "contact_id", "joined_at", "campaign_id", "activity_id"
    )


# Reference SQL of the final results, over the whole history read at once
# (group 42, Join type 57; new ids follow the ones any activity or link uses).
HISTORY_INGEST_STREAM_SQL = "SELECT DISTINCT * FROM subscription_history"

ADDED_EVENTS_PER_DAY_STREAM_SQL = """
SELECT group_id, CAST(date AS DATE) AS day, count(DISTINCT id) AS added_events
FROM subscription_history WHERE status = 'Added' AND date IS NOT NULL
GROUP BY group_id, CAST(date AS DATE)
"""

LATEST_MEMBERSHIP_STATUS_STREAM_SQL = """
SELECT contact_id, group_id, status, date AS changed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY contact_id, group_id ORDER BY date DESC, id DESC) AS rn
  FROM subscription_history WHERE date IS NOT NULL
) WHERE rn = 1
"""

BACKFILL_STREAM_SQL = (
    "WITH " + BACKFILL_CTE
    + """ SELECT contact_id, joined_at, campaign_id,
       (SELECT greatest(max(a.id), (SELECT max(activity_id) FROM activity_contact)) FROM activity a)
         + row_number() OVER (ORDER BY contact_id) AS activity_id
FROM preview"""
)
