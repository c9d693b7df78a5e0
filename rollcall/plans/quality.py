"""Loading reports and data-quality checks over a table location.

The jobs are written to survive dirty input: NULL flags, repeated rows,
memberships and links of contacts that do not exist, undated or mislabelled
history.  These reports count such rows and set aside the history rows no job
can use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.model import FLAG_COLUMNS, STATUS_LABELS
from rollcall.runtime import fresh_location
from rollcall.sources.tables import load_tables as load
from rollcall.sources.tables import table_sizes


def load_tables(spark: SparkSession, location: str) -> DataFrame:
    """Load the eight tables with their schemas checked and report their row counts."""
    return table_sizes(load(spark, location))


LOAD_TABLES_SQL = """
SELECT 'contact' AS table_name, count(*) AS row_count FROM contact
UNION ALL SELECT 'email', count(*) FROM email
UNION ALL SELECT 'group_contact', count(*) FROM group_contact
UNION ALL SELECT 'subscription_history', count(*) FROM subscription_history
UNION ALL SELECT 'activity', count(*) FROM activity
UNION ALL SELECT 'activity_contact', count(*) FROM activity_contact
UNION ALL SELECT 'campaign', count(*) FROM campaign
UNION ALL SELECT 'option_value', count(*) FROM option_value
"""


def quarantined(history: DataFrame) -> DataFrame:
    """History rows no job can use: undated, or with a status that is not an exact label.

    One row per distinct id; ``problem`` is ``null_date`` or ``unknown_status``.
    """
    odd_status = F.coalesce(~F.col("status").isin(*STATUS_LABELS), F.lit(True))
    rows = history.where(F.col("date").isNull() | odd_status).dropDuplicates(["id"])
    return rows.select(
        "id",
        "contact_id",
        "group_id",
        "status",
        F.when(F.col("date").isNull(), F.lit("null_date"))
        .otherwise(F.lit("unknown_status"))
        .alias("problem"),
    )


def quarantine_history_rows(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Write the unusable history rows to their own table and return it as read back."""
    target = (out_dir or fresh_location(spark, "quarantine")).rstrip("/") + "/subscription_history_quarantine"
    quarantined(load(spark, location, "subscription_history").subscription_history).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


QUARANTINE_HISTORY_ROWS_SQL = """
SELECT DISTINCT id, contact_id, group_id, status,
       CASE WHEN date IS NULL THEN 'null_date' ELSE 'unknown_status' END AS problem
FROM subscription_history
WHERE date IS NULL OR status IS NULL OR status NOT IN ('Added', 'Removed', 'Pending')
"""


QUALITY_CHECKS = (
    ("contact", "null_flag"),
    ("contact", "odd_flag"),
    ("email", "orphan_contact"),
    ("email", "null_on_hold"),
    ("group_contact", "orphan_contact"),
    ("group_contact", "repeated_membership"),
    ("group_contact", "null_status"),
    ("subscription_history", "orphan_contact"),
    ("subscription_history", "repeated_row"),
    ("subscription_history", "null_date"),
    ("activity_contact", "orphan_contact"),
    ("activity_contact", "repeated_row"),
    ("activity_contact", "orphan_activity"),
    ("activity", "unknown_campaign"),
)


def _per_key(rows: DataFrame, table: str, key: str, orphan: str, **problems: Column) -> DataFrame:
    """Per value of ``key``: the rows that name it, and how many ``problems`` they have.

    Rows are counted per key before any join, so a key that a third of them share is one row there.
    """
    found = F.create_map(*(x for name, count in problems.items() for x in (F.lit(name), count.cast("long")))) if problems else F.expr("map()").cast("map<string, bigint>")
    return rows.groupBy(F.col(key).alias("key")).agg(F.sum("rows").alias("rows"), found.alias("problems")).select(F.lit(table).alias("table_name"), F.lit(orphan).alias("orphan"), "*")


def _problems(references: DataFrame, keys: DataFrame) -> DataFrame:
    """``table_name``, ``check_name`` and ``problem_rows``; rows whose key is not among ``keys`` are orphans."""
    known = keys.select(F.col("id").alias("key"), F.lit(True).alias("known")).distinct()
    orphans = F.create_map("orphan", F.when(F.col("known").isNull(), F.col("rows")).otherwise(0))
    checked = references.join(known, "key", "left").select("table_name", F.explode(F.map_concat("problems", orphans)).alias("check_name", "problem_rows"))
    return checked.groupBy("table_name", "check_name").agg(F.sum("problem_rows").alias("problem_rows"))


def table_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Count, table by table, the kinds of dirty rows the jobs must survive.

    The contacts that all tables name are looked up in one join, after each table's rows
    were counted per contact together with its other problems. No table is read more than twice.
    """
    t = load(spark, location)
    null = lambda column: F.count_if(F.col(column).isNull())
    each = lambda table, *keys, **extra: table.groupBy(*keys).agg(F.count("*").alias("rows"), *(c.alias(n) for n, c in extra.items()))
    beyond_first = F.sum(F.col("rows") - 1)
    one = F.lit(1).cast("long").alias("rows")
    links = each(t.activity_contact, "activity_id", "contact_id", "record_type_id")
    named = [
        _per_key(t.email.select("*", one), "email", "contact_id", "orphan_contact", null_on_hold=null("on_hold")),
        _per_key(
            each(t.group_contact, "contact_id", "group_id", nulls=null("status")), "group_contact", "contact_id", "orphan_contact",
            repeated_membership=beyond_first, null_status=F.sum("nulls"),
        ),
        _per_key(t.subscription_history.select("*", one), "subscription_history", "contact_id", "orphan_contact", null_date=null("date")),
        _per_key(links, "activity_contact", "contact_id", "orphan_contact", repeated_row=beyond_first),
    ]
    no_flag = reduce(Column.__or__, (F.col(name).isNull() for name in FLAG_COLUMNS))
    odd_flag = reduce(Column.__or__, (~F.coalesce(F.col(name), F.lit(0)).isin(0, 1) for name in FLAG_COLUMNS))
    flags = t.contact.agg(F.count_if(no_flag).alias("null_flag"), F.count_if(odd_flag).alias("odd_flag"))
    copies = each(t.subscription_history, "id").agg(beyond_first.alias("repeated_row"))
    campaigns = _per_key(t.activity.where("campaign_id IS NOT NULL").select("campaign_id", one), "activity", "campaign_id", "unknown_campaign")
    found = [
        _problems(reduce(DataFrame.unionByName, named), t.contact),
        _problems(_per_key(links, "activity_contact", "activity_id", "orphan_activity"), t.activity),
        _problems(campaigns, t.campaign),
        *(
            totals.unpivot([], totals.columns, "check_name", "problem_rows").select(F.lit(table).alias("table_name"), "*")
            for table, totals in (("contact", flags), ("subscription_history", copies))
        ),
    ]
    checks = spark.createDataFrame(QUALITY_CHECKS, "table_name STRING, check_name STRING")
    counts = reduce(DataFrame.unionByName, found)
    return checks.join(counts, ["table_name", "check_name"], "left").fillna(0, ["problem_rows"])


TABLE_QUALITY_REPORT_SQL = """
SELECT 'contact' AS table_name, 'null_flag' AS check_name,
  count(*) FILTER (WHERE is_deleted IS NULL OR is_opt_out IS NULL OR do_not_email IS NULL
                   OR is_deceased IS NULL) AS problem_rows FROM contact
UNION ALL SELECT 'contact', 'odd_flag',
  count(*) FILTER (WHERE is_deleted NOT IN (0, 1) OR is_opt_out NOT IN (0, 1)
                   OR do_not_email NOT IN (0, 1) OR is_deceased NOT IN (0, 1)) FROM contact
UNION ALL SELECT 'email', 'orphan_contact',
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM contact c WHERE c.id = email.contact_id)) FROM email
UNION ALL SELECT 'email', 'null_on_hold', count(*) FILTER (WHERE on_hold IS NULL) FROM email
UNION ALL SELECT 'group_contact', 'orphan_contact',
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM contact c WHERE c.id = g.contact_id))
  FROM group_contact g
UNION ALL SELECT 'group_contact', 'repeated_membership',
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT contact_id, group_id FROM group_contact))
  FROM group_contact
UNION ALL SELECT 'group_contact', 'null_status', count(*) FILTER (WHERE status IS NULL) FROM group_contact
UNION ALL SELECT 'subscription_history', 'orphan_contact',
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM contact c WHERE c.id = h.contact_id))
  FROM subscription_history h
UNION ALL SELECT 'subscription_history', 'repeated_row',
  count(*) - (SELECT count(DISTINCT id) FROM subscription_history) FROM subscription_history
UNION ALL SELECT 'subscription_history', 'null_date', count(*) FILTER (WHERE date IS NULL)
  FROM subscription_history
UNION ALL SELECT 'activity_contact', 'orphan_contact',
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM contact c WHERE c.id = ac.contact_id))
  FROM activity_contact ac
UNION ALL SELECT 'activity_contact', 'repeated_row',
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_contact)) FROM activity_contact
UNION ALL SELECT 'activity_contact', 'orphan_activity',
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM activity a WHERE a.id = ac.activity_id))
  FROM activity_contact ac
UNION ALL SELECT 'activity', 'unknown_campaign',
  count(*) FILTER (WHERE campaign_id IS NOT NULL
                   AND NOT EXISTS (SELECT 1 FROM campaign c WHERE c.id = a.campaign_id))
  FROM activity a
"""


def duplicate_memberships(spark: SparkSession, location: str) -> DataFrame:
    """Contact and group pairs stored more than once in the membership table."""
    gc = load(spark, location, "group_contact").group_contact
    statuses = F.array_sort(F.collect_set("status"))
    return (
        gc.groupBy("group_id", "contact_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(F.col("status") == "Added", F.lit(1))).alias("added_rows"),
            statuses.alias("_statuses"),
        )
        .where(F.col("row_count") > 1)
        .select(
            "group_id",
            "contact_id",
            "row_count",
            "added_rows",
            F.when(F.size("_statuses") > 0, F.array_join("_statuses", ", ")).alias("statuses"),
        )
    )


DUPLICATE_MEMBERSHIPS_SQL = """
SELECT group_id, contact_id, count(*) AS row_count,
       count(*) FILTER (WHERE status = 'Added') AS added_rows,
       CASE WHEN count(status) > 0
            THEN array_to_string(list_sort(list_distinct(list(status))), ', ') END AS statuses
FROM group_contact GROUP BY group_id, contact_id HAVING count(*) > 1
"""
