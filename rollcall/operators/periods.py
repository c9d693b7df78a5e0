"""Periods of membership from the log of membership changes, and how long subscribers stay.

A contact is a member of a group at a time when its latest dated history row of the group up
to then (latest date, highest id on ties) has status exactly ``Added``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.columns import is_added, month_start

PAIR = ["contact_id", "group_id"]
#: Days of one pair's log that one task scans; the state is carried from one such range to the next.
RANGE_DAYS = 90


def carried(rows: DataFrame, keys: list[str], time: str, value: str, name: str, forward: bool = True) -> DataFrame:
    """``rows`` with ``name``: ``value`` in the row of the same keys before it, or after it if not ``forward``.

    ``time`` orders the rows of a key and does not repeat there; ``value`` is never null.
    Neighbours are first sought within a range of ``RANGE_DAYS``. The last (or first) value
    of each range then reaches the next range that has rows, through a window over ranges.
    So no task ever scans one key's rows of all time.
    """
    ranged = rows.withColumn("_range", F.floor(F.unix_date(F.to_date(time)) / RANGE_DAYS))
    within, across = Window.partitionBy(*keys, "_range").orderBy(time), Window.partitionBy(*keys).orderBy("_range")
    step, edge = (F.lag, F.max_by) if forward else (F.lead, F.min_by)
    edges = ranged.groupBy(*keys, "_range").agg(edge(value, time).alias("_edge"))
    brought = edges.select(*keys, "_range", step("_edge").over(across).alias("_brought"))
    near = ranged.withColumn("_near", step(value).over(within))
    return near.join(brought, [*keys, "_range"]).select(*rows.columns, F.coalesce("_near", "_brought").alias(name))


def membership_periods(history: DataFrame) -> DataFrame:
    """``contact_id``, ``group_id``, ``started_at`` and ``ended_at`` of each unbroken membership.

    ``ended_at`` is NULL for a period that lasts. Undated rows say nothing, repeated rows
    change nothing, and any status but ``Added`` ends a period.
    """
    last = F.max(F.struct("id", is_added().alias("added")))
    states = (
        history.where("date IS NOT NULL")
        .groupBy(*PAIR, "date")
        .agg(last.alias("_last"))
        .select(*PAIR, "date", F.coalesce("_last.added", F.lit(False)).alias("member"))
    )
    changes = carried(states, PAIR, "date", "member", "before").where(F.col("member") != F.coalesce("before", F.lit(False)))
    return (
        carried(changes.drop("before"), PAIR, "date", "date", "ended_at", forward=False)
        .where("member")
        .select(*PAIR, F.col("date").alias("started_at"), "ended_at")
    )


def retention_by_cohort(history: DataFrame, group_id: int) -> DataFrame:
    """Members at each later month end among the subscribers who first joined in a month.

    Columns ``cohort``, ``months_after``, ``cohort_size`` and ``members``. Each contact's log
    is first reduced to its last row of a month. Only changes of membership are counted, +1
    or -1 in the month they happen, and summed up along the months of a cohort.
    """
    events = history.where((F.col("group_id") == group_id) & F.col("date").isNotNull())
    monthly = events.groupBy("contact_id", month_start("date").alias("month")).agg(
        F.max(F.struct("date", "id", F.coalesce(is_added(), F.lit(False)).alias("added"))).alias("_last"),
        F.max(is_added()).alias("joined"),
    )
    contact = Window.partitionBy("contact_id")
    states = monthly.select(
        "month",
        F.min(F.when(F.col("joined"), F.col("month"))).over(contact).alias("cohort"),
        F.col("_last.added").cast("int").alias("member"),
        F.coalesce(F.lag(F.col("_last.added").cast("int")).over(contact.orderBy("month")), F.lit(0)).alias("before"),
    )
    changes = states.where("cohort IS NOT NULL").groupBy("cohort", "month").agg(
        F.sum(F.col("member") - F.col("before")).alias("change"), F.count_if(F.col("month") == F.col("cohort")).alias("joined")
    )
    last = events.agg(F.max(month_start("date")).alias("last"))  # one row
    cohorts = changes.where("month = cohort").select("cohort", F.col("joined").alias("cohort_size"))
    months = cohorts.crossJoin(F.broadcast(last)).select("cohort", "cohort_size", F.explode(F.expr("sequence(cohort, last, INTERVAL 1 MONTH)")).alias("month"))
    so_far = Window.partitionBy("cohort").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row for each month
    return months.join(changes.drop("joined"), ["cohort", "month"], "left").select(
        "cohort",
        F.months_between("month", "cohort").cast("int").alias("months_after"),
        "cohort_size",
        F.sum(F.coalesce("change", F.lit(0))).over(so_far).cast("long").alias("members"),
    )
