"""Unused, dense ids for appended rows, in a stable order, without a global sort.

``row_number()`` over an unpartitioned window would pull every new row into one
task.  Instead the rows are range-partitioned on the order columns and sorted
within each partition; ``monotonically_increasing_id`` then carries the
partition index and the position inside it.  After freezing those positions,
a table with one row per partition (its size) gives each partition its offset,
and ``first_id + offset + position`` is the row's rank in the global order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.runtime import freeze, scalar

_POSITION_BITS = 33


def next_id(table: DataFrame, column: str = "id") -> int:
    """One more than the largest id of ``table`` (1 for an empty table)."""
    return int(scalar(table.agg(F.max(column)), 0)) + 1


def assign_ids(
    rows: DataFrame, order_by: list[str], first_id: int, id_column: str = "id"
) -> DataFrame:
    """Add ``id_column`` numbering ``rows`` from ``first_id`` in ``order_by`` order.

    ``order_by`` must identify a row uniquely.  The result is frozen, so every
    later read sees the same ids.
    """
    spark = rows.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed = freeze(
        rows.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    part = F.shiftright("_pos", _POSITION_BITS)
    local = F.col("_pos").bitwiseAND((1 << _POSITION_BITS) - 1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: small by construction, so one window task is fine.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_before"),
    )
    numbered = placed.withColumn("_part", part).join(
        F.broadcast(offsets), "_part", "inner"
    )
    return numbered.select(
        (F.lit(first_id) + F.col("_before") + local).cast("long").alias(id_column),
        *rows.columns,
    )


def next_ids(columns: dict[str, tuple[DataFrame, list[str]]]) -> dict[str, int]:
    """The next free id of several tables in one job.

    ``columns`` maps a name to a table and the id columns that share one id
    space (an activity's ``id`` and a link's ``activity_id``, say).
    """
    parts = []
    for name, (table, cols) in columns.items():
        for col in cols:
            parts.append(table.select(F.lit(name).alias("_name"), F.col(col).alias("_id")))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    found = {r["_name"]: r["_max"] for r in union.groupBy("_name").agg(F.max("_id").alias("_max")).collect()}
    return {name: int(found.get(name) or 0) + 1 for name in columns}


def next_activity_id(activity: DataFrame, activity_contact: DataFrame) -> int:
    """First activity id that neither an activity nor any link (even a dangling one) uses.

    A link that names a missing activity would otherwise attach itself to a new
    activity that happens to take that id.
    """
    ids = activity.select(F.col("id").alias("_id")).unionByName(
        activity_contact.select(F.col("activity_id").alias("_id"))
    )
    return next_id(ids, "_id")
