"""Change sets: the rows in which two versions of the tables differ.

A live CRM that handed out copies of its tables takes the work done on them back as a
change set.  Versions published by this library share most of their folders, and rows of a
shared folder cannot differ, so only the other folders are read.  A change set is a folder
with the changed rows of each table and a marker that is written last.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.model import SCHEMAS, TABLE_NAMES
from rollcall.sources.publish import AlreadyExists, path_exists, source_paths
from rollcall.sources.tables import Folder, read_table

MARKER = "_CHANGES"


def _lacking(folders: list[Folder], others: list[Folder]) -> list[Folder]:
    """What of ``folders`` is not in ``others``: whole folders, or groups or runs that ``others`` leave out."""
    theirs = {f["path"]: f for f in ({"path": f} if isinstance(f, str) else f for f in others)}
    left = []
    for folder in folders:
        folder = {"path": folder} if isinstance(folder, str) else folder
        if folder["path"] not in theirs:
            left.append(folder)
        elif "runs" in folder:
            (first, last), (their_first, their_last) = folder["runs"], theirs[folder["path"]]["runs"]
            parts = [first, min(last, their_first - 1)], [max(first, their_last + 1), last]
            left += [folder | {"runs": part} for part in parts if part[0] <= part[1]]
        elif groups := set(theirs[folder["path"]].get("without", [])) - set(folder.get("without", [])):
            left.append({"path": folder["path"], "groups": sorted(groups)})
    return left


def row_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Rows of one table that two versions do not share.

    Returns the table's columns, ``change`` (insert, update or delete) and ``before``, the
    whole former row of an update.  A row stored several times in both versions is no change.
    A new and a lost row with the same ``id`` are an update; tables without ids only have
    inserts and deletes.  ``None`` is a version without rows.
    """
    columns = (after if before is None else before).columns
    row = F.struct(*columns)
    if before is None or after is None:
        rows, change = (after, "insert") if before is None else (before, "delete")
        return rows.select(*columns, F.lit(change).alias("change"), F.when(F.lit(False), row).alias("before"))
    both = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    differing = both.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    copies = differing.select(row.alias("row"), (F.col("_n") > 0).alias("new"), F.explode(F.sequence(F.lit(1), F.abs("_n"))).alias("copy"))
    key = "row.id" if "id" in columns else "row"
    in_turn = Window.partitionBy(key, "new").orderBy("row", "copy")
    paired = (
        copies.withColumn("turn", F.row_number().over(in_turn))
        .groupBy(F.col(key).alias("key"), "turn")
        .agg(F.max(F.when(F.col("new"), F.col("row"))).alias("now"), F.max(F.when(~F.col("new"), F.col("row"))).alias("before"))
    )
    change = F.when(F.col("before").isNull(), "insert").when(F.col("now").isNull(), "delete").otherwise("update")
    return paired.select(F.coalesce("now", "before").alias("row"), change.alias("change"), F.when(change == "update", F.col("before")).alias("before")).select(
        "row.*", "change", "before"
    )


def changes_between(spark: SparkSession, before: str, after: str) -> dict[str, DataFrame]:
    """:func:`row_changes` of each table of two locations that is not stored in the same folders."""
    old, new = source_paths(spark, before), source_paths(spark, after)
    changes = {}
    for name in TABLE_NAMES:
        parts = _lacking(old[name], new[name]), _lacking(new[name], old[name])
        if any(parts):
            changes[name] = row_changes(*(read_table(spark, part, name) if part else None for part in parts))
    return changes


def write_change_set(spark: SparkSession, before: str, after: str, out_dir: str) -> str:
    """Write what turns the tables at ``before`` into those at ``after`` to the fresh folder ``out_dir``.

    Without its marker, which comes last, a change set is incomplete and cannot be read.
    """
    out_dir = out_dir.rstrip("/")
    if path_exists(spark, out_dir):
        raise AlreadyExists(f"{out_dir} exists; a change set never overwrites")
    changes = changes_between(spark, before, after)
    with ThreadPoolExecutor(max_workers=max(1, len(changes))) as pool:
        for done in [pool.submit(df.write.parquet, f"{out_dir}/{name}") for name, df in changes.items()]:
            done.result()
    marker = spark.createDataFrame([(before, after, json.dumps(list(changes)))], "before STRING, after STRING, tables STRING")
    marker.coalesce(1).write.json(f"{out_dir}/{MARKER}")
    return out_dir


def read_change_set(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The changed rows of each table in a complete change set."""
    if not path_exists(spark, f"{location}/{MARKER}/_SUCCESS"):
        raise FileNotFoundError(f"{location} is not a complete change set")
    names = json.loads(spark.read.json(f"{location}/{MARKER}").first()["tables"])
    return {name: spark.read.schema(change_schema(name)).parquet(f"{location}/{name}") for name in names}


def change_schema(table: str):
    """Schema of a table's rows in a change set."""
    schema = SCHEMAS[table]
    return type(schema)(list(schema.fields)).add("change", "string").add("before", schema)
