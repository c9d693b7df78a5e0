"""Reading the eight CRM tables with their fixed schemas.

A location is either a folder holding one Parquet file or folder per table
(``<location>/<table>.parquet``) or a run published by
:func:`rollcall.sources.publish.publish_changes`, whose completion marker maps
every table to the folder that holds it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.model import SCHEMAS, TABLE_NAMES, Tables


class SchemaMismatch(ValueError):
    """A table lacks a column or holds it with a type that cannot take the schema's."""


_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _widens(found: T.DataType, wanted: T.DataType) -> bool:
    """True when every value of ``found`` fits ``wanted`` without loss."""
    if found == wanted:
        return True
    fw, ww = _INTEGRAL_WIDTH.get(type(found)), _INTEGRAL_WIDTH.get(type(wanted))
    return fw is not None and ww is not None and fw <= ww


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the schema's columns of ``table`` from ``df`` with the schema's types.

    Extra columns are dropped and no row is touched.  A missing column, or one
    whose type cannot hold the schema's type losslessly, raises
    :class:`SchemaMismatch` before any data is read.
    """
    schema = SCHEMAS[table]
    present = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    cols = []
    for field in schema.fields:
        found = present.get(field.name)
        if found is None:
            problems.append(f"missing column {field.name}")
            continue
        if not _widens(found.dataType, field.dataType):
            problems.append(
                f"column {field.name} is {found.dataType.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
            continue
        col = F.col(found.name)
        if found.dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*cols)


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


#: A folder of a table: its path, or with the groups whose rows now lie in other folders
#: (``without``) or the only groups to read from it (``groups``), and with the first and last
#: part ``run=<n>`` to read (``runs``).
Folder = str | dict


def _read_folder(spark: SparkSession, folder: Folder, table: str) -> DataFrame:
    if isinstance(folder, str):
        return conform(spark.read.parquet(folder), table)
    rows = spark.read.parquet(folder["path"])
    if "runs" in folder:
        rows = rows.where(F.col("run").between(*folder["runs"]))
    rows = conform(rows, table)
    if "groups" in folder:
        return rows.where(F.col("group_id").isin(folder["groups"]))
    moved = folder.get("without")
    return rows.where(F.col("group_id").isNull() | ~F.col("group_id").isin(moved)) if moved else rows


def read_table(spark: SparkSession, paths: str | list[Folder], table: str) -> DataFrame:
    """One table from one Parquet file or folder, or the union of several folders.

    Each folder may hold the columns in types of its own that widen to the schema's.
    """
    folders = [paths] if isinstance(paths, str) else list(paths)
    return reduce(DataFrame.unionByName, (_read_folder(spark, f, table) for f in folders))


def read_tables(spark: SparkSession, paths: dict[str, str | list[Folder]], names: tuple[str, ...] = TABLE_NAMES) -> Tables:
    """The named tables from their folders, schemas checked.

    Reading a schema is a small driver-side step per table; they run
    side by side.  The first schema problem found is raised.
    """
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        frames = pool.map(lambda name: read_table(spark, paths[name], name), names)
        return Tables(**dict(zip(names, frames)))


def load_tables(spark: SparkSession, location: str, *names: str) -> Tables:
    """Load the named tables of ``location``, by default all eight, checking their schemas up front.

    If ``location`` is a published run, its marker says where each table lives;
    a run folder without a marker is not published and fails to load.
    """
    from rollcall.sources.publish import published_paths

    paths = published_paths(spark, location)
    if paths is None:
        paths = {name: table_path(location, name) for name in TABLE_NAMES}
    return read_tables(spark, paths, names or TABLE_NAMES)


def table_sizes(tables: Tables) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` (stored rows, repeats included)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.as_dict().items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def jdbc_tables(
    spark: SparkSession,
    url: str,
    prefix: str = "",
    partitions: int = 1,
    queries: dict[str, str] | None = None,
    properties: dict[str, str] | None = None,
) -> Tables:
    """Read the eight tables from a relational database over JDBC.

    ``prefix`` is prepended to each table name (a CRM typically stores
    ``<prefix>contact``).  Tables with an ``id`` column are split into
    ``partitions`` ranges of ``id`` read in parallel; ``queries`` may replace a
    table by a SELECT (for example a view of ``option_value`` joined to its
    option group names).  Times are read without zone.  Column names are
    matched case-insensitively; small integer types widen to the schema's.  A
    MySQL driver reads ``TINYINT(1)`` flags as booleans unless
    ``properties={"tinyInt1isBit": "false"}`` is passed, which the schema check
    would reject.
    """
    props = {"preferTimestampNTZ": "true"}
    props.update(properties or {})
    queries = queries or {}
    frames = {}
    for name in TABLE_NAMES:
        source = queries.get(name) or f"{prefix}{name}"
        reader = spark.read.format("jdbc").option("url", url)
        for key, value in props.items():
            reader = reader.option(key, value)
        if name in queries:
            reader = reader.option("query", source)
        else:
            reader = reader.option("dbtable", source)
        has_id = any(f.name == "id" for f in SCHEMAS[name].fields)
        if partitions > 1 and has_id and name not in queries:
            # The database computes the id range itself; one small row comes back.
            ranger = spark.read.format("jdbc").option("url", url)
            for key, value in props.items():
                ranger = ranger.option(key, value)
            bounds = ranger.option("query", f"SELECT MIN(id), MAX(id) FROM {source}").load().first()
            if bounds is not None and bounds[0] is not None:
                reader = (
                    reader.option("partitionColumn", "id")
                    .option("lowerBound", str(bounds[0]))
                    .option("upperBound", str(bounds[1] + 1))
                    .option("numPartitions", str(partitions))
                )
        frames[name] = conform(reader.load(), name)
    return Tables(**frames)
