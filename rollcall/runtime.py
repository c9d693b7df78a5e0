"""Session-level helpers: the shared work folder, freezing.

Jobs that must see one fixed set of rows across several writes freeze it with a
reliable ``checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``.  Published runs and streaming progress live below the
same shared folder, so an executor or driver lost mid-run never takes state
with it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


class MissingCheckpointDir(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir`` (or one set on the context).

    A cluster must name it.  Only a local-mode session, whose executors all run
    on this machine, gets a fresh folder of its own when none is set.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="rollcall-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise MissingCheckpointDir(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder named by the session."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def fresh_location(spark: SparkSession, kind: str) -> str:
    """A new, unused folder below the shared root for one run of ``kind``."""
    return f"{shared_root(spark)}/rollcall/{kind}/{uuid.uuid4().hex}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in reliable storage and cut its lineage.

    Every later read sees the same rows, even if a source changes or an
    executor holding cached blocks is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, kind: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once as Parquet below the shared root and read back.

    Like :func:`freeze` this cuts the lineage; the size of the files also tells Spark
    whether the table is small enough to broadcast.
    """
    path = fresh_location(df.sparkSession, kind)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_parts(df: DataFrame, column: str, path: str) -> Callable[[int], DataFrame]:
    """Write ``df`` to ``path`` with a part for each value of ``column``; the result reads one part."""
    df.write.partitionBy(column).parquet(path)
    schema = df.drop(column).schema
    return lambda value: df.sparkSession.read.schema(schema).parquet(f"{path}/{column}={value}")


def scalar(df: DataFrame, default=None):
    """The single value of a one-row, one-column aggregate (``default`` for NULL)."""
    row = df.first()
    value = None if row is None else row[0]
    return default if value is None else value


def run_timestamp(spark: SparkSession, run_ts=None) -> str:
    """The run time of a job as zone-less ``YYYY-MM-DD HH:MM:SS`` text.

    ``None`` reads the wall clock once, in the session time zone, truncated to
    whole seconds; a ``datetime`` or text is taken as written.  Text avoids any
    zone conversion on the way into Spark.
    """
    if run_ts is None:
        zone = ZoneInfo(spark.conf.get("spark.sql.session.timeZone", "UTC"))
        run_ts = datetime.now(zone).replace(tzinfo=None)
    if isinstance(run_ts, datetime):
        return run_ts.replace(microsecond=0, tzinfo=None).strftime("%Y-%m-%d %H:%M:%S")
    return datetime.fromisoformat(str(run_ts)).strftime("%Y-%m-%d %H:%M:%S")
