"""Results of a stream, kept as updates by micro-batch and snapshots that replace them.

A stream in update mode tells of a key whenever it changes.  Each micro-batch writes its
updates to a folder of its own.  Once the updates since the last snapshot are larger than
that snapshot, the two are merged into the next one.  So the files to read stay in
proportion to the number of keys, and each update is rewritten a few times only.

Values must only move one way (a maximum, a minimum), so merging an update twice, or in
another order, changes nothing.  A folder counts once Spark has marked it as complete.  So a
stopped snapshot is ignored, and the updates that it was to replace are still there.  No
folder is ever overwritten or deleted, because a reader may be at work on it.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from rollcall.sources.publish import fs_path, path_exists

#: Fewer updates than this are never merged: small folders cost little to read.
LEAST_UPDATES = 8


@dataclass(frozen=True)
class Results:
    """The columns of a result, its keys, and how two values of each other column are merged."""

    schema: str
    keys: tuple[str, ...]
    merge: dict[str, Callable[[str], Column]]

    def _merged(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        if not paths:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).parquet(*paths)
        return rows.groupBy(*self.keys).agg(*(how(name).alias(name) for name, how in self.merge.items()))

    def current(self, spark: SparkSession, target: str) -> tuple[list[str], list[str]]:
        """The folder of the newest snapshot, if any, and those of the updates after it."""
        last, snapshot = newest(spark, f"{target}/snapshots")
        updates = {n: path for n, path in numbered_folders(spark, f"{target}/updates") if n > last and is_complete(spark, path)}
        return [snapshot] if snapshot else [], list(updates.values())

    def read(self, spark: SparkSession, target: str) -> DataFrame:
        """The present value of every key; no rows before the first micro-batch."""
        snapshot, updates = self.current(spark, target)
        return self._merged(spark, snapshot + updates)

    def writer(self, target: str) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that saves updates and merges them when it is time."""

        def write(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            batch.write.parquet(new_folder(f"{target}/updates", batch_id))
            snapshot, updates = self.current(spark, target)
            if len(updates) >= LEAST_UPDATES and _size(spark, updates) >= _size(spark, snapshot):
                self._merged(spark, snapshot + updates).write.parquet(new_folder(f"{target}/snapshots", batch_id))

        return write


def new_folder(parent: str, batch_id: int) -> str:
    """An unused folder for what a micro-batch writes; a repeated one gets another."""
    return f"{parent}/{batch_id:012d}-{uuid.uuid4().hex[:12]}"


def numbered_folders(spark: SparkSession, parent: str) -> list[tuple[int, str]]:
    """Micro-batch and path of each folder in ``parent``, complete or not, in order."""
    path, fs = fs_path(spark, parent)
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return [(int(name.partition("-")[0]), f"{parent}/{name}") for name in sorted(names)]


def is_complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/_SUCCESS")


def newest(spark: SparkSession, parent: str, before: float = math.inf) -> tuple[int, str | None]:
    """The last complete folder in ``parent`` of a micro-batch before the given one, or (-1, None)."""
    found = reversed(numbered_folders(spark, parent))
    return next(((n, path) for n, path in found if n < before and is_complete(spark, path)), (-1, None))


def _size(spark: SparkSession, folders: list[str]) -> int:
    sizes = ((fs, path) for path, fs in (fs_path(spark, folder) for folder in folders))
    return sum(fs.getContentSummary(path).getLength() for fs, path in sizes)
