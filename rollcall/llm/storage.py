"""Tables and raw files that several steps of a job share.

Everything lies below the folder that the session names in ``spark.checkpoint.dir``,
so a lost executor takes nothing with it.
"""

from __future__ import annotations

import re
import uuid
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame

from rollcall.runtime import fresh_location


def stored(df: DataFrame, kind: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once as Parquet and read back.

    This cuts the lineage, and the size of the files tells Spark whether the table is
    small enough to broadcast.
    """
    path = fresh_location(df.sparkSession, kind)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"file:|/", uri):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def create_file(folder: str, suffix: str) -> tuple[str, BinaryIO]:
    """A new file in ``folder`` and its URI, for a task to write.

    Each attempt of a task writes a file of its own name. A job only reads files that the
    rows of its successful tasks name, so what a lost or repeated attempt left is ignored.
    """
    store, path = _located(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", store.open_output_stream(f"{path}/{name}", compression=None)


def open_file(uri: str):
    """A seekable input file."""
    store, path = _located(uri)
    return store.open_input_file(path)
