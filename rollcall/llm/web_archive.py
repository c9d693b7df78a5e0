"""Web archives (WARC 1.1) that store each payload once.

``write_archives`` finds records with equal payloads by shuffling only their headers by
payload digest; one of them becomes a ``response`` and the others ``revisit`` records that
name it. ``read_archives`` streams the files, and ``resolve_revisits`` joins revisits to the
responses they name, so that a reader sees the payload facts of every capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.storage import create_file, open_file, stored
from rollcall.runtime import fresh_location

#: Payloads below this many bytes are stored again each time: a revisit would save nothing.
SMALLEST_SHARED_PAYLOAD = 1000
FILE_BYTES = 1 << 30
READ_SCHEMA = "key long, record_id string, uri string, record_type string, refers_to string, payload_bytes long, payload_digest string"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(key: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{key}/{digest}')}>"


def format_record(
    key: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str
) -> bytes:
    """One archive record; a revisit of ``original`` if that is given, without the payload."""
    revisit = original is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(key, digest),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": record_id(original, digest) if revisit else None,
        "WARC-Profile": PROFILE if revisit else None,
        "Capture-Key": key,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed stream, one at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not an archive record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def write_archives(
    pages: DataFrame, key: str = "page_id", url: str = "url", body: str = "html", date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write a record for each row of ``pages``; returns the URIs of the files (``uri``).

    Of records with equal payloads of at least ``SMALLEST_SHARED_PAYLOAD`` bytes, that
    with the largest key is the response. Null bodies are empty payloads. Rows that repeat
    the largest key with the same payload are all responses, and rows without a key revisit
    the response like others. ``date`` is the capture date put into the fresh headers.
    """
    payload = F.coalesce(F.col(body), F.lit("")).cast("binary")
    captures = pages.select(
        F.col(key).cast("long").alias("key"), F.col(url).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    headers = stored(captures.select("key", "digest", F.octet_length("payload").alias("bytes")), "archive-headers")
    originals = (
        headers.where(F.col("bytes") >= SMALLEST_SHARED_PAYLOAD)
        .groupBy("digest")
        .agg(F.max("key").alias("original"), F.count("*").alias("captures"))
        .where("captures > 1")
    )
    revisits = stored(
        headers.where(F.col("bytes") >= SMALLEST_SHARED_PAYLOAD)
        .join(originals, "digest")
        .where("not key <=> original")
        .select("key", "digest", "original")
        .distinct(),
        "archive-revisits",
    )
    folder = fresh_location(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, written = None, 0
        for batch in batches:
            for row in zip(*batch.columns):
                if out is None or written >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    (uri, out), written = create_file(folder, ".warc.gz"), 0
                    yield pa.record_batch([pa.array([uri])], ["uri"])
                written += out.write(gzip.compress(format_record(*(x.as_py() for x in row), date), 3, mtime=0))
        if out is not None:
            out.close()

    # Keys without a value are matched as such; the join otherwise spreads rows by key, not by digest.
    rows = captures.join(
        revisits.withColumnsRenamed({"key": "revisit_key", "digest": "revisit_digest"}),
        F.col("key").eqNullSafe(F.col("revisit_key")) & (F.col("digest") == F.col("revisit_digest")),
        "left",
    ).select("key", "url", "payload", "digest", "original")
    return stored(rows.mapInArrow(write, "uri string"), "archive-files")


def read_archives(files: DataFrame) -> DataFrame:
    """The records of the files that ``files.uri`` names, as ``READ_SCHEMA`` has them.

    ``refers_to`` is the record id that a revisit names; payload size and digest are those
    of the bytes read, so null for revisits.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                rows = []
                with open_file(uri) as raw, gzip.open(raw) as stream:
                    for headers, block in parse_records(stream):
                        response = headers["warc-type"] == "response"
                        payload = block.partition(b"\r\n\r\n")[2]
                        key = headers.get("capture-key")
                        rows.append(
                            {
                                "key": None if key is None else int(key),
                                "record_id": headers["warc-record-id"],
                                "uri": headers.get("warc-target-uri"),
                                "record_type": headers["warc-type"],
                                "refers_to": headers.get("warc-refers-to"),
                                "payload_bytes": len(payload) if response else None,
                                "payload_digest": hashlib.sha1(payload).hexdigest() if response else None,
                            }
                        )
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(n, kinds[k]) for n, k in re.findall(r"(\w+) (\w+)", READ_SCHEMA)])
    tasks = max(1, files.count())
    return files.repartition(tasks).mapInArrow(read, READ_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Records with the payload size and digest of what they captured, also for revisits.

    ``refers_to`` becomes the key of the response. A revisit whose response is missing keeps nulls.
    """
    responses = records.where("record_type = 'response'")
    named = responses.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.first("key").alias("original"), F.first("payload_bytes").alias("payload_bytes"), F.first("payload_digest").alias("payload_digest")
    )
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(named, "refers_to", "left")
    return responses.withColumn("original", F.lit(None).cast("long")).drop("refers_to").unionByName(revisits.drop("refers_to")).withColumnRenamed("original", "refers_to")
