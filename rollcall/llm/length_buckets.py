"""Packs documents into batches of similar lengths, so that little padding is trained on.

Each bucket pads its sequences to one length. Dynamic programming over the histogram of all
lengths finds the bucket lengths with the least padding. Batches then form inside a bucket,
each with as many padded sequences of token ids as its token budget holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.storage import stored
from rollcall.llm.token_store import Vocabulary

#: Longer documents are cut into sequences of this many tokens.
CONTEXT = 4096
BUCKETS = 8
BATCH_TOKENS = 65_536
#: Sequences that one task numbers.
NUMBERED_TOGETHER = 2_000
#: Ids of the token after each document and of those that fill a sequence up.
END_ID, PAD_ID = 2, 0


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of each document, an end token included.

    ``ids`` holds little-endian unsigned integers, of 16 bits if the vocabulary allows it,
    else of 32. The tokenizer must drop white space. Null and empty texts have the end token
    alone.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, width = vocabulary.value.encoder, vocabulary.value.width
        end = end_id.to_bytes(width, "little")
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = [encoder.encode(x.as_py()) + end for x in rows.column(1)]
                yield pa.record_batch([rows.column(0), pa.array([len(x) // width for x in ids], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary"))
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def best_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` of the ascending ``lengths`` to pad to, with the least padding in all."""
    n = len(lengths)
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    padded = rows[1:] * lengths  # for sequences from the first on; the tokens themselves are the same for any choice
    best, choices = padded, []
    for _ in range(min(buckets, n) - 1):
        better, chosen = best.copy(), np.full(n, -1)
        for last in range(1, n):
            totals = best[:last] + (rows[last + 1] - rows[1 : last + 1]) * lengths[last]
            at = totals.argmin()
            if totals[at] < better[last]:
                better[last], chosen[last] = totals[at], at
        best = better
        choices.append(chosen)
    bounds, last = [int(lengths[-1])], n - 1
    for chosen in reversed(choices):
        if chosen[last] >= 0:
            last = chosen[last]
            bounds.append(int(lengths[last]))
    return bounds[::-1]


def pack(
    documents: DataFrame, buckets: int = BUCKETS, context: int = CONTEXT, batch_tokens: int = BATCH_TOKENS, pad_id: int = PAD_ID
) -> DataFrame:
    """Sequences and their batches: ``doc_id``, ``first_token``, ``n_tokens``, ``bucket``, ``batch``, ``slot``, ``ids``.

    ``documents`` is as :func:`encode_documents` returns it. Every token lands in one
    sequence of at most ``context`` tokens. ``bucket`` is the length to which its ``ids`` are
    padded with ``pad_id``, ``batch`` numbers the batches of the bucket, and ``slot`` the
    sequences of the batch. All batches of a bucket but the last are full. Documents without
    tokens give no sequence.
    """
    width = (F.octet_length("ids") / F.col("n_tokens")).cast("int")
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(context).cast("long")))
    pieces = stored(
        documents.where("n_tokens > 0")
        .select("doc_id", first.alias("first_token"), "n_tokens", width.alias("width"), F.col("ids").alias("all_ids"))
        .withColumn("n_tokens", F.least(F.col("n_tokens") - F.col("first_token"), F.lit(context)))
        .withColumn("ids", F.substring("all_ids", (F.col("first_token") * F.col("width") + 1).cast("int"), (F.col("n_tokens") * F.col("width")).cast("int")))
        .drop("all_ids"),
        "sequences",
    )
    histogram = pieces.groupBy("n_tokens").count().orderBy("n_tokens").collect()  # at most `context` rows
    if not histogram:
        return pieces.select("doc_id", "first_token", "n_tokens", *(F.lit(0).cast("long").alias(c) for c in ("bucket", "batch", "slot")), "ids")
    found, counts = (np.array(x) for x in zip(*histogram))
    bounds = best_lengths(found, counts, buckets)
    shares = int(counts.sum()) // NUMBERED_TOGETHER + 1
    order = F.xxhash64("doc_id", "first_token", "n_tokens")
    placed = pieces.withColumns(
        {"bucket": F.coalesce(*(F.when(F.col("n_tokens") <= b, F.lit(b).cast("long")) for b in bounds)), "share": F.pmod(order, F.lit(shares))}
    )
    before = Window.partitionBy("bucket").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("bucket", "share").count().select("bucket", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy("bucket", "share").orderBy(order, "doc_id", "first_token")) - 1 + F.col("offset")
    padding = F.when(F.col("width") == 2, F.lit(pad_id.to_bytes(2, "little"))).otherwise(F.lit(pad_id.to_bytes(4, "little")))
    padded = F.rpad("ids", (F.col("bucket") * F.col("width")).cast("int"), padding)
    size = F.greatest(F.lit(1).cast("long"), F.floor(F.lit(batch_tokens) / F.col("bucket")))
    return (
        placed.join(offsets, ["bucket", "share"])
        .withColumn("number", number)
        .select("doc_id", "first_token", "n_tokens", "bucket", F.floor(F.col("number") / size).alias("batch"), (F.col("number") % size).alias("slot"), padded.alias("ids"))
    )
