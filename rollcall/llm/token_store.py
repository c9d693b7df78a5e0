"""Token ids of documents as raw shards, with constant-time access by document key.

``write_token_store`` encodes the texts in ascending order of their keys and writes the ids
as bare little-endian integers, so that a trainer can map a shard into memory. Beside the
shards lies an index: a minimal perfect hash function sends each key to a slot that holds
the shard, the offset and the length of the document, and a fingerprint that rejects keys
which were never stored. ``read_tokens`` finds and reads documents that way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.storage import create_file, open_file, stored
from rollcall.runtime import fresh_location

KEYS_PER_BUCKET = 4096
READ_AHEAD = 1 << 20
#: Words kept with their ids by each worker, and the longest word that is kept.
CACHED_WORDS = 650_000
CACHED_WORD_BYTES = 48
MARKS = b".,;:!?%&$#*)"


@dataclass(frozen=True)
class TokenStore:
    shards: DataFrame  # shard, uri, first_token
    index: DataFrame  # one row for each bucket of the hash function
    buckets: int
    width: int  # bytes of an id


class WordEncoder(dict):
    """The ids of a text, from the remembered ids of its words.

    Right only for tokenizers that drop white space and never join text across it. If the
    tokenizer also lower-cases words and parts them from the marks behind them, each plain
    word is encoded once for all its forms.
    """

    def __init__(self, tokenizer_json: str, width: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.width = Tokenizer.from_str(tokenizer_json), width
        self.model = self.tokenizer.model
        steps = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        probe = all(steps) and steps[1].pre_tokenize_str(steps[0].normalize_str("aWord,%"))
        self.parts_marks = bool(probe) and [part for part, _ in probe] == ["aword", ",%"]

    def __missing__(self, word: bytes) -> bytes:
        plain = word.rstrip(MARKS) if self.parts_marks else b""
        if plain.isalpha() and len(plain) < len(word):
            out = self[plain] + self[word[len(plain) :]]
        elif plain.isalpha() and not plain.islower():
            out = self[plain.lower()]
        elif plain.isalpha():
            out = b"".join([t.id.to_bytes(self.width, "little") for t in self.model.tokenize(plain.decode())])
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            out = b"".join([i.to_bytes(self.width, "little") for i in ids])
        if len(word) <= CACHED_WORD_BYTES:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = out
        return out

    def encode(self, text: bytes | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or b"").split()))


class Vocabulary:
    """A tokenizer file to broadcast. Its encoder stays in a worker from task to task."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.json = Path(path).read_text()
        self.width = 2 if Tokenizer.from_str(self.json).get_vocab_size() <= 1 << 16 else 4  # bytes of an id

    @cached_property
    def encoder(self) -> WordEncoder:
        return WordEncoder(self.json, self.width)


def write_token_store(
    docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", end_id: int = 2
) -> TokenStore:
    """Encode ``docs`` and write shards and index below the session's shared folder.

    ``tokenizer_path`` is a file of the tokenizers library whose tokenizer drops white
    space. No special tokens are added but ``end_id`` after each document. Null and empty
    texts give the end id alone. Rows without a key are written first and are not indexed;
    of rows that share a key the index finds the first.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(Vocabulary(tokenizer_path))
    width = vocabulary.value.width
    dtype, folder = f"<u{width}", fresh_location(spark, "token-shards")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = vocabulary.value.encoder, np.array([end_id], dtype).tobytes()
        shard, at, uri, out = TaskContext.get().partitionId(), 0, None, None
        for batch in batches:
            if out is None:
                uri, out = create_file(folder, ".ids")
            sizes = []
            for data in batch.column(1):
                ids = encoder.encode(data.as_py()) + end
                out.write(ids)
                sizes.append(len(ids) // width)
            tokens = np.array(sizes, np.int64)
            first = at + np.cumsum(tokens) - tokens
            at += int(tokens.sum())
            n = len(sizes)
            yield pa.record_batch(
                [batch.column(0).cast(pa.int64()), pa.array([shard] * n, pa.int32()), pa.array([uri] * n), pa.array(first), pa.array(tokens)],
                ["key", "shard", "uri", "first", "n_tokens"],
            )
        if out is not None:
            out.close()

    order = [F.col("key").asc_nulls_first(), F.xxhash64("data")]
    records = stored(
        docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("data"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(write, "key long, shard int, uri string, first long, n_tokens long"),
        "token-records",
    )
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = stored(
        records.groupBy("shard", "uri")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("shard", "uri", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first_token")),
        "token-store",
    )
    buckets = max(1, records.count() // KEYS_PER_BUCKET)
    places = (
        records.where("key is not null")
        .groupBy("key")
        .agg(F.min(F.struct("shard", "first", "n_tokens")).alias("place"))
        .select(*_hashed(F.col("key"), buckets), "place.*")
    )
    index = places.groupBy("bucket").applyInPandas(
        _index_bucket, "bucket long, sizes array<long>, bits binary, prints binary, shard binary, first binary, n_tokens binary"
    )
    return TokenStore(shards, stored(index, "token-store"), buckets, width)


def _hashed(key, buckets: int) -> list:
    """The bucket of a key, the hash that places it there, and its fingerprint."""
    return [
        F.pmod(F.xxhash64(key, F.lit(1)), F.lit(buckets)).alias("bucket"),
        F.xxhash64(key, F.lit(2)).alias("hash"),
        F.hash(key, F.lit(3)).alias("print"),
    ]


def _positions(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (hashes ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def _index_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """A minimal perfect hash function over the keys of one bucket, and its slots.

    Each level has two bits for each key left. A key that has a bit to itself takes it;
    the others go on to the next level. A key's slot is the number of bits set before its own.
    """
    hashes = rows["hash"].to_numpy().view(np.uint64)
    left, sizes, bits = np.arange(len(rows)), [], []
    bit_of, before = np.zeros(len(rows), np.int64), 0
    while len(left):
        if len(sizes) == 64:
            raise ValueError("two keys share a 64-bit hash")
        size = 2 * len(left)
        at = _positions(hashes[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        placed = alone[at]
        bit_of[left[placed]] = before + at[placed]
        left, before = left[~placed], before + size
        sizes.append(size)
        bits.append(alone)
    by_slot = rows.iloc[np.argsort(bit_of)]
    raw = {c: by_slot[c].to_numpy().tobytes() for c in ("shard", "first", "n_tokens")}
    return pd.DataFrame(
        [{"bucket": rows["bucket"].iloc[0], "sizes": sizes, "bits": np.packbits(np.concatenate(bits)).tobytes(), "prints": by_slot["print"].to_numpy().tobytes(), **raw}]
    )


def _find_in_bucket(keys: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """The place of each key that the bucket's index holds."""
    columns = ["key", "shard", "first", "n_tokens"]
    if not len(index) or not len(keys):
        return pd.DataFrame({c: pd.Series(dtype="int64") for c in columns})
    bucket = index.iloc[0]
    bits = np.unpackbits(np.frombuffer(bucket["bits"], np.uint8))
    slot_of_bit = np.cumsum(bits, dtype=np.int64) - 1
    hashes = keys["hash"].to_numpy().view(np.uint64)
    slots, before = np.full(len(keys), -1), 0
    for level, size in enumerate(bucket["sizes"]):
        at = before + _positions(hashes, level, size)
        slots = np.where((slots < 0) & (bits[at] == 1), slot_of_bit[at], slots)
        before += size
    known = (slots >= 0) & (np.frombuffer(bucket["prints"], np.int32)[slots] == keys["print"].to_numpy())
    slots = slots[known]
    return pd.DataFrame(
        {
            "key": keys["key"].to_numpy()[known],
            "shard": np.frombuffer(bucket["shard"], np.int32)[slots],
            "first": np.frombuffer(bucket["first"], np.int64)[slots],
            "n_tokens": np.frombuffer(bucket["n_tokens"], np.int64)[slots],
        }
    )


def read_tokens(store: TokenStore, keys: DataFrame) -> DataFrame:
    """``key``, ``start`` and ``ids`` of the stored documents that the one column of ``keys`` names.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian
    unsigned 32-bit integers. Unknown and null keys give no row.
    """
    dtype, width = f"<u{store.width}", store.width
    wanted = keys.select(F.col(keys.columns[0]).cast("long").alias("key")).where("key is not null").distinct()
    places = (
        wanted.select("key", *_hashed(F.col("key"), store.buckets))
        .groupBy("bucket")
        .cogroup(store.index.groupBy("bucket"))
        .applyInPandas(_find_in_bucket, "key long, shard int, first long, n_tokens long")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, source, block, block_at = None, None, b"", 0
        for batch in batches:
            for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                out = []
                for wanted_uri, first, n in zip(*(rows.column(c).to_pylist() for c in ("uri", "first", "n_tokens"))):
                    if wanted_uri != uri:
                        uri, source, block, block_at = wanted_uri, open_file(wanted_uri), b"", 0
                    at, size = first * width, n * width
                    if not block_at <= at <= at + size <= block_at + len(block):
                        block, block_at = source.read_at(max(size, READ_AHEAD), at), at
                    ids = np.frombuffer(block, dtype, n, at - block_at)
                    out.append(ids.astype("<u4").tobytes())
                yield pa.record_batch([rows.column("key"), rows.column("start"), pa.array(out, pa.binary())], ["key", "start", "ids"])

    return (
        places.join(store.shards, "shard")
        .select("key", (F.col("first_token") + F.col("first")).alias("start"), "uri", "first", "n_tokens")
        .repartitionByRange("start")
        .sortWithinPartitions("start")
        .mapInArrow(read, "key long, start long, ids binary")
    )
