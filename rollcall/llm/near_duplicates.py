"""Groups documents whose sets of word shingles are nearly equal.

Signatures come from min-max hashing: each permutation gives both its smallest and its
largest value, so half as many permutations fill a signature. Bands of the signature bring
likely copies together. Banding only proposes clusters; inside a cluster, all documents with
a common shingle are compared on full sets, block against block, and each pair of blocks
reports a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.components import connected_components
from rollcall.llm.storage import stored

SHINGLE_WORDS = 5
SIMILARITY = 80  # percent
#: A band holds five signature values. Documents at 80 % share one of 26 bands with a chance of 0.99997.
BANDS, BAND_VALUES = 26, 5
#: Shingles in a block of documents. A task compares one block with another.
BLOCK_SHINGLES = 500_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_rng = np.random.default_rng(8)
PERMUTATIONS = _rng.integers(1, 2**63, (BANDS * BAND_VALUES + 1) // 2, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; of the whole text if it has fewer.

    A-Z count as a-z, and ASCII white space divides words. Without words the set is empty.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        runs = (runs ^ hashes[i : i + len(runs)]) * _MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def bands(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of the min-max signature of a set that is not empty."""
    values = np.empty(2 * len(PERMUTATIONS), np.uint64)
    for i, factor in enumerate(PERMUTATIONS):
        permuted = shingles * factor
        values[2 * i], values[2 * i + 1] = permuted.min(), permuted.max()
    out = np.arange(BANDS, dtype=np.uint64)
    for column in values[: BANDS * BAND_VALUES].reshape(BANDS, BAND_VALUES).T:
        out = (out ^ column) * _MIX
        out ^= out >> np.uint64(31)
    return out


def sign(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets) and ``bands`` of each row."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(x.as_py(), width) for x in batch.column(1)]
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([bands(s).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_id", "bands"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary"))
    return rows.mapInArrow(signed, "doc_id long, n_shingles long, set_id binary, bands array<long>")


def _links(members: pd.DataFrame, width: int, similarity: int) -> pd.DataFrame:
    """A spanning forest (``a``, ``b``) of the links between the given documents.

    An index from shingles to rows counts each row's intersections with all others at once.
    """
    sets, ids = [shingle_set(text, width) for text in members["text"]], members["doc_id"].to_numpy()
    sizes = np.array([len(s) for s in sets])
    every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    tree = np.arange(len(sets))
    for i, own in enumerate(sets):
        first, last = np.searchsorted(every, own, "left"), np.searchsorted(every, own, "right")
        counts = last - first
        at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(owner[at], minlength=len(sets))
        linked = np.flatnonzero((shared > 0) & (100 * shared >= similarity * (sizes + sizes[i] - shared)))
        joined = np.unique(tree[linked])
        if len(joined) > 1:
            tree[np.isin(tree, joined)] = joined[0]
    return pd.DataFrame({"a": ids, "b": ids[tree]})[ids != ids[tree]]


def _compare(clusters: DataFrame, docs: DataFrame, width: int, similarity: int) -> DataFrame:
    """Links (``a``, ``b``) between documents of the same cluster.

    ``clusters`` has ``doc_id``, ``cluster`` and ``n_shingles``. Small clusters share a task.
    A large one is dealt into blocks, and each pair of blocks is a task.
    """
    sizes = clusters.groupBy("cluster").agg(F.sum("n_shingles").alias("size"))
    tasks = max(1, (sizes.agg(F.sum("size")).first()[0] or 0) // BLOCK_SHINGLES)
    blocks = F.ceil(F.col("size") / BLOCK_SHINGLES)
    large = F.col("size") > BLOCK_SHINGLES
    group = F.struct(large.alias("large"), F.when(large, F.col("cluster")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(tasks))).alias("number"))
    dealt = stored(
        clusters.join(sizes, "cluster")
        .select("doc_id", group.alias("group"), F.pmod(F.xxhash64("doc_id"), blocks).alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("doc_id", "group", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")),
        "clusters",
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return (
        texts.join(dealt, "doc_id")
        .groupBy("group", "one", "two")
        .applyInPandas(lambda rows: _links(rows, width, similarity), "a long, b long")
    )


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents are linked if ``100 * intersection >= similarity * union`` holds for their
    shingle sets; ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    that document. Null and empty texts have no links. Rows that share an id are one
    document of several texts. Rows without an id have no component and are kept.
    """
    signatures = stored(sign(docs, width), "signatures")
    named = signatures.where("doc_id is not null and set_id is not null")
    distinct = named.groupBy("set_id").agg(F.min(F.struct("doc_id", "bands", "n_shingles")).alias("first"))
    firsts = stored(distinct.select("set_id", "first.*"), "distinct-sets")
    copies = named.join(firsts.select("set_id", F.col("doc_id").alias("first")), "set_id").select("doc_id", "first").where("doc_id <> first")

    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    clusters = connected_components(banded.join(shared.select("band", "least"), "band").select("doc_id", "least"))
    members = clusters.toDF("doc_id", "cluster").join(firsts.select("doc_id", "n_shingles"), "doc_id")
    links = _compare(members, docs, width, similarity)
    groups = connected_components(links.unionByName(copies.toDF("a", "b")))
    return (
        signatures.select("doc_id", "n_shingles")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates.

    Rows that repeat an id leave one row; rows without an id all stay.
    """
    kept = near_duplicates(docs, width, similarity).where("kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))
