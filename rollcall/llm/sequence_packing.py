"""Packs the token ids of documents into as few training sequences as possible.

Only the lengths matter to the packing, and they have at most as many values as a sequence
has tokens. So a grouping genetic algorithm packs a reduced histogram of all lengths, and its
sequences are repeated for as many documents as the histogram was reduced by. Islands of
packings evolve in tasks of their own and pass their best ones around a ring.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.storage import stored

CONTEXT = 2048
END_ID = 0
#: Pieces that one run of the genetic algorithm packs, about.
POOL = 8192
ISLANDS, POPULATION, MIGRATIONS, OFFSPRING = 4, 6, 4, 12
#: A sequence is well filled, and kept for repetition, if no more than this part of it is empty.
SLACK = 0.002
#: How byte-level tokenizers of this kind part a text before they merge bytes.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Encodes text as the byte-level BPE tokenizer of a tokenizers file does, several times faster."""

    def __init__(self, path: str):
        self.source = json.loads(Path(path).read_text())
        if self.source["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
            raise ValueError(f"{path} is not a plain byte-level tokenizer")

    @cached_property
    def encoding(self):
        import tiktoken

        # The files write each byte as a visible character: itself, or the next one from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in self.source["model"]["vocab"].items()}
        special = {t["content"]: t["id"] for t in self.source["added_tokens"]}
        for token in special:
            ranks.pop(token.encode(), None)
        return tiktoken.Encoding("byte-level", pat_str=PARTS, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def slower(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(json.dumps(self.source))

    def encode(self, text: str | None) -> np.ndarray:
        try:
            ids = self.encoding.encode(text or "", allowed_special="all")
        except ValueError:  # a run of spaces too long for its pattern matcher
            ids = self.slower.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4")


def token_pieces(docs: DataFrame, tokenizer_path: str, context: int = CONTEXT, end_id: int = END_ID) -> DataFrame:
    """The token ids of ``docs``, an end id included, in pieces of at most ``context`` ids.

    Of a cut document the first piece may be shorter. ``ids`` holds little-endian unsigned
    32-bit integers. ``task`` and ``nth`` number the pieces of each length within a task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteTokenizer(tokenizer_path))
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("task", pa.int32()), ("nth", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, met = TaskContext.get().partitionId(), np.zeros(context + 1, np.int64)
        rows = []
        for batch in batches:
            for doc, text in zip(*batch.columns):
                ids = np.append(shared.value.encode(text.as_py()), np.uint32(end_id))
                ends = range((len(ids) - 1) % context + 1, len(ids) + 1, context)
                for piece, end in enumerate(ends):
                    start = max(0, end - context) if piece else 0
                    rows.append((doc.as_py(), piece, start, end - start, task, int(met[end - start]), ids[start:end].tobytes()))
                    met[end - start] += 1
                    if len(rows) >= 1000:
                        yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)
                        rows = []
        if rows:
            yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length int, task int, nth long, ids binary")


class Bins:
    """Sequences being filled; finds the fullest one that still has room for a piece."""

    def __init__(self, context: int):
        self.context, self.rooms, self.by_room = context, 0, [[] for _ in range(context + 1)]
        self.bins: list[list[int]] = []
        self.room: list[int] = []

    def _offer(self, at: int) -> None:
        room = self.room[at]
        self.by_room[room].append(at)
        self.rooms |= 1 << room

    def add(self, lengths: list[int]) -> None:
        """A bin that holds ``lengths`` already."""
        self.bins.append(lengths)
        self.room.append(self.context - sum(lengths))
        self._offer(len(self.bins) - 1)

    def best_fit(self, lengths: list[int]) -> None:
        for length in lengths:
            fitting = self.rooms >> length
            if not fitting:
                self.add([length])
                continue
            room = length + (fitting & -fitting).bit_length() - 1
            at = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms ^= 1 << room
            self.bins[at].append(length)
            self.room[at] = room - length
            self._offer(at)


def _fitness(packing: list[list[int]]) -> tuple[int, int]:
    """Fewer sequences are better; of as many, unevenly filled ones, since these can lose a sequence sooner."""
    return -len(packing), sum(sum(b) ** 2 for b in packing)


def cross(one: list[list[int]], other: list[list[int]], context: int, rng: np.random.Generator) -> list[list[int]]:
    """A packing that takes whole well-filled bins from ``other`` and the rest from ``one``.

    What is there twice then leaves the bins of ``one``; their other pieces are displaced and
    put where they fit best.
    """
    filled = [b for b in other if sum(b) >= context * (1 - SLACK)] or other
    chosen = [filled[i] for i in np.flatnonzero(rng.random(len(filled)) < rng.uniform(0.1, 0.6))]
    twice = np.zeros(context + 1, np.int64)
    np.add.at(twice, [length for b in chosen for length in b], 1)
    child, displaced = Bins(context), []
    for b in chosen:
        child.add(list(b))
    for i in rng.permutation(len(one)):
        if any(twice[length] for length in one[i]):
            for length in one[i]:
                if twice[length]:
                    twice[length] -= 1
                else:
                    displaced.append(length)
        else:
            child.add(list(one[i]))
    child.best_fit(sorted(displaced, reverse=True))
    return child.bins


def evolve(population: list[list[list[int]]], lengths: list[int], context: int, seed: int) -> list[list[list[int]]]:
    """Some more generations of an island, best packing first; missing members are packed afresh."""
    rng, least = np.random.default_rng(seed), -(-sum(lengths) // context)
    while len(population) < POPULATION:
        bins, noise = Bins(context), rng.uniform(0, 0.3 if population or seed else 0, len(lengths))
        bins.best_fit([lengths[i] for i in np.argsort(-np.array(lengths) * (1 - noise), kind="stable")])
        population.append(bins.bins)
        if len(bins.bins) == least:
            break
    population.sort(key=_fitness, reverse=True)
    for _ in range(OFFSPRING):
        if len(population[0]) == least:
            break
        one, other = rng.choice(len(population), 2, replace=False)
        population.append(cross(population[one], population[other], context, rng))
        population.sort(key=_fitness, reverse=True)
        population.pop()
    return population


def pack_lengths(spark, lengths: list[int], context: int = CONTEXT) -> list[list[int]]:
    """Few bins for at most some thousand ``lengths``, from islands that run as tasks.

    After some generations each island hands its best packing to the next one. The search
    ends early once no packing can have fewer bins.
    """
    least, seeds = -(-sum(lengths) // context), range(ISLANDS)
    populations, shared = [[] for _ in seeds], spark.sparkContext.broadcast(lengths)
    best = None
    for generation in range(MIGRATIONS):
        def island(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for i, packings in zip(frame["island"], frame["packings"]):
                    found = evolve(json.loads(packings), shared.value, context, int(i) + ISLANDS * generation)
                    yield pd.DataFrame({"island": [i], "packings": [json.dumps(found)]})

        rows = spark.createDataFrame([(i, json.dumps(p)) for i, p in enumerate(populations)], "island int, packings string")
        evolved = rows.repartitionByRange(ISLANDS, "island").mapInPandas(island, "island int, packings string").collect()  # bounded by POOL
        populations = [json.loads(r["packings"]) for r in sorted(evolved)]
        best = max([*([best] if best else []), *(p[0] for p in populations)], key=_fitness)
        if len(best) == least:
            break
        populations = [[*p[:-1], populations[i - 1][0]] for i, p in enumerate(populations)]
    return best


def layout(spark, counts: dict[int, int], context: int = CONTEXT, pool: int = POOL) -> tuple[list[tuple], list[tuple]]:
    """Where the pieces of each length go, for any number of pieces.

    Each pass packs the histogram divided by ``copies`` and repeats the well-filled bins as
    often. What is left goes into the next pass, a smaller one; the last keeps all its bins.
    Returns the passes (``length``, ``pass``, ``first``, ``end``, ``copies``: ranks of the
    pieces that it places) and the slots (``length``, ``pass``, ``slot``, ``bin``, ``offset``),
    where copy ``c`` of a bin is the sequence ``bin + c``.
    """
    left, done = dict(counts), dict.fromkeys(counts, 0)
    passes, slots, sequence, number = [], [], 0, 0
    while any(left.values()):
        copies = max(1, sum(left.values()) // max(pool, 2 * context))
        lengths = [n for n, count in left.items() for _ in range(count // copies)]
        bins = sorted(pack_lengths(spark, lengths, context), key=sum, reverse=True)
        kept = [b for b in bins if copies == 1 or sum(b) >= context * (1 - SLACK)]
        if 2 * len(kept) < len(bins):
            kept = bins
        used = dict.fromkeys(counts, 0)
        for b in kept:
            offset = 0
            for length in b:
                slots.append((length, number, used[length], sequence, offset))
                used[length] += 1
                offset += length
            sequence += copies
        for length, n in used.items():
            if n:
                passes.append((length, number, done[length], done[length] + n * copies, copies))
                done[length] += n * copies
                left[length] -= n * copies
        number += 1
    return passes, slots


def pack_sequences(docs: DataFrame, tokenizer_path: str, context: int = CONTEXT, end_id: int = END_ID) -> DataFrame:
    """Training sequences: ``sequence_id``, ``ids`` and ``parts``, of at most ``context`` ids.

    ``docs`` has ``doc_id`` and ``text``. ``ids`` holds little-endian unsigned 32-bit
    integers without gaps; ``parts`` tells which piece of which document lies where. Null and
    empty texts have the end id alone. Rows that share an id are documents of their own.
    Pieces that fill a sequence are not shuffled; the others once, by sequence.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer_path, context, end_id), "token-pieces", compression="zstd")
    met = stored(pieces.where(F.col("length") < context).groupBy("length", "task").agg(F.count("*").alias("pieces")), "piece-counts")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # a row for each task
    offsets = met.select("length", "task", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in met.groupBy("length").agg(F.sum("pieces").alias("n")).orderBy("length").collect()}  # fewer than `context`
    passes, slots = layout(spark, counts, context)
    passes = spark.createDataFrame(passes, "length int, pass int, first long, end long, copies long")
    slots = spark.createDataFrame(slots, "length int, pass int, slot long, bin long, offset long")
    rank = F.col("nth") + F.col("before")
    part = ["offset", "doc_id", "piece", "start", "length"]
    placed = (
        pieces.where(F.col("length") < context)
        .join(stored(offsets, "piece-offsets"), ["length", "task"])
        .withColumn("rank", rank)
        .join(F.broadcast(passes), "length")
        .where("rank >= first and rank < end")
        .withColumn("slot", F.expr("(rank - first) div copies"))
        .join(F.broadcast(slots), ["length", "pass", "slot"])
        .select((F.col("bin") + (F.col("rank") - F.col("first")) % F.col("copies")).alias("sequence_id"), *part, "ids")
    )
    joined = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct(*part, "ids"))).alias("parts"))  # `context` ids at most
    mixed = joined.select(
        "sequence_id",
        F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"),
        F.transform("parts", lambda p: F.struct(*(p[c].alias(c) for c in part))).alias("parts"),
    )
    full_id = -1 - F.monotonically_increasing_id()
    full = pieces.where(F.col("length") == context).withColumn("offset", F.lit(0).cast("long"))
    return mixed.unionByName(full.select(full_id.alias("sequence_id"), "ids", F.array(F.struct(*part)).alias("parts")))


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """A row for each piece of ``sequences``, with a checksum of its ids as they lie there."""
    rows = sequences.select("sequence_id", "ids", F.explode("parts").alias("part")).select("sequence_id", "ids", "part.*")
    own = F.substring("ids", (F.col("offset") * 4 + 1).cast("int"), F.col("length") * 4)
    return rows.select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), F.crc32(own).alias("ids_crc32"), "sequence_id", "offset"
    )
