"""Finds documents that contain test items of a benchmark.

Short items hide in long documents, where the Jaccard similarity of the two says nothing.
The search therefore compares by containment: items are divided by their number of
shingles, and each is known by its MinHash sketch, its smallest shingle hashes, as many as
its size needs. A document that holds enough of an item's shingles must hold one of these,
so no leak is missed. The exact share of shingles is then counted for the pairs found.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.storage import stored

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def words(text: str) -> Column:
    """The lower-case words of a text: runs of letters, marks and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")


def shingles(df: DataFrame, keys: list[str], width: int) -> DataFrame:
    """``keys`` and ``shingle``, the hash of each run of ``width`` words of the column ``words``.

    Texts of fewer words give no row. The runs are rows of zipped shifted arrays, which
    stays in generated code.
    """
    runs = F.size("words") - width + 1
    shifted = [F.slice("words", i + 1, F.greatest(runs, F.lit(0))).alias(f"w{i}") for i in range(width)]
    return df.select(*keys, F.inline(F.arrays_zip(*shifted))).select(
        *keys, F.xxhash64(*(f"w{i}" for i in range(width))).alias("shingle")
    )


def benchmark_shingles(benchmark: DataFrame, width: int) -> DataFrame:
    """``item_id``, ``shingle``: those of each item; one of fewer than ``width`` words is a single shingle."""
    texts = benchmark.where("item_id is not null").select("item_id", words("text").alias("words"))
    short = texts.where(F.size("words").between(1, width - 1))
    whole = short.select("item_id", F.xxhash64(*(F.get("words", F.lit(i)) for i in range(width))).alias("shingle"))  # nulls add nothing
    return shingles(texts, ["item_id"], width).unionByName(whole).distinct()


def document_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """``doc_id``, ``shingle``: the runs of each of the given numbers of words."""
    split = texts.select("doc_id", words("text").alias("words"))
    return reduce(DataFrame.unionByName, (shingles(split, ["doc_id"], width) for width in widths))


def item_sketches(items: DataFrame, containment: float) -> DataFrame:
    """``item_id``, ``shingle``: the smallest hashes of each item, by size partition.

    ``items`` has a row for each distinct shingle of an item. Partitions double in size. A
    document with the share ``containment`` of n shingles lacks at most
    ``floor((1 - containment) * n)`` of them, so one hash more than that must meet it; each
    partition takes the number that its largest size needs.
    """
    ranked = items.groupBy("item_id").agg(F.array_sort(F.collect_set("shingle")).alias("hashes"))
    largest = F.pow(2, F.floor(F.log2(F.size("hashes"))) + 1) - 1
    minima = F.floor(largest * F.lit(1 - containment) + F.lit(1e-9)).cast("int") + 1
    return ranked.select("item_id", F.explode(F.slice("hashes", F.lit(1), minima)).alias("shingle"))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, width: int = SHINGLE_WORDS, containment: float = CONTAINMENT
) -> DataFrame:
    """Pairs of documents and benchmark items of which they hold at least ``containment``.

    Returns ``doc_id``, ``item_id``, ``item_shingles``, ``found_shingles`` and
    ``containment``, a row for each pair. Letter case, punctuation and spacing do not
    matter. An item of fewer than ``width`` words is found where all its words stand in a
    row. Null and empty texts match nothing. Rows that share a ``doc_id`` or an ``item_id``
    count as one text's parts; rows without an id match nothing.
    """
    items = stored(benchmark_shingles(benchmark, width), "benchmark")
    lengths = benchmark.select(F.least(F.size(words("text")), F.lit(width)).alias("n")).distinct().where("n > 0")
    widths = sorted({width, *(row.n for row in lengths.collect())})  # at most ``width`` of them
    sketches = stored(item_sketches(items, containment), "benchmark")
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    candidates = stored(
        document_shingles(texts, widths)
        .join(sketches, "shingle")
        .select("doc_id", "item_id")
        .distinct(),
        "leak-candidates",
    )
    suspects = texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    found = (
        document_shingles(suspects, widths)
        .join(items, "shingle")
        .join(candidates, ["doc_id", "item_id"])  # a common phrase pairs a document with items that it does not hold
        .distinct()
        .groupBy("doc_id", "item_id")
        .agg(F.count("*").alias("found_shingles"))
    )
    sizes = items.groupBy("item_id").agg(F.count("*").alias("item_shingles"))
    return (
        found.join(sizes, "item_id")
        .where(F.col("found_shingles") >= F.lit(containment) * F.col("item_shingles") - F.lit(1e-9))
        .select("doc_id", "item_id", "item_shingles", "found_shingles", (F.col("found_shingles") / F.col("item_shingles")).alias("containment"))
    )
