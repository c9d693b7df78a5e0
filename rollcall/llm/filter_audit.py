"""Shows how text filters overlap, and what each removes at every place in every order.

Four filters look at one text, the fifth at repeats of a whole text anywhere in the table. A
counting Bloom filter over text digests clears the texts that are certainly unique, so only
possible repeats are shuffled whole to find the smallest id of each. After that a document is
five bits, and all orders of the filters are read off the counts of the 32 bit patterns.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.storage import stored

#: Filters by letter: too few words, repetitive words, many capitals, special characters, repeated text.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 200, 50, 3
SPACES, SPECIAL, CAPITALS = r"[\x20\x09-\x0D]+", r"[#$%&*|]", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
REPEATED = 1 << FILTERS.index("E")
#: Bits of one row of the sketch (the size of Spark's bitmaps), counters for each document and those that one text raises.
ROW_BITS, COUNTERS_PER_DOC, RAISED = 32_768, 16, 3
#: Bytes of the sketch at most. A larger table fills it more, so that more texts are compared whole.
SKETCH_BYTES = 256 << 20


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails."""
    words, chars = F.array_remove(F.split(text, SPACES), ""), F.char_length(text)
    distinct, count = F.size(F.array_distinct(words)), F.size(words)
    capitals = chars - F.char_length(F.translate(text, CAPITALS, ""))
    failed = [count < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * count, 100 * capitals > MAX_CAPITAL_PERCENT * chars, text.rlike(SPECIAL)]
    bits = [F.when(test, 1 << i).otherwise(0) for i, test in enumerate(failed)]
    return bits[0] + bits[1] + bits[2] + bits[3]


def _row(digest: Column, rows: int) -> Column:
    return F.pmod(digest, F.lit(rows)).alias("row")


def _counters(digest: Column) -> list[Column]:
    """Places of the counters that a text raises, all in one row of the sketch."""
    mixed = F.xxhash64(digest, F.lit(1))
    return [F.shiftrightunsigned(mixed, 20 * i).bitwiseAND(ROW_BITS - 1) for i in range(RAISED)]


def repeat_sketch(digests: DataFrame, rows: int) -> DataFrame:
    """``row`` and ``bits``: the counters of ``digests`` that reached two.

    Each task counts what it holds before the counts are merged.
    """
    raised = digests.select(_row(F.col("digest"), rows), F.explode(F.array(*_counters(F.col("digest")))).alias("counter"))
    twice = raised.groupBy("row", "counter").count().where("count > 1")
    return twice.groupBy("row").agg(F.bitmap_construct_agg("counter").alias("bits"))


def possible_repeats(docs: DataFrame, sketch: DataFrame, rows: int) -> DataFrame:
    """Rows of ``docs`` (with ``digest``) whose counters all reached two; texts that occur twice always do."""
    marked = docs.withColumn("row", _row(F.col("digest"), rows)).join(F.broadcast(sketch), "row")  # SKETCH_BYTES at most
    for place in _counters(F.col("digest")):
        byte = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        marked = marked.where(F.getbit(byte, place.bitwiseAND(7).cast("int")) == 1)
    return marked.select(docs.columns)


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language) and ``failed`` (bits of the filters failed) for each document.

    Null texts are empty and a null language is an empty string. A document fails E if a
    smaller ``doc_id`` has the same text. Documents without an id never do, nor do they make
    others fail; rows that repeat an id and its text do not count as each other's copies.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("part"))
    facts = stored(texts.select("doc_id", "part", F.xxhash64("text").alias("digest"), text_failures(F.col("text")).alias("failed")), "filter-facts")
    rows = min(SKETCH_BYTES * 8, facts.count() * COUNTERS_PER_DOC) // ROW_BITS + 1
    sketch = stored(repeat_sketch(facts, rows), "repeat-sketch")
    firsts = (
        possible_repeats(texts.select("doc_id", "text", F.xxhash64("text").alias("digest")), sketch, rows)
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", F.xxhash64("text").alias("digest"), F.lit(True).alias("first"))
    )
    suspects = possible_repeats(facts.where("doc_id is not null").select("doc_id", "digest"), sketch, rows).distinct()
    copies = stored(suspects.join(firsts, ["doc_id", "digest"], "left").where("first is null").select("doc_id", "digest", F.lit(REPEATED).alias("copy")), "repeated-texts")
    failed = F.col("failed") + F.coalesce("copy", F.lit(0))
    return facts.join(copies, ["doc_id", "digest"], "left").select("doc_id", "part", failed.alias("failed"))


def audit_orders(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order of the filters, for every part.

    ``failed`` is as :func:`failed_filters` returns it; a label counts if any row of the
    document in ``labels`` has it. ``shapley`` sums what the filter removes over all orders.
    """
    known = labels.groupBy("doc_id").agg(*(F.max(F.when(F.col(c) == 1, 1)).alias(c) for c in ("quality", "toxic")))
    patterns = failed.join(known, "doc_id", "left").groupBy("part", "failed").agg(F.count("*").alias("docs"), F.count("quality").alias("good"), F.count("toxic").alias("toxic"))
    steps = [
        ("".join(order), step, 1 << FILTERS.index(letter), sum(1 << FILTERS.index(x) for x in order[: step - 1]))
        for order in permutations(FILTERS)
        for step, letter in enumerate(order, 1)
    ]
    steps = failed.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, earlier int")
    every = steps.select("*", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(FILTERS) - 1))).alias("failed"))
    fails, gone = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("earlier")) != 0
    total = lambda test, column="docs": F.sum(F.when(test, F.col(column)).otherwise(0)).cast("long")
    share = F.sum(F.when(fails, F.expr("docs * 120 div bit_count(failed)")).otherwise(0)).cast("long")  # first of its fails in as many of the 120 orders
    return patterns.join(F.broadcast(every), "failed").groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        share.alias("shapley"),
    )
