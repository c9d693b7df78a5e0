"""Turns a raw corpus into training batches, in stages that each work on what the last one kept.

``STAGES`` lists the stages. Each takes the session, the documents and the folder with the
tables ``labels`` and ``benchmark``. All but the last return documents with all their columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.decontamination import find_leaks
from rollcall.llm.length_buckets import encode_documents, pack
from rollcall.llm.near_duplicates import drop_near_duplicates
from rollcall.llm.queries import table, tokenizer_path
from rollcall.llm.site_quality import features, fit_quality, score_quality
from rollcall.llm.storage import stored
from rollcall.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are less likely toxic than not."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return score_toxicity(rows, fit_toxicity(docs, table(spark, sf_dir, "labels"))).where("toxicity < 0.5").select("row.*")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier good than not, by their text and their source."""
    site = [F.col("source").alias("host"), F.col("lang").alias("path"), features("text").alias("features")]
    model = fit_quality(stored(docs.select("doc_id", *site), "text-features"), table(spark, sf_dir, "labels"))
    return score_quality(docs.select(F.struct("*").alias("row"), *site), model).where("quality >= 0.5").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, table(spark, sf_dir, "benchmark"))
    return docs.join(stored(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents in batches of similar lengths."""
    return pack(encode_documents(docs, tokenizer_path()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("packing", batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's rows are written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
