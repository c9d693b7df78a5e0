"""The corpus jobs, each over the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import length_buckets
from rollcall.llm.decontamination import find_leaks
from rollcall.llm.filter_audit import audit_orders, failed_filters
from rollcall.llm.license_scan import license_report
from rollcall.llm.near_duplicates import near_duplicates
from rollcall.llm.sequence_packing import pack_sequences, packed_pieces
from rollcall.llm.site_quality import features, fit_quality, score_quality
from rollcall.llm.storage import stored
from rollcall.llm.token_store import read_tokens, write_token_store
from rollcall.llm.toxicity import fit_toxicity, score_toxicity
from rollcall.llm.vector_groups import vector_groups
from rollcall.llm.web_archive import read_archives, resolve_revisits, write_archives


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """A tokenizer of words that drops white space, in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back by key from the shards."""
    docs = table(spark, folder, "documents")
    found = read_tokens(write_token_store(docs, tokenizer_path()), docs.select("doc_id"))
    return found.select(
        F.col("key").alias("doc_id"), "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages with shared payloads stored once, and lists what the archives hold."""
    files = write_archives(table(spark, folder, "pages"))
    records = resolve_revisits(stored(read_archives(files), "archive-records"))
    return records.select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", F.col("uri").alias("url"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, and how much of them."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in each document."""
    return license_report(table(spark, folder, "documents"))


def site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document; its source is the host, and a language is a part of the host."""
    docs = table(spark, folder, "documents")
    rows = stored(docs.select("doc_id", F.col("source").alias("host"), F.col("lang").alias("path"), features("text").alias("features")), "text-features")
    scored = score_quality(rows, fit_quality(rows, table(spark, folder, "labels")))
    return scored.select("doc_id", "text_quality", "site_quality", "quality", (F.col("quality") >= 0.5).alias("kept"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that point in nearly the same direction."""
    return vector_groups(table(spark, folder, "embeddings"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels, by checksum of the id, is held out."""
    docs, held_out = table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "offending",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents of which at least 80 % of the runs of four words are the same."""
    return near_duplicates(table(spark, folder, "documents"), width=4)


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as training sequences in batches of little padding."""
    return length_buckets.pack(length_buckets.encode_documents(table(spark, folder, "documents"), tokenizer_path()))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language, in every order."""
    return audit_orders(failed_filters(table(spark, folder, "documents")), table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in as few full training sequences as possible."""
    return packed_pieces(pack_sequences(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
