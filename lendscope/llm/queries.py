"""Each text operator applied to whole stored tables, with the columns that reports and checks need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.covertree import link_embeddings
from lendscope.llm.credentials import KINDS, find_secrets
from lendscope.llm.decontaminate import find_contamination
from lendscope.llm.language import identify_language
from lendscope.llm.licenses import scan_licenses
from lendscope.llm.mixture import mix_sources
from lendscope.llm.quality import score_quality
from lendscope.llm.repeats import remove_repeats
from lendscope.llm.shards import assign_shards
from lendscope.llm.simhash import simhash_components


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id as text; fold 0 for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four of five folds of the labels."""
    labels = read(spark, data_dir, "labels").where(fold(5) != 0)
    scored = score_quality(read(spark, data_dir, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases of every document: how many places, the first and last, and the labels."""
    found = scan_licenses(read(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.get("places", F.lit(0)).cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's number of near copies and the smallest id in its group."""
    return link_embeddings(read(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three of four folds of them."""
    docs = read(spark, data_dir, "documents")
    found = identify_language(docs.select("doc_id", "text"), docs.where(fold(4) != 2))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                        F.col("lang_accepted").alias("accepted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id in its group of near duplicates."""
    return simhash_components(read(spark, data_dir, "documents")).drop("text_hash", "root")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    found = remove_repeats(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and of which items."""
    found = find_contamination(read(spark, data_dir, "documents").select("doc_id", "text"),
                               read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix at target weights takes from each document."""
    return mix_sources(read(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, shards being near equal in bytes."""
    return assign_shards(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: how many of each kind stand in plain sight, a
    digest of where, and where all are, encoded ones included."""
    found = find_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))
    plain = F.filter("secrets", lambda s: s["layer"] == 0)

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def spans(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[count(kind) for kind in KINDS], F.sha2(spans(plain).cast("binary"), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"))
