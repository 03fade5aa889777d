"""From raw documents to shards of training text, in five stored stages.

Each stage is a function of (spark, docs, data_dir) that calls one operator on all
documents its predecessor kept. ``run`` applies them to the stored documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.llm.common import packed, stored, unpacked
from lendscope.llm.decontaminate import find_contamination
from lendscope.llm.mixture import take_mixture
from lendscope.llm.quality import score_quality
from lendscope.llm.queries import read
from lendscope.llm.shards import shard_documents
from lendscope.llm.simhash import drop_near_duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, taught by all labels, rejects."""
    scored = score_quality(packed(docs, "doc_id", "text"), read(spark, data_dir, "labels"), keep_text=True)
    return scored.where("predicted = 1").select(*unpacked(docs.columns, "doc_id", "text"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints link at four bits or fewer."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents of which a twentieth or more repeats benchmark passages."""
    found = find_contamination(packed(docs, "doc_id", "text"), read(spark, data_dir, "benchmark"), keep_text=True)
    return found.where("NOT contaminated").select(*unpacked(docs.columns, "doc_id", "text"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents, some twice, so that each source comes near its target weight."""
    return take_mixture(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document a shard and a slot in it."""
    return shard_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sharded documents; every stage's result is written and read again."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus-pipeline")
    return docs
