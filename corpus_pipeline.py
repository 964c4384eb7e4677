"""From raw documents to packed training sequences, in five stages.

Poor texts go, one document of each group of near duplicates stays, documents with
benchmark passages go, secrets are blanked out, and the rest is packed.  Each stage is
written as Parquet and read again, so a failure costs no more than the stage it hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffgauge.llm import decontamination, packing, quality, secrets, set_join
from staffgauge.sources.stages import StageStore


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learnt from the labelled ones, does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.keep_good(docs, quality.train_quality(docs, labels))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four in five of its 5-word shingles."""
    return set_join.keep_one_of_each(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth comes from benchmark items."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.drop_contaminated(docs, decontamination.benchmark_phrases(benchmark))


def safe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets blanked out."""
    return secrets.redact_secrets(docs, secrets.train_models(docs))


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents in sequences of 4096."""
    return packing.pack_documents(docs, "word_bpe_49k.json")


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("secret scans", safe_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    store, docs = StageStore(spark), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store.write(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
