"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return rows from their input with the
same schema. See each stage's operator for how it handles nulls, empty texts and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm.corpus import checkpoint_to_storage
from crashlens.llm.exact_dedup import drop_exact_duplicates
from crashlens.llm.mixing import mix_sources
from crashlens.llm.quality_rules import drop_low_quality
from crashlens.llm.queries import round_trip_digests
from crashlens.llm.simhash import drop_near_duplicates
from crashlens.sources.tables import table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts. Duplicates are treated alike."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to match their weights. Each row is emitted 0 to 3 times."""
    return mix_sources(docs)


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and round-trip verification digests for every row, including duplicates."""
    return round_trip_digests(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to shared storage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir), name)
    return docs
