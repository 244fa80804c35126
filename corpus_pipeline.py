"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages but the last preserve the input columns. Empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthgrid.llm import jaccard, pii, quality
from hearthgrid.llm.queries import packing_manifest, read_table
from hearthgrid.llm.shingles import Similarity
from hearthgrid.sources.scratch import materialize

NEAR_DUPLICATES = Similarity(words=5, percent=80)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and incompressible texts. Null and empty texts count as short."""
    return quality.filter_by_quality(docs, quality.fit_bands(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group. Texts with no words are always kept."""
    return jaccard.deduplicate_similar_docs(docs, NEAR_DUPLICATES)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and terms that disclose it. Other rows, including null texts, are unchanged."""
    return pii.redact_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. Null or empty text yields only an EOS token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
