"""Predefined queries that run each operator on a full table and hash any large outputs.

Each query takes a Spark session and the input data directory. Queries that can be expressed in SQL
have an equivalent `.sql` file of the same name next to this module.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid.llm import (
    bpe,
    extraction,
    licences,
    packing,
    pii,
    quality,
    scoring,
    search,
)
from hearthgrid.llm.jaccard import JaccardJoin
from hearthgrid.llm.shingles import Similarity

VOCABULARY_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_bpe_codec(tokenizer_dir: str | None = None) -> bpe.BytePairCodec:
    """Load the BPE codec for the queries from `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return bpe.BytePairCodec(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenise and pack documents, replacing each piece's token ids with a CRC32 checksum."""
    pieces = packing.split_into_pieces(bpe.encode(docs, load_bpe_codec()))
    return packing.pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those with 3-word shingle Jaccard >= 90%."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin(docs, Similarity(words=3, percent=90)).components()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 20th vector's top 20 neighbours by inner product, after quantising to 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").where(
        search.is_finite("embedding")
    )
    quantised = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    vectors = vectors.select("vec_id", quantised.alias("embedding"))
    return search.top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus, holding out a seventh."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return scoring.score_documents(read_table(spark, data_dir, "documents"), held_out)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts, a hash of their spans, and all spans to redact."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return pii.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.IDENTIFIER_RECOGNISERS
        ),
        F.sha2(format_spans(filter_spans(*pii.IDENTIFIER_RECOGNISERS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def licence_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top confirmed `licence` (or "unknown") and confirmed `families`."""
    docs = read_table(spark, data_dir, "documents")
    scanned = licences.scan_licences(docs, licences.fit_licence_model(docs))
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    best_match = F.array_max(
        F.arrays_zip("found.probability", "found.family", "found.similarity")
    )
    return scanned.select("doc_id", confirmed.alias("found")).select(
        "doc_id",
        F.coalesce(best_match["family"], F.lit(licences.UNKNOWN)).alias("licence"),
        best_match["probability"].alias("probability"),
        best_match["similarity"].alias("similarity"),
        F.array_join(F.sort_array(F.array_distinct("found.family")), ",").alias(
            "families"
        ),
        F.size("found").cast("long").alias("n_notices"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(docs, load_bpe_codec(), round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece to a 2,048-token sequence and a position within it."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and whether it passes the quality filters."""
    docs = read_table(spark, data_dir, "documents")
    return quality.assess_quality(docs, quality.fit_bands(docs))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_table(spark, data_dir, "pages")
    return extraction.extract_main_text(pages.select("page_id", "url", "html"))
