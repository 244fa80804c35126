"""Shared DataFrame and column helpers for the training-data operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 << 20


def select_doc_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is within the limit.

    Larger DataFrames are returned unchanged and fall back to a shuffle join.
    """
    total_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df
