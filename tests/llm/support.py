"""Synthetic text and DataFrame helpers for testing the training-data operators."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa

from hearthgrid import llm
from hearthgrid.queries.definitions import load_definition
from hearthgrid.sources.tables import create_local_df

SYLLABLES = (
    "an ar be ca de en er ha in ing le ly ma ne on or re st ta th ti tion un ve".split()
)
_vocab_rng = random.Random(0)
VOCABULARY = [
    "".join(_vocab_rng.choices(SYLLABLES, k=1 + len(str(i)) // 2 + i % 2))
    for i in range(3000)
]
FREQUENCIES = [1 / (rank + 3) for rank in range(len(VOCABULARY))]


def prose(seed: int, n_words: int) -> str:
    """Generate synthetic text with the Zipf-like word frequencies of natural language."""
    return " ".join(random.Random(seed).choices(VOCABULARY, FREQUENCIES, k=n_words))


def documents(spark, rows):
    """Create a DataFrame from (`doc_id`, `text`) rows."""
    return create_local_df(spark, list(rows), "doc_id long, text string")


def make_texts_df(spark, texts):
    """Create a DataFrame of texts with sequential ids starting at 0."""
    return documents(spark, enumerate(texts))


def collect_by_id(df, id_col: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by `id_col`."""
    return {row[id_col]: row for row in df.collect()}


def run_reference_sql(
    query_name: str, data_dir: str, **extra_tables: pa.Table
) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the tables in `data_dir`."""
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings"):
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    for table_name, table in extra_tables.items():
        connection.register(table_name, table)
    return connection.sql(
        load_definition(query_name, Path(llm.__file__).parent)
    ).to_arrow_table()
