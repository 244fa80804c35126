"""Count tokens in a corpus and sum values from a token lookup table for each document.

A token table grows with the corpus, so it cannot be broadcast, and joining every token to it would
shuffle several times the corpus size on heavily skewed keys. Instead, a bounded number of its most
frequent rows are sent to each task, and only unmatched tokens are joined. Both paths are exact.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm.batches import Batches, EncodedWords, slice_batches, segment_sums
from hearthgrid.session import register_pickle_by_value
from hearthgrid.sources.scratch import materialize

register_pickle_by_value(__name__)

Tokeniser = Callable[[pa.Array], EncodedWords]

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_TOKEN_BYTES = 40
TEXT_BATCH_BYTES = 1 << 20


class TokenLookup(NamedTuple):
    """A tokeniser and a materialized table of `token`, `count` and double columns to sum."""

    tokenise: Tokeniser
    table: DataFrame

    @property
    def values(self) -> list[str]:
        """Names of the value columns to sum."""
        return [name for name in self.table.columns if name not in ("token", "count")]


def _count_batches(tokenise: Tokeniser, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", TEXT_BATCH_BYTES):
        vocabulary, codes, offsets = tokenise(batch["text"])
        train_mask = np.repeat(~np.asarray(batch["held_out"]), np.diff(offsets))
        counts = np.bincount(codes[train_mask], minlength=len(vocabulary))
        yield pa.record_batch({"token": vocabulary, "count": counts})


def count_tokens(texts: DataFrame, tokenise: Tokeniser, token_type: str) -> DataFrame:
    """Return every distinct `token` in `text`, with a `count` that excludes `held_out` rows."""
    counts = texts.mapInArrow(
        partial(_count_batches, tokenise), f"token {token_type}, count long"
    )
    return counts.groupBy("token").agg(F.sum("count").alias("count"))


def _collect_frequent_tokens(table: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to `max_rows` of the most frequent tokens that are short enough to broadcast."""
    short_tokens = table.where(
        F.octet_length(F.col("token").cast("string")) <= MAX_BROADCAST_TOKEN_BYTES
    )
    frequency_bucket = F.floor(8 * F.log1p("count"))
    histogram = sorted(
        short_tokens.groupBy(frequency_bucket).count().collect(), reverse=True
    )
    running_totals = accumulate(n_rows for _, n_rows in histogram)
    cutoff = next(
        (
            bucket[0]
            for bucket, total in zip(histogram, running_totals)
            if total > max_rows
        ),
        -1,
    )
    return short_tokens.where(frequency_bucket > cutoff).drop("count").toArrow()


def _sum_frequent_tokens(
    heads: Sequence[tuple[Tokeniser, pa.Table]], batches: Batches
) -> Batches:
    indexes = [pd.Index(head["token"].to_numpy()) for _, head in heads]
    for batch in slice_batches(batches, "text", TEXT_BATCH_BYTES):
        result = batch.drop_columns("text")
        for i, ((tokenise, head), index) in enumerate(zip(heads, indexes)):
            vocabulary, codes, offsets = tokenise(batch["text"])
            row_indices = index.get_indexer(np.asarray(vocabulary))
            for name in head.column_names[1:]:
                values = np.append(head[name].to_numpy(), 0)[row_indices]
                result = result.append_column(
                    name, pa.array(segment_sums(values[codes], offsets))
                )
            unmatched = np.flatnonzero((row_indices < 0)[codes])
            tail_tokens = pa.ListArray.from_arrays(
                unmatched.searchsorted(offsets), vocabulary.take(codes[unmatched])
            )
            result = result.append_column(f"tail_{i}", tail_tokens)
        yield result


def sum_over_tokens(
    texts: DataFrame,
    lookups: Sequence[TokenLookup],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Replace each row's `text` with the sums of the lookup values for its tokens."""
    passthrough = texts.drop("text")
    schema_fields = [f"{name} {data_type}" for name, data_type in passthrough.dtypes]
    for i, lookup in enumerate(lookups):
        schema_fields += [f"{name} double" for name in lookup.values]
        schema_fields.append(f"tail_{i} array<{dict(lookup.table.dtypes)['token']}>")
    heads = [
        (lookup.tokenise, _collect_frequent_tokens(lookup.table, max_broadcast_rows))
        for lookup in lookups
    ]
    head_sums = texts.mapInArrow(
        partial(_sum_frequent_tokens, heads), ", ".join(schema_fields)
    )
    head_sums = materialize(
        head_sums.withColumn("row", F.monotonically_increasing_id())
    )

    value_cols = [name for lookup in lookups for name in lookup.values]
    partial_sums = head_sums.select("row", *passthrough.columns, *value_cols)
    for i, lookup in enumerate(lookups):
        tail_tokens = head_sums.select("row", F.explode(f"tail_{i}").alias("token"))
        tail_values = tail_tokens.join(lookup.table, "token").select(
            "row", *lookup.values
        )
        partial_sums = partial_sums.unionByName(tail_values, allowMissingColumns=True)
    passthrough_aggs = (F.max(name).alias(name) for name in passthrough.columns)
    sum_aggs = (F.sum(name).alias(name) for name in value_cols)
    return partial_sums.groupBy("row").agg(*passthrough_aggs, *sum_aggs).drop("row")
