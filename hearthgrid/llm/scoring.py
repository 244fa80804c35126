"""Document scoring with a context-mixing language model trained on the corpus itself.

The model works on the bytes of the lower-cased text, with words separated by single spaces and a
line feed as the end-of-text marker. A byte's code length depends only on its n-gram, so each
distinct n-gram is evaluated once. N-grams are sharded by context suffix, which co-locates all counts
for a high-order context in one task. The shard count and model size scale with the corpus, so no
counts are pruned and no table overflows. Only the mixer's few thousand parameters are averaged
across shards.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm import mixing
from hearthgrid.llm.batches import (
    Batches,
    EncodedWords,
    to_byte_buffers,
    runs,
    split_words,
)
from hearthgrid.llm.frames import text_or_empty
from hearthgrid.llm.lookups import (
    MAX_BROADCAST_ROWS,
    TokenLookup,
    count_tokens,
    sum_over_tokens,
)
from hearthgrid.llm.mixing import MAX_ORDER, NgramCounts, code_lengths, train_epoch
from hearthgrid.operators.joins import spread
from hearthgrid.session import run_concurrently, register_pickle_by_value
from hearthgrid.sources.scratch import materialize

register_pickle_by_value(__name__)

END_OF_TEXT_BYTE = ord("\n")
SHARD_ORDER = 3
GRAMS_PER_SHARD = 60_000
TRAINING_ROUNDS = 2


def words_and_end(texts: pa.Array) -> EncodedWords:
    """Tokenise each text into lower-cased words plus an end-of-text token (the empty string)."""
    word_lists = split_words(pc.ascii_lower(texts))
    encoded = word_lists.values.dictionary_encode()
    offsets = word_lists.offsets.to_numpy()
    codes = np.insert(encoded.indices.to_numpy(), offsets[1:], len(encoded.dictionary))
    vocabulary = pa.concat_arrays(
        [encoded.dictionary, pa.array([""], encoded.dictionary.type)]
    )
    return EncodedWords(vocabulary, codes, offsets + np.arange(len(offsets)))


def byte_grams(texts: pa.Array) -> EncodedWords:
    """Return the n-gram ending at each modelled byte.

    Texts are left-padded with end-of-text bytes, so contexts never cross document boundaries.
    """
    word_lists = split_words(pc.ascii_lower(texts))
    data, offsets = to_byte_buffers(
        pc.binary_join(word_lists, pa.scalar(" ", word_lists.type.value_type))
    )
    pad_positions = np.repeat(offsets[1:], 8)
    padded = np.insert(
        data, np.concatenate([np.zeros(7, np.int64), pad_positions]), END_OF_TEXT_BYTE
    )
    windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=1)
    is_target = np.insert(
        np.ones(len(data), bool), pad_positions, np.arange(len(pad_positions)) % 8 == 0
    )
    ngrams = windows[is_target].astype(np.int64) & (256 ** (MAX_ORDER + 1) - 1)
    codes, vocabulary = pd.factorize(ngrams, size_hint=len(ngrams) // 4)
    return EncodedWords(pa.array(vocabulary), codes, offsets + np.arange(len(offsets)))


def _shard_ngrams(ngrams: DataFrame, grams_per_shard: int) -> DataFrame:
    """Assign each n-gram to a `shard`, and add the global low-order counts each shard needs."""
    n_shards = ngrams.count() // grams_per_shard + 1
    context = F.shiftright("token", 8)
    shard = F.pmod(F.xxhash64(context % 256**SHARD_ORDER), F.lit(n_shards))
    ngrams = ngrams.select(
        shard.alias("shard"), F.lit(MAX_ORDER).alias("order"), "token", "count"
    )
    suffixes = (
        F.struct(
            F.lit(order).alias("order"),
            (F.col("token") % 256 ** (order + 1)).alias("token"),
        )
        for order in range(SHARD_ORDER)
    )
    low_order = ngrams.select("shard", "count", F.inline(F.array(*suffixes)))
    low_order = low_order.withColumn("context", context)
    totals = low_order.groupBy("order", "context", "token").agg(
        F.sum("count").alias("count")
    )
    replicated = (
        low_order.select("shard", "order", "context")
        .distinct()
        .join(totals, ["order", "context"])
    )
    return ngrams.unionByName(replicated.drop("context"))


def _iter_shards(
    batches: Batches,
) -> Iterator[tuple[NgramCounts, dict[int, NgramCounts]]]:
    for shard in runs(batches, ["shard"]):
        orders, tokens, counts = (
            shard[name].to_numpy() for name in ("order", "token", "count")
        )
        by_order = {
            k: NgramCounts(tokens[orders == k], counts[orders == k])
            for k in np.unique(orders)
        }
        yield by_order.pop(MAX_ORDER), by_order


def _train_shards(start: np.ndarray, batches: Batches) -> Batches:
    for ngrams, low_order_counts in _iter_shards(batches):
        parameters, usage = train_epoch(start, ngrams, low_order_counts)
        active = np.flatnonzero(usage)
        yield pa.record_batch(
            {"index": active, "value": parameters[active], "use": usage[active]}
        )


def _score_shards(parameters: np.ndarray, batches: Batches) -> Batches:
    for ngrams, low_order_counts in _iter_shards(batches):
        bits = code_lengths(parameters, ngrams, low_order_counts)
        yield pa.record_batch(
            {"token": ngrams.values, "count": ngrams.counts, "bits": bits}
        )


def gram_code_lengths(
    ngrams: DataFrame, grams_per_shard: int = GRAMS_PER_SHARD
) -> DataFrame:
    """Train on materialised n-gram counts (`token`, `count`) and add code lengths as `bits`.

    In each round, all shards train from the same initial parameters, and the results are combined
    with a usage-weighted average.
    """
    materialized = materialize(_shard_ngrams(ngrams, grams_per_shard))
    shards = spread(materialized, "shard").sortWithinPartitions("shard")
    parameters = mixing.initial_parameters()
    weighted_mean = F.sum(F.col("value") * F.col("use")) / F.sum("use")
    for _ in range(TRAINING_ROUNDS):
        train_fn = partial(_train_shards, parameters.copy())
        updates = shards.mapInArrow(train_fn, "index long, value double, use double")
        for index, value in (
            updates.groupBy("index").agg(weighted_mean.cast("float")).collect()
        ):
            parameters[index] = value
    return shards.mapInArrow(
        partial(_score_shards, parameters), "token long, count long, bits double"
    )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    grams_per_shard: int = GRAMS_PER_SHARD,
    head_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Score every row with a model trained on the rows where `held_out` is false or null.

    `score` is the log10 probability of the text under the mixing model, and `bits_per_byte` is its
    code length per byte. `base_score` is the log10 probability under a unigram baseline with
    add-one smoothing. `n_tokens` counts the words plus the end-of-text token, `n_known` counts
    those seen in training, and `train_tokens` is the total token count of the training set.

    A null or empty text consists of just the end-of-text token. Duplicate rows are all counted and
    get the same score. With no training rows, every byte costs eight bits. Empty input returns an
    empty result.
    """
    held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts = docs.select("doc_id", held_out, text_or_empty().alias("text"))
    words, ngrams = run_concurrently(
        docs.sparkSession,
        [
            partial(materialize, count_tokens(texts, words_and_end, "string")),
            partial(materialize, count_tokens(texts, byte_grams, "long")),
        ],
    )
    count, one = F.col("count"), F.lit(1.0)
    train_tokens, vocab_size = words.agg(
        F.coalesce(F.sum(count), F.lit(0)), F.count_if(count > 0)
    ).first()
    base_score = F.log10((count + 1) / (train_tokens + vocab_size + 1))
    words = words.withColumns(
        {"tokens": one, "known": F.sign(count), "base_score": base_score}
    )
    ngrams = materialize(gram_code_lengths(ngrams, grams_per_shard)).withColumn(
        "bytes", one
    )
    lookups = [TokenLookup(words_and_end, words), TokenLookup(byte_grams, ngrams)]
    return sum_over_tokens(texts, lookups, head_rows).select(
        "doc_id",
        "held_out",
        F.col("tokens").cast("long").alias("n_tokens"),
        F.col("known").cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        (-math.log10(2) * F.col("bits")).alias("score"),
        (F.col("bits") / F.col("bytes")).alias("bits_per_byte"),
    )
