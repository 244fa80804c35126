"""Context-mixing language model scoring. All texts outside the test tables are synthetic."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql import functions as F

from hearthgrid.llm import mixing
from hearthgrid.llm.queries import language_model_scores
from hearthgrid.llm.scoring import byte_grams, score_documents
from tests.compare import assert_rows, assert_same_table
from tests.llm.support import (
    collect_by_id,
    run_reference_sql,
    documents,
    make_texts_df,
    prose,
)


def build_ngram_table(training_text, held_out_text):
    """Return the n-grams of both texts with their training counts, plus their held-out counts."""
    ngrams, codes, offsets = byte_grams(pa.array([training_text, held_out_text]))
    counts = [
        np.bincount(part, minlength=len(ngrams))
        for part in np.split(codes, offsets[1:2])
    ]
    return mixing.NgramCounts(ngrams.to_numpy(), counts[0]), counts[1]


def test_ngrams_use_normalised_text_and_respect_document_boundaries():
    ngrams, codes, offsets = byte_grams(pa.array([" Ab \t C\n", "", "é"]))
    decoded = [
        int(ngram).to_bytes(6).replace(b"\n", b"_")
        for ngram in ngrams.to_numpy()[codes]
    ]
    assert offsets.tolist() == [0, 5, 6, 9]
    assert decoded[:6] == [
        b"_____a",
        b"____ab",
        b"___ab ",
        b"__ab c",
        b"_ab c_",
        b"______",
    ]
    assert decoded[6:] == [b"_____\xc3", b"____\xc3\xa9", b"___\xc3\xa9_"]


def test_next_byte_probabilities_sum_to_one():
    seen, _ = build_ngram_table(prose(1, 3000), "")
    continuations = seen.values[40] & ~255 | np.arange(256)
    unseen = np.setdiff1d(continuations, seen.values)
    ngrams = mixing.NgramCounts(
        np.append(seen.values, unseen), np.append(seen.counts, 0 * unseen)
    )
    params, _ = mixing.train_epoch(mixing.initial_parameters(), ngrams, {})
    bits = mixing.code_lengths(params, ngrams, {})[
        np.isin(ngrams.values, continuations)
    ]
    assert (2.0**-bits).sum() == pytest.approx(1)


def test_online_learning_reduces_held_out_code_length():
    ngrams, held_out_counts = build_ngram_table(prose(1, 20_000), prose(2, 3_000))
    initial_params = mixing.initial_parameters()
    trained_params, _ = mixing.train_epoch(initial_params, ngrams, {})
    before, after = (
        mixing.code_lengths(params, ngrams, {}) @ held_out_counts
        for params in (initial_params, trained_params)
    )
    assert after < 0.95 * before


@pytest.fixture(scope="module")
def corpus(spark):
    held_out = [
        (100, prose(100, 300)),
        (101, prose(100, 300)[::-1]),
        (102, None),
        (103, " "),
    ]
    edge_cases = [(104, "x" * 50_000), (None, "no id"), (1, prose(1, 200))]
    rows = [(i, prose(i, 200)) for i in range(40)] + held_out + edge_cases
    return documents(spark, rows).withColumns(
        {name: F.lit(0) for name in ("row", "held_out", "bits")}
    )


@pytest.fixture(scope="module")
def scores(corpus):
    return score_documents(
        corpus, F.col("doc_id") >= 100, grams_per_shard=4_000
    ).collect()


def test_edge_case_rows_have_defined_scores(scores):
    rows = {row.doc_id: row for row in scores}
    assert len(scores) == 47 and len(set(scores)) == 46
    assert rows[102][1:] == rows[103][1:] and (
        rows[102].n_tokens,
        rows[102].n_known,
    ) == (1, 1)
    assert (rows[104].n_tokens, rows[104].n_known) == (2, 1)
    assert not rows[None].held_out and rows[None].train_tokens == 41 * 201 + 3
    assert rows[101].bits_per_byte > 2 * rows[100].bits_per_byte


def test_scores_are_independent_of_partitioning_and_head_rows(corpus, scores):
    result_df = score_documents(
        corpus.repartition(3), F.col("doc_id") >= 100, 4_000, head_rows=20
    )
    assert_rows(result_df, [tuple(row) for row in scores])


def test_untrained_model_scores_eight_bits_per_byte(spark):
    row = collect_by_id(score_documents(make_texts_df(spark, ["ab c"]), F.lit(True)))[0]
    assert row[2:] == pytest.approx((3, 0, 0, 0.0, -40 * math.log10(2), 8.0))


def test_empty_input_returns_no_scores(spark):
    assert score_documents(documents(spark, []), F.lit(False)).isEmpty()


def test_query_matches_reference_word_counts_and_beats_zstd_on_held_out_texts(
    spark, folder
):
    docs = pq.read_table(f"{folder}/documents.parquet").to_pandas().set_index("doc_id")
    held_out_ids = pa.table(
        {"doc_id": [i for i in docs.index if zlib.crc32(b"%d" % i) % 7 == 2]}
    )
    expected = run_reference_sql(
        "word_frequency_scores", folder, held_out_ids=held_out_ids
    )
    result = language_model_scores(spark, folder).toArrow()
    assert_same_table(result.select(expected.column_names), expected)

    held_out = result.to_pandas().query("held_out")
    bits = -held_out.score / math.log10(2)
    corpus_bytes = b" ".join(" ".join(docs.text).encode().lower().split())
    zstd_bits_per_byte = (
        8 * len(zstandard.compress(corpus_bytes, 19)) / len(corpus_bytes)
    )
    assert bits.sum() / (bits / held_out.bits_per_byte).sum() < zstd_bits_per_byte
