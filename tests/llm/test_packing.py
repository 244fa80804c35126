"""Sequence packing: each piece is placed exactly once, with minimal padding."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearthgrid.llm.bpe import ID_TYPE
from hearthgrid.llm.packing import assemble_sequences, split_into_pieces, pack_sequences
from hearthgrid.llm.patterns import (
    best_fit_decreasing,
    fit_repeats,
    enumerate_exact_patterns,
    plan_packing,
)
from hearthgrid.llm.queries import VOCABULARY_FILE, packed_pieces
from hearthgrid.sources.tables import create_local_df


def pack_ids(ids):
    return np.array(ids, ID_TYPE).tobytes()


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that it has no gaps or overlaps."""
    end_offsets = Counter()
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    return list(end_offsets.values())


def test_enumerates_all_exact_patterns_of_up_to_three_observed_lengths():
    patterns = enumerate_exact_patterns(np.array([0, 1, 1, 1, 1, 0, 1]))
    assert sorted(patterns.T.tolist()) == [
        [2, 2, 2],
        [3, 2, 1],
        [3, 3, 0],
        [4, 1, 1],
        [4, 2, 0],
        [6, 0, 0],
    ]


def test_fit_repeats_recovers_pattern_counts_from_histogram():
    histogram = np.bincount([7, 3] * 500 + [4, 4, 2] * 200, minlength=11)
    patterns = enumerate_exact_patterns(histogram)
    repeats = dict(
        zip(
            map(tuple, patterns.T.tolist()),
            fit_repeats(patterns, histogram, steps=5_000),
        )
    )
    assert repeats == pytest.approx(
        {(7, 3, 0): 500, (4, 4, 2): 200, (4, 3, 3): 0}, abs=1
    )


def test_pattern_packing_beats_best_fit_when_greedy_is_suboptimal():
    histogram = np.bincount([45, 28, 27] * 6_000, minlength=101)
    fitted, residual = plan_packing(histogram)
    assert fitted.total() + residual.total() <= 6_030
    assert best_fit_decreasing(histogram.tolist()).total() >= 7_000


@settings(deadline=None, max_examples=60)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=24))
def test_packing_plan_covers_histogram_exactly(counts):
    packed_counts = [0] * (len(counts) + 1)
    for plan in plan_packing(np.array([0, *counts])):
        for pattern, repeats in plan.items():
            assert sum(pattern) <= len(counts)
            for length in pattern:
                packed_counts[length] += repeats
    assert packed_counts == [0, *counts]


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [5] * 7),
        (4, [6] * 8),
        (None, [7, 8]),
        (6, range(1, 3000)),
    ]
    rows += [(7, [9, 9])] * 300
    encoded_df = create_local_df(
        spark,
        [(i, pack_ids(ids) if ids is not None else None) for i, ids in rows],
        "doc_id long, ids binary",
    )
    colliding_columns = {
        name: F.lit(-1) for name in ("salt", "rank", "first", "offset")
    }
    packed_df = pack_sequences(
        split_into_pieces(encoded_df, capacity=8).withColumns(colliding_columns),
        capacity=8,
    )
    pieces = packed_df.collect()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )

    assert max(sequence_lengths(pieces)) == 8 and {row.salt for row in pieces} == {-1}
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in pieces
    )
    terminated_docs = [(doc_id, [*(ids or []), 0]) for doc_id, ids in rows]
    expected = [
        (i, start, pack_ids(ids[start : start + 8]))
        for i, ids in terminated_docs
        for start in range(0, len(ids), 8)
    ]
    assert Counter((row.doc_id, row.start, row.ids) for row in pieces) == Counter(
        expected
    )


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_sequences(create_local_df(spark, [], "length long")).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_sequences(
            create_local_df(spark, [(None,), (0,), (9,), (8,)], "length long"),
            capacity=8,
        )


def test_query_matches_reference_tokenizer_and_packs_within_half_percent_of_optimal(
    spark, folder
):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}")
    docs = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    expected = []
    for doc_id, encoding in zip(
        docs["doc_id"], tokenizer.encode_batch(docs["text"], add_special_tokens=False)
    ):
        for piece_index, start in enumerate(range(0, len(encoding) + 1, 2048)):
            ids = [*encoding.ids, 0][start : start + 2048]
            expected.append(
                (doc_id, piece_index, start, len(ids), zlib.crc32(pack_ids(ids)))
            )
    rows = packed_pieces(spark, folder).collect()
    lengths = sequence_lengths(rows)
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert max(lengths) <= 2048 and len(lengths) <= 1.005 * math.ceil(
        sum(lengths) / 2048
    )
