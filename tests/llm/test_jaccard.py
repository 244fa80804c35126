"""Tests for the Jaccard join against brute-force pairwise comparison. All texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthgrid.llm.batches import lengths_to_offsets, mix64
from hearthgrid.llm.jaccard import JaccardJoin, deduplicate_similar_docs
from hearthgrid.llm.queries import similar_documents
from hearthgrid.llm.rtree import ShingleSetIndex
from hearthgrid.llm.shingles import Sets, Similarity
from tests.compare import assert_rows, assert_same_table
from tests.llm.support import run_reference_sql, documents, make_texts_df, prose

TRIGRAMS = Similarity(words=3, percent=90)


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_similar_pairs(sets, threshold_pct):
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    }


def components(sets, threshold_pct):
    labels = list(range(len(sets)))
    for pair in brute_force_similar_pairs(sets, threshold_pct):
        min_label, max_label = sorted(labels[i] for i in pair)
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"new{rng.random()}"] * rng.randrange(2)
    return " ".join(words)


def as_sets(sets):
    hashes = [
        np.sort(mix64(np.array(list(members), np.uint64) + 1)) for members in sets
    ]
    return Sets(
        np.concatenate(hashes), lengths_to_offsets([len(members) for members in sets])
    )


@pytest.fixture(scope="module")
def texts():
    """Return two similar clusters, a chain of successive edits, unrelated texts and edge cases."""
    rng, base_a = random.Random(1), prose(1, 150)
    base_b = apply_random_edits(base_a, rng, 9)
    chain = [prose(2, 120)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], rng, 1))
    clusters = [
        apply_random_edits(base, rng, rng.randrange(7))
        for base in (base_a, base_b)
        for _ in range(70)
    ]
    long_text = prose(3, 30_000)
    on_threshold = [
        "a b c d e f g h i j k",
        "a b c d e f g h i j k l",
        "a b c d e f g h i j",
    ]
    edge_cases = [
        None,
        "",
        " \n",
        "One",
        "one",
        "one\ttwo",
        "ONE  two",
        "É",
        "é",
        long_text,
        f"{long_text} more",
    ]
    corpus = [
        *clusters,
        *chain,
        *on_threshold,
        *edge_cases,
        *(prose(i, 4 * i) for i in range(10, 50)),
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.fixture(
    scope="module", params=[TRIGRAMS, Similarity()], ids=["three words", "five words"]
)
def split_join(request, spark, texts):
    return JaccardJoin(make_texts_df(spark, texts), request.param, block_shingles=3_000)


def test_components_are_exact_when_clusters_are_split_into_blocks(split_join, texts):
    sets = [shingles(text, split_join.similarity.words) for text in texts]
    expected = zip(
        range(len(sets)),
        map(len, sets),
        components(sets, split_join.similarity.percent),
    )
    assert split_join.members.agg(F.max("blocks")).first()[0] > 3
    assert_rows(split_join.components(), list(expected))


def test_pairs_and_equivalence_classes_cover_each_edge_once(split_join, texts):
    sets = [shingles(text, split_join.similarity.words) for text in texts]
    classes = [sets.index(members) if members else i for i, members in enumerate(sets)]
    pairs = brute_force_similar_pairs(sets, split_join.similarity.percent).items()
    expected = [
        (i, j, score) for (i, j), score in pairs if (classes[i], classes[j]) == (i, j)
    ]
    assert_rows(split_join.pairs(), expected)
    assert_rows(split_join.classes().drop("n_shingles"), list(enumerate(classes)))


def test_deduplicates_to_one_row_per_group_regardless_of_ids_and_columns(spark):
    a = prose(1, 200)
    b = prose(2, 200)
    c = prose(3, 200)
    expected = [
        (1, a),
        (2, b),
        (2, c),
        (None, prose(4, 200)),
        (7, None),
        (7, None),
        (8, ""),
    ]
    duplicates = [(1, a), (5, f"{a} x"), (None, b), (9, c)]
    docs = documents(spark, expected + duplicates).withColumns(
        {name: F.lit(0) for name in ("text_hash", "stays")}
    )
    deduplicated = deduplicate_similar_docs(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(deduplicated.select("doc_id", "text"), expected)


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()


def test_query_matches_reference_sql(spark, folder):
    expected = run_reference_sql("similar_documents", folder)
    assert_same_table(similar_documents(spark, folder).toArrow(), expected)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.sets(st.integers(0, 24), min_size=1), min_size=2, max_size=40),
    st.integers(1, 100),
)
def test_shingle_set_index_matches_brute_force(sets, threshold_pct):
    index = ShingleSetIndex(as_sets(sets), np.ones(len(sets), bool), threshold_pct)
    rows = np.arange(len(sets))
    actual = {
        (i, j): score for i in rows for j, score in zip(*index.partners(i, rows > i))
    }
    assert actual == pytest.approx(brute_force_similar_pairs(sets, threshold_pct))


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 900), st.floats(0, 1), st.integers(30, 100))
def test_sets_at_threshold_share_enough_signatures_at_some_level(
    overlap, split_ratio, threshold_pct
):
    similarity = Similarity(percent=threshold_pct)
    diff_size = overlap * 100 // threshold_pct - overlap
    part = round(diff_size * split_ratio)
    sets = as_sets([range(part + overlap), range(part, diff_size + overlap)])
    levels = ({}, {})
    for batch in similarity.signatures(sets):
        for row, part in zip(batch.rows, np.split(batch.signatures, batch.groups[:-1])):
            levels[row][len(part)] = set(part)
    n_groups = min(max(levels[0]), max(levels[1]))
    n_mismatches = len(levels[0][n_groups] - levels[1][n_groups])
    assert n_mismatches <= similarity.tolerance(sets.sizes).min() < n_groups


def test_count_bounds_prune_texts_that_only_share_passages():
    passages = [prose(i, 60) for i in range(25)]
    sets = TRIGRAMS.shingle_sets(
        pa.array([f"{a} {b}" for a, b in combinations(passages, 2)])
    )
    index = ShingleSetIndex(sets, np.ones(300, bool), 90)
    rows = np.arange(300)
    assert not any(
        len(index.tree.search(index.queries[i], 90, rows != i)) for i in rows
    )
