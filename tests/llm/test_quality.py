"""Quality filtering rules. Both the clean and the low-quality texts are synthetic."""

import base64
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hearthgrid.llm.quality import Bands, assess_quality, fit_bands, filter_by_quality
from hearthgrid.llm.queries import quality_assessments
from tests.compare import assert_rows, assert_same_table
from tests.llm.support import (
    collect_by_id,
    run_reference_sql,
    documents,
    make_texts_df,
    prose,
)

CLEAN_TEXTS = [prose(i, 60 + 9 * i) for i in range(150)]


def noise(n_words):
    rng = random.Random(n_words)
    return " ".join(base64.b85encode(rng.randbytes(8)).decode() for _ in range(n_words))


def make_repetitive_text(n_words):
    """Return repetitive text that has no repeated word trigrams."""
    return " ".join(
        f"https://shop.example.com/catalogue/item-{i}" for i in range(n_words)
    )


def test_word_statistics_for_edge_case_texts(spark):
    texts = [
        None,
        "",
        "a b\n \n \na b\na b \né😀\xa0<#>",
        "a a a a",
        "x y z q x y z",
        "X y z x y z",
    ]
    expected = [(0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (7, 12, 3, 1, 6), (4, 4, 0, 0, 4)]
    expected += [(7, 7, 0, 0, 6), (6, 6, 0, 0, 0)]
    rows = collect_by_id(
        assess_quality(make_texts_df(spark, texts), Bands.around_prose())
    )
    assert [rows[i][1:9] for i in range(6)] == [
        (*counts, True, False, "short") for counts in expected
    ]


def test_base_rules_pass_at_word_count_and_repetition_thresholds(spark):
    distinct_words = [f"w{i}" for i in range(25)]
    texts = [
        " ".join(["a"] * n + distinct_words[:m])
        for n, m in ((25, 25), (26, 25), (24, 25))
    ]
    rows = collect_by_id(
        assess_quality(make_texts_df(spark, texts), Bands.around_prose())
    )
    assert [rows[i].base_failed for i in range(3)] == [False, True, True]


def test_bands_reject_low_quality_texts_that_pass_base_rules(spark):
    mixed_text = f"{make_repetitive_text(100)} {noise(400)}"
    docs_df = make_texts_df(
        spark,
        [
            make_repetitive_text(200),
            noise(200),
            mixed_text,
            prose(0, 100_000),
            *CLEAN_TEXTS,
        ],
    )
    rows = collect_by_id(assess_quality(docs_df, fit_bands(docs_df)))
    assert not any(row.base_failed for row in rows.values())
    rejection_reasons = {i: row.reason for i, row in rows.items() if not row.kept}
    assert rejection_reasons == {0: "repetitive", 1: "incompressible", 2: "odd_chunks"}


def test_filter_preserves_clean_rows_and_input_columns_with_one_third_noise(spark):
    clean_rows = [*enumerate(CLEAN_TEXTS), (0, CLEAN_TEXTS[0]), (None, CLEAN_TEXTS[1])]
    noise_rows = [(900 + i, f"{i} {noise(200)}") for i in range(80)]
    docs_df = documents(spark, [*clean_rows, *noise_rows, (999, None)]).withColumn(
        "measures", F.lit("own")
    )
    assert_rows(
        filter_by_quality(docs_df, fit_bands(docs_df)),
        [(*row, "own") for row in clean_rows],
    )


def test_empty_corpus_falls_back_to_widest_bands(spark):
    docs_df = documents(spark, [])
    assert fit_bands(docs_df) == Bands.around_prose()
    assert assess_quality(docs_df, Bands.around_prose()).isEmpty()


def test_query_matches_reference_statistics_and_keeps_documents_labelled_good(
    spark, folder
):
    result = quality_assessments(spark, folder).toArrow()
    expected = run_reference_sql("word_statistics", folder)
    assert_same_table(result.select(expected.column_names), expected)
    labels = pq.read_table(f"{folder}/labels.parquet").to_pandas()
    keep_rates = (
        result.to_pandas()
        .merge(labels)
        .query("not base_failed")
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rates[1] >= 0.99 > keep_rates[0]
