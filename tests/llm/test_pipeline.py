"""Corpus pipeline tests, using synthetic documents and PII."""

import zlib

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from hearthgrid.llm.queries import load_bpe_codec
from hearthgrid.sources.scratch import materialize
from tests.llm.support import collect_by_id, documents, prose


def test_each_stage_applies_and_preserves_clean_documents(spark):
    clean_texts = {i: prose(i, 100 + 5 * i) for i in range(40)}
    low_quality_rows = [(50, None), (51, "too short"), (52, "buy now " * 100)]
    duplicate_rows = [
        (60, clean_texts[3]),
        (61, f"{clean_texts[30]} and more"),
        (5, clean_texts[5]),
    ]
    pii_text = f"{prose(70, 80)} kim@example.org {prose(71, 80)}"
    docs_df = documents(
        spark,
        [*clean_texts.items(), *low_quality_rows, *duplicate_rows, (70, pii_text)],
    )
    docs_df = docs_df.withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    )

    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    _, filtered_df, deduplicated_df, redacted_df, packed_df = results

    # A word near the email address is rare enough to be a quasi-identifier.
    redacted_text = pii_text.replace(
        "maorti ervebe kim@example.org", "mao* ervebe [EMAIL]"
    )
    expected_texts = clean_texts | {70: redacted_text}
    assert (
        filtered_df.dtypes
        == deduplicated_df.dtypes
        == redacted_df.dtypes
        == docs_df.dtypes
    )
    assert (filtered_df.count(), deduplicated_df.count()) == (44, 41)
    assert {
        i: row.text for i, row in collect_by_id(redacted_df).items()
    } == expected_texts
    encoded_texts = (
        load_bpe_codec().encode(pa.array(expected_texts.values())).to_pylist()
    )
    checksums = {
        i: zlib.crc32(ids + bytes(4)) for i, ids in zip(expected_texts, encoded_texts)
    }
    assert {
        i: row.ids_crc32 for i, row in collect_by_id(packed_df).items()
    } == checksums


def test_output_is_empty_when_all_documents_are_rejected(spark, tmp_path):
    documents(spark, [(1, None), (2, "")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
