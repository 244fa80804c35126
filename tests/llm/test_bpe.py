"""Tests for byte-pair encoding against the tokenizers library. Edge-case texts are synthetic."""

import hashlib
import json
import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearthgrid.llm.bpe import ID_TYPE, BytePairCodec, decode, encode
from hearthgrid.llm.queries import token_digests
from tests.compare import assert_rows
from tests.llm.support import documents, prose

WORD_ENDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "'s",
    "'LL",
    "ΟΔΟΣ",
    "e\u0301",
]
EDGE_CASE_FRAGMENTS += [
    "the",
    "ing",
    "  ",
    "\r\n",
    *" \n\t\x00\x1c\x85\xa0\xad\u2028İßÀ×½9.!a😀語",
]


@cache
def both(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    return BytePairCodec(path), Tokenizer.from_file(str(path))


def assert_matches_reference_tokenizer(name, texts):
    codec, reference = both(name)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = codec.encode(pa.array(texts))
    assert [
        np.frombuffer(buffer, ID_TYPE).tolist() for buffer in ids.to_pylist()
    ] == expected
    assert codec.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
@settings(deadline=None, max_examples=100)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_matches_reference_on_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
def test_matches_reference_on_long_fragments_and_all_latin_characters(name):
    long_fragments = ["a" * n for n in (31, 32, 33, 34, 20_001)] + [
        prose(1, 900).replace(" ", ""),
        "=-" * 500,
    ]
    assert_matches_reference_tokenizer(
        name, long_fragments + [f"a{chr(c)}b {chr(c)}1 .{chr(c)}" for c in range(0x250)]
    )


def test_splits_words_exactly_at_byte_pairs_absent_from_all_tokens():
    codec, _ = both(WORD_ENDS)
    assert codec.forced_cuts(np.frombuffer(b"the\x01\x02ing", np.uint8)).tolist() == [
        0,
        3,
        4,
        5,
        8,
    ]


def test_decode_skips_unknown_ids_and_replaces_incomplete_utf8():
    codec, reference = both(BYTE_LEVEL)
    ids = [reference.encode("😀").ids[0], 4_000_000, *reference.encode(" ok").ids]
    assert codec.decode(pa.array([np.array(ids, ID_TYPE).tobytes()])).to_pylist() == [
        "\ufffd ok"
    ]


def test_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(Path(os.environ["TOKENIZER_DIR"], BYTE_LEVEL).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="not supported"):
        BytePairCodec(tmp_path / "other.json")


def test_edge_case_rows_round_trip(spark):
    codec, _ = both(BYTE_LEVEL)
    rows = [
        (1, "Same  text\n"),
        (1, "Same  text\n"),
        (None, "語"),
        (2, ""),
        (3, prose(3, 200_000)),
    ]
    docs = documents(spark, [*rows, (4, None)]).withColumn("ids", F.lit(0))
    assert_rows(
        decode(encode(docs, codec), codec).select("doc_id", "text"), [*rows, (4, "")]
    )
    assert decode(encode(documents(spark, []), codec), codec).isEmpty()


def test_token_digests_query_matches_reference_tokenizer(spark, folder):
    _, reference = both(WORD_ENDS)
    docs = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    expected = []
    for doc_id, encoding in zip(
        docs["doc_id"], reference.encode_batch(docs["text"], add_special_tokens=False)
    ):
        values = (
            np.array(encoding.ids, ID_TYPE),
            reference.decode(encoding.ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(encoding),
                *(hashlib.sha256(value).hexdigest() for value in values),
            )
        )
    assert_rows(token_digests(spark, folder), expected)
