"""PII detection and redaction. All addresses, numbers and names here are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hearthgrid.llm import pii
from hearthgrid.llm.queries import personal_data_spans
from hearthgrid.llm.spans import replace_spans
from tests.llm.support import collect_by_id, documents, make_texts_df, prose


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(value)))
    )
    return 12 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_and_sanitise(spark, texts):
    spans_df = make_texts_df(spark, texts).withColumn(
        "spans", F.sort_array(pii.find_identifier_spans(F.col("text")))
    )
    rows = spans_df.select(
        "doc_id", "spans", replace_spans(F.col("text"), F.col("spans"))
    ).collect()
    return [
        ([(s.kind, s.start, s.end) for s in spans], text)
        for _, spans, text in sorted(rows)
    ]


def test_identifier_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        "a@b.co",
        "4111 1111 1111 1111",
        "10.0.0.255",
        "+1 (555) 010-0199",
        "007",
        "256",
    ]
    parts += [*"ab_@.+- (19\n😀é\ufeff"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3000)]
    actual = [spans for spans, _ in detect_and_sanitise(spark, texts)]
    assert actual == list(map(plain_spans, texts))


def test_replacement_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = ["\ufeff😀 a@b.co\ufeffé +4222222222222.", "1.2.3.4@b.co x", "1.2.3.256"]
    redacted = [text for _, text in detect_and_sanitise(spark, texts)]
    assert redacted == ["\ufeff😀 [EMAIL]\ufeffé [PHONE].", "[EMAIL] x", "1.2.3.256"]


def test_handles_long_runs_and_many_matches(spark):
    texts = [
        "é a@b.co" * 40_000,
        "1" * 300_000 + " @",
        "1 " * 200_000,
        "a@" + "b." * 100_000,
    ]
    many_emails, *digit_runs, long_domain = detect_and_sanitise(spark, texts)
    assert (
        many_emails[0][-1] == ("email", 319_994, 320_000)
        and many_emails[1] == "é [EMAIL]" * 40_000
    )
    assert [spans for spans, _ in digit_runs] == [[], []]
    assert long_domain[1] == "[EMAIL]."


@pytest.fixture(scope="module")
def corpus(spark):
    common_words = "write to the baker of the town at once"
    texts = [
        "Write to the Zorblat baker at kim@example.org, townhallkeeper.",
        f"The townhallkeeper KIM@example.org of zorblat. {prose(0, 200)} Zorblat!",
        "A quibbler wrote to lee@example.org once.",
        "A quibbler wrote to lee@example.org once.",
        "Nobody in Zorblat is named here.",
        None,
        "",
        *(f"{common_words} {prose(i, 30)}" for i in range(300)),
    ]
    extra_columns = {
        "n_chars": F.lit(-1).cast("long"),
        "spans": F.lit("x"),
        "row": F.lit(1),
        "a.b": F.lit(2),
    }
    return make_texts_df(spark, texts).withColumns(extra_columns), texts


def test_quasi_identifiers_are_generalised_or_removed(corpus):
    docs_df, texts = corpus
    redacted_df = pii.redact_personal_data(docs_df)
    rows = collect_by_id(redacted_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert rows[0].text == "Write to the [REMOVED] baker at [EMAIL], tow*."
    assert rows[1].text == f"The tow* [EMAIL] of [REMOVED]. {prose(0, 200)} [REMOVED]!"
    assert (
        rows[2].text == rows[3].text == "[REMOVED] [REMOVED] [REMOVED] to [EMAIL] once."
    )
    assert rows[0].n_chars == len(rows[0].text)
    assert [rows[i][1:3] for i in range(4, len(texts))] == [
        (text, -1) for text in texts[4:]
    ]


def test_lowest_strictness_flags_only_terms_that_always_cooccur_with_entity(corpus):
    spans = collect_by_id(
        pii.find_personal_data(corpus[0], pii.DisclosureRule(strictness=1))
    )[0].spans
    assert [span.replacement for span in spans] == ["[EMAIL]", "tow*"]


def sanitise_in_batch(spark, texts):
    background_texts = [f"Dear all, {prose(0, 400)} yours {i}" for i in range(300)]
    rows = collect_by_id(
        pii.redact_personal_data(make_texts_df(spark, [*texts, *background_texts]))
    )
    return [rows[i].text for i in range(len(texts))]


def test_term_is_counted_and_redacted_regardless_of_distance_from_entity(spark):
    body = prose(0, 400)
    expected_by_text = {
        "zorblat kim@example.org": "[REMOVED] [EMAIL]",
        "kim@example.org zorblat": "[EMAIL] [REMOVED]",
        f"Dear zorblat, {body} kim@example.org": f"Dear [REMOVED], {body} [EMAIL]",
        f"Dear quibbler, {body} 1.2.3.4@example.org": f"Dear [REMOVED], {body} [EMAIL]",
        f"😀 1.2.3.4@example.org {body} yours quibbler": f"😀 [EMAIL] {body} yours [REMOVED]",
    }
    assert sanitise_in_batch(spark, expected_by_text) == list(expected_by_text.values())


@pytest.mark.parametrize("copies", [1, 1000])
def test_name_is_redacted_when_address_occurs_in_one_distinct_text(spark, copies):
    body = prose(0, 400)
    rare_words = " ".join(f"rare{i}" for i in range(50))
    expected_by_text = {
        "Dear all, lee@example.org quibbler": "Dear all, [EMAIL] [REMOVED]",
        f"Dear Vexmoor, {rare_words} {body} 10.0.0.1": f"Dear [REMOVED], {rare_words} {body} [IP]",
    }
    redacted = sanitise_in_batch(
        spark, [*expected_by_text, *["Kim Zorblat, kim@example.org"] * copies]
    )
    assert redacted == [
        *expected_by_text.values(),
        *["[REMOVED] [REMOVED], [EMAIL]"] * copies,
    ]


def test_empty_input_returns_no_rows(spark):
    assert pii.redact_personal_data(documents(spark, [])).isEmpty()


def test_query_preserves_base_spans_and_finds_none_in_clean_documents(spark, folder):
    rows = collect_by_id(personal_data_spans(spark, folder))
    for doc in pq.read_table(f"{folder}/documents.parquet").to_pylist():
        base_spans, row = plain_spans(doc["text"]), rows[doc["doc_id"]]
        formatted_spans = ["{}:{}:{}".format(*span) for span in base_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert (
            re.findall(r"(?:email|ip|card|phone):\d+:\d+", row.spans) == formatted_spans
        )
        assert base_spans or not row.spans
