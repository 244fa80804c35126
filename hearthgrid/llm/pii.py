"""Detect and redact personal data (PII), along with terms that could disclose it.

Regular expressions match the identifiers, which are the protected entities. Redacting one is not
enough if it can be inferred from the surrounding words. Following Sánchez and Batet (2016), a term
`t` discloses an entity `c` if their pointwise mutual information reaches a fraction of the entity's
information content:

    log(p(c, t) / (p(c) p(t))) >= -log(p(c)) / strictness

Probabilities are relative document frequencies, and `p(c, t)` counts co-occurrence at any distance
within a document. A disclosing term is generalised to its prefix, or removed if the prefix also
discloses an entity. Only documents that contain an identifier are modified, and only built-in Spark
functions are used.

Every entity is scored. When a pair co-occurs in only one text, any rare word in that text would
qualify by chance, so `p(c | t)` is smoothed: the term's count is incremented for each word that
could be closer to the entity. Capitalised terms may be names, so they are never smoothed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.functions.binding import let
from hearthgrid.llm.frames import broadcast_if_small, text_or_empty
from hearthgrid.llm.spans import mask_spans, find_matches, replace_spans, with_slicer
from hearthgrid.operators.joins import join_aggregated
from hearthgrid.sources.scratch import materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
TERM_KIND = "term"
CAPITALISED_PATTERN = r"^[\p{Lu}\p{Lt}]"
# Typical word length, including the trailing space.
WORD_CHARACTERS = 6
REDACTION_PLACEHOLDER = "[REMOVED]"
SPANS_TYPE = (
    "array<struct<start int, rank int, kind string, end int, replacement string>>"
)


@dataclass(frozen=True)
class DisclosureRule:
    """Settings that determine when a term discloses an entity.

    At a `strictness` of 1, the term must never occur without the entity. Higher values also flag
    weaker associations.
    """

    strictness: float = 1.5
    stem_length: int = 3


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    octet_pattern = "^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    return F.forall(F.split(value, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index_from_right: Column) -> Column:
        product = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    addends = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), apply_luhn_weight
    )
    luhn_sum = F.aggregate(addends, F.lit(0), lambda acc, addend: acc + addend)
    return F.length(_extract_digits(value)).between(12, 19) & (luhn_sum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


class IdentifierRecogniser(NamedTuple):
    """The single-character prefilter, regex and match validator for one kind of identifier."""

    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]


# Lookbehinds and possessive quantifiers keep matching linear on long runs without changing results.
IDENTIFIER_RECOGNISERS = {
    "email": IdentifierRecogniser(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    "ip": IdentifierRecogniser(
        "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address
    ),
    "card": IdentifierRecogniser("[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": IdentifierRecogniser(r"\+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
}
PII_KINDS = (*IDENTIFIER_RECOGNISERS, TERM_KIND)


def _empty_spans() -> Column:
    return F.array().cast(SPANS_TYPE)


def _make_span(kind: str, match: Column, replacement: Column) -> Column:
    """Build a span struct that sorts by start, then by kind in `PII_KINDS` order."""
    return F.struct(
        match["start"].alias("start"),
        F.lit(PII_KINDS.index(kind)).alias("rank"),
        F.lit(kind).alias("kind"),
        match["end"].alias("end"),
        replacement.alias("replacement"),
    )


def find_identifier_spans(text: Column) -> Column:
    """Return the spans of all valid identifiers in a text. Spans of different kinds may overlap."""

    def find_spans(kind: str) -> Column:
        prefilter, pattern, is_valid = IDENTIFIER_RECOGNISERS[kind]
        valid_matches = F.filter(
            find_matches(text, pattern), lambda match: is_valid(match["value"])
        )
        spans = F.transform(
            valid_matches,
            lambda match: _make_span(kind, match, F.lit(f"[{kind.upper()}]")),
        )
        return F.when(text.rlike(prefilter), spans).otherwise(_empty_spans())

    return F.when(
        text.rlike("[0-9@]"), F.concat(*map(find_spans, IDENTIFIER_RECOGNISERS))
    ).otherwise(_empty_spans())


def _stem(term: Column, rule: DisclosureRule) -> Column:
    """Generalise a term to its prefix plus `*`, or return null if the term is too short."""
    stem = F.concat(F.substring(term, 1, rule.stem_length), F.lit("*"))
    return F.when(F.length(term) > rule.stem_length, stem)


def _extract_terms_and_stems(text: Column, rule: DisclosureRule) -> Column:
    """Return the distinct lowercase terms in a text, followed by their distinct stems."""

    def append_stems(terms: Column) -> Column:
        stems = F.array_distinct(F.transform(terms, lambda term: _stem(term, rule)))
        return F.concat(terms, F.array_compact(stems))

    return let(
        F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)),
        append_stems,
    )


def _mask_identifiers(text: Column) -> Column:
    """Replace identifiers with spaces so that their parts are not tokenised as terms."""
    return let(
        F.sort_array(find_identifier_spans(text)), lambda spans: mask_spans(text, spans)
    )


def _extract_mentions(text: Column) -> Column:
    """Return the `entity` hash, `start` and `end` of each identifier in a text."""

    def build_mentions(slice_text: Callable[[Column, Column], Column]) -> Column:
        def to_mention(span: Column) -> Column:
            value = slice_text(span["start"], span["end"])
            value = F.when(
                span["kind"].isin("card", "phone"), _extract_digits(value)
            ).otherwise(value)
            return F.struct(
                F.xxhash64(span["kind"], F.lower(value)).alias("entity"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        return F.transform(find_identifier_spans(text), to_mention)

    return with_slicer(text, build_mentions)


def _mentions_with_cohorts(pii_texts_df: DataFrame) -> DataFrame:
    """Return each mention with its entity's document frequency (`with_entity`) and `cohort`.

    Entities that occur in exactly the same texts have the same counts. They are scored together as
    one cohort, which avoids joining every address in a long list with every term.
    """
    mentions_df = pii_texts_df.select("digest", "copies", F.inline("mentions"))
    entities_df = (
        mentions_df.select("entity", "digest", "copies")
        .distinct()
        .groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            F.bit_xor(F.xxhash64("digest")).alias("cohort"),
        )
    )
    return join_aggregated(mentions_df, entities_df, "entity", "inner").drop("entity")


def _with_mention_distance(words_df: DataFrame, mentions_df: DataFrame) -> DataFrame:
    """Add the `gap` in characters between each word and the nearest mention of its cohort."""
    window = Window.partitionBy("digest", "cohort")
    is_mention = F.isnull("clue")
    preceding, following = (
        window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for order in (F.asc("start"), F.desc("start"))
    )
    gap = F.least(
        F.col("start") - F.max(F.when(is_mention, F.col("end"))).over(preceding),
        F.min(F.when(is_mention, F.col("start"))).over(following) - F.col("end"),
    )
    combined_df = words_df.unionByName(mentions_df, allowMissingColumns=True)
    return combined_df.withColumn("gap", gap).where(~is_mention)


def _find_disclosing_terms(
    texts_df: DataFrame, pii_texts_df: DataFrame, rule: DisclosureRule
) -> DataFrame:
    """Return the terms and stems (`clue`) that disclose an entity, per text `digest`."""
    information_content = F.log(texts_df.count() / F.col("with_entity"))
    term_doc_freq = F.col("with_clue")

    def is_disclosing(p_entity_given_term: Column) -> Column:
        pmi = F.log(p_entity_given_term) + information_content
        return (pmi >= information_content / rule.strictness) & (
            information_content > 0
        )

    mentions_df = materialize(_mentions_with_cohorts(pii_texts_df))
    doc_freqs_df = (
        texts_df.select(
            F.explode(
                _extract_terms_and_stems(_mask_identifiers(F.col("text")), rule)
            ).alias("clue")
        )
        .groupBy("clue")
        .agg(F.count("*").alias("with_clue"))
    )
    terms_df = pii_texts_df.select(
        "digest",
        F.explode(_extract_terms_and_stems(F.col("prose"), rule)).alias("clue"),
    )
    # A pair cannot occur in more documents than its entity, so this prunes no disclosing pairs.
    pairs_df = materialize(
        join_aggregated(terms_df, doc_freqs_df, "clue", "inner")
        .join(mentions_df.drop("start", "end").distinct(), "digest")
        .where(is_disclosing(F.col("with_entity") / term_doc_freq))
    )
    disclosing_pairs_df = (
        pairs_df.groupBy("cohort", "clue", "with_entity", "with_clue")
        .agg(F.sum("copies").alias("with_both"), F.count("*").alias("shared_texts"))
        .where(is_disclosing(F.col("with_both") / term_doc_freq))
    )
    candidates_df = materialize(
        join_aggregated(
            pairs_df.select("digest", "cohort", "clue"),
            disclosing_pairs_df,
            ["cohort", "clue"],
            "inner",
        )
    )
    # Stems only replace disclosing terms, so they are never treated as chance co-occurrences.
    needs_smoothing = (F.col("shared_texts") == 1) & ~F.col("clue").endswith("*")
    words_df = (
        pii_texts_df.select(
            "digest", F.inline(find_matches(F.col("prose"), TERM_PATTERN))
        )
        .withColumn("clue", F.lower("value"))
        .join(candidates_df.where(needs_smoothing), ["digest", "clue"])
    )
    n_closer_words = 2 * F.floor(F.col("gap") / WORD_CHARACTERS)
    smoothing = F.when(F.col("value").rlike(CAPITALISED_PATTERN), 0).otherwise(
        n_closer_words
    )
    smoothed_df = _with_mention_distance(words_df, mentions_df).where(
        is_disclosing(F.col("with_both") / (term_doc_freq + smoothing))
    )
    unsmoothed_df = candidates_df.where(~needs_smoothing)
    return (
        unsmoothed_df.select("digest", "clue")
        .union(smoothed_df.select("digest", "clue"))
        .distinct()
    )


def _find_term_spans(texts_df: DataFrame, rule: DisclosureRule) -> DataFrame:
    """Return the spans of all disclosing term occurrences as `terms`, per text `digest`."""
    pii_texts_df = materialize(
        texts_df.where(F.size(find_identifier_spans(F.col("text"))) > 0)
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), F.first("text").alias("text"))
        .withColumns(
            {
                "mentions": _extract_mentions(F.col("text")),
                "prose": _mask_identifiers(F.col("text")),
            }
        )
        .drop("text")
    )
    disclosing_terms_df = materialize(
        _find_disclosing_terms(texts_df, pii_texts_df, rule)
    )
    disclosing_stems_df = disclosing_terms_df.select(
        "digest",
        F.col("clue").alias("stem"),
        F.lit(REDACTION_PLACEHOLDER).alias("gone"),
    )
    replacements_df = (
        disclosing_terms_df.withColumn("stem", _stem(F.col("clue"), rule))
        .join(disclosing_stems_df, ["digest", "stem"], "left")
        .select(
            "digest",
            "clue",
            F.coalesce("gone", "stem", F.lit(REDACTION_PLACEHOLDER)).alias(
                "replacement"
            ),
        )
    )
    return (
        pii_texts_df.join(disclosing_terms_df.select("digest").distinct(), "digest")
        .select(
            "digest",
            F.explode(find_matches(F.col("prose"), TERM_PATTERN)).alias("found"),
        )
        .withColumn("clue", F.lower("found.value"))
        .join(replacements_df, ["digest", "clue"])
        .groupBy("digest")
        .agg(
            F.collect_list(
                _make_span(TERM_KIND, F.col("found"), F.col("replacement"))
            ).alias("terms")
        )
    )


def _with_spans(docs_df: DataFrame, rule: DisclosureRule) -> DataFrame:
    """Return each input `row`, nested in a struct to avoid name collisions, with sorted `spans`."""
    digest = F.unhex(F.sha2(text_or_empty(), 256))
    texts_df = docs_df.select(
        F.struct("*").alias("row"),
        text_or_empty().alias("text"),
        digest.alias("digest"),
    )
    term_spans_df = broadcast_if_small(
        materialize(_find_term_spans(texts_df, rule)), 80 * (F.size("terms") + 1)
    )
    spans = F.concat(
        find_identifier_spans(F.col("text")), F.coalesce("terms", _empty_spans())
    )
    return texts_df.join(term_spans_df, "digest", "left").select(
        "row", F.sort_array(spans).alias("spans")
    )


def find_personal_data(
    docs_df: DataFrame, rule: DisclosureRule = DisclosureRule()
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, with `kind`, `start`, `end` and `replacement`.

    Spans are sorted by start, then by kind in `PII_KINDS` order. Null or empty text has no spans.
    Duplicate rows get the same spans and count as one text. Texts are scanned in full. Empty input
    returns no rows.
    """
    return _with_spans(docs_df.select("doc_id", "text"), rule).select(
        "row.doc_id", "spans"
    )


def redact_personal_data(
    docs_df: DataFrame, rule: DisclosureRule = DisclosureRule()
) -> DataFrame:
    """Replace every span from `find_personal_data` in `text`, preserving all rows and columns.

    Rows without spans are unchanged, including those with null text. For redacted rows, `n_chars`
    is recomputed if the column exists.
    """
    redacted_df = _with_spans(docs_df, rule).withColumn(
        "text", replace_spans(F.col("row.text"), F.col("spans"))
    )
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    overrides = {"text": F.col("text"), "n_chars": n_chars}
    return redacted_df.select(
        [overrides.get(c, F.col("row")[c]).alias(c) for c in docs_df.columns]
    )
