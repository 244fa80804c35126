"""Detect licence notices with a trained paragraph classifier, using only built-in Spark functions.

A multinomial logistic regression on word unigrams and bigrams assigns each paragraph a probability
for each licence family and for `unknown`. The temperature and the `unknown` logit shift are
calibrated on held-out examples. Likely notices are then compared with every family's templates.
A paragraph is one line, or two adjacent lines if a sentence wraps. The model is small and constant,
so it is embedded in the query plan and a scan needs no join or shuffle.
"""

import json
import math
from dataclasses import dataclass, replace
from itertools import cycle

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid.functions.binding import let
from hearthgrid.llm.frames import text_or_empty
from hearthgrid.llm.notices import (
    CITATION_TEMPLATES,
    FAMILIES,
    HARD_NEGATIVES,
    OTHER_LICENCE_NAMES,
)
from hearthgrid.sources.scratch import materialize

UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *FAMILIES)
PARAGRAPH_BREAK = "\n"
UNTERMINATED_SENTENCE_PATTERN = r"[^.!?\s]\s*+\z"
PREDICTIONS_TYPE = "array<struct<family string, probability double, similarity double, confirmed boolean>>"

# The classifier is fitted on the notices and on at most this many paragraphs of the corpus.
SAMPLE_PARAGRAPHS = 1_000
SAMPLE_HASH_RANGE = 1 << 62
# Sampled paragraphs matching this pattern are discarded; the rest are labelled `unknown`.
LEGAL_KEYWORDS_PATTERN = r"(?i)licen|copyright|reserv|réserv|vorbehalt|permi|domain|commons|gpl|\bcc|propriet"
HOLDOUT_MODULUS = 4
REG_PARAM = 1e-4
TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
UNKNOWN_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)

MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.7
# A paragraph with this many n-grams can match a longer template even if it is only one line of it.
FRAGMENT_NGRAMS = 17


def _constant_literal(value: object, data_type: str) -> Column:
    """Embed a large constant as a single node in the query plan."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _split_paragraphs() -> Column:
    return F.split(text_or_empty(), PARAGRAPH_BREAK)


def ngrams(text: Column) -> Column:
    """Return the lowercased word unigrams and bigrams of a text."""

    def append_bigrams(words: Column) -> Column:
        first_words = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
        return F.concat(
            words,
            F.transform(
                first_words, lambda w, i: F.concat(w, F.lit(" "), words[i + 1])
            ),
        )

    normalised = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return let(
        F.regexp_extract_all(normalised, F.lit(r"[\p{L}\p{N}]++"), 0), append_bigrams
    )


def _filter_to_vocabulary(grams: Column, vocabulary: list[str]) -> Column:
    return F.array_distinct(F.filter(grams, lambda gram: gram.isin(vocabulary)))


def _softmax(logits: Column) -> Column:
    def normalise(exp_scores: Column) -> Column:
        total = F.aggregate(exp_scores, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            total,
            lambda denominator: F.transform(exp_scores, lambda x: x / denominator),
        )

    def exponentiate(scores: Column) -> Column:
        return let(
            F.array_max(scores),
            lambda max_score: F.transform(scores, lambda x: F.exp(x - max_score)),
        )

    return let(let(logits, exponentiate), normalise)


def _calibrated_probabilities(
    logits: Column, temperature: Column | float, unknown_shift: Column | float
) -> Column:
    def calibrate_logit(logit: Column, class_index: Column) -> Column:
        return logit / temperature + F.when(class_index == 0, unknown_shift).otherwise(
            0.0
        )

    return _softmax(F.transform(logits, calibrate_logit))


def _empty_predictions() -> Column:
    return F.array().cast(PREDICTIONS_TYPE)


def _confirmed_families(predictions: Column) -> Column:
    return F.filter(predictions, lambda prediction: prediction["confirmed"])["family"]


@dataclass(frozen=True)
class LicenceModel:
    """Classifier with class weights per n-gram (most frequent first) and templates per family."""

    vocabulary: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    templates: dict[str, list[list[str]]]
    temperature: float = 1.0
    unknown_shift: float = 0.0

    def logits(self, known_grams: Column) -> Column:
        """Compute the logit of each class from distinct, in-vocabulary n-grams."""
        vocabulary = _constant_literal(self.vocabulary, "array<string>")
        weights = _constant_literal(self.weights, "array<array<double>>")

        def add_weights(scores: Column, gram: Column) -> Column:
            gram_weights = F.element_at(
                weights, F.array_position(vocabulary, gram).cast("int")
            )
            return F.zip_with(
                scores, gram_weights, lambda score, weight: score + weight
            )

        return F.aggregate(
            known_grams,
            _constant_literal(self.intercepts, "array<double>"),
            add_weights,
        )

    def verdicts(self, probabilities: Column, grams: Column) -> Column:
        """Return predictions for the most likely family and any others confirmed by a template.

        Similarity is the fraction of the closest template's n-grams found in the notice. It must
        also meet the threshold after excluding the n-grams of higher-ranked confirmed families;
        otherwise CC BY-SA would also match CC BY.
        """
        templates = _constant_literal(
            self.templates, "map<string, array<array<string>>>"
        )
        template_size_cap = F.greatest(F.size(grams), F.lit(FRAGMENT_NGRAMS))

        def compute_coverage(template: Column) -> Column:
            overlap = F.size(F.array_intersect(grams, template))
            return overlap / F.greatest(
                F.least(F.size(template), template_size_cap), F.lit(1)
            )

        def evaluate_candidate(predictions: Column, candidate: Column) -> Column:
            confirmed_grams = F.flatten(
                F.flatten(
                    F.transform(
                        _confirmed_families(predictions), lambda f: templates[f]
                    )
                )
            )

            def score_template(template: Column) -> Column:
                return F.least(
                    compute_coverage(template),
                    compute_coverage(F.array_except(template, confirmed_grams)),
                )

            def append_prediction(similarity: Column) -> Column:
                is_confirmed = similarity >= MIN_SIMILARITY
                prediction = F.struct(
                    candidate["family"].alias("family"),
                    candidate["probability"].alias("probability"),
                    similarity.alias("similarity"),
                    is_confirmed.alias("confirmed"),
                )
                should_include = is_confirmed | (F.size(predictions) == 0)
                return F.when(
                    should_include, F.concat(predictions, F.array(prediction))
                ).otherwise(predictions)

            return let(
                F.array_max(
                    F.transform(templates[candidate["family"]], score_template)
                ),
                append_prediction,
            )

        candidates = F.transform(
            F.lit(list(FAMILIES)),
            lambda f, i: F.struct(
                f.alias("family"), probabilities[i + 1].alias("probability")
            ),
        )
        ranked_candidates = F.array_sort(
            candidates,
            lambda a, b: F.signum(b["probability"] - a["probability"]).cast("int"),
        )
        return F.aggregate(ranked_candidates, _empty_predictions(), evaluate_candidate)

    def classify(self, paragraph: Column) -> Column:
        """Return a paragraph's predictions (see `verdicts`), or an empty array if it is `unknown`."""

        def predict(grams: Column) -> Column:
            def apply_threshold(probabilities: Column) -> Column:
                is_notice = 1 - probabilities[0] >= MIN_PROBABILITY
                predictions = self.verdicts(probabilities, grams)
                return F.when(is_notice, predictions).otherwise(_empty_predictions())

            logits = self.logits(_filter_to_vocabulary(grams, self.vocabulary))
            return let(
                _calibrated_probabilities(logits, self.temperature, self.unknown_shift),
                apply_threshold,
            )

        return let(ngrams(paragraph), predict)


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.inline(_constant_literal(rows, f"array<struct<{schema}>>"))
    )


def _generate_notice_examples() -> list[tuple[str, str]]:
    """Build labelled examples from name citations and full, copyright-prefixed or partial passages."""
    examples = [
        (UNKNOWN, citation.format(name))
        for name in OTHER_LICENCE_NAMES
        for citation in CITATION_TEMPLATES
    ]
    examples += [(UNKNOWN, text) for text in HARD_NEGATIVES for _ in range(2)]
    for family, (names, passages) in FAMILIES.items():
        examples += [
            (family, citation.format(name))
            for name in names
            for citation in CITATION_TEMPLATES
        ]
        for passage in passages:
            words = passage.split()
            fragments = (
                " ".join(words[start : start + 11])
                for start in range(0, len(words) - 11, 4)
            )
            with_copyright = (
                f"{prefix} the authors. {passage}"
                for prefix in ("Copyright (c) 2019", "©")
            )
            examples += [
                (family, text) for text in (passage, *with_copyright, *fragments)
            ]
    return examples


def _sample_corpus(
    docs: DataFrame, vocabulary: list[str], sample_size: int
) -> list[list[str]]:
    """Return the in-vocabulary n-grams of one paragraph per sampled row.

    Samples the `sample_size` rows with the lowest hashes. A hash threshold limits the sort input to
    about twice that many rows.
    """
    sample_hash = F.pmod(F.xxhash64("doc_id", text_or_empty()), SAMPLE_HASH_RANGE)
    paragraph = let(
        _split_paragraphs(),
        lambda lines: lines[F.pmod(sample_hash, F.size(lines)).cast("int")],
    )
    sample = (
        docs.where(
            sample_hash < 2.0 * sample_size * SAMPLE_HASH_RANGE / max(docs.count(), 1)
        )
        .select(sample_hash.alias("draw"), paragraph.alias("paragraph"))
        .orderBy("draw")
        .limit(sample_size)
        .where(~F.col("paragraph").rlike(LEGAL_KEYWORDS_PATTERN))
        .select(_filter_to_vocabulary(ngrams(F.col("paragraph")), vocabulary))
    )
    return [known_grams for (known_grams,) in sample.collect()]


def _build_training_set(docs: DataFrame, sample_size: int) -> DataFrame:
    """Build examples (`label`, `known` n-grams, `held_out`) from notices, prose and both combined."""
    spark = docs.sparkSession
    rows = [
        {"label": CLASSES.index(family), "text": text}
        for family, text in _generate_notice_examples()
    ]
    notices = _create_literal_df(spark, rows, "label int, text string").select(
        "label", ngrams(F.col("text"))
    )
    notices = notices.collect()
    negatives = _sample_corpus(
        docs, sorted({gram for _, grams in notices for gram in grams}), sample_size
    )
    augmented = [
        (label, grams + context)
        for (label, grams), context in zip(notices, cycle(negatives))
    ]
    examples = [
        {
            "label": label,
            "known": sorted(set(grams)),
            "held_out": i % HOLDOUT_MODULUS == 1,
        }
        for group in (
            notices,
            augmented,
            [(0, grams) for grams in negatives],
            [(0, [])] * len(CITATION_TEMPLATES),
        )
        for i, (label, grams) in enumerate(group)
    ]
    return materialize(
        _create_literal_df(
            spark, examples, "label int, known array<string>, held_out boolean"
        )
    )


def _build_templates(spark: SparkSession) -> dict[str, list[list[str]]]:
    rows = [
        {"family": name, "texts": [*f.names, *f.passages]}
        for name, f in FAMILIES.items()
    ]
    grams = F.transform("texts", lambda text: F.array_distinct(ngrams(text)))
    return dict(
        _create_literal_df(spark, rows, "family string, texts array<string>")
        .select("family", grams)
        .collect()
    )


def _calibrate(model: LicenceModel, held_out: DataFrame) -> LicenceModel:
    """Grid-search the temperature and `unknown` logit shift to minimise held-out log loss."""
    probabilities = _calibrated_probabilities(
        F.col("logits"), F.col("temperature"), F.col("unknown_shift")
    )
    best = (
        held_out.select("label", model.logits(F.col("known")).alias("logits"))
        .withColumn("temperature", F.explode(F.lit(list(TEMPERATURES))))
        .withColumn("unknown_shift", F.explode(F.lit(list(UNKNOWN_SHIFTS))))
        .groupBy("temperature", "unknown_shift")
        .agg(F.avg(-F.log(probabilities[F.col("label")] + math.ulp(1.0))).alias("loss"))
        .orderBy("loss", "temperature", "unknown_shift")
        .first()
    )
    return replace(
        model, temperature=best["temperature"], unknown_shift=best["unknown_shift"]
    )


def fit_licence_model(
    docs: DataFrame, sample_size: int = SAMPLE_PARAGRAPHS
) -> LicenceModel:
    """Train on the known notices, using up to `sample_size` paragraphs of `docs` as negatives."""
    examples = _build_training_set(docs, sample_size)
    frequencies = (
        examples.select(F.explode("known").alias("gram")).groupBy("gram").count()
    )
    vocabulary = [
        row["gram"] for row in frequencies.orderBy(F.desc("count"), "gram").collect()
    ]
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "known", "features")
    estimator = LogisticRegression(
        family="multinomial", regParam=REG_PARAM, standardization=False, maxIter=60
    )
    lr_model = estimator.fit(
        vectorizer.transform(examples.where(~F.col("held_out")).coalesce(1))
    )
    model = LicenceModel(
        vocabulary,
        lr_model.coefficientMatrix.toArray().T.round(3).tolist(),
        lr_model.interceptVector.toArray().round(3).tolist(),
        _build_templates(docs.sparkSession),
    )
    return _calibrate(model, examples.where("held_out"))


def scan_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Return each row's `doc_id` and the licence `notices` detected in its text.

    Each notice has a `paragraph` (zero-based index of its first line), `family`, `probability`,
    `similarity` and a `confirmed` flag for a template match. A paragraph yields one notice per
    cited family. Each line is classified on its own, and also joined to the next if its sentence
    wraps. Null or empty texts have no notices, and duplicate rows are preserved.
    """

    def classify_lines(lines: Column) -> Column:
        def classify_line(line: Column, line_index: Column) -> Column:
            next_line = F.get(lines, line_index + 1)
            is_wrapped = F.isnotnull(next_line) & line.rlike(
                UNTERMINATED_SENTENCE_PATTERN
            )
            joined_predictions = F.when(
                is_wrapped, model.classify(F.concat_ws(" ", line, next_line))
            )
            return F.struct(
                model.classify(line).alias("alone"),
                joined_predictions.otherwise(_empty_predictions()).alias("joined"),
            )

        return F.transform(lines, classify_line)

    def extract_notices(line_results: Column) -> Column:
        def get_predictions(line_index: Column, field: str) -> Column:
            return F.coalesce(
                F.get(line_results, line_index)[field], _empty_predictions()
            )

        def is_confirmed(line_index: Column, field: str, prediction: Column) -> Column:
            return F.array_contains(
                _confirmed_families(get_predictions(line_index, field)),
                prediction["family"],
            )

        def get_wrapped_notices(line_index: Column) -> Column:
            """Return predictions that are confirmed only when the line is joined to the next."""

            def requires_both_lines(prediction: Column) -> Column:
                confirmed_alone = is_confirmed(
                    line_index, "alone", prediction
                ) | is_confirmed(line_index + 1, "alone", prediction)
                return prediction["confirmed"] & ~confirmed_alone

            return F.filter(get_predictions(line_index, "joined"), requires_both_lines)

        def is_superseded(line_index: Column, prediction: Column) -> Column:
            """Check whether a single-line prediction covers only part of a wrapped notice."""
            still_confirmed = prediction["confirmed"] & is_confirmed(
                line_index, "joined", prediction
            )
            return (F.size(get_wrapped_notices(line_index)) > 0) & ~still_confirmed

        def get_line_notices(line_result: Column, line_index: Column) -> Column:
            single_line_notices = F.filter(
                line_result["alone"],
                lambda p: ~is_superseded(line_index - 1, p)
                & ~is_superseded(line_index, p),
            )
            notices = F.concat(single_line_notices, get_wrapped_notices(line_index))
            return F.transform(
                notices, lambda notice: notice.withField("paragraph", line_index)
            )

        return F.flatten(F.transform(line_results, get_line_notices))

    return docs.select(
        "doc_id",
        let(let(_split_paragraphs(), classify_lines), extract_notices).alias("notices"),
    )
