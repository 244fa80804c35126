"""Text quality filters based on word statistics and zstandard compression ratios.

Repetitive text compresses far better than prose, and encoded or random text far worse. The ratio of
prose itself decreases with length, so thresholds vary by length. They apply to both the whole text
and its fixed-size chunks, which catches texts whose repetitive and random parts average out.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions.binding import let
from hearthgrid.llm.batches import (
    dictionary_encode_words,
    to_byte_buffers,
    slice_batches,
    segment_sums,
)
from hearthgrid.llm.frames import text_or_empty, select_doc_text
from hearthgrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

COMPRESSION_LEVEL = 3
FRAME_HEADER_BYTES = 9
CHUNK_BYTES = 1024
MAX_OUTLIER_CHUNK_SHARE = 0.4

# Compression ratio (compressed / raw) of typical prose at 1, 2, 4, ... 131,072 or more bytes.
PROSE_COMPRESSION_RATIOS = (1.0,) * 6 + (
    0.93,
    0.75,
    0.64,
    0.57,
    0.51,
    0.46,
    0.43,
    0.41,
    0.39,
    0.38,
    0.37,
    0.36,
)
# Limits are (lower, upper) pairs, expressed as log(ratio / prose ratio).
WIDEST_LIMITS = np.log([0.55, 1.45])
NARROWEST_MARGINS = np.log([0.9, 1.22])
IQR_MULTIPLIER = 3.5
PRIOR_DOCUMENTS = 30
BINS_PER_UNIT = 200
# Duplicate texts inflate a few bins, so cap this many of the largest at the next largest count.
COPY_BINS = 5

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRICS_SCHEMA = (
    ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    + ", ratio double, chunks array<double>"
)


def _make_compression_ratio_fn() -> Callable[[bytes], float]:
    """Return a function that computes compressed size / raw size, excluding the frame header."""
    compress = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, write_content_size=False
    ).compress
    return lambda data: (
        (len(compress(data)) - FRAME_HEADER_BYTES) / len(data) if data else 1.0
    )


def _split_chunks(data: bytes) -> list[bytes]:
    """Split data into fixed-size chunks, or return an empty list if it fits in one chunk.

    The last chunk is aligned to the end of the data, so it may overlap the previous one.
    """
    last_start = len(data) - CHUNK_BYTES
    return [
        data[start : start + CHUNK_BYTES]
        for start in (*range(0, last_start, CHUNK_BYTES), last_start)
        if last_start > 0
    ]


def _count_duplicate_lines(data: bytes) -> int:
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(codes: np.ndarray, vocab_size: int) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    bigrams = codes[:-2] * vocab_size + codes[1:-1]
    if vocab_size**3 >= 1 << 63:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    trigrams = bigrams * vocab_size + codes[2:]
    order = trigrams.argsort()
    duplicates = np.flatnonzero(np.diff(trigrams[order]) == 0)
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[
        order[np.concatenate([duplicates, duplicates + 1]), None] + np.arange(3)
    ] = True
    return np.count_nonzero(is_repeated)


def _compute_slice_metrics(texts: pa.Array) -> pa.StructArray:
    vocabulary, codes, offsets = dictionary_encode_words(texts)
    codes, (data, byte_offsets) = codes.astype(np.int64), to_byte_buffers(texts)
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    compute_ratio = _make_compression_ratio_fn()
    columns = [
        np.diff(offsets),
        segment_sums(pc.utf8_length(vocabulary).to_numpy()[codes], offsets),
        np.diff(
            np.flatnonzero(np.isin(range(256), list(SYMBOLS))[data]).searchsorted(
                byte_offsets
            )
        ),
        [_count_duplicate_lines(text) for text in raw_texts],
        [
            _count_repeated_words(codes[start:stop], len(vocabulary))
            for start, stop in pairwise(offsets)
        ],
        [compute_ratio(text) for text in raw_texts],
        pa.array(
            [list(map(compute_ratio, _split_chunks(text))) for text in raw_texts],
            pa.list_(pa.float64()),
        ),
    ]
    return pa.StructArray.from_arrays(columns, [*COUNT_COLUMNS, "ratio", "chunks"])


def _compute_metrics(texts: pa.Array) -> pa.Array:
    batches = slice_batches([pa.record_batch({"text": texts})], "text")
    return pa.concat_arrays(
        [_compute_slice_metrics(batch["text"]) for batch in batches]
    )


def _compute_compression_ratios(texts: pa.Array) -> pa.Array:
    compute_ratio = _make_compression_ratio_fn()
    return pa.array(
        [compute_ratio(text.as_py()) for text in texts.cast(pa.large_binary())],
        pa.float64(),
    )


def _log2_length(n_bytes: Column) -> Column:
    return F.least(
        F.log2(F.greatest(n_bytes, F.lit(1))), F.lit(len(PROSE_COMPRESSION_RATIOS) - 1)
    )


def _interpolate_by_length(bucket_values: tuple[float, ...], n_bytes: Column) -> Column:
    """Interpolate between values defined at lengths of 1, 2, 4, ... bytes."""
    values = F.lit([*bucket_values, bucket_values[-1]])
    log_length = _log2_length(n_bytes)
    bucket = F.floor(log_length).cast("int")
    return values[bucket] + (log_length - bucket) * (
        values[bucket + 1] - values[bucket]
    )


@dataclass(frozen=True)
class Bands:
    """Lower and upper compression ratio limits for texts of 1, 2, 4, ... bytes."""

    lowest: tuple[float, ...]
    highest: tuple[float, ...]

    @classmethod
    def around_prose(cls, log_limits: np.ndarray = WIDEST_LIMITS) -> "Bands":
        """Build bands around the prose baseline from one pair of log limits, or one per length."""
        ratios = np.array(PROSE_COMPRESSION_RATIOS)[:, None] * np.exp(log_limits)
        return cls(*map(tuple, ratios.T.tolist()))


def _outlier_bounds(
    bins: np.ndarray, counts: np.ndarray, iqr_multiplier: float, prior: np.ndarray
) -> np.ndarray:
    """Compute bounds `iqr_multiplier` IQRs from a histogram's median, subject to minimum margins.

    The bounds are shrunk towards `prior`, more strongly when there are few documents.
    """
    if not len(counts):
        return prior
    counts = np.minimum(counts, np.sort(counts)[-COPY_BINS - 1 :][0])
    quartiles = np.quantile(
        bins, [0.25, 0.5, 0.75], weights=counts, method="inverted_cdf"
    )
    q1, median, q3 = quartiles / BINS_PER_UNIT
    margins = np.maximum(iqr_multiplier * (q3 - q1), np.abs(NARROWEST_MARGINS))
    fitted_bounds = np.clip(median + margins * [-1, 1], *WIDEST_LIMITS)
    return np.average(
        [fitted_bounds, prior], axis=0, weights=[counts.sum(), PRIOR_DOCUMENTS]
    )


def fit_bands(docs_df: DataFrame) -> Bands:
    """Fit bands to a corpus using a histogram of all its documents' compression ratios.

    Every band includes the typical corpus-wide range, so a large group of duplicates cannot cause
    other texts of the same length to be rejected. An empty corpus gets the widest limits.
    """
    text = text_or_empty()
    n_bytes = F.octet_length(text)
    ratio = F.arrow_udf(_compute_compression_ratios, "double")(text)
    bin_number = F.round(
        F.log(ratio / _interpolate_by_length(PROSE_COMPRESSION_RATIOS, n_bytes))
        * BINS_PER_UNIT
    )
    binned_df = docs_df.select(
        F.round(_log2_length(n_bytes)).alias("octave"), bin_number.alias("bin")
    )
    rows = binned_df.groupBy("octave", "bin").count().collect()
    length_buckets, bins, counts = np.array(rows, float).reshape(-1, 3).T
    typical_bounds = _outlier_bounds(bins, counts, 0, WIDEST_LIMITS)
    global_bounds = _outlier_bounds(bins, counts, IQR_MULTIPLIER, WIDEST_LIMITS)
    log_limits = []
    for in_bucket in (
        length_buckets == bucket for bucket in range(len(PROSE_COMPRESSION_RATIOS))
    ):
        lower, upper = _outlier_bounds(
            bins[in_bucket], counts[in_bucket], IQR_MULTIPLIER, global_bounds
        )
        log_limits.append(
            (min(lower, typical_bounds[0]), max(upper, typical_bounds[1]))
        )
    return Bands.around_prose(np.array(log_limits))


def _base_rejection_reason(metrics: Column) -> Column:
    exceeds_repeat_limit = (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
    )
    return F.when(metrics["n_words"] < MIN_WORDS, "short").when(
        exceeds_repeat_limit, "repeated_words"
    )


def _rejection_reason(metrics: Column, text: Column, bands: Bands) -> Column:
    """Return the first rule that a text fails, or null if it passes them all."""
    n_bytes = F.octet_length(text)
    chunk_ratios = metrics["chunks"]
    lower, upper = (
        _interpolate_by_length(limits, F.lit(CHUNK_BYTES))
        for limits in (bands.lowest, bands.highest)
    )
    n_outlier_chunks = F.size(
        F.filter(chunk_ratios, lambda ratio: ~ratio.between(lower, upper))
    )
    return (
        _base_rejection_reason(metrics)
        .when(
            metrics["ratio"] < _interpolate_by_length(bands.lowest, n_bytes),
            "repetitive",
        )
        .when(
            metrics["ratio"] > _interpolate_by_length(bands.highest, n_bytes),
            "incompressible",
        )
        .when(
            n_outlier_chunks > MAX_OUTLIER_CHUNK_SHARE * F.size(chunk_ratios),
            "odd_chunks",
        )
    )


def assess_quality(docs_df: DataFrame, bands: Bands) -> DataFrame:
    """Return each row's `doc_id`, word statistics, `base_failed`, `kept`, `reason` and `ratio`.

    Words are delimited by ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an
    earlier line, and `n_repeat_words` counts words in repeated trigrams. Null or empty text has no
    words and is rejected as short. Ratio limits are inclusive. Duplicate rows get the same result.
    Empty input returns no rows.
    """
    metrics = F.col("measures")
    reason = _rejection_reason(metrics, F.col("text"), bands)
    return (
        select_doc_text(docs_df)
        .withColumn("measures", F.arrow_udf(_compute_metrics, METRICS_SCHEMA)("text"))
        .select(
            "doc_id",
            *(metrics[name].alias(name) for name in COUNT_COLUMNS),
            _base_rejection_reason(metrics).isNotNull().alias("base_failed"),
            reason.isNull().alias("kept"),
            reason.alias("reason"),
            metrics["ratio"].alias("ratio"),
        )
    )


def filter_by_quality(docs_df: DataFrame, bands: Bands) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all their columns and without a shuffle."""
    text = text_or_empty()
    metrics_expr = F.arrow_udf(_compute_metrics, METRICS_SCHEMA)(text)
    return docs_df.where(
        let(
            metrics_expr, lambda metrics: _rejection_reason(metrics, text, bands)
        ).isNull()
    )
