"""Column functions for text spans, given as zero-based, end-exclusive code point offsets.

Run time is roughly linear in the text length, regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthgrid.functions.binding import let

SCAN_CHUNK = 256
BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the prefix scan of an integer array under `combine`, including the initial zero.

    Appending to an array copies it, so the results are accumulated in chunks.
    """

    def last(array: Column) -> Column:
        return F.element_at(array, -1)

    def accumulate(acc: Column, value: Column) -> Column:
        return F.array_append(acc, combine(last(acc), value))

    def scan(array: Column) -> Column:
        def scan_chunk(chunks: Column, start: Column) -> Column:
            chunk = F.aggregate(
                F.slice(array, start, SCAN_CHUNK),
                F.array(last(last(chunks))),
                accumulate,
            )
            return F.array_append(chunks, F.slice(chunk, 2, SCAN_CHUNK))

        starts = F.sequence(
            F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(SCAN_CHUNK)
        )
        return F.flatten(
            F.aggregate(starts, F.lit([[0]]).cast("array<array<int>>"), scan_chunk)
        )

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the `value`, `start` and `end` of each non-overlapping regex match, left to right."""

    def locate_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        steps = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )

        def build_spans(ends: Column) -> Column:
            def build_span(value: Column, i: Column) -> Column:
                start = ends[i + 1] - F.length(value)
                return F.struct(
                    value.alias("value"), start.alias("start"), ends[i + 1].alias("end")
                )

            return F.transform(values, build_span)

        return let(
            cumulative_scan(steps, lambda total, step: total + step), build_spans
        )

    values = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        F.struct(values.alias("values"), F.split(text, pattern).alias("gaps")),
        locate_matches,
    )


def with_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call `body` with a function that slices the text by start and end offset.

    `substring` on a string rescans from the beginning on every call. Slicing fixed-width UTF-32
    bytes avoids this.
    """

    def bind(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            data = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BYTE_ORDER_MARK), data), "UTF-32")

        return body(slice_text)

    return let(F.encode(text, "UTF-32"), bind)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its `replacement`, merging overlaps. Spans must be sorted."""

    def rewrite(max_ends: Column) -> Column:
        def join_segments(slice_text: Callable[[Column, Column], Column]) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                replaced = F.concat(
                    slice_text(max_ends[i], span["start"]), span["replacement"]
                )
                return F.when(span["start"] >= max_ends[i], replaced)

            tail = slice_text(F.element_at(max_ends, -1), F.length(text))
            return F.concat_ws("", F.transform(spans, build_segment), tail)

        return with_slicer(text, join_segments)

    rewritten = let(cumulative_scan(spans["end"], F.greatest), rewrite)
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)


def mask_spans(text: Column, spans: Column) -> Column:
    """Overwrite each span with spaces, preserving character offsets. Spans must be sorted."""

    def rewrite(max_ends: Column) -> Column:
        def join_segments(slice_text: Callable[[Column, Column], Column]) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                start = F.greatest(span["start"], max_ends[i])
                spaces = F.repeat(F.lit(" "), max_ends[i + 1] - start)
                return F.concat(slice_text(max_ends[i], start), spaces)

            tail = slice_text(F.element_at(max_ends, -1), F.length(text))
            return F.concat_ws("", F.transform(spans, build_segment), tail)

        return with_slicer(text, join_segments)

    rewritten = let(cumulative_scan(spans["end"], F.greatest), rewrite)
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)
