"""Column functions for arrays of spans: structs with a zero-based `start` and an exclusive `end`.

A long text may have a span every few characters, so all functions are subquadratic in the number of spans.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from goalmart.functions.columns import record

SPANS_TYPE = "array<struct<start: int, end: int>>"


def empty_spans(data_type: str = SPANS_TYPE) -> Column:
    return F.array().cast(data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element re-evaluation inside array functions."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of integers in O(log n) passes. 0 must be the identity of `combine`."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int")),
            initial,
            scan_step,
        )

    return let(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as code point spans with the matched `value`."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.when(
            F.size(matches) > 0, prefix_scan(strides, lambda x, acc: x + acc)
        ).otherwise(F.array())
        return F.zip_with(
            matches,
            ends,
            lambda match, end: record(
                start=end - F.length(match), end=end, value=match
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def trim_overlaps(sorted_spans: Column) -> Column:
    """Trim each span's overlap with earlier spans, dropping any span left empty."""

    def trim(spans: Column) -> Column:
        def clip_starts(max_ends: Column) -> Column:
            return F.transform(
                spans,
                lambda span, i: span.withField(
                    "start", F.greatest(span.start, F.get(max_ends, i - 1))
                ),
            )

        return F.filter(
            let(prefix_scan(spans.end, F.greatest), clip_starts),
            lambda span: span.start < span.end,
        )

    return let(sorted_spans, trim)


def merge_spans(spans: Column, gauge: Column | None = None) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    If given, `gauge` holds the same spans in a coarser unit, such as words, and is used to determine adjacency.
    """

    def merge(bounds: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return F.coalesce(
                F.get(bounds.starts, i) > F.get(bounds.ends, i - 1), F.lit(True)
            )

        starts = F.filter(F.sort_array(spans.start), lambda _, i: is_boundary(i))
        ends = F.filter(F.sort_array(spans.end), lambda _, i: is_boundary(i + 1))
        return F.zip_with(starts, ends, lambda start, end: record(start=start, end=end))

    gauge = spans if gauge is None else gauge
    return let(
        record(starts=F.sort_array(gauge.start), ends=F.sort_array(gauge.end)), merge
    )


def covered_length(disjoint_spans: Column) -> Column:
    return F.aggregate(
        disjoint_spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )


def _gaps(data: Column, disjoint_spans: Column, unit_bytes: int) -> Column:
    """Return the bytes before, between and after the spans, whose offsets are in units of `unit_bytes` bytes."""

    def extract_gaps(buffer: Column, spans: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans.end)
        ends = F.concat(
            spans.start, F.array((F.length(buffer) / unit_bytes).cast("int"))
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(
                buffer, start * unit_bytes + 1, (end - start) * unit_bytes
            ),
        )

    return let(
        data,
        lambda buffer: let(disjoint_spans, lambda spans: extract_gaps(buffer, spans)),
    )


def remove_byte_spans(text: Column, disjoint_spans: Column) -> Column:
    """Return the text's UTF-8 bytes with the given byte spans removed."""
    return F.array_join(
        _gaps(text.cast("binary"), disjoint_spans, 1).cast("array<string>"), ""
    ).cast("binary")


def replace_spans(
    text: Column, disjoint_spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each code point span in the text with `replacement(span)`."""
    # UTF-32 allows random access by code point, whereas UTF-8 needs a scan from the start. The decoder strips a
    # leading byte-order mark (BOM), so prepend one to each segment to keep its content intact.
    bom = F.lit(BOM_UTF32_BE)

    def replace(spans: Column) -> Column:
        encoded_gaps = _gaps(F.encode(text, "UTF-32"), spans, 4)
        gaps = F.transform(
            encoded_gaps, lambda gap: F.decode(F.concat(bom, gap), "UTF-32")
        )
        segments = F.zip_with(
            gaps,
            F.transform(spans, replacement),
            lambda gap, value: F.concat_ws("", gap, value),
        )
        return F.when(F.size(spans) > 0, F.array_join(segments, "")).otherwise(text)

    return let(disjoint_spans, replace)
