"""Find and replace text spans in near-linear time per row, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 32


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array (e.g. running sum or max), doubling the stride on each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), x)
            ).otherwise(x),
        )

    def scan(array: Column) -> Column:
        passes = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(
            passes, array, lambda acc, n: scan_step(acc, F.pow(2, n).cast("int"))
        )

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches: `surface`, `start`, `end`, and the context `before` and `after`.

    Offsets are in code points. They are derived from the lengths of the matches and the gaps between them,
    because Spark has no function that returns the positions of all matches.
    """

    def build_matches(matched_texts: Column, gaps: Column) -> Column:
        offset_deltas = F.transform(
            matched_texts,
            lambda matched_text, i: F.length(gaps[i]) + F.length(matched_text),
        )
        return F.transform(
            prefix_scan(offset_deltas, lambda a, b: a + b),
            lambda end, i: F.struct(
                matched_texts[i].alias("surface"),
                (end - F.length(matched_texts[i])).alias("start"),
                end.alias("end"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_matches_or_null(matched_texts: Column) -> Column:
        return F.when(
            F.size(matched_texts) > 0,
            let(
                F.split(text, pattern, -1),
                lambda gaps: build_matches(matched_texts, gaps),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_or_null)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in `text` with `replacement(span)`. Overlapping spans merge and use the first replacement."""

    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        # UTF-32 is fixed-width, so slicing costs O(length), not O(offset). The BOM preserves a leading U+FEFF.
        slice_bytes = F.substring(utf32, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), slice_bytes), "UTF-32")

    def rebuild_text(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def render_gap_and_span(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span["start"] >= prev_end,
                F.concat(
                    slice_utf32(utf32, prev_end, span["start"]), replacement(span)
                ),
            )

        suffix = slice_utf32(utf32, F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_gap_and_span), ""), suffix
        )

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        utf32 = F.encode(text, "UTF-32")
        return let(
            max_ends,
            lambda max_ends: let(
                utf32, lambda utf32: rebuild_text(utf32, sorted_spans, max_ends)
            ),
        )

    sorted_spans = F.array_sort(
        spans,
        lambda a, b: F.when(a.start != b.start, a.start - b.start).otherwise(
            b.end - a.end
        ),
    )
    return F.when(F.size(spans) > 0, let(sorted_spans, replace_sorted_spans)).otherwise(
        text
    )
