"""Column expressions for arrays and spans that scale to very long values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array, with a leading 0.

    ``aggregate`` copies its accumulator array at every step, so it runs on blocks of about sqrt(n)
    elements.
    """

    def cumulative_sums(items: Column) -> Column:
        initial = F.array(F.lit(0)).cast("array<int>")
        return F.aggregate(
            items, initial, lambda acc, x: F.array_append(acc, _last(acc) + x)
        )

    def compute_block_sums(values: Column) -> Column:
        block_size = F.sqrt(F.size(values)).cast("int") + 16
        block_starts = F.sequence(F.lit(1), F.size(values) + 1, block_size)
        return F.transform(
            block_starts,
            lambda start: cumulative_sums(F.slice(values, start, block_size)),
        )

    def merge_blocks(blocks: Column) -> Column:
        def add_offset(sums: Column, offset: Column) -> Column:
            return F.transform(
                F.slice(sums, 2, F.size(sums)), lambda total: total + offset
            )

        offsets = F.slice(
            cumulative_sums(F.transform(blocks, _last)), 1, F.size(blocks)
        )
        return F.array_prepend(F.flatten(F.zip_with(blocks, offsets, add_offset)), 0)

    return let(let(numbers, compute_block_sums), merge_blocks)


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span of code points, with ``end`` exclusive.

    ``substring`` scans a string from the beginning on every call, so this slices a fixed-width
    UTF-32 copy instead. A space is prepended to each slice before decoding so that a leading U+FEFF
    is not treated as a byte order mark.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substring(
            utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        padded = F.decode(
            F.concat(F.encode(F.lit(" "), "UTF-32"), span_bytes), "UTF-32"
        )
        return F.substr(padded, F.lit(2))

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: extract_span(utf32, s)),
    )


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _last(values: Column) -> Column:
    return F.element_at(values, -1)
