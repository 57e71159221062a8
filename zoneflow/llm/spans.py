"""Operations on sorted arrays of text spans, using only Spark built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from zoneflow.functions.expressions import bind

# Appending to an array copies it, so long arrays are processed in chunks.
CHUNK_SIZE = 256


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array with ``combine``, starting from 0."""

    def scan(
        initial: Column, items: Column, merge: Callable[[Column, Column], Column]
    ) -> Column:
        def append_next(acc: Column, item: Column) -> Column:
            return F.array_append(acc, merge(F.element_at(acc, -1), item))

        return F.aggregate(items, F.array(initial), append_next)

    def scan_chunks(chunks: Column) -> Column:
        seeds = scan(
            F.lit(0), chunks, lambda acc, chunk: F.aggregate(chunk, acc, combine)
        )
        scanned = F.zip_with(
            chunks,
            seeds,
            lambda chunk, seed: F.slice(scan(seed, chunk, combine), 2, CHUNK_SIZE),
        )
        return F.flatten(F.array_compact(scanned))

    def split_into_chunks(items: Column) -> Column:
        chunk_starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(CHUNK_SIZE)
        )
        return F.transform(
            chunk_starts, lambda start: F.slice(items, start, CHUNK_SIZE)
        )

    return bind(bind(values, split_into_chunks), scan_chunks)


def replace_spans(
    data: Column, starts: Column, ends: Column, replacement: str = ""
) -> Column:
    """Replace spans of the binary column ``data`` with ``replacement``, merging overlapping and adjacent spans.

    Spans are byte offsets with exclusive ends and must be sorted by start.
    """

    def apply_replacements(inputs: Column) -> Column:
        gaps = F.zip_with(
            F.array_prepend(inputs.reached, 0),
            F.array_append(inputs.starts, F.octet_length(inputs.data)),
            lambda start, end: F.struct(
                start.alias("start"), (end - start).alias("size")
            ),
        )
        retained_gaps = F.filter(
            gaps,
            lambda gap, i: (gap.size > 0) | (i == 0) | (i == F.size(inputs.starts)),
        )
        segments = F.transform(
            retained_gaps,
            lambda gap: inputs.data.substr(gap.start + 1, gap.size).cast("string"),
        )
        return F.array_join(segments, replacement).cast("binary")

    max_ends = prefix_scan(ends, lambda acc, end: F.greatest(acc, end))
    return bind(
        F.struct(data.alias("data"), starts.alias("starts"), max_ends.alias("reached")),
        apply_replacements,
    )
