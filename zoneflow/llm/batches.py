"""Vectorised helpers for processing Arrow batches of text within a Spark task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from zoneflow.session import ship_package

# Text processing uses many times the input size in memory, so batches are processed in slices of this size.
SLICE_BYTES = 2 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def configure_text_batching(spark: SparkSession) -> None:
    """Ship the package to the executors and reduce the Arrow batch size unless it is already configured.

    Spark's default is eight times as large, and an executor holds several copies of each batch off-heap.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def to_contiguous_array(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return an Arrow column as a single contiguous array."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each at most ``max_bytes`` plus the size of its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for text_slice in iter_run_slices(sizes_to_offsets(sizes)[:-1] // max_bytes):
        yield text_slice
        # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Return an iterator with one slice per run of consecutive equal values."""
    boundaries = [*np.flatnonzero(run_start_mask(values)).tolist(), len(values)]
    return map(slice, boundaries, boundaries[1:])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first value and each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty strings."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class DictionaryEncodedParts:
    """Dictionary-encoded words or lines from a batch of texts, excluding empty parts.

    ``codes`` holds each part's index into ``distinct``, in order; ``offsets`` marks the text boundaries in ``codes``.
    """

    def __init__(self, part_lists: pa.ListArray) -> None:
        parts = part_lists.flatten()
        encoded = parts.dictionary_encode()
        is_empty = pc.binary_length(parts).to_numpy() == 0
        offsets = sizes_to_offsets(
            pc.list_value_length(part_lists).fill_null(0).to_numpy()
        )
        self.distinct: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()[~is_empty]
        self.offsets: np.ndarray = offsets - np.searchsorted(
            np.flatnonzero(is_empty), offsets
        )
        self.counts: np.ndarray = np.diff(self.offsets)

    @classmethod
    def words(cls, texts: pa.Array) -> DictionaryEncodedParts:
        """Split texts on ASCII whitespace and encode the words."""
        return cls(pc.ascii_split_whitespace(texts))

    @classmethod
    def between(cls, texts: pa.Array, separator: str) -> DictionaryEncodedParts:
        """Split texts on ``separator`` and encode the parts."""
        return cls(pc.split_pattern(texts, separator))
