"""Document fingerprints using a homomorphic multiset hash (based on Bellare and Micciancio, 1997).

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of those vectors modulo 2**32. Paragraph
order is ignored, but duplicates count. A fingerprint can be updated incrementally as paragraphs are inserted or
deleted, and document fingerprints sum to the fingerprint of the corpus.

The vectors hold small zero-centred values, so their sum is also a random projection: similar documents have
similar fingerprints. The hash detects accidental changes but is not secure against crafted collisions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.expressions import ColumnOrName, column
from zoneflow.llm.batches import (
    DictionaryEncodedParts,
    configure_text_batching,
    iter_text_slices,
    run_start_mask,
)

N_LANES = 128
PARAGRAPH_BATCH_SIZE = 8192


def fingerprint(text: ColumnOrName, separator: str = "\n") -> Column:
    """Compute the fingerprint of a text as an array of ``N_LANES`` integers.

    Paragraphs are delimited by ``separator``, and empty ones are ignored. Null or empty text yields all zeros.
    """
    configure_text_batching(SparkSession.active())

    @F.arrow_udf("array<int>")
    def sum_paragraph_hashes(texts: pa.Array) -> pa.Array:
        sums = np.zeros((len(texts), N_LANES), np.int32)
        for text_slice in iter_text_slices(texts):
            _add_paragraphs(
                DictionaryEncodedParts.between(texts[text_slice], separator),
                sums[text_slice],
            )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * N_LANES, sums.ravel()
        )

    return sum_paragraph_hashes(column(text))


def add_fingerprints(base: ColumnOrName, delta: ColumnOrName) -> Column:
    """Return fingerprint ``base`` after inserting, at any position, the paragraphs with fingerprint ``delta``."""
    return F.zip_with(
        column(base), column(delta), lambda a, b: _wrap_to_int32(a.cast("long") + b)
    )


def subtract_fingerprints(base: ColumnOrName, delta: ColumnOrName) -> Column:
    """Return fingerprint ``base`` after deleting the paragraphs with fingerprint ``delta``."""
    return F.zip_with(
        column(base), column(delta), lambda a, b: _wrap_to_int32(a.cast("long") - b)
    )


def estimate_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate paragraph-level Jaccard similarity, between 0 and 1, from two fingerprints.

    Uses the Tanimoto coefficient. The error is usually below 0.1, and equal fingerprints score exactly 1.
    """

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    left, right = column(left), column(right)
    dot_product = F.greatest(
        sum_array(F.zip_with(left, right, lambda a, b: a.cast("double") * b)),
        F.lit(0.0),
    )
    squared_distance = sum_array(
        F.zip_with(
            left, right, lambda a, b: (a.cast("double") - b) * (a.cast("double") - b)
        )
    )
    return F.when(left == right, 1.0).otherwise(
        F.zeroifnull(1 / (1 + F.try_divide(squared_distance, dot_product)))
    )


def to_hex(lanes: ColumnOrName) -> Column:
    """Format a fingerprint as a hexadecimal string with eight digits per lane."""
    digits = F.transform(
        column(lanes),
        lambda lane: F.substring(F.hex(lane.cast("long") + (1 << 33)), 2, 8),
    )
    return F.lower(F.array_join(digits, ""))


def group_fingerprints(
    df: DataFrame, key: Sequence[str] = (), text_column: str = "text"
) -> DataFrame:
    """Compute one aggregate ``fingerprint`` per key, or for the whole table. Null keys form their own group.

    The result does not depend on row order or how paragraphs are split across rows. Duplicate rows each count.
    """
    key_columns = [column(name) for name in key]
    lanes = df.select(
        F.struct(*key_columns).alias("key"),
        F.posexplode(fingerprint(text_column)).alias("lane", "value"),
    )
    sums = lanes.groupBy("key", "lane").agg(
        _wrap_to_int32(F.sum("value")).alias("value")
    )
    ordered_values = F.sort_array(F.collect_list(F.struct("lane", "value")))["value"]
    return (
        sums.groupBy("key")
        .agg(ordered_values.alias("fingerprint"))
        .select("key.*", "fingerprint")
    )


def _wrap_to_int32(value: Column) -> Column:
    """Reduce a long modulo 2**32 to a signed 32-bit integer."""
    return F.shiftright(F.shiftleft(value, 32), 32).cast("int")


def _add_paragraphs(paragraphs: DictionaryEncodedParts, sums: np.ndarray) -> None:
    doc_indices = np.repeat(np.arange(len(sums)), paragraphs.counts)
    dictionary = paragraphs.distinct.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    for start in range(0, len(doc_indices), PARAGRAPH_BATCH_SIZE):
        chunk = slice(start, start + PARAGRAPH_BATCH_SIZE)
        digests = b"".join(
            [
                hashlib.shake_128(paragraph).digest(N_LANES)
                for paragraph in dictionary[paragraphs.codes[chunk]]
            ]
        )
        # Map -128 to 0 to keep the mean at zero. Otherwise the bias would make all long documents look similar.
        vectors = np.frombuffer(digests.replace(b"\x80", b"\x00"), np.int8).reshape(
            -1, N_LANES
        )
        doc_starts = np.flatnonzero(run_start_mask(doc_indices[chunk]))
        sums[doc_indices[chunk][doc_starts]] += np.add.reduceat(
            vectors, doc_starts, dtype=np.int32
        )
