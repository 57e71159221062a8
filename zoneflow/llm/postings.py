"""Find the few duplicate hashes in a very large collection of postings.

Most shingles and anchors in a corpus are unique, and creating a Spark row for each would cost more than all
downstream processing. They are shuffled as packed arrays instead, and only duplicates are expanded into rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from zoneflow import scratch
from zoneflow.llm.batches import (
    sizes_to_offsets,
    configure_text_batching,
    run_start_mask,
)
from zoneflow.llm.frames import choose_group_count

POSTINGS_PER_BUCKET = 1_500_000

Postings = dict[str, np.ndarray]


def find_repeated_postings(
    df: DataFrame,
    extract: Callable[[pa.RecordBatch], Iterable[Postings]],
    fields: dict[str, type[np.generic]],
    n_postings: float,
) -> DataFrame:
    """Return a materialized DataFrame of the postings that have a duplicate ``key`` or are ``pinned``.

    ``extract`` yields arrays for ``key`` (an int64 hash), ``pinned`` and each entry in ``fields``. ``n_postings`` is
    the estimated total number of postings. To avoid skew from hot keys, a task that sees a duplicate key sends one
    flagged posting to the key's bucket and spreads the rest across all buckets.
    """
    configure_text_batching(df.sparkSession)
    n_buckets = choose_group_count(df, n_postings, POSTINGS_PER_BUCKET)
    output_fields = {"key": np.int64, "pinned": np.bool_, **fields}
    shuffle_fields = {**output_fields, "repeats": np.bool_}

    def pack_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_duplicate_keys = np.empty(0, np.int64)
        for postings in (
            extracted for batch in batches for extracted in extract(batch)
        ):
            keys = postings["key"]
            buckets = keys % n_buckets
            is_duplicate = _duplicate_mask(keys)
            duplicate_keys, first_indices = np.unique(
                keys[is_duplicate], return_index=True
            )
            salted_indices = np.delete(
                np.flatnonzero(is_duplicate),
                first_indices[~np.isin(duplicate_keys, previous_duplicate_keys)],
            )
            buckets[salted_indices] = (
                buckets[salted_indices] + salted_indices
            ) % n_buckets
            previous_duplicate_keys = duplicate_keys
            yield _packed(
                buckets, {**postings, "repeats": is_duplicate}, shuffle_fields
            )

    def filter_bucket(bucket: pa.Table) -> pa.Table:
        postings = {
            name: np.frombuffer(b"".join(bucket[name].to_pylist()), dtype)
            for name, dtype in shuffle_fields.items()
        }
        keep_mask = (
            postings["pinned"] | postings["repeats"] | _duplicate_mask(postings["key"])
        )
        return pa.table({name: postings[name][keep_mask] for name in output_fields})

    schema = from_arrow_schema(
        pa.schema(
            (name, pa.from_numpy_dtype(dtype)) for name, dtype in output_fields.items()
        )
    )
    packed = df.mapInArrow(
        pack_postings,
        ", ".join(["bucket long", *(f"{name} binary" for name in shuffle_fields)]),
    )
    # Bucket assignment depends on batch boundaries, so stage it to keep task retries from changing it.
    with scratch.staged(packed, "packed-postings") as packed:
        return scratch.materialize(
            packed.groupBy("bucket").applyInArrow(filter_bucket, schema), "postings"
        )


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    duplicates = sorted_keys[~run_start_mask(sorted_keys)]
    # A lookup table on the duplicates' low bits rules out most other keys far more cheaply than a binary search.
    bitmask = (1 << (32 * len(duplicates)).bit_length()) - 1
    lookup = np.zeros(bitmask + 1, bool)
    lookup[duplicates & bitmask] = True
    is_match = lookup[keys & bitmask]
    is_match[is_match] = (
        duplicates.take(np.searchsorted(duplicates, keys[is_match]), mode="clip")
        == keys[is_match]
    )
    return is_match


def _packed(
    buckets: np.ndarray, postings: Postings, fields: dict[str, type[np.generic]]
) -> pa.RecordBatch:
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_ids, sizes = np.unique(buckets, return_counts=True)
    columns = {"bucket": pa.array(bucket_ids)}
    for name, dtype in fields.items():
        values = postings[name].astype(dtype, copy=False)[order]
        offsets = (sizes_to_offsets(sizes) * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(bucket_ids), buffers)
    return pa.record_batch(columns)
