"""Position-independent anchors for matching identical text spans (winnowing; Schleimer et al., 2003).

A *window* is a fixed-length byte span. Its *anchor* is the minimum hash of the k-grams it contains,
so identical windows have the same anchor, and adjacent windows usually share one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from zoneflow.llm.batches import ranges

MIN_ANCHOR_BYTES = 8
# Windows per chunk, small enough for the hashes to fit in the CPU cache.
WINDOWS_AT_ONCE = 1 << 15

# 64-bit golden ratio constant: an odd hash multiplier that mixes low bits into the high bits.
_STIR = 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor. ``recurs`` flags runs that may contain duplicate windows."""

    anchors: np.ndarray
    recurs: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_anchor_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    window_bytes: int,
    anchor_bytes: int,
    segment_size: int,
) -> AnchorRuns:
    """Group the windows of concatenated texts into runs, split at multiples of ``segment_size`` within each text."""
    change_positions, anchors, has_repeat = _find_anchor_changes(
        data, window_bytes, anchor_bytes
    )
    n_windows = np.maximum(np.diff(offsets) - window_bytes + 1, 0)
    n_segments = -(-n_windows // segment_size)
    segment_starts = np.repeat(offsets[:-1], n_segments) + segment_size * ranges(
        np.zeros_like(n_segments), n_segments
    )
    boundaries = np.sort(
        np.concatenate([change_positions, segment_starts, offsets[:-1] + n_windows])
    )
    text_indices = np.searchsorted(offsets[:-1], boundaries[:-1], side="right") - 1
    starts = boundaries[:-1] - offsets[text_indices]
    ends = boundaries[1:] - offsets[text_indices]
    is_run = (starts < ends) & (starts < n_windows[text_indices])
    change_indices = (
        np.searchsorted(change_positions, boundaries[:-1][is_run], side="right") - 1
    )
    return AnchorRuns(
        anchors[change_indices],
        has_repeat[change_indices],
        text_indices[is_run],
        starts[is_run],
        ends[is_run],
    )


def _find_anchor_changes(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor change positions, the new anchors, and whether each repeats before the next change."""
    empty = np.empty(0, np.int64)
    change_positions = [empty]
    anchors = [empty]
    repeat_positions = [empty]
    for chunk_start in range(0, len(data) - window_bytes + 1, WINDOWS_AT_ONCE):
        hashes = _hash_substrings(
            data[chunk_start : chunk_start + WINDOWS_AT_ONCE + window_bytes],
            anchor_bytes,
        )
        min_hashes = _sliding_minimum(hashes, window_bytes - anchor_bytes + 1)
        is_unchanged = min_hashes[1:] == min_hashes[:-1]
        changes = np.flatnonzero(np.concatenate([[chunk_start == 0], ~is_unchanged]))
        # If the anchor is unchanged after its k-gram slides out, the window contains another copy of that k-gram.
        repeats = np.flatnonzero(
            is_unchanged & (hashes[: len(is_unchanged)] == min_hashes[:-1])
        )
        change_positions.append(chunk_start + changes)
        anchors.append(min_hashes[changes])
        repeat_positions.append(
            chunk_start
            + repeats[
                np.unique(
                    np.searchsorted(changes, repeats, side="right"), return_index=True
                )[1]
            ]
        )
    change_positions = np.concatenate(change_positions)
    has_repeat = np.zeros(len(change_positions), bool)
    has_repeat[
        np.searchsorted(
            change_positions, np.concatenate(repeat_positions), side="right"
        )
        - 1
    ] = True
    return change_positions, np.concatenate(anchors), has_repeat


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes, starting from 8-byte hashes and repeatedly doubling the span."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1) * np.uint64(_STIR)
    hashes ^= hashes >> np.uint64(29)
    span = MIN_ANCHOR_BYTES
    while step := min(span, length - span):
        combined_hashes = hashes[:-step] * np.uint64(pow(_STIR, span + 1, 1 << 64))
        combined_hashes += hashes[step:]
        hashes, span = combined_hashes, span + step
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while step := min(span, window_size - span):
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
