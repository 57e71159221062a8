"""A run-length Burrows-Wheeler transform (BWT) index of one text shard (Gagie, Navarro and Prezza, 2018).

The BWT of repetitive text has few runs. The index samples the suffix array only at the start and end of each run,
which is enough to compute the length of the longest repeated substring starting at every position.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from zoneflow.llm.batches import run_start_mask

# Bytes map to symbols starting at 2. Each piece ends with a separator, and the whole text with a terminator.
TERMINATOR, SEPARATOR, FIRST_BYTE = 0, 1, 2
SYMBOL_BITS = 9
COMPARISON_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class RunLengthIndex:
    """The symbol, length, and first and last suffix array values of each BWT run."""

    heads: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> RunLengthIndex:
        """Build the index. ``symbols`` must contain exactly one ``TERMINATOR``, at the end."""
        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        starts = np.flatnonzero(run_start_mask(bwt))
        ends = np.append(starts[1:], len(symbols))
        return cls(
            bwt[starts], ends - starts, suffix_array[starts], suffix_array[ends - 1]
        )

    def matching_statistics(self, symbols: np.ndarray) -> np.ndarray:
        """Return, for each position of the indexed text, the length of its longest match at any other position.

        The longest match is always with an adjacent suffix in the suffix array. Within a run, adjacent suffixes are
        preceded by the same symbol, so their longest common prefix (LCP) is that of the preceding positions minus
        one. Only samples at run boundaries are compared; a cumulative maximum propagates their match ends to all
        other positions.
        """
        left = self.last_suffixes[:-1]
        right = self.first_suffixes[1:]
        lcp = _common_prefix_lengths(symbols, left, right)
        match_ends = np.zeros(len(symbols), np.int64)
        match_ends[left] = left + lcp
        match_ends[right] = np.maximum(match_ends[right], right + lcp)
        return np.maximum.accumulate(match_ends) - np.arange(len(symbols))


def find_long_matches(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(piece, start, end)`` arrays for spans covered by repeated substrings of at least ``min_length`` bytes.

    ``data`` holds the concatenated pieces. Matches never cross a piece boundary.
    """
    symbols = np.append(
        np.insert(data.astype(np.int16) + FIRST_BYTE, offsets[1:], SEPARATOR),
        np.int16(TERMINATOR),
    )
    piece_starts = offsets + np.arange(len(offsets))
    remaining = np.repeat(piece_starts[1:] - 1, np.diff(piece_starts)) - np.arange(
        piece_starts[-1]
    )
    is_long = (
        np.minimum(
            RunLengthIndex.of(symbols).matching_statistics(symbols)[:-1], remaining
        )
        >= min_length
    )
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_long, prepend=False, append=False)).reshape(-1, 2).T
    )
    piece_ids = np.searchsorted(piece_starts, run_starts, side="right") - 1
    return (
        piece_ids,
        run_starts - piece_starts[piece_ids],
        run_ends - 1 + min_length - piece_starts[piece_ids],
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied in each round."""
    n = len(symbols)
    # Pack the leading symbols and the position into one integer, since sort is much faster than argsort.
    position_bits = n.bit_length()
    prefix_length = (63 - position_bits) // SYMBOL_BITS
    keys = np.zeros(n, np.int64)
    for shift in range(prefix_length):
        keys <<= SYMBOL_BITS
        keys[: max(n - shift, 0)] |= symbols[shift:]
    keys = np.sort(keys << position_bits | np.arange(n))
    tied_suffixes = keys & (1 << position_bits) - 1
    keys = keys >> position_bits
    slots = np.arange(n, dtype=np.int32)
    ranks = np.empty(n, np.int32)
    while len(tied_suffixes):
        is_group_start = run_start_mask(keys)
        ranks[tied_suffixes] = group_ranks = np.maximum.accumulate(
            slots * is_group_start
        )
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied_suffixes = tied_suffixes[still_tied]
        slots = slots[still_tied]
        keys = (
            group_ranks[still_tied].astype(np.int64) << 32
            | ranks[tied_suffixes + prefix_length]
        )
        order = np.argsort(keys, kind="stable")
        tied_suffixes = tied_suffixes[order]
        keys = keys[order]
        prefix_length = 2 * prefix_length
    suffix_array = np.empty(n, np.int64)
    suffix_array[ranks] = np.arange(n)
    return suffix_array


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of positions. The comparison window grows as fewer pairs remain active."""
    lengths, active = np.zeros(len(left), np.int64), np.arange(len(left))
    n_compared = 0
    while len(active):
        offsets = n_compared + np.arange(
            max(1, min(n_compared // 4, COMPARISON_BATCH_SIZE // len(active)))
        )
        lhs, rhs = (
            symbols.take(starts[active] + offsets[:, None], mode="clip")
            for starts in (left, right)
        )
        matched = (
            np.logical_and.accumulate(lhs == rhs) if len(offsets) > 1 else lhs == rhs
        )
        lengths[active] = n_compared + matched.sum(axis=0)
        active, n_compared = active[matched[-1]], n_compared + len(offsets)
    return lengths
