"""Task-local part of the Jaccard join: an R-tree over the count vectors of token sets.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The overlap of two
sets is at most the sum of their element-wise minima, and the upper corner of a bounding box gives an upper bound
on that sum for every vector it contains.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FAN_OUT = 8
MIN_GROUPS, MAX_GROUPS = 32, 1024


class BoundingBoxes(NamedTuple):
    """One level of the tree: the upper corner and the minimum and maximum set size of each box."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


class CountTree:
    """A packed R-tree over sets of hashes, given in order of size. Children of box ``i`` start at ``FAN_OUT * i``."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(tokens) for tokens in sets])
        # The overlap bound is tight when each bucket holds about one token per set.
        n_buckets = min(max(2 * len(sets[len(sets) // 2]), MIN_GROUPS), MAX_GROUPS)
        counts = [
            np.bincount(tokens % n_buckets, minlength=n_buckets) for tokens in sets
        ]
        self.points = np.array(counts, np.min_scalar_type(self.sizes[-1]))
        self.levels = [BoundingBoxes(self.points, self.sizes, self.sizes)]
        while len(self.levels[0].corners) > FAN_OUT:
            offsets = np.arange(0, len(self.levels[0].corners), FAN_OUT)
            reductions = zip(
                (np.maximum, np.minimum, np.maximum), self.levels[0], strict=True
            )
            self.levels.insert(
                0,
                BoundingBoxes(
                    *(ufunc.reduceat(values, offsets) for ufunc, values in reductions)
                ),
            )

    def search(
        self, query: int, threshold: Fraction, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` not pruned by the overlap bound for set ``query``, likeliest match first."""
        size = self.sizes[query]
        for height, level in zip(
            range(len(self.levels) - 1, -1, -1), self.levels, strict=True
        ):
            boxes, box_indices = np.unique(
                candidates // FAN_OUT**height, return_inverse=True
            )
            max_overlap = np.minimum(level.corners[boxes], self.points[query]).sum(
                axis=1, dtype=np.int64
            )
            max_overlap = np.minimum(max_overlap, level.largest[boxes])
            min_union = (
                size + np.maximum(level.smallest[boxes], max_overlap) - max_overlap
            )
            margins = (
                max_overlap * threshold.denominator - min_union * threshold.numerator
            )[box_indices]
            candidates = candidates[margins >= 0]
            margins = margins[margins >= 0]
        return candidates[np.argsort(-margins, kind="stable")]


def find_spanning_edges(
    sets: Sequence[np.ndarray], labels: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield label pairs that form a spanning forest of the similarity graph.

    ``sets`` must be non-empty sorted arrays, ordered by size. Sets with the same label are treated as connected,
    and connected sets are never compared, so a near-duplicate cluster needs about one verification per member.
    """
    tree, labels = CountTree(sets), labels.copy()
    for query in range(1, len(sets)):
        candidates = tree.search(
            query, threshold, np.flatnonzero(labels[:query] != labels[query])
        )
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if _is_similar(sets[query], sets[candidate], threshold):
                min_label, max_label = sorted((labels[query], labels[candidate]))
                yield max_label, min_label
                labels[labels == max_label] = min_label
                candidates = candidates[labels[candidates] != min_label]


def _is_similar(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> bool:
    overlap = np.count_nonzero(
        left.take(np.searchsorted(left, right), mode="clip") == right
    )
    return (
        overlap * threshold.denominator
        >= (len(left) + len(right) - overlap) * threshold.numerator
    )
