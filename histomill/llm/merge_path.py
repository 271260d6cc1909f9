"""Align two tokenisations of a byte string using merge-path partitioning (Odeh et al. 2012).

Merging the two sorted lists of end offsets traces a path through a grid, one step per offset.
Binary search finds where the path crosses any diagonal without running the merge. The path can
therefore be split into equal-length partitions, regardless of how tokens are distributed across
texts, and all partitions are merged in lockstep.
"""

from typing import NamedTuple

import numpy as np

PIECE_STEPS = 64

_END_SENTINEL = np.iinfo(np.int64).max


class Overlaps(NamedTuple):
    """The token indices and group ID of every overlapping pair of A and B tokens, in order.

    A group ends at each token boundary shared by both tokenisations.
    """

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray


def find_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, partition_size: int = PIECE_STEPS
) -> Overlaps:
    """Find overlapping tokens, given two increasing arrays of end offsets with equal last values."""
    diagonals = np.arange(0, len(a_ends) + len(b_ends), partition_size, dtype=np.int32)
    a = find_diagonal_crossings(a_ends, b_ends, diagonals)
    b = diagonals - a
    a_ends = np.append(a_ends, _END_SENTINEL)
    b_ends = np.append(b_ends, _END_SENTINEL - 1)

    shape = partition_size, len(diagonals)
    a_indices = np.empty(shape, np.int32)
    is_group_end = np.empty(shape, bool)
    # At a shared boundary A advances first, and the following B step is not an overlap.
    follows_group_end = (a > 0) & (a_ends[a - 1] == b_ends[b])
    for step in range(partition_size):
        a_end = a_ends.take(a)
        b_end = b_ends.take(b, mode="clip")
        a_indices[step], is_group_end[step], is_a_next = (
            a,
            a_end == b_end,
            a_end <= b_end,
        )
        a += is_a_next
        b += ~is_a_next
    is_overlap = ~np.vstack([follows_group_end, is_group_end[:-1]]) & (
        a_indices < len(a_ends) - 1
    )

    # Group IDs start at 0 in each partition. Offset them by the number of groups completed in
    # earlier partitions, so a group that spans any number of partitions gets a single ID.
    group_ids = is_group_end.cumsum(axis=0, dtype=np.int32)
    group_ids += group_ids[-1].cumsum(dtype=np.int32) - group_ids[-1]
    group_ids -= is_group_end
    steps = np.flatnonzero(is_overlap.T)
    a = a_indices.T.ravel()[steps]
    return Overlaps(a, steps - a, group_ids.T.ravel()[steps])


def find_diagonal_crossings(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal d, count how many of the first d merged offsets are from A. A wins ties."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        in_prefix = a_ends[mid] <= b_ends[diagonals[active] - mid - 1]
        low[active[in_prefix]] = mid[in_prefix] + 1
        high[active[~in_prefix]] = mid[~in_prefix]
    return low
