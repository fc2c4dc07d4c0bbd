"""A hierarchical index over fingerprints in Gray code order, for Hamming-distance joins.

The method follows Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search
Queries Over MapReduce" (2015). Neighbours in Gray order share many bits, so they are grouped under
nodes that store the shared bits once. A single comparison of two nodes can prune all their pairs.
"""

from collections.abc import Iterator

import numpy as np

_PAIRS_PER_BATCH = 2**16


def gray_ranks(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """An index with one binary tree per group of distinct fingerprints.

    Each node covers a range of its group in Gray order. ``mask`` marks the bits shared by the whole
    range, including those inherited from ancestors, and ``pattern`` holds their values. A node's
    children have indices ``child`` and ``child + 1``; ``child`` is -1 for a leaf.
    """

    def __init__(self, fingerprints: np.ndarray, group_sizes: np.ndarray):
        ranks = gray_ranks(fingerprints)
        order = np.lexsort([ranks, np.repeat(np.arange(len(group_sizes)), group_sizes)])
        codes, ranks = fingerprints[order], ranks[order]
        self._roots = np.arange(len(group_sizes))

        levels, sizes, num_nodes = [], group_sizes, 0
        while len(sizes):
            starts = np.cumsum(sizes) - sizes
            pattern = np.bitwise_and.reduceat(codes, starts)
            mask = pattern | ~np.bitwise_or.reduceat(codes, starts)
            is_internal = sizes > 1
            num_nodes += len(sizes)
            child = np.where(
                is_internal, num_nodes + 2 * (np.cumsum(is_internal) - 1), -1
            )
            levels.append((pattern, mask, child, sizes, order[starts]))

            # Split each range on the highest bit where its minimum and maximum ranks differ.
            min_rank = ranks[starts]
            max_rank = ranks[starts + sizes - 1]
            is_left = (ranks ^ np.repeat(min_rank, sizes)) < (
                ranks ^ np.repeat(max_rank, sizes)
            )
            left_sizes = np.add.reduceat(is_left.astype(np.int64), starts)
            in_next_level = np.repeat(is_internal, sizes)
            codes = codes[in_next_level]
            ranks = ranks[in_next_level]
            order = order[in_next_level]
            sizes = np.column_stack([left_sizes, sizes - left_sizes])[
                is_internal
            ].ravel()
        self.pattern, self.mask, self.child, self.size, self._member = map(
            np.concatenate, zip(*levels)
        )

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for same-group fingerprints within ``max_distance`` bits."""
        stack = [(self._roots, self._roots)]
        while stack:
            left, right = stack.pop()
            common_mask = self.mask[left] & self.mask[right]
            lower_bound = np.bitwise_count(
                (self.pattern[left] ^ self.pattern[right]) & common_mask
            )
            left = left[lower_bound <= max_distance]
            right = right[lower_bound <= max_distance]

            is_left_larger = self.size[left] >= self.size[right]
            larger = np.where(is_left_larger, left, right)
            smaller = np.where(is_left_larger, right, left)
            child = self.child[larger]
            is_self_pair = left == right
            is_match = (child < 0) & ~is_self_pair
            if is_match.any():
                yield self._member[larger[is_match]], self._member[smaller[is_match]]

            self_child = child[(child >= 0) & is_self_pair]
            is_cross = (child >= 0) & ~is_self_pair
            left = np.concatenate(
                [
                    self_child,
                    self_child + 1,
                    self_child,
                    child[is_cross],
                    child[is_cross] + 1,
                ]
            )
            right = np.concatenate(
                [
                    self_child,
                    self_child + 1,
                    self_child + 1,
                    smaller[is_cross],
                    smaller[is_cross],
                ]
            )
            for i in range(0, len(left), _PAIRS_PER_BATCH):
                stack.append(
                    (left[i : i + _PAIRS_PER_BATCH], right[i : i + _PAIRS_PER_BATCH])
                )

    def components(self, max_distance: int) -> np.ndarray:
        """Label each fingerprint with the lowest index in its connected component of close pairs."""
        labels = np.arange(self.size[self._roots].sum())
        for left, right in self.close_pairs(max_distance):
            while (needs_merge := labels[left] != labels[right]).any():
                left = labels[left[needs_merge]]
                right = labels[right[needs_merge]]
                np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(parent_labels := labels[labels], labels):
                    labels = parent_labels
        return labels
