"""Vectorized exact Jaccard comparisons between the sets in a tile."""

from fractions import Fraction
from functools import cached_property

import numpy as np

from daybook.llm.batches import lengths_to_offsets, concat_ranges


def meets_threshold(
    count: np.ndarray, total: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return count * threshold.denominator >= total * threshold.numerator


class TileSets:
    """Non-empty sets, given as a flat array of `elements` and the per-set `sizes`."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray, threshold: Fraction):
        _, self._codes, self._counts = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        self._sizes = sizes
        self._starts = lengths_to_offsets(sizes)
        self._threshold = threshold
        self._is_held = np.zeros(len(self._counts), bool)

    def are_alike(self, idx: int, others: np.ndarray) -> np.ndarray:
        """Return a mask of the `others` whose exact similarity to set `idx` meets the threshold."""
        codes = self._codes[self._starts[idx] : self._starts[idx + 1]]
        sizes = self._sizes[others]
        self._is_held[codes] = True
        is_shared = self._is_held[
            self._codes[concat_ranges(self._starts[others], sizes)]
        ]
        self._is_held[codes] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return self._is_enough(overlap, len(codes) + sizes)

    @cached_property
    def candidates(self) -> np.ndarray:
        """Boolean matrix of candidate pairs, with no false negatives (see `prefix_filter`)."""
        n_sets = len(self._sizes)
        n_codes = len(self._counts)
        frequency_rank = np.argsort(np.argsort(self._counts, kind="stable"))
        set_ids = np.repeat(np.arange(n_sets), self._sizes)
        ranks = (
            np.sort(set_ids * n_codes + frequency_rank[self._codes]) - set_ids * n_codes
        )
        suffix_sizes = self._starts[set_ids + 1] - np.arange(len(set_ids))
        sizes = self._sizes[set_ids]
        is_shared = ranks >= np.count_nonzero(self._counts == 1)
        postings = np.flatnonzero(
            is_shared & meets_threshold(suffix_sizes, sizes, self._threshold)
        )
        postings = postings[np.argsort(ranks[postings], kind="stable")]

        matrix = np.zeros((n_sets, n_sets), bool)
        for members in np.split(
            postings, np.flatnonzero(np.diff(ranks[postings], prepend=-1))
        )[1:]:
            members = members[
                self._is_enough(
                    suffix_sizes[members], sizes[members] + sizes[members].min()
                )
            ]
            max_overlap = np.minimum.outer(suffix_sizes[members], suffix_sizes[members])
            is_candidate = self._is_enough(
                max_overlap, np.add.outer(sizes[members], sizes[members])
            )
            matrix[np.ix_(set_ids[members], set_ids[members])] |= is_candidate
        return matrix

    def _is_enough(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return meets_threshold(overlap, size_sum - overlap, self._threshold)
