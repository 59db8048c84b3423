"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Similar sets have similar sizes, so sets are compared within size bands, where the similarity threshold bounds
the Hamming distance between two sets. Each band hashes the feature domain into groups of three partitions,
and a set's features in any two partitions of a group form a signature. Two sets that differ in ``d`` features
within a group share 3, 1 or 0 of its signatures, which is at least ``2 - d`` and ``3 - 2 d``.
With enough groups, similar sets are therefore guaranteed to share a signature.
"""

from fractions import Fraction
from itertools import combinations

import numpy as np

from loanreach.llm.arrays import RaggedArray, mix64, sizes_to_offsets

PARTITIONS = 3
SUBSETS = np.array(list(combinations(range(PARTITIONS), PARTITIONS - 1)))

# Upper bound on the number of features in a text, given Spark's maximum string length.
_MAX_SIZE = 2**31


class PartEnum:
    """The signature scheme for one threshold. Band ``i`` covers set sizes up to ``limits[i]``."""

    def __init__(self, threshold: float):
        if not 0.5 <= threshold <= 1:
            raise ValueError(
                "Signatures are only selective for thresholds from 0.5 to 1"
            )
        self.shared, self.of = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        limits = [1]
        while limits[-1] < 2 * _MAX_SIZE:
            limits.append(
                max(self._largest_partner(limits[-1] + 1), limits[-1] * 11 // 10)
            )
        self.limits = np.array(limits)
        # Use a few more groups than required so that each set's most frequent signatures can be pruned.
        max_distances = self._max_difference(self.limits, self.limits)
        self.groups = (max_distances + max_distances // 10) // 2 + 2

    def similar(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return self.of * intersection >= self.shared * union

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.of // self.shared

    def _max_difference(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        return (
            (sizes + other_sizes) * (self.of - self.shared) // (self.of + self.shared)
        )

    def bands(self, sizes: np.ndarray) -> np.ndarray:
        """Return each size's even and odd band: its own, and the next if it could contain a similar set, else -1.

        Two similar sets are compared in the larger set's band. A set that can only match identical sets has no band.
        """
        max_match_sizes = self._largest_partner(sizes)
        bands = np.full((2, len(sizes)), -1)
        for band in np.searchsorted(self.limits, [sizes, max_match_sizes]):
            bands[band % 2, np.arange(len(sizes))] = band
        return np.where(max_match_sizes > sizes, bands, -1)

    def n_signatures(self, sizes: np.ndarray) -> np.ndarray:
        bands = self.bands(sizes)
        return len(SUBSETS) * (self.groups[bands] * (bands >= 0)).sum(axis=0)

    def spare_signatures(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many signatures can be pruned from each set's even and odd band.

        This is one less than the minimum number it shares with any similar set in that band. If every set drops that
        many from the front of the same global ordering, two similar sets both keep their last shared signature.
        """
        bands = self.bands(sizes)
        max_distance = self._max_difference(
            sizes, np.minimum(self.limits[bands], self._largest_partner(sizes))
        )
        return (
            np.maximum(
                2 * self.groups[bands] - max_distance,
                3 * self.groups[bands] - 2 * max_distance,
            )
            - 1
        )

    def signatures(self, sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(signatures, set_indices)`` for sets of hashes. A signature's lowest bit is its band's parity."""
        signatures, set_indices = [], []
        for parity, band in enumerate(self.bands(sets.sizes)):
            n_groups = self.groups[band] * (band >= 0)
            groups = RaggedArray(np.repeat(band, n_groups), sizes_to_offsets(n_groups))
            features = sets.where(sets.spread(band >= 0))
            partition = (features.values >> 32).view(np.int64) * features.spread(
                PARTITIONS * n_groups
            ) >> 32
            partition_sums = np.zeros(PARTITIONS * len(groups.values), np.uint64)
            np.add.at(
                partition_sums,
                features.spread(PARTITIONS * groups.offsets[:-1]) + partition,
                features.values,
            )
            subset_ids = ((groups.values << 32) + groups.positions())[:, None] * len(
                SUBSETS
            ) + np.arange(len(SUBSETS))
            hashes = mix64(
                partition_sums.reshape(-1, PARTITIONS)[:, SUBSETS].sum(axis=2)
                + mix64(subset_ids)
            )
            signatures.append(hashes.view(np.int64).ravel() & ~1 | parity)
            set_indices.append(np.repeat(groups.rows(), len(SUBSETS)))
        return np.concatenate(signatures), np.concatenate(set_indices)
