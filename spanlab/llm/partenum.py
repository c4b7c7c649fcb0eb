"""PartEnum signatures for sets under Jaccard similarity (Arasu, Ganti and Kaushik, 2006)."""

from fractions import Fraction
from itertools import combinations
from math import ceil, comb, floor

import numpy as np

from spanlab.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, ranges

# The low byte of a signature stores its size band index.
BAND_MASK = 0xFF
MIN_BAND_RATIO = Fraction(5, 4)
MAX_SET_SIZE = 2**31
# Multiplicative and additive headroom over the partition count needed for one shared signature.
SPARE_FACTOR, SPARE_PARTITIONS = 1.3, 6


class PartEnum:
    """Signature scheme in which sets with similarity >= ``threshold`` always share a signature.

    Set sizes are bucketed into bands wide enough that similar sets fall in the same or adjacent
    bands. Each set emits signatures for its own band and the one below, so a pair collides in the
    band of the smaller set, where their Hamming distance has a known upper bound.

    For each band, the feature domain is split into partitions, and each partition into ``n_parts``
    parts. A signature hashes the set's features in all but ``n_omitted`` parts of one partition.
    There are enough partitions that some contain at most ``n_omitted`` differences. In those
    partitions, the signature that omits the differing parts matches.
    """

    def __init__(self, threshold: float, n_parts: int = 3, n_omitted: int = 1):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, got {threshold}"
            )
        if not 0 <= n_omitted < n_parts:
            raise ValueError("a signature must cover at least one part")
        self.threshold = min_jaccard = Fraction(threshold).limit_denominator(10**6)
        self.n_parts, self.n_omitted = n_parts, n_omitted
        max_sizes = [1]
        while max_sizes[-1] < MAX_SET_SIZE:
            max_sizes.append(
                floor((max_sizes[-1] + 1) * max(1 / min_jaccard, MIN_BAND_RATIO))
            )
        max_distances = [
            floor(size * (1 - min_jaccard) / min_jaccard) for size in max_sizes
        ]
        partition_counts = [
            ceil(SPARE_FACTOR * (distance + 1) / (n_omitted + 1))
            + min(distance, SPARE_PARTITIONS)
            for distance in max_distances
        ]
        self.band_tops = np.array(max_sizes)
        self.n_partitions = np.array(partition_counts)
        self.min_shared = list(
            map(self._fewest_shared, partition_counts, max_distances)
        )

    def _fewest_shared(self, n_partitions: int, distance: int) -> int:
        """Return the minimum number of signatures shared at the given Hamming distance.

        The worst case is when the differences are spread evenly across the partitions.
        """

        def count_shared(n_diffs: int) -> int:
            slack = self.n_omitted - n_diffs
            return comb(self.n_parts - n_diffs, slack) if slack >= 0 else 0

        base, extra = divmod(distance, n_partitions)
        return extra * count_shared(base + 1) + (n_partitions - extra) * count_shared(
            base
        )

    def is_similar(self, overlap, total_size):
        """Check the threshold in exact integer arithmetic, given the overlap and summed sizes."""
        ratio = self.threshold
        return (
            overlap * (ratio.denominator + ratio.numerator)
            >= total_size * ratio.numerator
        )

    def sign(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return signatures and their set indices for sets of distinct 64-bit hashes."""
        sizes = np.diff(offsets)
        own_bands = np.searchsorted(self.band_tops, sizes)
        results = [
            self._sign_for(bands, features, sizes)
            for bands in (own_bands, own_bands - 1)
        ]
        signatures, set_indices = zip(*results)
        return np.concatenate(signatures), np.concatenate(set_indices)

    def _sign_for(
        self, bands: np.ndarray, features: np.ndarray, sizes: np.ndarray
    ) -> tuple:
        valid = (bands >= 0) & (sizes > 0)
        features = features[np.repeat(valid, sizes)]
        bands = bands[valid]
        sizes = sizes[valid]
        n_partitions = self.n_partitions[bands]
        part_offsets = lengths_to_offsets(n_partitions * self.n_parts)
        parts = (features >> 33).view(np.int64) * np.repeat(
            np.diff(part_offsets), sizes
        ) >> 31
        part_hashes = np.zeros(part_offsets[-1], np.uint64)
        np.add.at(
            part_hashes, parts + np.repeat(part_offsets[:-1], sizes), mix64(features)
        )

        subsets = list(combinations(range(self.n_parts), self.n_parts - self.n_omitted))
        part_hashes = part_hashes.reshape(-1, self.n_parts)
        salts = (ranges(1, n_partitions) * len(subsets)).view(np.uint64)
        band_bytes = np.repeat(bands, n_partitions).astype(np.uint64)
        signatures = [
            mix64(
                sum(part_hashes[:, part] for part in subset)
                + (salts + i) * GOLDEN_GAMMA
            )
            << 8
            | band_bytes
            for i, subset in enumerate(subsets)
        ]
        set_indices = np.repeat(np.flatnonzero(valid), n_partitions)
        return np.concatenate(signatures), np.tile(set_indices, len(subsets))
