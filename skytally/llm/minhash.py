"""b-bit MinHash (Li and König, 2010): signatures, band keys and similarity estimates.

LSH band keys are computed from the full minima. Signatures keep only the lowest bits of each minimum, packed into
64-bit words, so a comparison is an XOR and a popcount. The similarity estimate corrects for chance collisions
in those bits.
"""

import math
from dataclasses import dataclass

import numpy as np

from skytally.llm.arrays import sizes_to_offsets
from skytally.llm.words import mix64

_SAFETY_SIGMAS = 5


@dataclass(frozen=True)
class MinHash:
    """b-bit MinHash with LSH banding.

    With the defaults, the false negative rate (no shared band) is 1 in 130,000 at similarity 0.8 and
    1 in 700 million at 0.85.
    """

    bands: int = 64
    band_rows: int = 8
    bits: int = 2

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.size * self.bits % 64:
            raise ValueError(
                "Keep 1, 2, 4 or 8 bits of each minimum, and a multiple of 64 bits in all."
            )

    @property
    def size(self) -> int:
        return self.bands * self.band_rows

    def minima(self, hash_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set of 64-bit hashes, with its minimum under each permutation. Empty sets get equal rows."""
        sizes = np.array([len(hash_set) for hash_set in hash_sets])
        non_empty = np.flatnonzero(sizes)
        offsets = sizes_to_offsets(sizes)[non_empty]
        values = np.concatenate(hash_sets).astype(np.uint32)
        permuted = np.empty_like(values)
        minima = np.zeros((self.size, len(hash_sets)), np.uint32)
        coefficients = (
            mix64(np.arange(1, self.size + 1, dtype=np.uint64))
            .view(np.uint32)
            .reshape(-1, 2)
        )
        for row, (multiplier, increment) in zip(minima, coefficients):
            np.multiply(values, multiplier | np.uint32(1), out=permuted)
            permuted += increment
            row[non_empty] = np.minimum.reduceat(permuted, offsets)
        # A linear permutation leaves the low bits poorly mixed, so rehash each minimum with a bijective mixer.
        return mix64(minima.T | np.arange(self.size, dtype=np.uint64) << np.uint64(32))

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return a key for each band of each row. Keys differ across bands because minima are salted by position."""
        return (
            minima.reshape(len(minima), self.bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row of minima into 64-bit words."""
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        fields = (minima & np.uint64(2**self.bits - 1)).reshape(
            len(minima), -1, len(shifts)
        )
        return np.ascontiguousarray(np.bitwise_or.reduce(fields << shifts, axis=2))

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return an unbiased estimate of Jaccard similarity from signatures stored along the last axis."""
        diff_bits = left ^ right
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> np.uint64(2**step)
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        match_rate = (
            1 - np.bitwise_count(diff_bits & low_bit_mask).sum(axis=-1) / self.size
        )
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def lowest_estimate(self, similarity: float) -> float:
        """Return a lower bound that estimates for this true `similarity` fall below about once in a million."""
        collision_prob = 2.0**-self.bits
        match_rate = similarity + (1 - similarity) * collision_prob
        return similarity - _SAFETY_SIGMAS * math.sqrt(
            match_rate * (1 - match_rate) / self.size
        ) / (1 - collision_prob)
