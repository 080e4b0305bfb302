"""Sort selected suffixes of a byte array by comparing hashes instead of bytes.

Polynomial prefix hashes give the hash of any substring in constant time, so a binary search finds the longest common
prefix (LCP) of two suffixes and the next byte determines their order. Merge sort uses this comparison. The result is
verified against the raw bytes, and a hash collision triggers a retry with another base, so the order is always exact.
"""

import numpy as np

from skytally.llm.arrays import bisect

PRIME = 2**31 - 1
MAX_ATTEMPTS = 64
_SUM_BYTES = 2**16


class HashedSuffixes:
    """Hash-based suffix comparator.

    Suffix i is ``data[starts[i]:starts[i] + lengths[i]]``. Methods take arrays of suffix indices.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int,
        prime: int,
    ) -> None:
        self.data = np.append(data, np.uint8(0))
        self.starts = starts
        self.lengths = lengths
        self.prime = prime
        self.powers = _modular_powers(base, len(data) + 1, prime)
        # prefixes[i] is the sum of data[j] * base ** j over j < i, computed in blocks to avoid overflow.
        self.prefixes = np.zeros(len(data) + 1, np.int32)
        for start in range(0, len(data), _SUM_BYTES):
            stop = min(start + _SUM_BYTES, len(data))
            sums = (
                np.cumsum(
                    self.data[start:stop] * self.powers[start:stop].astype(np.int64)
                )
                + self.prefixes[start]
            )
            self.prefixes[start + 1 : stop + 1] = _modulo(sums, prime)

    def common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, assuming no hash collisions."""
        left_starts = self.starts[left]
        right_starts = self.starts[right]
        left_prefix = self.prefixes[left_starts].astype(np.int64)
        right_prefix = self.prefixes[right_starts].astype(np.int64)
        left_scale = self.powers[right_starts]
        right_scale = self.powers[left_starts]

        def hashes_match(pairs: np.ndarray | slice, length: np.ndarray) -> np.ndarray:
            left_hash = (
                self.prefixes[left_starts[pairs] + length] - left_prefix[pairs]
            ) * left_scale[pairs]
            right_hash = (
                self.prefixes[right_starts[pairs] + length] - right_prefix[pairs]
            ) * right_scale[pairs]
            return _modulo(left_hash - right_hash, self.prime) == 0

        high = np.minimum(self.lengths[left], self.lengths[right])
        low = np.where(hashes_match(slice(None), high), high, 0)
        return bisect(low, high, lambda pairs, length: hashes_match(pairs, length + 1))

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare each pair: negative if the left suffix sorts first, zero if they are equal, otherwise positive."""
        lcp = self.common_lengths(left, right)
        return self.byte_at(left, lcp) - self.byte_at(right, lcp)

    def byte_at(self, suffixes: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Return the byte at `offset` in each suffix, or -1 if the offset is past its end."""
        return np.where(
            offset < self.lengths[suffixes],
            self.data[self.starts[suffixes] + offset].astype(np.int16),
            -1,
        )

    def verify(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that every pair is in sorted order and has an LCP length of exactly `lcp`."""
        next_left = self.byte_at(left, lcp)
        next_right = self.byte_at(right, lcp)
        if not np.all((next_left < next_right) | (next_left < 0)):
            return False
        raw = self.data.tobytes()
        expected_matches = zip(
            self.starts[left].tolist(), self.starts[right].tolist(), lcp.tolist()
        )
        return all(
            raw[i : i + length] == raw[j : j + length]
            for i, j, length in expected_matches
        )


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_bounds: np.ndarray,
    prime: int = PRIME,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array for each group of consecutive suffixes.

    Each LCP value is relative to the previous entry, and is 0 for the first entry of a group.
    """
    sizes = np.diff(group_bounds)
    group_starts = np.repeat(group_bounds[:-1], sizes)
    group_sizes = np.repeat(sizes, sizes)
    non_first_idx = np.flatnonzero(np.arange(len(starts)) > group_starts)
    for base in np.random.default_rng(0).integers(2, prime - 1, MAX_ATTEMPTS).tolist():
        suffixes = HashedSuffixes(data, starts, lengths, base, prime)
        order = _mergesort(suffixes, group_starts, group_sizes)
        lcp = np.zeros(len(order), np.int64)
        lcp[non_first_idx] = suffixes.common_lengths(
            order[non_first_idx - 1], order[non_first_idx]
        )
        if suffixes.verify(
            order[non_first_idx - 1], order[non_first_idx], lcp[non_first_idx]
        ):
            return order, lcp
    raise RuntimeError(
        f"Hashes modulo {prime} collided with each of {MAX_ATTEMPTS} bases."
    )


def _mergesort(
    suffixes: HashedSuffixes, group_starts: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Run a bottom-up merge sort, vectorized across all groups."""
    order = np.arange(len(group_starts))
    width = 1
    while width < group_sizes.max(initial=0):
        order = _merge_runs(suffixes, order, group_starts, group_sizes, width)
        width *= 2
    return order


def _merge_runs(
    suffixes: HashedSuffixes,
    order: np.ndarray,
    group_starts: np.ndarray,
    group_sizes: np.ndarray,
    width: int,
) -> np.ndarray:
    """Merge pairs of sorted runs of length `width`. An entry's merged position is the sum of its ranks in both runs."""
    positions = np.arange(len(order))
    runs = (positions - group_starts) // width
    merge_idx = np.flatnonzero((runs ^ 1) * width < group_sizes)
    entries = order[merge_idx]
    in_right_run = runs[merge_idx] & 1
    low = group_starts[merge_idx] + (runs[merge_idx] ^ 1) * width
    high = np.minimum(low + width, group_starts[merge_idx] + group_sizes[merge_idx])

    def precedes_entry(entry_idx: np.ndarray, mid: np.ndarray) -> np.ndarray:
        # Break ties in favor of the left run to keep the sort stable.
        return (
            suffixes.compare(order[mid], entries[entry_idx]) < in_right_run[entry_idx]
        )

    positions[merge_idx] += (
        bisect(low, high, precedes_entry) - low - in_right_run * width
    )
    return order[np.argsort(positions)]


def _modular_powers(base: int, count: int, prime: int) -> np.ndarray:
    powers = np.ones(count, np.int32)
    filled = 1
    while filled < count:
        step = min(filled, count - filled, _SUM_BYTES)
        powers[filled : filled + step] = _modulo(
            powers[:step].astype(np.int64) * pow(base, filled, prime), prime
        )
        filled += step
    return powers


def _modulo(values: np.ndarray, prime: int) -> np.ndarray:
    """Compute ``values % prime`` via floor division, which is several times faster in NumPy for a constant divisor."""
    return values - values // prime * prime
