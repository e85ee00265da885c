"""Wu-Manber (1994) multi-pattern matching over sequences of word IDs."""

import numpy as np

from furrowcast.llm.batches import expand_runs

_BLOCK_WORDS = 3
_LANE_WORDS = 96
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Matcher with a shift table and suffix buckets for equal-length patterns (matrix rows)."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        n_patterns, self.length = patterns.shape
        self._block = min(_BLOCK_WORDS, self.length)
        self._table_bits = max(10, (4 * n_patterns).bit_length())

        # A window can safely shift until its last block aligns with the same block in a pattern.
        max_shift = self.length - self._block + 1
        self.shifts = np.full(
            1 << self._table_bits, max_shift, np.min_scalar_type(self.length)
        )
        words = patterns.ravel()
        ends = np.arange(1, n_patterns + 1) * self.length - 1
        for shift in reversed(range(max_shift)):
            self.shifts[self._block_hashes(words, ends - shift)] = shift

        suffix_hashes = self._block_hashes(words, ends)
        self._by_suffix = np.argsort(suffix_hashes).astype(np.int32)
        self._suffixes = suffix_hashes[self._by_suffix]

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match in `words`, including overlaps.

        The search is vectorized: the text is split into lanes, and each iteration advances every
        lane's window by its own shift.
        """
        ends = np.arange(self.length - 1, len(words), _LANE_WORDS)
        limits = np.minimum(ends + _LANE_WORDS, len(words))
        matches = [np.empty((2, 0), np.int64)]
        while len(ends):
            hashes = self._block_hashes(words, ends)
            shifts = self.shifts[hashes]
            matches.append(
                self._confirmed(words, ends[shifts == 0], hashes[shifts == 0])
            )
            ends = ends + np.maximum(shifts, 1)
            ends, limits = ends[ends < limits], limits[ends < limits]
        starts, pattern_ids = np.concatenate(matches, axis=1)
        return starts, pattern_ids

    def _confirmed(
        self, words: np.ndarray, ends: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Verify the candidate windows ending at `ends` against the patterns in their buckets."""
        left = np.searchsorted(self._suffixes, hashes, "left")
        window, offset = expand_runs(
            np.searchsorted(self._suffixes, hashes, "right") - left
        )
        starts = ends[window] - self.length + 1
        pattern_ids = self._by_suffix[left[window] + offset]
        for i in range(self.length):
            is_match = words[starts + i] == self.patterns[pattern_ids, i]
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return np.stack([starts, pattern_ids])

    def _block_hashes(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self._block):
            hashes = (hashes + words[ends - offset].astype(np.uint64)) * _MULTIPLIER
        return (hashes >> (64 - self._table_bits)).astype(np.int32)
