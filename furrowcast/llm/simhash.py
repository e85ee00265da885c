"""SimHash (Charikar, 2002): similar sets of hashes produce similar fingerprints."""

from itertools import pairwise

import numpy as np

from furrowcast.llm.batches import expand_runs, counts_to_offsets

BITS = 64

_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the strict bitwise majority of consecutive groups of hashes with sizes `counts`."""
    fingerprints = np.zeros(len(counts), np.int64)
    if not len(hashes):
        return fingerprints
    # Count eight bit positions at once, one per byte of a word. Chunks of 255 prevent overflow.
    n_chunks = -(-counts // 255)
    group_idx, chunk_idx = expand_runs(n_chunks)
    chunk_starts = counts_to_offsets(counts)[group_idx] + 255 * chunk_idx
    nonempty = np.flatnonzero(counts)
    first_chunks = counts_to_offsets(n_chunks)[nonempty]
    for bit in range(8):
        chunk_sums = np.add.reduceat(
            (hashes >> bit) & _LOWEST_BIT_OF_EACH_BYTE, chunk_starts
        )
        totals = np.add.reduceat(
            chunk_sums.view(np.uint8).reshape(-1, 8), first_chunks, dtype=int
        )
        is_majority = 2 * totals > counts[nonempty, None]
        fingerprints[nonempty] |= (
            np.ascontiguousarray(is_majority).view(np.int64).ravel() << bit
        )
    return fingerprints


def segment_masks(n_segments: int) -> list[int]:
    """Return bitmasks that split a fingerprint into contiguous segments of nearly equal width."""
    boundaries = [BITS * i // n_segments for i in range(n_segments + 1)]
    return [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
