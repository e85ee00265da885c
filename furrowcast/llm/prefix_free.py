"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting for a block of text.

A trigger is a byte window whose minimum rolling hash is at its first or last position. A phrase
runs from one trigger to the end of the next. No phrase suffix longer than a trigger is a prefix of
another, so text suffixes can be sorted by the dictionary rank of their phrase suffixes, with ties
broken by the rank of the parse suffixes that follow them.

Unlike triggers based on a hash modulus, these have a bounded gap: any string of `min_length`
bytes contains the entire trigger that closes its first phrase. Equal strings of that length
therefore share a closing trigger, and each trigger's phrases can be sorted independently.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from furrowcast.llm.batches import (
    dense_ranks,
    expand_runs,
    counts_to_offsets,
    representative_indices,
    rows_to_binary,
)

_HASH_BYTES = 4
_ROLLING_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Phrases(NamedTuple):
    """Phrase occurrences in a byte array.

    `start` is the offset of each phrase and `trigger` is the offset of its closing trigger. Each
    phrase covers `n_suffixes` consecutive suffixes from `start`, all at least `min_length` bytes.
    """

    start: np.ndarray
    trigger: np.ndarray
    n_suffixes: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Phrases":
        """Select occurrences by index array, boolean mask or slice."""
        return Phrases(*(values[indexer] for values in self))


class SuffixOrder(NamedTuple):
    """Suffixes in ascending order, each identified by a `phrase` index and an `offset` into it.

    `repeats` flags suffixes whose first `min_length` bytes match those of the previous suffix.
    """

    phrase: np.ndarray
    offset: np.ndarray
    repeats: np.ndarray


@dataclass(frozen=True)
class Parser:
    """Prefix-free parser for finding repeated substrings of at least `min_length` bytes."""

    min_length: int

    def __post_init__(self) -> None:
        if self.min_length < 12:
            raise ValueError(
                f"Repeats must have at least 12 bytes, got {self.min_length}"
            )

    @property
    def trigger_bytes(self) -> int:
        """The maximum trigger length that keeps every phrase within `min_length` bytes."""
        return (self.min_length + _HASH_BYTES) // 2

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> Phrases:
        """Split the texts delimited by `offsets` into phrases that never cross a text boundary."""
        triggers = self._triggers(data)
        doc = np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(triggers, offsets))
        )
        start = np.maximum(np.concatenate([[0], triggers])[:-1], offsets[doc])
        n_suffixes = (
            np.minimum(triggers, offsets[doc + 1] - self.min_length + 1) - start
        )
        return Phrases(start, triggers, n_suffixes).take(n_suffixes > 0)

    def context_bytes(self, phrases: Phrases) -> np.ndarray:
        """Return the byte count needed from each phrase's start to detect repeated suffixes."""
        return phrases.n_suffixes + self.min_length - 1

    def suffix_order(self, data: np.ndarray, phrases: Phrases) -> SuffixOrder:
        """Build the suffix array for the given phrases, exact up to `min_length` bytes.

        Phrases are deduplicated first, so the bytes of each distinct phrase are sorted only once.
        """
        prefix_len = phrases.trigger - phrases.start
        phrase_bytes = padded_rows(data, phrases.start, prefix_len + self.trigger_bytes)
        codes = rows_to_binary(phrase_bytes).dictionary_encode().indices.to_numpy()

        unique_idx = representative_indices(codes)
        entry_idx, entry_offset = expand_runs(prefix_len[unique_idx])
        starts = phrases.start[unique_idx][entry_idx] + entry_offset
        lengths = prefix_len[unique_idx][entry_idx] - entry_offset + self.trigger_bytes
        dictionary_ranks = dense_ranks(
            rows_to_binary(padded_rows(data, starts, lengths))
        )

        # Phrases are prefix-free, so phrase sequences sort in the same order as their raw bytes.
        context = padded_rows(
            data, phrases.trigger, self.context_bytes(phrases) - prefix_len
        )
        parse_ranks = dense_ranks(rows_to_binary(context))

        phrase, offset = expand_runs(phrases.n_suffixes)
        ranks = dictionary_ranks[
            counts_to_offsets(prefix_len[unique_idx])[codes[phrase]] + offset
        ]
        order = np.argsort(ranks * len(codes) + parse_ranks[phrase])
        phrase = phrase[order]
        offset = offset[order]
        ranks = ranks[order]

        tied = np.flatnonzero(ranks[1:] == ranks[:-1]) + 1
        mismatch = context[phrase[tied]] != context[phrase[tied - 1]]
        match_len = np.where(
            mismatch.any(axis=1), mismatch.argmax(axis=1), mismatch.shape[1]
        )
        repeats = np.zeros(len(order), bool)
        repeats[tied] = (
            prefix_len[phrase[tied]] - offset[tied] + match_len >= self.min_length
        )
        return SuffixOrder(phrase, offset, repeats)

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        if len(data) < self.min_length:
            return np.empty(0, np.int64)
        hashes = _sliding_word_view(data, np.uint32) * _ROLLING_MULTIPLIER
        hashes_per_window = self.trigger_bytes - _HASH_BYTES + 1
        window_min, width = hashes, 1
        while width < hashes_per_window:
            step = min(width, hashes_per_window - width)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            width = width + step
        first_hash = hashes[: len(window_min)]
        last_hash = hashes[hashes_per_window - 1 :]
        return np.flatnonzero((first_hash == window_min) | (last_hash == window_min))


def padded_rows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return slices of `data` as the rows of a zero-padded matrix."""
    width = int(lengths.max(initial=1))
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    masks = sliding_window_view(np.repeat(np.uint8([255, 0]), width), width)
    rows &= masks[width - lengths]
    return rows


def substring_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of the `length` bytes at each start offset. Requires `length` >= 8."""
    words = _sliding_word_view(data, np.uint64)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = (hashes ^ words[starts + offset]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def _sliding_word_view(data: np.ndarray, dtype: type) -> np.ndarray:
    count = max(0, len(data) - np.dtype(dtype).itemsize + 1)
    return np.ndarray(count, dtype, data, strides=1)
