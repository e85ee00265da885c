"""Document fingerprinting with Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each k-mer is paired with its occurrence number so that repeats count. For each hash function, the
pairs with the smallest hashes are selected, and their k-mers are hashed as a tuple in text order.
Two texts match on an entry only if they share the selected k-mers in the same order. Unlike plain
MinHash, the fingerprint is therefore sensitive to reordered passages, and the fraction of matching
entries decreases as edit distance increases.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lower,
    lpad,
    size,
    struct,
    transform,
    zip_with,
)

from furrowcast.columns import DEFAULT_SEED
from furrowcast.learning.matrices import matrix_to_arrow
from furrowcast.llm.batches import text_udf
from furrowcast.llm.frames import text_or_empty, with_fields

# SplitMix64 generator constants.
_GAMMA = 0x9E3779B97F4A7C15
_MIXERS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_KMERS_PER_BATCH = 4096
_LOW_BITS = 0xFFFFFFFF


@dataclass(frozen=True)
class OrderMinHash:
    """Sketch with `n_hashes` entries, each hashing `tuple_size` k-mers of `kmer_chars` characters.

    A larger `tuple_size` is more sensitive to order and content. A size of 1 ignores order.
    """

    kmer_chars: int = 8
    tuple_size: int = 2
    n_hashes: int = 64
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if min(self.kmer_chars, self.tuple_size, self.n_hashes) < 1:
            raise ValueError(
                "The sizes of k-mers, tuples and fingerprints must be at least 1"
            )

    def of(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text as an integer array, treating null as empty."""
        return text_udf(self._fingerprints, "array<int>")(text_or_empty(text))

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        hash_ids = np.arange(1, self.n_hashes + 1, dtype=np.uint64)
        multipliers = _hash32(hash_ids * _GAMMA + self.seed % 2**64) | 1
        tuples = np.zeros((len(texts), self.n_hashes, self.tuple_size), np.uint64)
        for text_tuples, text in zip(tuples, texts.cast(pa.binary()).to_pylist()):
            kmers = self._kmers(text.decode(errors="replace"))
            selected = np.sort(
                _min_hash_indices(
                    _hash_kmer_occurrences(kmers), multipliers, self.tuple_size
                )
            )
            text_tuples[:, : selected.shape[1]] = kmers[selected]
        entries = np.zeros(tuples.shape[:2], np.uint64)
        for i in range(self.tuple_size):
            entries = (entries + tuples[:, :, i]) * _GAMMA
        return matrix_to_arrow(_hash32(entries + hash_ids).view(np.int32))

    def _kmers(self, text: str) -> np.ndarray:
        """Hash the k-mer starting at each character. Trailing k-mers are truncated."""
        codes = np.zeros(len(text) + self.kmer_chars, np.uint64)
        codes[: len(text)] = np.frombuffer(text.encode("utf-32-le"), np.uint32) + 1
        hashes = np.zeros(len(text), np.uint64)
        for offset in range(self.kmer_chars):
            hashes += codes[offset : offset + len(text)]
            hashes *= _GAMMA
        return _hash32(hashes)


def fingerprint_documents(
    docs: DataFrame, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a `fingerprint` column computed from each document's full text, without a shuffle.

    Identical texts have identical fingerprints, and null is treated as empty. A text with fewer
    than `tuple_size` k-mers uses all of them, and hash ties go to the earliest k-mer. A task needs
    about 50 bytes of memory per character of its longest text. Duplicate rows are preserved.
    """
    return with_fields(docs, struct(sketch.of("text").alias("fingerprint")))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction (0 to 1) of matching entries in two fingerprints from the same sketch."""
    matches = zip_with(left, right, lambda x, y: x == y)
    return size(array_remove(matches, False)) / size(left)


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a string with eight lowercase hex digits per entry."""

    def format_entry(entry: Column) -> Column:
        return lpad(F.hex(entry.cast("long").bitwiseAND(_LOW_BITS)), 8, "0")

    return lower(array_join(transform(fingerprint, format_entry), ""))


def _hash32(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in _MIXERS:
        values = values ^ values >> shift
        values *= multiplier
    return (values >> 32).astype(np.uint32)


def _hash_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Return an odd-valued hash of each (k-mer, number of previous occurrences) pair."""
    positions = np.arange(len(kmers), dtype=np.uint64)
    pairs = kmers.astype(np.uint64) << 32
    sorted_pairs = np.sort(pairs | positions)
    repeat_idx = np.flatnonzero(sorted_pairs[1:] ^ sorted_pairs[:-1] <= _LOW_BITS) + 1
    is_run_start = np.diff(repeat_idx, prepend=-1) > 1
    first_idx = np.maximum.accumulate(repeat_idx * is_run_start) - 1
    pairs[sorted_pairs[repeat_idx] & _LOW_BITS] |= (repeat_idx - first_idx).view(
        np.uint64
    )
    return _hash32(pairs) | 1


def _min_hash_indices(
    hashes: np.ndarray, multipliers: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the `count` hashes with the smallest 32-bit products per multiplier."""
    rows = np.arange(len(multipliers))
    candidates = [np.empty((len(rows), 0), np.uint64)]
    for start in range(0, len(hashes), _KMERS_PER_BATCH):
        products = multipliers[:, None] * hashes[start : start + _KMERS_PER_BATCH]
        for _ in range(min(count, products.shape[1])):
            min_idx = products.argmin(axis=1)
            min_values = products[rows, min_idx].astype(np.uint64)
            candidates.append(
                (min_values << 32 | (start + min_idx).view(np.uint64))[:, None]
            )
            products[rows, min_idx] = _LOW_BITS
    return np.sort(np.hstack(candidates))[:, :count] & _LOW_BITS
