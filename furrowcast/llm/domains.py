"""Text classifier that predicts a probability for each domain.

The model is a softmax regression on hashed features that indicate which words and word prefixes
occur in a text, and which occur more than once. An elastic-net penalty performs feature selection.
Tokenization lowercases A-Z and splits on ASCII whitespace.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, lit, xxhash64

from furrowcast.llm.batches import (
    byte_view,
    lists_by_owner,
    run_starts,
    split_words,
    text_udf,
)
from furrowcast.llm.frames import store, training_sample
from furrowcast.llm.softmax import RegressionSettings, fit_softmax, probabilities

MAX_TRAINING_ROWS = 10_000

_LOWER_CASE = bytes(range(256)).lower()
_HASH_BITS = 21
_PREFIX_BYTES = (4, 6)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class DomainClassifier:
    """Fitted model. `weights` has a column per domain, a row per feature and a final bias row."""

    domains: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word count and a row of domain probabilities for each text."""
        n_words, text_features = _extract_features(texts)
        return n_words, probabilities(text_features, self.features, self.weights)


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_training_rows: int = MAX_TRAINING_ROWS,
    regression: RegressionSettings = RegressionSettings(),
) -> DomainClassifier:
    """Train a classifier for `domains` from `docs` and a (doc_id, domain) table of `labels`.

    A domain can be a source, language, topic or grade. At most `max_training_rows` labels are
    sampled by hash. Labels with an unknown or null domain, or with no text, are ignored. A domain
    with no training examples gets probability 0. If there are no examples at all, the predicted
    distribution is uniform.
    """
    if not domains:
        raise ValueError("Name at least one domain")
    label = array_position(lit([*domains]), col("domain").cast("string")) - 1
    indexed = labels.select("doc_id", label.alias("label"))
    sampled = training_sample(
        indexed.filter("doc_id IS NOT NULL AND label >= 0"), max_training_rows
    )
    texts = docs.select("doc_id", "text").filter(col("text") != "")
    grouped = texts.join(broadcast(sampled), "doc_id").groupBy("doc_id", "label")
    # Deduplicate so that words from heavily duplicated texts don't appear predictive.
    deduplicated = (
        grouped.agg(F.min("text").alias("text")).select("label", "text").distinct()
    )
    examples = store(deduplicated, "domain-examples")

    encode = text_udf(lambda batch: _extract_features(batch)[1], "array<int>")
    key = xxhash64("label", "text").alias("key")
    encoded = store(
        examples.select(key, "label", encode("text").alias("has")), "domain-features"
    )
    return DomainClassifier(
        tuple(domains), *fit_softmax(encoded, len(domains), regression)
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
    """Return the word count and the distinct hashed word and prefix features for each text."""
    tokenized = split_words(texts, _LOWER_CASE)
    vocabulary = tokenized.values.dictionary_encode()
    words = vocabulary.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)
    data, offsets = byte_view(vocabulary.dictionary)
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, 8)), 8)
    prefixes = windows[offsets[:-1]].view("<u8").ravel()
    sizes = np.diff(offsets).astype(np.uint64)
    raw_features = [
        np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    ]
    raw_features += [
        prefixes << 64 - 8 * np.minimum(sizes, size) | size for size in _PREFIX_BYTES
    ]
    hashes = np.stack(raw_features, axis=1)
    for _ in range(2):
        hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER
    word_features = (hashes >> 64 - _HASH_BITS).view(np.int64)[
        vocabulary.indices.to_numpy()
    ]
    text_idx = tokenized.value_parent_indices().to_numpy()
    packed = np.sort((text_idx[:, None] << 32 | word_features << 1).ravel())
    # The lowest bit flags repeats, which distinguish a text's topic from an incidental mention.
    packed[1:] |= packed[1:] == packed[:-1]
    packed = packed[run_starts(packed)]
    features = lists_by_owner(
        packed >> 32, pa.array(packed.astype(np.int32)), len(texts)
    )
    return tokenized.value_lengths().to_numpy().astype(np.int64), features
