"""Queries that run the corpus operators with production settings on the standard tables."""

import logging
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    when,
)

from furrowcast.llm.chat import rotate_perspectives
from furrowcast.llm.decontamination import find_contamination
from furrowcast.llm.domains import DomainClassifier, fit_domain_classifier
from furrowcast.llm.mixing import mixing_rates
from furrowcast.llm.near_duplicates import near_duplicate_groups
from furrowcast.llm.quality import apply_quality_rules
from furrowcast.llm.substring_dedup import remove_repeated_substrings
from furrowcast.llm.token_shards import read_sequences, write_token_shards
from furrowcast.llm.tokenizing import Tokenizer
from furrowcast.sources.scratch import scratch_path
from furrowcast.sources.tables import read_table, repartition_small_scan

log = logging.getLogger(__name__)

# Target token share per domain: clean text by language, excluding low-quality and toxic text.
TARGET_WEIGHTS = {
    "en": 0.55,
    "de": 0.15,
    "es": 0.15,
    "fr": 0.15,
    "low_quality": 0,
    "toxic": 0,
}
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and rule results per document. `base_failed` flags short or repetitive text."""
    n_words = col("n_words")
    base_failed = (n_words < 50) | (100 * col("n_repeat_words") > 50 * n_words)
    return apply_quality_rules(_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        "failed_rules",
    )


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count for TARGET_WEIGHTS."""
    classifier = train_domain_classifier(spark, data_dir)
    rates_df = mixing_rates(_documents(spark, data_dir), classifier, TARGET_WEIGHTS)
    return rates_df.select(
        "doc_id",
        "source",
        "domain",
        "posteriors",
        "n_tokens",
        "rate",
        "n_copies",
        "target_miss",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "hit_spans",
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one masked training example per speaker in each conversation."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID in its near-duplicate group."""
    hex_hash = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicate_groups(_documents(spark, data_dir)).withColumn(
        "fingerprint", hex_hash
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spans of 50+ bytes repeated from earlier documents and hash the remaining text."""
    n_removed = aggregate(
        "removed_spans",
        lit(0),
        lambda total, span: total + span["stop"] - span["start"],
    )
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.cast("long").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed_spans",
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and read back the training sequences."""
    return shard_documents(_documents(spark, data_dir))


def train_domain_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train a classifier for the TARGET_WEIGHTS domains on the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality", "toxic")
    domain = (
        when(col("toxic") == 1, "toxic")
        .when(col("quality") == 0, "low_quality")
        .when((col("toxic") == 0) & (col("quality") == 1), col("lang"))
    )
    labelled_df = labels.join(docs.select("doc_id", "lang"), "doc_id").withColumn(
        "domain", domain
    )
    return fit_domain_classifier(docs, labelled_df, [*TARGET_WEIGHTS])


def shard_documents(
    docs: DataFrame, output_dir: str | None = None, vocab_path: str | None = None
) -> DataFrame:
    """Write documents as token shards and return their sequences.

    `output_dir` defaults to a new directory under the shared checkpoint directory. `vocab_path`
    defaults to VOCABULARY_FILE in the directory set by the TOKENIZER_DIR environment variable.
    """
    if not vocab_path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a vocabulary, or set TOKENIZER_DIR to where {VOCABULARY_FILE} is"
        )
    path = vocab_path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    output_dir = output_dir or scratch_path(docs.sparkSession, "token-shards")
    manifest = write_token_shards(docs, Tokenizer.from_file(path), output_dir)
    log.info("Wrote %d sequences to %s", manifest.n_sequences, output_dir)
    return read_sequences(docs.sparkSession, output_dir)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))
