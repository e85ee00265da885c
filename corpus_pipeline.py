"""Corpus pipeline that turns raw documents into token shards in training order.

Each stage takes a SparkSession, the previous stage's output, and the directory of the standard
tables. All stages except the last return the `documents` schema: extra columns are dropped,
missing columns other than `doc_id` and `text` are filled with null, and column names are matched
case-insensitively. Empty input produces empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from furrowcast.llm.decontamination import find_contamination
from furrowcast.llm.frames import store
from furrowcast.llm.mixing import mixing_rates, repeat_rows
from furrowcast.llm.near_duplicates import drop_near_duplicates
from furrowcast.llm.quality import apply_quality_rules
from furrowcast.llm.queries import (
    TARGET_WEIGHTS,
    train_domain_classifier,
    shard_documents,
)
from furrowcast.sources.tables import read_table, repartition_small_scan

DOCUMENT_COLUMNS = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "long",
}


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Rows are evaluated independently, so duplicates are either all kept or all dropped.
    """
    return _to_document_schema(
        apply_quality_rules(repartition_small_scan(docs)).filter("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping the row with the smallest id in each group.

    Identical rows count as duplicates, as do all null, empty and blank texts.
    """
    return drop_near_duplicates(_to_document_schema(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item. Null and empty texts are kept.

    Rows are evaluated independently, so duplicates are either all kept or all dropped.
    """
    flagged_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _to_document_schema(flagged_df.filter(~col("contaminated")))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target domain weights, dropping those with no words.

    Duplicate rows are counted separately and get the same number of copies. If the weights are
    infeasible (e.g. a language is missing), use the closest mix and warn about the deviation.
    """
    rates_df = mixing_rates(
        docs, train_domain_classifier(spark, sf_dir), TARGET_WEIGHTS
    )
    return _to_document_schema(repeat_rows(rates_df))


def write_training_order(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Write all rows with text to token shards and return the resulting sequences."""
    return shard_documents(docs)


STAGES = [
    ("quality_rules", keep_sound_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_targets),
    ("token_shards", write_training_order),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run STAGES on `documents`, materializing each intermediate result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, write_stage) = STAGES
    for name, stage in filter_stages:
        docs = store(stage(spark, docs, sf_dir), name)
    return write_stage(spark, docs, sf_dir)


def _to_document_schema(df: DataFrame) -> DataFrame:
    input_columns = {"doc_id", "text", *map(str.lower, df.columns)}
    return df.select(
        [
            (col(name) if name in input_columns else lit(None).cast(data_type)).alias(
                name
            )
            for name, data_type in DOCUMENT_COLUMNS.items()
        ]
    )
