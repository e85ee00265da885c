"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, lit, struct, transform

from furrowcast.columns import DEFAULT_SEED
from furrowcast.functions.draws import uniform
from furrowcast.functions.expressions import evaluate_once, quoted
from furrowcast.sources.scratch import scratch_path

MAX_ID = 2**63 - 1
MAX_BROADCAST_ROWS = 200_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when a write finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet in the shared checkpoint directory and read it back.

    The result survives executor loss, and its shuffle files are freed for the next step.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    with shuffles_released(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small. Expects a narrow, materialized DataFrame."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def training_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample at most `size` distinct rows by a hash of their values.

    Rows are prefiltered to about twice the sample size, because a limit alone would send `size`
    rows from every partition to a single task.
    """
    distinct_df = store(df.distinct(), "labelled-rows")
    sample_key = uniform(
        DEFAULT_SEED, "training sample", df.columns, 0, distinct_df.count()
    )
    return (
        distinct_df.filter(sample_key < 2 * size + 100).orderBy(sample_key).limit(size)
    )


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with the empty string."""
    return coalesce(text, lit(""))


def document_key(docs: DataFrame) -> Column:
    """Build a struct key that sorts by document id, with a text hash to disambiguate shared ids."""
    doc_id = coalesce(docs["doc_id"].cast("long"), lit(MAX_ID))
    return struct(
        doc_id.alias("doc"), F.hash(text_or_empty(docs["text"])).alias("variant")
    )


def join_by_document(docs: DataFrame, keyed_df: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialized table that has the `document_key` fields as columns.

    The merge hint stops Spark from broadcasting the table based on its file size: the table grows
    with the corpus, and its arrays are many times larger in memory than on disk.
    """
    key = document_key(docs)
    join_condition = [
        key["doc"] == keyed_df["doc"],
        key["variant"] == keyed_df["variant"],
    ]
    return docs.join(keyed_df.hint("merge"), join_condition, how)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def named_struct(**fields: Column) -> Column:
    """Build a struct column from the given named fields."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def unused_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_fields(
    df: DataFrame, result: Column, joined: DataFrame | None = None
) -> DataFrame:
    """Append the fields of the struct `result` to `df`, replacing columns with the same name.

    If `result` references another table's columns, pass `df` joined to that table as `joined`.
    """
    name = unused_name(df, "result")
    result_df = (df if joined is None else joined).select(
        df["*"], evaluate_once(result).alias(name)
    )
    field_names = result_df.schema[name].dataType.names
    retained_cols = [
        quoted(column) for column in df.columns if column.lower() not in field_names
    ]
    return result_df.select(*retained_cols, f"{name}.*")
