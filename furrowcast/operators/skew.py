"""Data skew handling: detect hot keys and distribute their rows across tasks."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from furrowcast.columns import DEFAULT_SEED
from furrowcast.functions.draws import uniform
from furrowcast.functions.expressions import array_constant
from furrowcast.sources.tables import (
    collect_bounded,
    create_local_df,
    get_shuffle_task_count,
)

BLOCK_ROWS_SETTING = "spark.furrowcast.minBlockRows"
MIN_BLOCK_ROWS = 50_000
MAX_BLOCKS = 30_000


@dataclass(frozen=True)
class RangeBounds:
    """Sampled sort keys that range-partition a table into blocks of about `block_rows` rows.

    The bounds only affect how work is distributed, never the results.
    """

    schema: StructType
    rows: list[Row]
    block_rows: int

    def block(self) -> Column:
        """Find a row's block index by binary search: the number of bounds <= its sort key."""
        if not self.rows:
            return lit(0)
        bounds = array_constant(
            [row.asDict() for row in self.rows], ArrayType(self.schema)
        )
        sort_key = struct(*self.schema.names)
        steps = [2**power for power in reversed(range(len(self.rows).bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            can_advance = get(bounds, index + step - 1) <= sort_key
            return when(can_advance, index + step).otherwise(index)

        return aggregate(lit(steps), lit(0), advance)

    def hot_keys(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame | None:
        """Return the keys that span multiple blocks as (_key, _parts), or None if there are none.

        There are fewer hot keys than bounds, so the result is safe to broadcast.
        """
        key_counts = Counter(tuple(row[key] for key in keys) for row in self.rows)
        hot_key_counts = [
            (key, count) for key, count in key_counts.items() if count > 1
        ]
        if not hot_key_counts:
            return None
        key_type = StructType([self.schema[key] for key in keys])
        schema = StructType().add("_key", key_type).add("_parts", "integer")
        return broadcast(create_local_df(spark, hot_key_counts, schema))


def sample_range_bounds(df: DataFrame, columns: Sequence[str]) -> RangeBounds:
    """Sample about one sort key per block from `columns`, which must uniquely identify a row.

    The block size scales with the table so that the block count never greatly exceeds MAX_BLOCKS.
    """
    sort_keys = df.select(*columns)
    total_rows = sort_keys.count()
    block_rows = _block_rows(df.sparkSession, total_rows)
    if total_rows <= block_rows:
        return RangeBounds(sort_keys.schema, [], block_rows)
    sampled = sort_keys.filter(uniform(DEFAULT_SEED, "cut", columns, 0, block_rows) < 1)
    rows = collect_bounded(
        sampled.distinct().orderBy(*columns), 2 * MAX_BLOCKS, "sampled keys"
    )
    return RangeBounds(sort_keys.schema, rows, block_rows)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    bounds: RangeBounds,
    how: str = "inner",
    facts_hint: str | None = None,
) -> DataFrame:
    """Run an inner or left join, salting each hot key of `facts` with one salt value per block.

    `bounds` must be sampled from `facts`. Only the lookup rows of hot keys are replicated. Pass a
    join hint for `facts` as `facts_hint`, since salting would discard one set on the DataFrame.
    """

    def apply_hint(df: DataFrame) -> DataFrame:
        return df.hint(facts_hint) if facts_hint else df

    hot_keys = bounds.hot_keys(facts.sparkSession, keys)
    if hot_keys is None:
        return apply_hint(facts).join(lookup, list(keys), how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key", struct(*keys)).join(
            hot_keys, "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_parts")

    n_salts = coalesce("_parts", lit(1))
    row_salt = pmod(F.hash(*bounds.schema.names), n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    joined = apply_hint(add_salt(facts, row_salt)).join(
        add_salt(lookup, all_salts), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner join two materialized DataFrames that may both have duplicate join keys.

    A few thousand rows per side can produce millions of pairs, which adaptive query execution
    cannot detect from the input sizes. Pairs are therefore counted first, and keys with more than
    one block of pairs are salted on a 2D grid whose cells are distributed across tasks. `left_id`
    and `right_id` must be unique within a key on their respective sides.
    """
    spark, keys = left.sparkSession, list(keys)
    counts = left.groupBy(*keys).agg(F.count("*").alias("_left"))
    counts = counts.join(right.groupBy(*keys).agg(F.count("*").alias("_right")), keys)
    n_pairs = col("_left") * col("_right")
    total_pairs, max_pairs = (
        value or 0 for value in counts.agg(F.sum(n_pairs), F.max(n_pairs)).first()
    )
    block_rows = _block_rows(spark, total_pairs)
    if max_pairs <= block_rows:
        return left.join(right, keys)

    # Keep cells as square as the input sizes allow to minimise row replication.
    n_cells = ceil(n_pairs / block_rows)
    height = least(n_cells, ceil(col("_left") / math.sqrt(block_rows)))
    grids = counts.filter(n_pairs > block_rows).select(
        *keys, height.alias("_height"), ceil(n_cells / height).alias("_width")
    )
    # Each hot key has more than one block of pairs, so there are fewer than MAX_BLOCKS of them.
    hot_key_rows = collect_bounded(grids, MAX_BLOCKS, "crowded keys")
    grids = broadcast(create_local_df(spark, hot_key_rows, grids.schema))
    salted_keys = [*keys, "_at_height", "_at_width"]

    def partition_by_cell(
        df: DataFrame, id_col: str, hash_dim: str, replica_dim: str
    ) -> DataFrame:
        salted = df.join(grids, keys).select(
            *df.columns,
            pmod(xxhash64(id_col), col(hash_dim)).alias(f"_at{hash_dim}"),
            explode(sequence(lit(0), col(replica_dim) - 1)).alias(f"_at{replica_dim}"),
        )
        return salted.repartition(get_shuffle_task_count(spark), *salted_keys)

    skewed = partition_by_cell(left, left_id, "_height", "_width").join(
        partition_by_cell(right, right_id, "_width", "_height").hint("merge"),
        salted_keys,
    )
    unskewed = left.join(grids, keys, "left_anti").join(
        right.join(grids, keys, "left_anti"), keys
    )
    return unskewed.unionByName(skewed.select(*unskewed.columns))


def _block_rows(spark: SparkSession, total_rows: int) -> int:
    min_rows = int(spark.conf.get(BLOCK_ROWS_SETTING, str(MIN_BLOCK_ROWS)))
    return max(min_rows, math.ceil(total_rows / MAX_BLOCKS))
