"""Exact distributed ranking that avoids sorting a whole table or group in one task."""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    max_by,
    min_by,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from furrowcast.functions.draws import shuffle_key
from furrowcast.operators.skew import MAX_BLOCKS, sample_range_bounds
from furrowcast.sources.tables import (
    collect_bounded,
    create_local_df,
    get_shuffle_task_count,
)

SHUFFLE_KEY = "shuffle_key"
MAX_BLOCK_COUNTS = 1_000_000
_BLOCKS_PER_TASK = 4


def with_shuffle_key(rows: DataFrame, id_cols: Sequence[str], seed: int) -> DataFrame:
    """Add the sort key used by `Ranking.shuffled`. `id_cols` must uniquely identify a row."""
    return rows.withColumn(SHUFFLE_KEY, shuffle_key(seed, id_cols))


class Ranking:
    """Zero-based positions of rows sorted by `order_by` within each group of `keys`.

    Rows are range-partitioned into blocks. One aggregation counts the rows per block, and a row's
    position is its block's offset plus its index within the block. `block` must be non-decreasing
    in the sort order, `order_by` must be unique within a group, and `keys` must have low
    cardinality. `rows` is scanned more than once, so it should be materialized.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        block: Column,
        keys: Sequence[str] = (),
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        self._rows = rows.withColumn("_block", struct(*keys, block.alias("_index")))
        counts = collect_bounded(
            self._rows.groupBy("_block").count(), MAX_BLOCK_COUNTS, "blocks"
        )
        self.group_sizes: Counter[tuple] = Counter()
        self._blocks: dict[tuple, list[tuple[int, tuple]]] = defaultdict(list)
        for block_id, count in sorted(counts, key=lambda row: row["_block"]["_index"]):
            group = block_id[:-1]
            self._blocks[group].append((self.group_sizes[group], tuple(block_id)))
            self.group_sizes[group] += count
        self.total = self.group_sizes.total()

    @classmethod
    def by_columns(cls, rows: DataFrame, order_by: Sequence[str]) -> "Ranking":
        """Rank all rows ascending, using sampled range bounds to handle any distribution."""
        return cls(rows, order_by, sample_range_bounds(rows, order_by).block())

    @classmethod
    def shuffled(cls, rows: DataFrame, keys: Sequence[str] = ()) -> "Ranking":
        """Rank rows by SHUFFLE_KEY, using its hex prefix to form evenly sized blocks."""
        n_blocks = min(
            MAX_BLOCKS, _BLOCKS_PER_TASK * get_shuffle_task_count(rows.sparkSession)
        )
        prefix_length = math.ceil(math.log(n_blocks, 16))
        return cls(rows, [SHUFFLE_KEY], substring(SHUFFLE_KEY, 1, prefix_length), keys)

    def with_position(self, output_col: str = "position") -> DataFrame:
        """Add each row's position. Requires one evenly distributed shuffle."""
        blocks = [
            block for group_blocks in self._blocks.values() for block in group_blocks
        ]
        return self._positioned(blocks, output_col).drop("_block")

    def with_part(
        self, get_starts: Callable[[int], Sequence[int]], output_col: str = "part"
    ) -> DataFrame:
        """Split each group into contiguous parts of exact size, numbered from 0.

        `get_starts` maps a group's size to the start positions of every part after the first.
        Only blocks containing a start position are sorted. All other rows are compared with the
        boundary sort keys found there, so they are not shuffled.
        """
        starts = {
            group: [start for start in get_starts(size) if start < size]
            for group, size in self.group_sizes.items()
        }
        boundary_blocks = {
            self._block_at(group, start) for group in starts for start in starts[group]
        }
        boundary_rows = (
            self._positioned(list(boundary_blocks), "_position")
            .filter(
                col("_position").isin(
                    [start for group in starts for start in starts[group]]
                )
            )
            .select("_block", "_position", struct(*self._order))
        )
        bounds = {
            (block[:-1], pos): sort_key
            for block, pos, sort_key in boundary_rows.collect()
        }

        part, sort_key = lit(0), struct(*self._order)
        for group, positions in starts.items():
            bound_checks = [
                sort_key >= self._literal(self._order, bounds[group, pos])
                for pos in positions
            ]
            part_index = sum((check.cast("int") for check in bound_checks), lit(0))
            in_group = struct(*self._keys) == self._literal(self._keys, group)
            part = (
                when(in_group, part_index).otherwise(part) if self._keys else part_index
            )
        return self._rows.withColumn(output_col, part).drop("_block")

    def _block_at(self, group: tuple, position: int) -> tuple[int, tuple]:
        blocks = self._blocks[group]
        return blocks[bisect_right(blocks, position, key=lambda block: block[0]) - 1]

    def _positioned(
        self, blocks: Sequence[tuple[int, tuple]], output_col: str
    ) -> DataFrame:
        """Return the rows in `blocks`, given as (offset, block ID) pairs, with their positions."""
        schema = StructType().add("_offset", "long").add(self._rows.schema["_block"])
        offsets = broadcast(create_local_df(self._rows.sparkSession, blocks, schema))
        row_number = F.row_number().over(
            Window.partitionBy("_block").orderBy(*self._order)
        )
        position = col("_offset") + row_number - 1
        return (
            self._rows.join(offsets, "_block")
            .withColumn(output_col, position)
            .drop("_offset")
        )

    def _literal(self, names: Sequence[str], values: Sequence[object]) -> Column:
        schema = self._rows.schema
        fields = zip(names, values)
        return struct(
            *[lit(v).cast(schema[name].dataType).alias(name) for name, v in fields]
        )


def first_rows(df: DataFrame, order_by: Sequence[str], count: int) -> DataFrame:
    """Return the first `count` rows by `order_by`, avoiding `limit`'s single-partition shuffle."""
    if count < 0:
        raise ValueError(f"A limit cannot be negative, got {count}")
    parts = Ranking.by_columns(df, order_by).with_part(lambda _: [count], "_part")
    return parts.filter("_part = 0").drop("_part")


def top_ranked(
    df: DataFrame, order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top `count` rows by `order_by` with a one-based `rank`, for small reports."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(count).withColumn("rank", rank)


def latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`, with partial aggregation before the shuffle."""
    return _one_row_per_key(
        df, keys, max_by(_other_columns(df, keys), struct(*order_by))
    )


def earliest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`, with partial aggregation before the shuffle."""
    return _one_row_per_key(
        df, keys, min_by(_other_columns(df, keys), struct(*order_by))
    )


def _other_columns(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*[name for name in df.columns if name not in keys])


def _one_row_per_key(df: DataFrame, keys: Sequence[str], row_agg: Column) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(row_agg.alias("_row"))
        .select(*keys, "_row.*")
        .select(*df.columns)
    )
