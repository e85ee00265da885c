"""Deterministic holdout splits and cross-validation folds, independent of partitioning."""

import math
from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when

from furrowcast.columns import DEFAULT_SEED
from furrowcast.functions.draws import key_to_fraction, shuffle_key
from furrowcast.operators.ranking import SHUFFLE_KEY, Ranking, with_shuffle_key
from furrowcast.sources.scratch import materialize

TEST_FRACTION = 0.25
VALIDATION_FRACTION = 0.2
FOLDS = 5


def holdout_sizes(
    total: int, test_fraction: float = TEST_FRACTION, validation_fraction: float = 0.0
) -> tuple[int, int]:
    """Return the test size (rounded up) and train size (rounded down); the rest is validation."""
    if not (0 < test_fraction < 1 and 0 <= validation_fraction < 1):
        raise ValueError("The test and validation fractions must lie between 0 and 1")
    n_test = math.ceil(test_fraction * total)
    return n_test, math.floor((1 - validation_fraction) * (total - n_test))


def holdout_split(
    df: DataFrame,
    id_cols: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    validation_fraction: float = 0.0,
    seed: int = DEFAULT_SEED,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a `split` with exact sizes, assigning shuffled rows to 'test', 'train', then 'val'.

    `validation_fraction` is a fraction of the non-test rows. The split is stratified by the
    `within` columns, which must have low cardinality. `df` is materialized once, so the result is
    cheap to read several times.
    """

    def get_starts(total: int) -> list[int]:
        return list(
            accumulate(holdout_sizes(total, test_fraction, validation_fraction))
        )

    keyed = materialize(with_shuffle_key(df, id_cols, seed), "shuffled-rows")
    parts = Ranking.shuffled(keyed, within).with_part(get_starts, "split")
    return parts.withColumn("split", _split_name("test", "train", "val")).drop(
        SHUFFLE_KEY
    )


def stable_holdout_split(
    df: DataFrame,
    id_cols: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a hash-based `split` of approximate sizes; assignments are stable as the table grows."""
    is_test = key_to_fraction(shuffle_key(seed, id_cols)) < test_fraction
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def chronological_split(
    df: DataFrame, order_by: Sequence[str], test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add a `split` to a materialized DataFrame; the last rows by `order_by` form the test set."""
    ranking = Ranking.by_columns(df, order_by)
    parts = ranking.with_part(
        lambda total: holdout_sizes(total, test_fraction)[1:], "split"
    )
    return parts.withColumn("split", _split_name("train", "test"))


def shuffled_folds(
    df: DataFrame, id_cols: Sequence[str], folds: int = FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a `fold` to a materialized DataFrame by assigning its shuffled rows round-robin."""
    ranking = Ranking.shuffled(with_shuffle_key(df, id_cols, seed))
    _check_fold_count(folds, ranking.total)
    fold_index = (col("fold") % folds).cast("int")
    return (
        ranking.with_position("fold").withColumn("fold", fold_index).drop(SHUFFLE_KEY)
    )


def consecutive_folds(
    df: DataFrame, order_by: Sequence[str], folds: int = FOLDS
) -> DataFrame:
    """Add a `fold` to a materialized DataFrame by splitting its sorted rows into even ranges."""
    return Ranking.by_columns(df, order_by).with_part(
        partial(fold_starts, folds=folds), "fold"
    )


def fold_starts(total: int, folds: int) -> list[int]:
    """Return the start position of each fold after the first; earlier folds get the remainder."""
    _check_fold_count(folds, total)
    fold_size, remainder = divmod(total, folds)
    return [fold * fold_size + min(fold, remainder) for fold in range(1, folds)]


def _check_fold_count(folds: int, total: int) -> None:
    if not 2 <= folds <= total:
        raise ValueError(
            f"The fold count must lie between 2 and the {total} rows, got {folds}"
        )


def _split_name(*names: str) -> Column:
    return get(lit(list(names)), col("split"))
