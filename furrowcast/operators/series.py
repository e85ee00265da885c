"""Time series window features: rolling aggregates, lags and running counters.

Window frames are based on rows, not calendar days, so gaps in a series are ignored.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from furrowcast.operators.ranking import Ranking
from furrowcast.operators.skew import RangeBounds
from furrowcast.sources.scratch import materialize

_ROW = "_row"
_CHUNK = "_chunk"


@dataclass(frozen=True)
class TrailingFeature:
    """A feature computed over the current row and at most `reach` preceding rows."""

    reach: int
    over: Callable[[WindowSpec], Column]


@dataclass(frozen=True)
class RunningFeature:
    """A cumulative feature that aggregates `value` with `reduce`, then applies `finish`.

    `reduce` must also be able to merge its own partial aggregates, as max and sum can.
    """

    value: Column
    reduce: Callable[[str], Column]
    finish: Callable[[Column], Column]
    include_current: bool = True


Features = Mapping[str, TrailingFeature | RunningFeature]


def rolling_mean(column: str, n_rows: int) -> TrailingFeature:
    """Average the last `n_rows` rows, ignoring nulls; null if all values are null."""
    return TrailingFeature(
        n_rows - 1, lambda window: avg(column).over(window.rowsBetween(1 - n_rows, 0))
    )


def rolling_sum(column: str, n_rows: int) -> TrailingFeature:
    """Sum the last `n_rows` rows, ignoring nulls; null if all values are null."""
    return TrailingFeature(
        n_rows - 1, lambda window: F.sum(column).over(window.rowsBetween(1 - n_rows, 0))
    )


def previous_or_zero(column: str) -> TrailingFeature:
    """Lag `column` by one row, defaulting to 0 on the first row and after a null."""
    return TrailingFeature(
        1, lambda window: coalesce(lag(column).over(window), lit(0.0))
    )


def rows_since(
    event: Column, *, null_before_first: bool = False, include_current: bool = True
) -> RunningFeature:
    """Count the rows since `event` was last true, with 0 on the event row itself.

    Before the first event, the result is the one-based row number, or null with
    `null_before_first`. Without `include_current`, only preceding rows count, so the result is at
    least 1.
    """

    def distance_from(last_event: Column) -> Column:
        return col(_ROW) - (
            last_event if null_before_first else coalesce(last_event, lit(0))
        )

    return RunningFeature(when(event, col(_ROW)), F.max, distance_from, include_current)


def running_count(condition: Column) -> RunningFeature:
    """Count the rows matching `condition`, up to and including the current row."""
    return RunningFeature(condition.cast("long"), F.sum, lambda count: count)


def prior_max(value: Column) -> RunningFeature:
    """Compute the running maximum of `value`, excluding the current row."""
    return RunningFeature(
        value, F.max, lambda max_value: max_value, include_current=False
    )


def add_series_features(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    features: Features,
    bounds: RangeBounds | None = None,
) -> DataFrame:
    """Add `features` to each series identified by `keys`. `order_by` must be unique per series.

    A series with one row per day is small enough for one task. For any other, pass `bounds`
    sampled on `keys` and `order_by`: series that span several blocks are then computed in
    parallel chunks, with the same result. Only those series are materialized, so `df` is scanned
    twice.
    """
    hot_keys = bounds.hot_keys(df.sparkSession, keys) if bounds else None
    if hot_keys is None:
        return _evaluate_whole_series(df, keys, order_by, features)
    is_hot = struct(*keys) == col("_key")
    short_series = _evaluate_whole_series(
        df.join(hot_keys, is_hot, "left_anti"), keys, order_by, features
    )
    long_series = materialize(df.join(hot_keys, is_hot, "left_semi"), "long-series")
    return short_series.unionByName(
        _evaluate_chunked_series(long_series, keys, order_by, features, bounds)
    )


def _running_features(features: Features) -> dict[str, RunningFeature]:
    """Return the running features, keyed by the temporary column that holds their `value`."""
    return {
        f"_{name}": spec
        for name, spec in features.items()
        if isinstance(spec, RunningFeature)
    }


def _with_running_values(numbered: DataFrame, features: Features) -> DataFrame:
    return numbered.withColumns(
        {name: spec.value for name, spec in _running_features(features).items()}
    )


def _evaluate_features(
    df: DataFrame, window: WindowSpec, features: Features
) -> DataFrame:
    columns = {}
    for name, spec in features.items():
        if isinstance(spec, TrailingFeature):
            columns[name] = spec.over(window)
        else:
            frame_end = Window.currentRow if spec.include_current else -1
            cumulative_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
            columns[name] = spec.finish(spec.reduce(f"_{name}").over(cumulative_window))
    return df.withColumns(columns).drop(_ROW, *_running_features(features))


def _evaluate_whole_series(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], features: Features
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    numbered = df.withColumn(_ROW, row_number().over(window).cast("long"))
    return _evaluate_features(
        _with_running_values(numbered, features), window, features
    )


def _evaluate_chunked_series(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    features: Features,
    bounds: RangeBounds,
) -> DataFrame:
    """Evaluate chunks of consecutive rows independently, padding each with the history it needs.

    The padding is one row with the running aggregates of all earlier chunks, followed by the
    lookback rows copied from the previous chunk. It is dropped from the result.
    """
    lookback = max(
        (spec.reach for spec in features.values() if isinstance(spec, TrailingFeature)),
        default=0,
    )
    chunk_size = max(bounds.block_rows, lookback)
    ranked = Ranking(df, order_by, bounds.block(), keys).with_position(_ROW)
    numbered = ranked.withColumns(
        {_CHUNK: expr(f"{_ROW} div {chunk_size}"), _ROW: col(_ROW) + 1}
    )
    chunked = materialize(_with_running_values(numbered, features), "numbered-series")

    running = _running_features(features)
    next_chunk = col(_CHUNK) + 1
    padding = chunked.filter(col(_ROW) > next_chunk * chunk_size - lookback).drop(
        *running
    )
    if running:
        chunk_aggs = chunked.groupBy(*keys, _CHUNK).agg(
            *[spec.reduce(name).alias(name) for name, spec in running.items()]
        )
        cumulative_window = Window.partitionBy(*keys).orderBy(_CHUNK)
        running_aggs = chunk_aggs.withColumns(
            {
                name: spec.reduce(name).over(cumulative_window)
                for name, spec in running.items()
            }
        )
        padding = padding.unionByName(
            running_aggs.withColumn(_ROW, lit(0)), allowMissingColumns=True
        )

    padded = chunked.withColumn("_own", lit(True)).unionByName(
        padding.withColumn(_CHUNK, next_chunk), allowMissingColumns=True
    )
    chunk_window = Window.partitionBy(*keys, _CHUNK).orderBy(_ROW)
    return (
        _evaluate_features(padded, chunk_window, features)
        .filter("_own")
        .drop("_own", _CHUNK)
    )
