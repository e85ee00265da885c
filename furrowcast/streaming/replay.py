"""Backfill a streaming job by replaying stored tables in arrival order."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from furrowcast.sources.scratch import scratch_path
from furrowcast.sources.tables import append_parquet
from furrowcast.streaming.feeds import run_available_now, read_feed

NUM_DELIVERIES = 3


@dataclass(frozen=True)
class Recording:
    """A feed's historical rows and the non-null column that defines their arrival order."""

    feed: str
    rows: DataFrame
    arrival: str

    def deliveries(self, n_batches: int) -> list[DataFrame]:
        """Split the rows into `n_batches` batches of roughly equal size, in arrival order."""
        arrival = col(self.arrival)
        data_type = self.rows.schema[self.arrival].dataType
        quantiles = percentile_approx(
            arrival, [i / n_batches for i in range(1, n_batches)]
        )
        bounds = self.rows.select(quantiles.cast("array<string>")).first()[0] or []
        batch_index = sum(
            ((arrival > lit(bound).cast(data_type)).cast("int") for bound in bounds),
            lit(0),
        )
        return [self.rows.filter(batch_index == i) for i in range(n_batches)]


def replay(
    recordings: Sequence[Recording],
    build_writer: Callable[..., DataStreamWriter],
    n_batches: int = NUM_DELIVERIES,
) -> None:
    """Replay the recordings in batches, running the job to completion after each batch.

    `build_writer` receives one stream per recording.
    """
    spark = recordings[0].rows.sparkSession
    input_dirs = [
        scratch_path(spark, f"{recording.feed}-inbox") for recording in recordings
    ]
    for batches in zip(*[recording.deliveries(n_batches) for recording in recordings]):
        streams = []
        for recording, batch, input_dir in zip(recordings, batches, input_dirs):
            append_parquet(batch, input_dir)
            streams.append(read_feed(spark, recording.feed, input_dir))
        run_available_now(spark, build_writer(*streams))
