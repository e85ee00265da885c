"""Quarantine and report rows that a job could not use."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count

from furrowcast.sources.tables import write_parquet

log = logging.getLogger(__name__)


def quarantine_rows(df: DataFrame, path: str, label: str, *example_cols: str) -> None:
    """Write rejected rows to `path` and log a warning with their count and one row's `example_cols`."""
    observation = Observation()
    example = F.min(concat_ws(" ", *example_cols)).alias("example")
    write_parquet(df.observe(observation, count("*").alias("rows"), example), path)
    if (metrics := observation.get).get("rows"):
        log.warning(
            "%s: %d, such as %s; see %s",
            label,
            metrics["rows"],
            metrics["example"],
            path,
        )
