"""What-if analysis: apply user-defined weather scenarios to each site's latest day."""

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)
from pyspark.sql.types import ArrayType

from furrowcast.columns import SITE_DAY
from furrowcast.functions.expressions import array_constant
from furrowcast.operators.ranking import latest_rows
from furrowcast.sources.tables import create_local_df, get_shuffle_task_count

# Scenario inputs: defaults for a typical summer day, and a grid spanning their full range.
DEFAULT_SCENARIO = {
    "max_temp_f": 85.0,
    "mean_humidity_pct": 40.0,
    "avg_wind_mph": 8.0,
    "precip_in": 0.0,
}
SCENARIO_GRID = {
    "max_temp_f": (50.0, 85.0, 110.0),
    "mean_humidity_pct": (10.0, 40.0, 100.0),
    "avg_wind_mph": (0.0, 8.0, 30.0),
    "precip_in": (0.0, 1.5),
}
SCENARIO_INPUTS = list(SCENARIO_GRID)
RECENT_HEAT_OFFSET_F = 10.0
SCENARIOS_PER_BATCH = 1000


def scenario_grid(
    spark: SparkSession, grid: Mapping[str, Sequence[float]] = SCENARIO_GRID
) -> DataFrame:
    """Return one scenario for every combination of the values in `grid`."""
    schema = ", ".join(f"{name} double" for name in grid)
    return create_local_df(spark, itertools.product(*grid.values()), schema)


def with_estimated_3day_temp(df: DataFrame) -> DataFrame:
    """Estimate the three-day mean temperature from the day's maximum alone."""
    return df.withColumn("temp_3day_avg_f", col("max_temp_f") - RECENT_HEAT_OFFSET_F)


def latest_complete_days(days: DataFrame) -> DataFrame:
    """Return each site's latest day with no missing scenario inputs, as a prediction input row."""
    complete_days = days.select(*SITE_DAY, *SCENARIO_INPUTS).dropna()
    return with_estimated_3day_temp(latest_rows(complete_days, ["site_id"], ["date"]))


def scenario_rows(df: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Cross join each site's latest model row with the distinct scenarios.

    Scenario columns override the row's values, and `date` is renamed to `base_date`. Only the
    three-day temperature is recomputed, and only if the scenarios set `max_temp_f`.
    """
    order_by = [name for name in ("date", "log_id", "position") if name in df.columns]
    latest = latest_rows(df.drop(*scenarios.columns), ["site_id"], order_by)
    batched = _with_scenario_batches(
        latest.withColumnRenamed("date", "base_date"), scenarios
    )
    exploded = batched.select("*", inline("_pack")).drop("_pack")
    return (
        with_estimated_3day_temp(exploded)
        if "max_temp_f" in scenarios.columns
        else exploded
    )


def _with_scenario_batches(sites: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Attach all scenarios to every site, in `_pack` arrays of up to about SCENARIOS_PER_BATCH.

    A single batch is embedded in the plan as a literal. Multiple batches use a salted join, with
    each batch replicated once per shuffle task so that its sites are not all sent to one task.
    """
    head = scenarios.take(SCENARIOS_PER_BATCH + 1)
    if len(head) <= SCENARIOS_PER_BATCH:
        distinct = [row.asDict() for row in dict.fromkeys(head)]
        return sites.withColumn(
            "_pack", array_constant(distinct, ArrayType(scenarios.schema))
        )

    n_batches = math.ceil(scenarios.count() / SCENARIOS_PER_BATCH)
    n_salts = get_shuffle_task_count(sites.sparkSession)
    batches = (
        scenarios.distinct()
        .groupBy(pmod(F.hash(*scenarios.columns), lit(n_batches)).alias("_pack_no"))
        .agg(collect_list(struct(*scenarios.columns)).alias("_pack"))
        .withColumn("_lane", explode(sequence(lit(0), lit(n_salts - 1))))
    )
    return (
        sites.withColumn("_lane", pmod(F.hash("site_id"), lit(n_salts)))
        .withColumn("_pack_no", explode(sequence(lit(0), lit(n_batches - 1))))
        .join(batches, ["_pack_no", "_lane"])
        .drop("_pack_no", "_lane")
    )
