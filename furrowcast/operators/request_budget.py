"""Request quotas and retry limits based on the failure history of previous runs."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from furrowcast.operators.ranking import Ranking
from furrowcast.sources.scratch import materialize
from furrowcast.sources.transport import is_permanent_failure

DEFERRED, GIVEN_UP = "deferred", "given_up"


def failure_history(failures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count total failures (`n_failures`) and permanent failures (`n_refusals`) per request key."""
    return failures.groupBy(*keys).agg(
        count("*").alias("n_failures"),
        count_if(is_permanent_failure()).alias("n_refusals"),
    )


@dataclass(frozen=True)
class RequestBudget:
    """Per-run limits on requests to a service, such as its daily quota. Unlimited by default.

    A run sends at most `max_requests`, prioritising those with the fewest failures so that
    repeatedly failing requests cannot starve the rest. A request that failed permanently in
    `max_refusals` runs is not retried. A response that fails validation counts as a permanent
    failure; timeouts, server errors and throttling never do.
    """

    max_requests: int | None = None
    max_refusals: int | None = None

    def __post_init__(self) -> None:
        if self.max_requests is not None and self.max_requests < 0:
            raise ValueError(f"A quota cannot be negative, got {self.max_requests}")
        if self.max_refusals is not None and self.max_refusals < 1:
            raise ValueError("A request cannot be given up before its first refusal")

    def applied(
        self, requests: DataFrame, failures: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Add a `held_back` column: DEFERRED, GIVEN_UP, or null for requests to send in this run.

        `keys` uniquely identify a request and break ties between equal failure counts. The quota
        is enforced exactly, without sorting all requests in one task.
        """
        if self == RequestBudget():
            return requests.withColumn("held_back", lit(None).cast("string"))
        candidates = requests.join(
            failure_history(failures, keys), [*keys], "left"
        ).select(
            *requests.columns,
            (zeroifnull("n_refusals") >= (self.max_refusals or math.inf)).alias(
                "_given_up"
            ),
            zeroifnull("n_failures").alias("_n_failures"),
        )
        skip_reason = when(col("_given_up"), GIVEN_UP)
        if self.max_requests is not None:
            order_by = ["_given_up", "_n_failures", *keys]
            ranking = Ranking.by_columns(
                materialize(candidates, "request-queue"), order_by
            )
            candidates = ranking.with_part(lambda _: [self.max_requests], "_part")
            skip_reason = skip_reason.when(col("_part") > 0, DEFERRED)
        return candidates.select(*requests.columns, skip_reason.alias("held_back"))
