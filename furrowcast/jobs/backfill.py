"""Backfill stored weather: find missing date ranges, fetch only those and merge the results."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, isnull, sequence, when

from furrowcast.columns import MEASURES, SITE_DAY
from furrowcast.jobs.reporting import quarantine_rows
from furrowcast.jobs.weather import (
    REQUEST_KEYS,
    fetch_weather,
    validate_responses,
    weather_store,
)
from furrowcast.operators.cleaning import round_doubles
from furrowcast.operators.ranking import latest_rows
from furrowcast.operators.weather import (
    RESPONSE_ORDER,
    WEATHER_DECIMALS,
    backfill_sites,
    listed_days,
)
from furrowcast.sources.files import join_path
from furrowcast.sources.schemas import RESPONSE_SCHEMA
from furrowcast.sources.scratch import materialize
from furrowcast.sources.tables import read_if_present, repartition_small_scan
from furrowcast.sources.transport import HttpTransport, RecordedTransport, Transport
from furrowcast.sources.weather_service import ARCHIVE_URL, STATUS_VALID


@dataclass(frozen=True)
class RecordedArchive:
    """Transport that replays a site's latest recorded response covering the requested range."""

    responses: DataFrame

    def commits_needed(self, requests: DataFrame) -> int:
        """Return 1, since replaying recorded responses needs only a single commit."""
        return 1

    def __call__(self, requests: DataFrame, timeout_s: float) -> DataFrame:
        # Deduplicate first, so per-site join fan-out is bounded by the number of distinct ranges.
        recorded_ranges = latest_rows(
            self.responses, REQUEST_KEYS, RESPONSE_ORDER
        ).selectExpr(
            "site_id", "start_date AS first", "end_date AS last", *RESPONSE_ORDER
        )
        candidates = requests.select(*REQUEST_KEYS).join(recorded_ranges, "site_id")
        matches = candidates.filter("first <= start_date AND end_date <= last")
        bodies = self.responses.selectExpr(
            "response_id", "http_status", "binary(body) AS content"
        )
        latest_responses = latest_rows(matches, REQUEST_KEYS, RESPONSE_ORDER).join(
            bodies, "response_id"
        )
        return RecordedTransport(latest_responses, REQUEST_KEYS)(requests, timeout_s)


def backfill_weather(
    sites: DataFrame,
    store_path: str,
    transport: Transport = HttpTransport(),
    endpoint: str = ARCHIVE_URL,
) -> DataFrame:
    """Fetch and insert each site's requested days that are missing from the weather store.

    Existing days are never updated, and a rerun requests only the remaining gaps. Returns each
    stored or missing day with its measures and a `status`: 'kept', 'filled', 'unlisted' (absent
    from the response), 'failed' or 'invalid_site'. Responses and `failed_ranges`, with failure
    reasons, are written to a per-run folder under `store_path`/backfills.
    """
    spark = sites.sparkSession
    run_path = join_path(store_path, "backfills", uuid.uuid4().hex)
    store = weather_store(spark, store_path)
    missing_ranges = materialize(backfill_sites(sites, store.read()), "missing-ranges")
    fetch_results = fetch_weather(missing_ranges, run_path, transport, endpoint)

    responses = read_if_present(
        spark, join_path(run_path, "responses"), RESPONSE_SCHEMA
    )
    parsed = validate_responses(
        repartition_small_scan(responses), join_path(run_path, "refused_responses")
    )
    validation_results = parsed.select(
        *REQUEST_KEYS, "response_id", col("status").alias("verdict")
    )
    range_results = fetch_results.join(validation_results, REQUEST_KEYS, "left").select(
        *REQUEST_KEYS,
        "response_id",
        "http_status",
        coalesce("verdict", "status").alias("reason")
    )
    reason = col("reason")
    failed_ranges = range_results.filter(reason != STATUS_VALID)
    quarantine_rows(
        failed_ranges,
        join_path(run_path, "failed_ranges"),
        "Failed ranges",
        *REQUEST_KEYS,
        "reason"
    )

    status = (
        when(reason == "invalid_site", reason)
        .when(reason != STATUS_VALID, "failed")
        .when(isnull("fetched_at"), "unlisted")
        .otherwise("filled")
    )
    requested_days = range_results.withColumn(
        "date", explode(sequence("start_date", "end_date"))
    )
    joined_days = requested_days.join(
        listed_days(parsed), [*SITE_DAY, "response_id"], "left"
    )
    day_results = joined_days.select(*SITE_DAY, *MEASURES, status.alias("status"))
    missing_days = materialize(
        round_doubles(day_results, WEATHER_DECIMALS), "missing-days"
    )
    store.insert_missing(missing_days.filter("status = 'filled'"))
    return (
        store.read()
        .join(missing_days.drop(*MEASURES), SITE_DAY, "full")
        .fillna("kept", ["status"])
    )
