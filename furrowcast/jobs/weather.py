"""Fetch each site's data from the weather service and store it as daily weather."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    isnotnull,
    isnull,
    lit,
    localtimestamp,
    octet_length,
    when,
    xxhash64,
    zeroifnull,
)

from furrowcast.columns import MEASURES, SITE_DAY
from furrowcast.jobs.reporting import quarantine_rows
from furrowcast.operators.cleaning import round_doubles
from furrowcast.operators.ranking import latest_rows
from furrowcast.operators.request_budget import RequestBudget
from furrowcast.operators.weather import (
    RESPONSE_ORDER,
    WEATHER_DECIMALS,
    listed_days,
    latest_response_days,
    weather_table,
)
from furrowcast.sources.files import join_path
from furrowcast.sources.keyed_table import KeyedTable
from furrowcast.sources.schemas import DAILY_WEATHER_SCHEMA, RESPONSE_SCHEMA
from furrowcast.sources.scratch import materialize, scratch_scope, iter_stored_slices
from furrowcast.sources.tables import (
    append_parquet,
    publish,
    read_if_present,
    read_input,
    repartition_small_scan,
)
from furrowcast.sources.transport import (
    HttpTransport,
    RecordedTransport,
    Transport,
    is_success,
)
from furrowcast.sources.weather_service import (
    ARCHIVE_URL,
    is_valid_response,
    parse_responses,
    weather_requests,
)

WEATHER_TIMEOUT_S = 60
RESPONSES = "responses"
FAILED_REQUESTS = "failed_requests"
WEATHER_TABLE = "weather"
REQUEST_KEYS = ["site_id", "start_date", "end_date"]

_FAILURE_SCHEMA = """
    site_id long, start_date date, end_date date, url string, http_status int, error string,
    run_id string
"""


def recorded_weather_service(responses: DataFrame) -> RecordedTransport:
    """Return a transport that replays the latest recorded response for each request."""
    latest = latest_rows(responses, REQUEST_KEYS, RESPONSE_ORDER)
    return RecordedTransport(
        latest.withColumn("content", col("body").cast("binary")), REQUEST_KEYS
    )


@dataclass(frozen=True)
class ValidatingTransport:
    """A transport that marks responses with invalid bodies as failed, with the reason in `error`.

    The service can return error pages and truncated bodies with HTTP 200. Once such a body is
    stored, its request would never be retried.
    """

    transport: Transport

    def commits_needed(self, requests: DataFrame) -> int:
        """Return the number of commits the wrapped transport needs."""
        return self.transport.commits_needed(requests)

    def __call__(self, requests: DataFrame, timeout_s: float) -> DataFrame:
        responses = self.transport(requests, timeout_s)
        parsed = parse_responses(
            responses.withColumn("body", col("content").cast("string"))
        )
        error = when(is_success() & ~is_valid_response(), col("status")).otherwise(
            col("error")
        )
        return parsed.withColumn("error", error).select(responses.columns)


def fetch_weather(
    sites: DataFrame,
    output: str,
    transport: Transport = HttpTransport(),
    endpoint: str = ARCHIVE_URL,
    budget: RequestBudget = RequestBudget(),
    recheck: bool = False,
) -> DataFrame:
    """Fetch weather for every site and append the response bodies to `output`/responses.

    Requests with a stored response are skipped. Responses are committed in batches determined by
    the transport, which bounds the requests repeated after a lost task or an interrupted run.
    Each batch's failures are committed to `output`/failed_requests and inform the `budget` of later
    runs. Correcting a site's coordinates resets its failure history.

    A `ValidatingTransport` keeps invalid bodies out of the store. `recheck` repairs a store
    populated without one: it parses all stored bodies and retries requests that have no valid one.

    Returns each site and range with a `status` of 'fetched', 'http_error', 'timeout', 'bad_answer',
    'invalid_site', 'deferred' or 'given_up'; all but 'fetched' also go to `output`/failed_sites.
    """
    spark = sites.sparkSession
    store_path = join_path(output, RESPONSES)
    run_id = uuid.uuid4().hex
    requests = weather_requests(sites, endpoint)
    stored = read_if_present(spark, store_path, RESPONSE_SCHEMA)
    if recheck:
        transport = ValidatingTransport(transport)
        stored = parse_responses(repartition_small_scan(stored)).filter(
            is_valid_response()
        )
    missing = requests.filter("url IS NOT NULL").join(stored, REQUEST_KEYS, "left_anti")
    budgeted = budget.applied(
        missing, failed_requests(spark, output), [*REQUEST_KEYS, "url"]
    )
    planned = materialize(budgeted, "weather-requests")
    pending = planned.filter("held_back IS NULL").drop("held_back")
    for batch in iter_stored_slices(
        pending, pending.columns, transport.commits_needed(pending)
    ):
        with scratch_scope(spark):
            responses = materialize(
                transport(batch, WEATHER_TIMEOUT_S), "weather-answers"
            )
            append_parquet(
                _to_response_schema(responses.filter(is_success())), store_path
            )
            failures = responses.filter(~is_success()).select(
                *REQUEST_KEYS, "url", "http_status", "error"
            )
            with_run_id = failures.withColumn("run_id", lit(run_id))
            append_parquet(with_run_id, join_path(output, FAILED_REQUESTS), ["run_id"])

    responses = read_if_present(spark, store_path, RESPONSE_SCHEMA)
    run_failures = failed_requests(spark, output).filter(col("run_id") == run_id)
    for unfetched in (run_failures, planned.filter("held_back IS NOT NULL")):
        responses = responses.unionByName(unfetched, allowMissingColumns=True)
    report = materialize(_outcomes(requests, responses), "weather-report")
    failed = report.filter("status != 'fetched'")
    quarantine_rows(
        failed, join_path(output, "failed_sites"), "Failed sites", "site_id", "status"
    )
    return report


def failed_requests(spark: SparkSession, output: str) -> DataFrame:
    """Read the failure history: one row per failed request and run, with its status and error."""
    return read_if_present(spark, join_path(output, FAILED_REQUESTS), _FAILURE_SCHEMA)


def _outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    status = (
        when(col("url").isNull(), "invalid_site")
        .when(isnotnull("held_back"), col("held_back"))
        .when(is_success(), "fetched")
        .when(col("http_status").isNull(), "timeout")
        .when(col("http_status") < 400, "bad_answer")
        .otherwise("http_error")
    )
    body_bytes = when(is_success(), zeroifnull(octet_length("body"))).cast("long")
    enriched = responses.withColumns(
        {"body_bytes": body_bytes, "is_open": isnull("fetched_at")}
    )
    # After a recheck, a request can have both old invalid responses and a more recent outcome.
    order_cols = ["is_open", "fetched_at"]
    projected = enriched.select(
        *REQUEST_KEYS, *order_cols, "http_status", "error", "held_back", "body_bytes"
    )
    return requests.join(
        latest_rows(projected, REQUEST_KEYS, order_cols), REQUEST_KEYS, "left"
    ).select(
        *REQUEST_KEYS, "timezone", status.alias("status"), "http_status", "body_bytes"
    )


def _to_response_schema(responses: DataFrame) -> DataFrame:
    now_in_utc = convert_timezone(None, lit("UTC"), localtimestamp())
    return responses.select(
        xxhash64(*REQUEST_KEYS, "content").alias("response_id"),
        *REQUEST_KEYS,
        now_in_utc.alias("fetched_at"),
        "http_status",
        col("content").cast("string").alias("body"),
    )


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read stored weather service responses, partitioned for parsing on all cores."""
    required_cols = ["response_id", "site_id", "fetched_at", "http_status", "body"]
    return repartition_small_scan(
        read_input(spark, path, "table of weather responses", required_cols).select(
            *required_cols
        )
    )


def validate_responses(responses: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse each response once, quarantine invalid ones with status and body, and return all rows."""
    parsed = materialize(_parse_with_status(responses), "parsed-responses")
    _quarantine_rejected(parsed.drop("daily", "hourly"), quarantine_path)
    return parsed


def extract_valid_days(
    responses: DataFrame, quarantine_path: str, only_asked: bool = False
) -> DataFrame:
    """Return each site's daily weather from the latest valid responses and quarantine invalid ones.

    Bodies are parsed once, and hourly values are averaged before anything is stored. With
    `only_asked`, days outside the requested date range are dropped.
    """
    response_cols = [*responses.drop("status").columns, "status"]
    days = materialize(
        listed_days(_parse_with_status(responses), response_cols), "listed-days"
    )
    _quarantine_rejected(days.select(*response_cols), quarantine_path)
    if only_asked:
        days = days.filter("date BETWEEN start_date AND end_date")
    return latest_response_days(days)


def _parse_with_status(responses: DataFrame) -> DataFrame:
    """Parse the responses, keeping the raw body only for rejected ones."""
    return parse_responses(responses).withColumn(
        "body", when(~is_valid_response(), col("body"))
    )


def _quarantine_rejected(parsed: DataFrame, path: str) -> None:
    quarantine_rows(
        parsed.filter(~is_valid_response()),
        path,
        "Refused responses",
        "response_id",
        "status",
    )


def build_weather_table(
    spark: SparkSession, responses_path: str, output: str
) -> DataFrame:
    """Build daily weather from the stored responses, write it as Parquet and CSV, and return it."""
    responses = read_responses(spark, responses_path)
    days = extract_valid_days(responses, join_path(output, "refused_responses"))
    return publish(weather_table(days), output, WEATHER_TABLE)


def weather_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the daily weather table at `path`, keyed by site and date."""
    return KeyedTable.by_date(spark, path, DAILY_WEATHER_SCHEMA, SITE_DAY)


def upsert_weather(
    spark: SparkSession, responses_path: str, store_path: str
) -> DataFrame:
    """Upsert the days from stored responses into a weather store, overwriting all their measures.

    Returns the updated store, with an `action` of 'updated', 'inserted' or 'kept' on each row.
    """
    responses = read_responses(spark, responses_path)
    days = extract_valid_days(responses, join_path(store_path, "refused_responses"))
    rounded = round_doubles(days.select(*SITE_DAY, *MEASURES), WEATHER_DECIMALS)
    incoming = materialize(rounded, "incoming-days")

    store = weather_store(spark, store_path)
    existing = store.read_near(incoming).select(
        *SITE_DAY, lit("updated").alias("action")
    )
    actions = incoming.select(*SITE_DAY).join(existing, SITE_DAY, "left")
    actions = materialize(actions.fillna("inserted", ["action"]), "merge-actions")
    store.upsert(incoming)
    return store.read().join(actions, SITE_DAY, "left").fillna("kept", ["action"])
