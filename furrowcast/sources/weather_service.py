"""Build weather API requests, and parse and validate the JSON responses."""

from collections.abc import Iterable
from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    concat,
    exists,
    expr,
    format_string,
    from_json,
    get,
    inline,
    lit,
    octet_length,
    posexplode,
    size,
    struct,
    transform,
    url_encode,
    when,
)

from furrowcast.functions.dates import parse_iso_date, parse_local_time
from furrowcast.functions.expressions import evaluate_once

ARCHIVE_URL = "https://archive-api.open-meteo.com/v1/archive"
DEFAULT_TIMEZONE = "America/Los_Angeles"
UNITS = {
    "temperature_unit": "fahrenheit",
    "wind_speed_unit": "mph",
    "precipitation_unit": "inch",
}

# API variable names mapped to their daily measure columns.
DAILY_VARIABLES = {
    "temperature_2m_max": "max_temp_f",
    "temperature_2m_min": "min_temp_f",
    "temperature_2m_mean": "mean_temp_f",
    "precipitation_sum": "precip_in",
    "wind_speed_10m_max": "max_wind_mph",
    "et0_fao_evapotranspiration": "et0_in",
}
HOURLY_VARIABLES = {
    "relative_humidity_2m": "mean_humidity_pct",
    "wind_speed_10m": "avg_wind_mph",
}

STATUS_VALID = "ok"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _section_type(variables: Iterable[str]) -> str:
    array_fields = ", ".join(f"{name} array<double>" for name in variables)
    return f"struct<time array<string>, {array_fields}>"


BODY_SCHEMA = (
    f"daily {_section_type(DAILY_VARIABLES)}, hourly {_section_type(HOURLY_VARIABLES)}"
)


def is_valid_request() -> Column:
    """Return whether a site has valid coordinates and a date range of at least one day."""
    return expr(
        "abs(latitude) <= 90 AND abs(longitude) <= 180 AND start_date <= end_date"
    )


def weather_requests(sites: DataFrame, endpoint: str = ARCHIVE_URL) -> DataFrame:
    """Build one request per site, with a null `url` if the coordinates or dates are invalid."""
    timezone = coalesce("timezone", lit(DEFAULT_TIMEZONE))
    common_params = {
        "daily": ",".join(DAILY_VARIABLES),
        "hourly": ",".join(HOURLY_VARIABLES),
        **UNITS,
    }
    site_columns = ("latitude", "longitude", "start_date", "end_date")
    url = format_string(
        "%s?latitude=%s&longitude=%s&start_date=%s&end_date=%s&timezone=%s&%s",
        lit(endpoint),
        *[col(name).cast("string") for name in site_columns],
        url_encode(timezone),
        lit(urlencode(common_params)),
    )
    return sites.select(
        "site_id",
        "start_date",
        "end_date",
        timezone.alias("timezone"),
        when(is_valid_request(), url).alias("url"),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse and validate each response body against BODY_SCHEMA.

    Adds the structs `daily` and `hourly`, with typed `time` arrays, and a `status`, which is the
    first of these that applies:

    - http_error: the request timed out or returned a status of 400 or above
    - bad_json: the body is not exactly one JSON object
    - missing_field: an array is missing, or a variable contains non-numeric values
    - ragged: the arrays of a section differ in length
    - bad_time: a time is not a valid date or local time, or a daily date is duplicated
    - ok
    """
    typed = responses.withColumn(
        "_items", evaluate_once(_parse_with_sentinel(BODY_SCHEMA + ", "))
    )
    daily, hourly = (get("_items", 0)[section] for section in ("daily", "hourly"))
    sections = struct(
        daily.withField("time", transform(daily["time"], parse_iso_date)).alias(
            "daily"
        ),
        hourly.withField("time", transform(hourly["time"], parse_local_time)).alias(
            "hourly"
        ),
    )
    parsed = typed.withColumn("_sections", evaluate_once(sections)).select(
        "*", "_sections.*"
    )
    return parsed.withColumn("status", _validation_status()).drop("_items", "_sections")


def _parse_with_sentinel(fields: str) -> Column:
    """Parse '[<body>, <sentinel>]', since `from_json` alone ignores text after the first value."""
    wrapped = concat(
        lit("["), "body", lit(',{"_end":'), octet_length("body"), lit("}]")
    )
    return from_json(wrapped, f"array<struct<{fields}_end string>>", _STRICT_JSON)


def _is_single_json_object(items: Column) -> Column:
    has_sentinel = get(items, 1)["_end"] == octet_length("body").cast("string")
    return ((size(items) == 2) & get(items, 0).isNotNull() & has_sentinel).eqNullSafe(
        True
    )


def _validation_status() -> Column:
    daily = [f"daily.{name}" for name in DAILY_VARIABLES]
    hourly = [f"hourly.{name}" for name in HOURLY_VARIABLES]
    null_checks = [
        f"{array} IS NULL" for array in ["daily.time", "hourly.time", *daily, *hourly]
    ]
    length_checks = [f"size({array}) != size(daily.time)" for array in daily]
    length_checks += [f"size({array}) != size(hourly.time)" for array in hourly]
    time_check = """
        size(array_distinct(array_compact(daily.time))) < size(daily.time)
        OR exists(hourly.time, time -> time IS NULL)
    """
    # The typed parse returns null for both syntax errors and type mismatches. A second, untyped
    # parse runs only on those rows to distinguish the two.
    is_incomplete = ~_is_single_json_object(col("_items")) | expr(
        " OR ".join(null_checks)
    )
    is_well_formed = exists(F.array(_parse_with_sentinel("")), _is_single_json_object)
    return (
        when(expr("http_status IS NULL OR http_status >= 400"), "http_error")
        .when(
            is_incomplete, when(is_well_formed, "missing_field").otherwise("bad_json")
        )
        .when(expr(" OR ".join(length_checks)), "ragged")
        .when(expr(time_check), "bad_time")
        .otherwise(STATUS_VALID)
    )


def is_valid_response() -> Column:
    """Return whether a parsed response passed validation."""
    return col("status") == STATUS_VALID


def audit_responses(parsed: DataFrame) -> DataFrame:
    """Return one row per parsed response with its status and, if valid, its date coverage."""
    coverage = {
        "n_days": size("daily.time"),
        "n_hours": size("hourly.time"),
        "first_date": array_min("daily.time"),
        "last_date": array_max("daily.time"),
    }
    metrics = [
        when(is_valid_response(), value).alias(name) for name, value in coverage.items()
    ]
    return parsed.select("response_id", "site_id", "status", *metrics)


def daily_entries() -> Column:
    """Zip a parsed response's daily arrays into an array of (date, measures) structs."""
    measures = [
        col(f"daily.{name}").alias(measure) for name, measure in DAILY_VARIABLES.items()
    ]
    return arrays_zip(col("daily.time").alias("date"), *measures)


def hourly_entries() -> Column:
    """Zip a parsed response's hourly arrays into an array of (local_time, variables) structs."""
    variables = [col(f"hourly.{name}").alias(name) for name in HOURLY_VARIABLES]
    return arrays_zip(col("hourly.time").alias("local_time"), *variables)


def unnest_daily(parsed: DataFrame) -> DataFrame:
    """Explode each valid response into one row per day."""
    return parsed.filter(is_valid_response()).select(
        "response_id", "site_id", inline(daily_entries())
    )


def unnest_hourly(parsed: DataFrame) -> DataFrame:
    """Explode each valid response into one row per hour, including its array position."""
    exploded = parsed.filter(is_valid_response()).select(
        "response_id", "site_id", posexplode(hourly_entries()).alias("position", "hour")
    )
    return exploded.select(
        "response_id",
        "site_id",
        "position",
        "hour.local_time",
        col("hour.local_time").cast("date").alias("date"),
        *[f"hour.{name}" for name in HOURLY_VARIABLES],
    )
