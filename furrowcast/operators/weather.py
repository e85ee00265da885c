"""Build daily weather per site from stored history, API responses and the sensor feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    date_add,
    date_sub,
    datediff,
    inline_outer,
    lag,
    lit,
    struct,
    transform,
    when,
)

from furrowcast.columns import MEASURES, SITE_DAY
from furrowcast.functions.dates import calendar_features
from furrowcast.functions.numbers import nan_to_null
from furrowcast.operators.cleaning import round_doubles
from furrowcast.operators.ranking import latest_rows
from furrowcast.operators.series import (
    add_series_features,
    rolling_mean,
    rolling_sum,
    rows_since,
)
from furrowcast.sources.weather_service import (
    DAILY_VARIABLES,
    HOURLY_VARIABLES,
    daily_entries,
    hourly_entries,
    is_valid_response,
)

RAIN_THRESHOLD_IN = 0.01
WEATHER_DECIMALS = 3
RESPONSE_ORDER = ["fetched_at", "response_id"]

TRAILING_WEATHER = {
    "temp_3day_avg_f": rolling_mean("mean_temp_f", 3),
    "temp_5day_avg_f": rolling_mean("mean_temp_f", 5),
    "precip_3day_sum_in": rolling_sum("precip_in", 3),
    "precip_5day_sum_in": rolling_sum("precip_in", 5),
    "wind_3day_avg_mph": rolling_mean("avg_wind_mph", 3),
    "et0_3day_sum_in": rolling_sum("et0_in", 3),
}
TRAILING_REACH = max(feature.reach for feature in TRAILING_WEATHER.values())


def deduplicate_days(weather: DataFrame) -> DataFrame:
    """Deduplicate weather to one row per site and date, converting NaN to null.

    Partial aggregation merges duplicates before the shuffle; conflicts resolve to the maximum of
    each measure. With at most one row per date, windows partitioned by site are safely bounded.
    """
    measures = [F.max(nan_to_null(name)).alias(name) for name in MEASURES]
    return weather.groupBy(*SITE_DAY).agg(*measures)


def response_days(responses: DataFrame) -> DataFrame:
    """Return the measures per site and date, all from the latest valid response for that date."""
    return latest_response_days(listed_days(responses))


def latest_response_days(daily_records: DataFrame) -> DataFrame:
    """Deduplicate `listed_days` output, keeping the latest response per site and date."""
    days = daily_records.select(*SITE_DAY, "response_id", "fetched_at", *MEASURES)
    return latest_rows(days.filter("date IS NOT NULL"), SITE_DAY, RESPONSE_ORDER)


def listed_days(
    responses: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Flatten parsed responses to one row of measures per valid response and listed day.

    An invalid response yields a single row with a null date. `passthrough_cols` are copied from
    each response to all of its rows.

    Daily and hourly entries are exploded together, so one aggregation both averages the hourly
    values and merges them with the daily ones. Only one row per response and day is shuffled.
    """

    def build_entry(
        date: Column, day: Column | None = None, hour: Column | None = None
    ) -> Column:
        fields = {"date": date.cast("date"), "day": lit(day), "hour": lit(hour)}
        return struct(*[value.alias(name) for name, value in fields.items()])

    entries = concat(
        transform(daily_entries(), lambda day: build_entry(day["date"], day=day)),
        transform(
            hourly_entries(), lambda hour: build_entry(hour["local_time"], hour=hour)
        ),
    )
    daily_aggs = [
        F.max(f"day.{measure}").alias(measure) for measure in DAILY_VARIABLES.values()
    ]
    hourly_aggs = [
        avg(f"hour.{name}").alias(measure) for name, measure in HOURLY_VARIABLES.items()
    ]
    response_cols = [*dict.fromkeys(["site_id", *RESPONSE_ORDER, *passthrough_cols])]
    return (
        responses.select(
            *response_cols, inline_outer(when(is_valid_response(), entries))
        )
        .groupBy(*response_cols, "date")
        .agg(*daily_aggs, *hourly_aggs, count("day.date").alias("listings"))
        .filter("listings > 0 OR date IS NULL")
        .select(*response_cols, "date", *MEASURES)
    )


def weather_table(
    days: DataFrame, rain_threshold_in: float = RAIN_THRESHOLD_IN
) -> DataFrame:
    """Add rolling, days-since-rain and calendar features to deduplicated daily weather.

    Values are rounded to three decimals. `days_since_rain` is null until a site's first recorded
    rain, because its true value is unknown.
    """
    days_since_rain = rows_since(
        col("precip_in") >= rain_threshold_in, null_before_first=True
    )
    features = {**TRAILING_WEATHER, "days_since_rain": days_since_rain}
    table = add_series_features(
        days.select(*SITE_DAY, *MEASURES), ["site_id"], ["date"], features
    )
    return round_doubles(table.withColumns(calendar_features()), WEATHER_DECIMALS)


def daily_rollup(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and compute mean humidity and wind per site and local date.

    Deduplication partitions by reading and the averaging uses partial aggregation, so a site with
    many sensor masts does not cause skew.
    """
    return daily_means(deduplicate_readings(readings))


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by ID, deriving the local `date` and converting NaN to null.

    Readings without a timestamp are dropped.
    """
    dated_readings = readings.filter(col("local_time").isNotNull()).select(
        "reading_id",
        "site_id",
        col("local_time").cast("date").alias("date"),
        *[nan_to_null(name).alias(name) for name in HOURLY_VARIABLES],
    )
    return dated_readings.dropDuplicates(["reading_id"])


def daily_means(readings: DataFrame) -> DataFrame:
    """Aggregate `deduplicate_readings` output to a count and means per site and date."""
    means = [avg(name).alias(measure) for name, measure in HOURLY_VARIABLES.items()]
    return readings.groupBy(*SITE_DAY).agg(count("*").alias("n_readings"), *means)


def with_feed_means(days: DataFrame, rollup: DataFrame) -> DataFrame:
    """Left join the sensor feed's daily means onto deduplicated daily weather."""
    feed_means = rollup.withColumnsRenamed(
        {"mean_humidity_pct": "feed_humidity_pct", "avg_wind_mph": "feed_wind_mph"}
    )
    return days.join(feed_means, SITE_DAY, "left").fillna(0, ["n_readings"])


def missing_ranges(sites: DataFrame, weather: DataFrame) -> DataFrame:
    """Find the contiguous date ranges missing from each site's weather history.

    The expected range runs from the site's start date, or its first stored date if earlier,
    through its end date. Gaps are detected between consecutive stored dates, with a sentinel row
    one day past the end to close the last gap, which avoids generating a date spine.
    """
    site_ranges = sites.filter("start_date <= end_date").select(
        "site_id", "start_date", "end_date"
    )
    stored_dates = weather.select(*SITE_DAY).distinct()
    sentinel_rows = site_ranges.withColumn("date", date_add("end_date", 1))
    site_window = Window.partitionBy("site_id")
    day_after_previous = date_add(lag("date").over(site_window.orderBy("date")), 1)
    return (
        stored_dates.unionByName(sentinel_rows, allowMissingColumns=True)
        .select(
            "site_id",
            coalesce(day_after_previous, F.max("start_date").over(site_window)).alias(
                "gap_start"
            ),
            date_sub("date", 1).alias("gap_end"),
            F.max("end_date").over(site_window).alias("end_date"),
        )
        .filter("gap_start <= gap_end AND gap_end <= end_date")
        .withColumn("n_days", datediff("gap_end", "gap_start") + 1)
        .drop("end_date")
    )


def backfill_sites(sites: DataFrame, weather: DataFrame) -> DataFrame:
    """Return one site row per gap to backfill, with the gap as its start and end dates."""
    renames = {"gap_start": "start_date", "gap_end": "end_date"}
    gaps = (
        missing_ranges(sites, weather)
        .select("site_id", *renames)
        .withColumnsRenamed(renames)
    )
    return sites.drop(*renames.values()).join(gaps, "site_id")
