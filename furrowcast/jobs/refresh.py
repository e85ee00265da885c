"""Incrementally refresh a stored model table with new and late-arriving weather and log entries."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    date_sub,
    desc,
    min_by,
    struct,
    when,
    zeroifnull,
)

from furrowcast.columns import LOG_NUMERIC_COLUMNS, LOG_TEXT_COLUMNS, SITE_DAY
from furrowcast.functions.expressions import quoted
from furrowcast.jobs.merged_tables import MergedTables
from furrowcast.jobs.model_dataset import store_model_dataset
from furrowcast.operators.cleaning import ensure_measures
from furrowcast.operators.model_table import (
    COUNTERS,
    LOG_ORDER,
    PROXY_INPUTS,
    incremental_logged_rows,
    proxy_rows,
)
from furrowcast.operators.ranking import earliest_rows
from furrowcast.operators.weather import TRAILING_REACH, deduplicate_days
from furrowcast.session import session_setting
from furrowcast.sources.files import exists, join_path
from furrowcast.sources.keyed_table import KeyedTable
from furrowcast.sources.model_tables import METADATA_FILE
from furrowcast.sources.scratch import materialize
from furrowcast.sources.tables import create_local_df, require_columns

LOOK_BACK_DAYS = 21
# Logs can be sparse or pause for a season, so the lookback widens for sites with too few rows.
LOG_LOOK_BACK_DAYS = (LOOK_BACK_DAYS, 180, 1500)

_SHUFFLE_BY_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def refresh_model_dataset(
    weather: DataFrame | None, folder: str, logs: DataFrame | None = None
) -> DataFrame:
    """Merge a delivery of weather days, log entries or both into the model table in `folder`.

    Updates the table stored by `build_model_dataset`, or creates one. Days may be new, late or
    revised. Entries may be new, late or redelivered, and each needs a unique `log_id`; use
    `ingest_log_delivery` for entries without one.

    Only the delivery's sites are recomputed, each from a few rows before its earliest change.
    Only partitions with changed rows are rewritten, in both the table and its CSV copy, and read
    to update the metadata. An interrupted run must be retried before the next delivery.

    Returns the stored table, with a `change` of 'inserted', 'updated' or 'unchanged' on each row.
    """
    if weather is None and logs is None:
        raise ValueError("A delivery needs weather days, log entries or both")
    spark = (weather or logs).sparkSession
    if weather and not exists(spark, join_path(folder, METADATA_FILE)):
        store_model_dataset(weather.limit(0), logs and logs.limit(0), folder)
    stored = MergedTables.open(spark, folder)
    changes = merge_delivery(stored, weather, logs)
    keys = stored.table.keys
    with_change_type = stored.table.read().join(
        changes.select(*keys, "change"), keys, "left"
    )
    return with_change_type.fillna("unchanged", ["change"])


def merge_delivery(
    stored: MergedTables, weather: DataFrame | None, logs: DataFrame | None
) -> DataFrame:
    """Merge a delivery into open tables and return the changed rows; see `refresh_model_dataset`."""
    weather = weather or _empty_frame_like(stored.weather)
    require_columns(
        weather, SITE_DAY + ([] if stored.logs else PROXY_INPUTS), "weather delivery"
    )
    delivery_dfs = [
        materialize(deduplicate_days(ensure_measures(weather)), "delivered-days")
    ]
    if logs or stored.logs:
        entries = conform_log_entries(logs or _empty_frame_like(stored.logs), stored)
        delivery_dfs.append(materialize(entries.distinct(), "delivered-entries"))
    digest = _compute_digest(delivery_dfs)
    if stored.progress.unfinished not in (None, digest):
        raise ValueError(
            f"The last delivery to {stored.folder} did not finish; repeat it first"
        )
    merge = _merge_entries if stored.logs else _merge_days
    return merge(stored, digest, *delivery_dfs)


def conform_log_entries(logs: DataFrame, stored: MergedTables) -> DataFrame:
    """Align a delivery's columns with the stored log schema and drop entries with a null date."""
    if not stored.logs:
        raise ValueError(
            f"The table in {stored.folder} has the proxy target, so rebuild it"
        )
    require_columns(logs, LOG_ORDER, "log delivery")
    stored_cols = stored.logs.schema.names
    detail_cols = {"irrigation_unit", *LOG_TEXT_COLUMNS, *LOG_NUMERIC_COLUMNS}
    if unknown_cols := sorted(
        detail_cols.intersection(logs.columns).difference(stored_cols)
    ):
        raise ValueError(
            f"The stored table has no column {', '.join(unknown_cols)}; rebuild it"
        )
    aligned = _empty_frame_like(stored.logs).unionByName(logs, allowMissingColumns=True)
    return aligned.select([*map(quoted, stored_cols)]).filter("date IS NOT NULL")


def get_day_lookback_spans(days: DataFrame, store: KeyedTable) -> DataFrame:
    """Return each site's earliest new date (`first_day`) and lookback start date (`since`).

    `since` is LOOK_BACK_DAYS before `first_day`, or null (read the full history) if that range has
    too few stored rows to fill a trailing window.
    """
    first_days = days.groupBy("site_id").agg(F.min("date").alias("first_day"))
    spans = first_days.withColumn("since", date_sub("first_day", LOOK_BACK_DAYS))
    lookback_counts = (
        store.read_since(spans).filter("date < first_day").groupBy("site_id").count()
    )
    since = when(col("count") >= TRAILING_REACH, col("since")).alias("since")
    resolved = spans.join(lookback_counts, "site_id", "left").select(
        "site_id", "first_day", since
    )
    return materialize(resolved, "site-spans")


def get_row_lookback_spans(
    changed: DataFrame, table: KeyedTable, min_rows: int = TRAILING_REACH
) -> DataFrame:
    """Return each site's earliest changed date (`first_day`) and lookback start date (`since`).

    `since` is the latest start date that covers `min_rows` rows before `first_day`. Progressively
    longer lookbacks are tried; if none has enough rows, `since` is null (read the full history).
    """
    pending = changed.groupBy("site_id").agg(F.min("date").alias("first_day"))
    resolved = []
    date_desc_window = Window.partitionBy("site_id").orderBy(desc("date"))
    for n_days in LOG_LOOK_BACK_DAYS:
        history = table.read_since(
            pending.withColumn("since", date_sub("first_day", n_days))
        )
        daily_counts = history.filter("date < first_day").groupBy(*SITE_DAY).count()
        candidates = daily_counts.withColumn(
            "n", F.sum("count").over(date_desc_window)
        ).filter(col("n") >= min_rows)
        start_dates = candidates.groupBy("site_id").agg(F.max("date").alias("since"))
        spans = materialize(pending.join(start_dates, "site_id", "left"), "site-spans")
        resolved.append(spans.filter("since IS NOT NULL"))
        unresolved = spans.filter("since IS NULL")
        if (pending := unresolved.drop("since")).isEmpty():
            break
    return reduce(DataFrame.union, resolved, unresolved)


def _merge_days(stored: MergedTables, digest: str, days: DataFrame) -> DataFrame:
    stored.begin(digest)
    changes = _merge_rows(stored, digest, *_upsert_days_and_recompute(stored, days))
    stored.finish()
    return changes


def _merge_entries(
    stored: MergedTables, digest: str, days: DataFrame, entries: DataFrame
) -> DataFrame:
    """Merge days and log entries, writing the inputs last so that a retry still sees them as new."""
    revised = _detect_changes(days, stored.weather.read_near(days), SITE_DAY).drop(
        "change"
    )
    new_days = materialize(revised, "new-days")
    new_entries = _exclude_stored_entries(stored, entries)
    changes = _merge_rows(
        stored, digest, *_recompute_logged_rows(stored, new_days, new_entries)
    )
    if not new_days.isEmpty():
        stored.weather.upsert(new_days)
    stored.logs.insert_missing(new_entries)
    stored.finish(entries.agg(F.max("log_id")).first()[0])
    return changes


def _merge_rows(
    stored: MergedTables, digest: str, recomputed: DataFrame, existing: DataFrame
) -> DataFrame:
    # Recomputed days are already partitioned by site; reuse that partitioning to avoid a shuffle.
    with session_setting(recomputed.sparkSession, _SHUFFLE_BY_ALL_KEYS, "false"):
        changes = materialize(
            _detect_changes(recomputed, existing, stored.table.keys), "changed-rows"
        )
    stored.begin(digest, stored.table.partitions_of(changes))
    if stored.progress.stale:
        stored.table.upsert(changes)
    return changes


def _upsert_days_and_recompute(
    stored: MergedTables, days: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert the days and return the proxy rows they can affect, as (recomputed, existing)."""
    stored.weather.upsert(days)
    spans = get_day_lookback_spans(days, stored.weather)
    existing = stored.table.read_since(spans)
    counter_aggs = [min_by(name, "date").alias(f"_first_{name}") for name in COUNTERS]
    initial_counters = (
        existing.filter("since IS NOT NULL").groupBy("site_id").agg(*counter_aggs)
    )

    # A counter equal to the row number has not been reset since the start of the lookback.
    row_number = col("_row_number")
    date_window = Window.partitionBy("site_id").orderBy("date")
    offsets = {
        name: when(col(name) == row_number, col(f"_first_{name}") - 1)
        for name in COUNTERS
    }
    recomputed = (
        proxy_rows(stored.weather.read_since(spans))
        .withColumn("_row_number", F.row_number().over(date_window))
        # A hash join preserves the row order, so change detection avoids another sort.
        .join(
            spans.join(initial_counters, "site_id", "left").hint("shuffle_hash"),
            "site_id",
        )
        .withColumns({name: col(name) + zeroifnull(offsets[name]) for name in COUNTERS})
        .filter("date >= first_day")
    )
    return recomputed.select(stored.table.schema.names), existing


def _exclude_stored_entries(stored: MergedTables, entries: DataFrame) -> DataFrame:
    """Return the new entries. Only IDs up to `last_log_id` need a full scan for collisions."""
    changes = _detect_changes(entries, stored.logs.read_near(entries), ["log_id"])
    new_entries = materialize(changes.drop("change"), "new-entries")
    possible_collisions = new_entries.filter(
        col("log_id") <= stored.progress.last_log_id
    )
    ids = entries.select("log_id")
    if not possible_collisions.isEmpty():
        ids = ids.union(
            stored.logs.read()
            .select("log_id")
            .join(possible_collisions, "log_id", "left_semi")
        )
    if collision := ids.groupBy("log_id").count().filter("count > 1").first():
        raise ValueError(f"Two different entries have the log_id {collision.log_id}")
    return new_entries


def _recompute_logged_rows(
    stored: MergedTables, days: DataFrame, entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that new days and entries can affect, as (recomputed, existing)."""
    # A weather day affects the table only if it has a matching log entry.
    logged_days = (
        stored.logs.read_near(days).select(*SITE_DAY).distinct().join(days, SITE_DAY)
    )
    changed_days = entries.select(*SITE_DAY).union(logged_days.select(*SITE_DAY))
    spans = get_row_lookback_spans(
        materialize(changed_days.distinct(), "changed-days"), stored.table
    )

    unchanged_days = stored.weather.read_since(spans).join(days, SITE_DAY, "left_anti")
    weather = unchanged_days.select(days.columns).union(days)
    logs = stored.logs.read_since(spans).drop("first_day", "since").unionByName(entries)
    existing = stored.table.read_since(spans)
    counters = existing.filter("since IS NOT NULL").select(*LOG_ORDER, *COUNTERS)
    recomputed = incremental_logged_rows(
        weather, logs, earliest_rows(counters, ["site_id"], LOG_ORDER)
    )
    lookback_rows = existing.filter("date < first_day")
    return recomputed.join(lookback_rows, "log_id", "left_anti"), existing


def _empty_frame_like(table: KeyedTable) -> DataFrame:
    return create_local_df(table.spark, [], table.schema)


def _compute_digest(delivery_dfs: list[DataFrame]) -> str:
    """Return an order-independent fingerprint of a delivery. Assumes its rows are distinct."""
    hashes = reduce(
        DataFrame.union, [df.selectExpr("xxhash64(*) AS row") for df in delivery_dfs]
    )
    return "{} rows, {}".format(*hashes.agg(count("*"), bit_xor("row")).first())


def _detect_changes(
    incoming: DataFrame, stored: DataFrame, keys: list[str]
) -> DataFrame:
    """Return incoming rows that are new or differ from `stored`, with the type in `change`."""
    values = struct(*[quoted(name) for name in incoming.columns if name not in keys])
    stored_values = col("_stored")
    change = when(stored_values.isNull(), "inserted").when(
        values != stored_values, "updated"
    )
    joined = incoming.join(stored.select(*keys, values.alias("_stored")), keys, "left")
    return (
        joined.withColumn("change", change).filter("change IS NOT NULL").drop("_stored")
    )
