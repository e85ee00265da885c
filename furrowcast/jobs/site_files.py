"""Validate the CSV files submitted by sites, and build tables and models from them."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bool_or,
    col,
    concat_ws,
    explode,
    lit,
    when,
)

from furrowcast.columns import TARGET, WEATHER_FEATURES
from furrowcast.jobs.irrigation_models import train_linear_model, train_neural_model
from furrowcast.jobs.reporting import quarantine_rows
from furrowcast.operators.model_table import (
    PROXY_INPUTS,
    mixed_model_table,
    site_profiles,
)
from furrowcast.sources.files import join_path
from furrowcast.sources.model_tables import read_model_table, write_model_table
from furrowcast.sources.scratch import materialize
from furrowcast.sources.site_files import (
    IRRIGATION_FILE,
    WEATHER_FILE,
    FileLayout,
    filter_accepted_rows,
    audit_files,
    is_accepted,
    parse_files,
)
from furrowcast.sources.tables import (
    create_local_df,
    read_input,
    repartition_small_scan,
    write_json_lines,
)

log = logging.getLogger(__name__)

MIN_TRAINING_ROWS = 10

_RESIDUAL_SCHEMA = """
    model_name string, target_type string, site_id long, position long, date date,
    actual_irrigation double, predicted_irrigation double, error double
"""


@dataclass(frozen=True)
class ValidatedFiles:
    """The materialized records for a set of file layouts, and each file's validation result."""

    parsed: DataFrame
    audit: DataFrame

    def rows(self, layout: FileLayout) -> DataFrame:
        """Return the typed rows of the accepted files with the given layout."""
        return filter_accepted_rows(self.parsed, self.audit, layout)


def validate_site_files(
    spark: SparkSession,
    files_path: str,
    output: str,
    layouts: Sequence[FileLayout] = (WEATHER_FILE, IRRIGATION_FILE),
) -> ValidatedFiles:
    """Parse each file once, and quarantine rejected files with their status under `output`."""
    required_cols = ["site_id", "file_name", "content"]
    files = read_input(spark, files_path, "table of site files", required_cols)
    parsed_dfs = [
        parse_files(repartition_small_scan(files), layout) for layout in layouts
    ]
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    parsed = materialize(reduce(union, parsed_dfs), "file-records")
    audit = materialize(audit_files(parsed), "file-audit")

    rejected = audit.filter(~is_accepted()).select("site_id", "file_name", "status")
    with_content = files.join(rejected, ["site_id", "file_name"])
    quarantine_rows(
        with_content,
        join_path(output, "refused_files"),
        "Refused files",
        *rejected.columns,
    )
    if WEATHER_FILE in layouts:
        missing_counts = (
            audit.select(explode("padded").alias("measure")).groupBy("measure").count()
        )
        for measure, n_files in sorted(missing_counts.collect()):
            log.warning(
                "%d weather files have no %s column; it is filled with 0",
                n_files,
                measure,
            )
    return ValidatedFiles(parsed, audit)


def summarise_site_validation(audit: DataFrame) -> DataFrame:
    """Return each site's `has_log` flag and its `reason` for exclusion from the model table, if any."""
    is_weather = col("file_name") == WEATHER_FILE.file_name
    rejection_reason = F.min(
        when(~is_accepted(), concat_ws(": ", "file_name", "status"))
    )
    has_log = bool_or(~is_weather)
    lacks_proxy_input = bool_or(arrays_overlap("padded", lit(PROXY_INPUTS)))
    reason = (
        when(rejection_reason.isNotNull(), rejection_reason)
        .when(~bool_or(is_weather), f"no {WEATHER_FILE.file_name}")
        .when(
            ~has_log & lacks_proxy_input,
            f"no log, and {' or '.join(PROXY_INPUTS)} is absent",
        )
    )
    return audit.groupBy("site_id").agg(
        has_log.alias("has_log"), reason.alias("reason")
    )


def build_from_site_files(
    spark: SparkSession, files_path: str, output: str
) -> DataFrame:
    """Write and return the model table for all sites that pass validation.

    Per-site metadata is written to `output`/site_metadata.json. Skipped sites are written to
    `output`/skipped_sites with the reason.
    """
    validated = validate_site_files(spark, files_path, output)
    site_results = summarise_site_validation(validated.audit)
    skipped = site_results.filter("reason IS NOT NULL").drop("has_log")
    quarantine_rows(
        skipped,
        join_path(output, "skipped_sites"),
        "Skipped sites",
        "site_id",
        "reason",
    )
    table = mixed_model_table(
        validated.rows(WEATHER_FILE),
        validated.rows(IRRIGATION_FILE),
        site_results.filter("reason IS NULL"),
    )
    stored = write_model_table(table, output)
    write_json_lines(site_profiles(stored), join_path(output, "site_metadata.json"))
    return stored


def train_from_site_files(
    spark: SparkSession, files_path: str, output: str
) -> DataFrame:
    """Build the model table in `output`, then train on it with `train_by_target_type`."""
    build_from_site_files(spark, files_path, output)
    return train_by_target_type(spark, output)


def train_by_target_type(
    spark: SparkSession, folder: str, features: Sequence[str] = tuple(WEATHER_FEATURES)
) -> DataFrame:
    """Train a linear and a neural model for each target type of the table stored in `folder`.

    Logged and proxy amounts are not comparable, so they never share a model. A type with fewer
    than MIN_TRAINING_ROWS complete rows is skipped. Each model, its residuals and its test errors
    are written to `folder`/models/TYPE/NAME. Returns the stored residuals of the test split, which
    is the same for both models.
    """
    table, _ = read_model_table(spark, folder)
    complete_rows = table.dropna(subset=[TARGET, *features])
    test_residuals = create_local_df(spark, [], _RESIDUAL_SCHEMA)
    for target_type, n_rows in sorted(
        complete_rows.groupBy("target_type").count().collect()
    ):
        if n_rows < MIN_TRAINING_ROWS:
            log.warning(
                "Skipped the target %s: it has %d complete rows", target_type, n_rows
            )
            continue
        target_rows = complete_rows.filter(col("target_type") == target_type)
        for name, train in {
            "linear": train_linear_model,
            "neural": train_neural_model,
        }.items():
            log.info("Training the %s model of the target %s", name, target_type)
            residuals = train(
                target_rows, join_path(folder, "models", target_type, name), features
            ).residuals
            tagged = residuals.withColumns(
                {"model_name": lit(name), "target_type": lit(target_type)}
            )
            test_residuals = test_residuals.unionByName(
                tagged.filter("split = 'test'").drop("split")
            )
    return test_residuals
