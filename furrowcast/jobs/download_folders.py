"""Sync a download store with a plain folder of photos.

The folder is curated manually and may contain photos that predate the store. Existing files are
therefore never downloaded again or overwritten; a run copies only what is missing on either side.
"""

import math
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    every,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    some,
    when,
)

from furrowcast.functions.photo_files import detect_photo_fault
from furrowcast.jobs.downloads import (
    STORE_SCHEMA,
    filter_accepted_files,
    download_images,
    read_store,
    get_download_candidates,
)
from furrowcast.operators.ranking import earliest_rows
from furrowcast.sources.file_tree import list_tree, with_content, write_tree
from furrowcast.sources.files import join_path
from furrowcast.sources.scratch import materialize, iter_stored_slices
from furrowcast.sources.tables import (
    append_parquet,
    to_struct_type,
    create_local_df,
    get_shuffle_task_count,
)
from furrowcast.sources.transport import HttpTransport, Transport

BYTES_PER_TASK = 256 << 20


class FolderSyncResult(NamedTuple):
    """Reports from `import_existing_files`, `download_images` and `export_missing_files`."""

    found: DataFrame
    lines: DataFrame
    files: DataFrame


def download_into_folder(
    observations: DataFrame,
    output: str,
    folder: str,
    limit: int | None = None,
    transport: Transport = HttpTransport(),
    max_refusals: int | None = None,
) -> FolderSyncResult:
    """Sync the store at `output` with `folder`, downloading photos that are missing from both."""
    import_report = import_existing_files(observations, output, folder)
    download_report = download_images(
        observations, output, limit, transport, max_refusals=max_refusals
    )
    return FolderSyncResult(
        import_report,
        download_report,
        export_missing_files(observations.sparkSession, output, folder),
    )


def import_existing_files(
    observations: DataFrame,
    output: str,
    folder: str,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Import files in `folder` that match an observation, attributing each to its first match.

    Each commit writes about `bytes_per_task` per task, and a restart reads only files not yet
    stored. Returns every file with its size and a `status`: 'adopted' (imported), 'stored' (name
    already in the store), 'unlisted' (no matching observation) or 'broken' (rejected by a store
    that accepts only complete photos). A missing folder is treated as empty.
    """
    spark = observations.sparkSession
    run_id = uuid.uuid4().hex
    candidates = earliest_rows(
        get_download_candidates(observations), ["file_name"], ["line_no"]
    )
    stored_files = read_store(spark, output).select("file_name", "run_id")
    status = (
        when(isnotnull("run_id"), "stored")
        .when(isnull("image_url"), "unlisted")
        .otherwise("adopted")
    )
    folder_files = _list_folder_files(spark, folder).join(
        candidates, "file_name", "left"
    )
    file_statuses = folder_files.join(stored_files, "file_name", "left").withColumn(
        "status", status
    )
    report = materialize(file_statuses, "folder-files")

    listing_columns = {"path": col("file_name"), "size_bytes": col("found_bytes")}
    files_to_import = report.filter("status = 'adopted'").withColumns(listing_columns)
    if (n_bytes := files_to_import.agg(F.sum("size_bytes")).first()[0]) is not None:
        n_commits = math.ceil(
            n_bytes / (bytes_per_task * get_shuffle_task_count(spark))
        )
        metadata_columns = {
            "id": col("id").cast("string"),
            "size_bytes": octet_length("content").cast("long"),
            "sha256": sha2("content", 256),
            "fault": detect_photo_fault(),
            "run_id": lit(run_id),
        }
        for batch in iter_stored_slices(files_to_import, ["file_name"], n_commits):
            files = filter_accepted_files(
                with_content(batch, folder).withColumns(metadata_columns), output
            )
            append_parquet(
                files.select(to_struct_type(STORE_SCHEMA).names),
                join_path(output, "files"),
            )
    imported_files = (
        read_store(spark, output)
        .filter(col("run_id") == run_id)
        .select("file_name", "sha256")
    )
    return report.join(imported_files, "file_name", "left").selectExpr(
        "file_name",
        "found_bytes AS size_bytes",
        "if(status = 'adopted' AND sha256 IS NULL, 'broken', status) AS status",
    )


def export_missing_files(spark: SparkSession, output: str, folder: str) -> DataFrame:
    """Export stored files missing from `folder`, without overwriting or deleting existing files.

    Returns every stored file with its size, its hash and an `action`: 'written', 'kept', or
    'differs' if the folder has a file with the same name but a different size.
    """
    store = read_store(spark, output)
    action = (
        when(isnull("found_bytes"), "written")
        .when(col("found_bytes") == col("size_bytes"), "kept")
        .otherwise("differs")
    )
    file_actions = store.join(
        _list_folder_files(spark, folder), "file_name", "left"
    ).select("file_name", "size_bytes", "sha256", action.alias("action"), "run_id")
    report = materialize(file_actions, "folder-actions")
    write_tree(
        _select_files_to_write(store, report).withColumnRenamed("file_name", "path"),
        folder,
    )
    return report.drop("run_id")


def _select_files_to_write(store: DataFrame, report: DataFrame) -> DataFrame:
    """Select stored files marked 'written' in the report, filtering by `run_id` where possible.

    Each Parquet file belongs to one run, so predicate pushdown skips runs with nothing to export.
    Only partially exported runs need a join; entirely new runs avoid a shuffle.
    """
    is_new = col("action") == "written"
    by_run = report.groupBy("run_id").agg(
        every(is_new).alias("all"), some(is_new).alias("any")
    )
    pending_runs = by_run.filter(by_run["any"]).collect()
    full_run_files = store.filter(
        col("run_id").isin([run.run_id for run in pending_runs if run.all])
    )
    if not (partial_run_ids := [run.run_id for run in pending_runs if not run.all]):
        return full_run_files
    missing_names = report.filter(is_new & col("run_id").isin(partial_run_ids)).select(
        "file_name"
    )
    partial_run_files = store.filter(col("run_id").isin(partial_run_ids)).join(
        missing_names, "file_name", "left_semi"
    )
    return full_run_files.unionByName(partial_run_files)


def _list_folder_files(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return list_tree(spark, folder).selectExpr(
            "path AS file_name", "size_bytes AS found_bytes"
        )
    except FileNotFoundError:
        return create_local_df(spark, [], "file_name string, found_bytes long")
