"""Resumable download of the photos in an observation list into a store.

A run first requests the primary (earliest) URL of every file name, then the fallback URLs of the
file names that failed. Both passes are batched by URL hash, so all file names that share a URL are
joined to its response in the same batch, and no batch reads another's content. When URLs are joined
to content, a task holds only the URL side in memory.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    octet_length,
    sha2,
    when,
)

from furrowcast.functions.names import url_file_name
from furrowcast.functions.photo_files import detect_photo_fault
from furrowcast.jobs.reporting import quarantine_rows
from furrowcast.operators.ranking import earliest_rows, first_rows
from furrowcast.operators.request_budget import failure_history
from furrowcast.operators.skew import RangeBounds, salted_join, sample_range_bounds
from furrowcast.sources.file_tree import write_tree
from furrowcast.sources.files import exists, join_path, write_json
from furrowcast.sources.scratch import materialize, scratch_scope, iter_stored_slices
from furrowcast.sources.tables import append_parquet, lookup_join_hint, read_if_present
from furrowcast.sources.transport import HttpTransport, Transport, is_success, url_host

PHOTO_TIMEOUT_S = 30

STORE_SCHEMA = """
    file_name string, id string, line_no long, image_url string,
    size_bytes long, sha256 string, fault string, content binary, run_id string
"""
_LINK_KEYS = ["image_url", "file_name"]
_BY_NAME = ["file_name", "line_no"]
_BY_LINK = ["image_url", "line_no"]
_RESPONSE_SCHEMA = """
    image_url string, http_status int, content binary, error string, fault string, run_id string
"""
_PHOTO_VALIDATION_MARKER = "whole_photos_only.json"


def get_download_candidates(observations: DataFrame) -> DataFrame:
    """Return the observations that have a URL, with the target `file_name` of each photo."""
    file_name = url_file_name(col("id"), col("image_url"))
    with_url = observations.filter(col("image_url") != "")
    return with_url.select("line_no", "id", "image_url", file_name.alias("file_name"))


def read_store(spark: SparkSession, output: str) -> DataFrame:
    """Read the files downloaded to `output` so far, one row per file name, with any `fault`."""
    return filter_accepted_files(
        read_if_present(spark, join_path(output, "files"), STORE_SCHEMA), output
    )


def enable_photo_validation(spark: SparkSession, output: str) -> None:
    """Treat responses flagged by `detect_photo_fault` as failures in all future runs on `output`.

    Hosts also return error pages and truncated files with status 200, which would otherwise occupy
    their file names permanently. Invalid files that are already stored count as missing, so the
    next run retries only those, followed by their fallback URLs. Faults are recorded at write time,
    so enabling validation does not read or rewrite any photo.
    """
    write_json(spark, True, join_path(output, _PHOTO_VALIDATION_MARKER))


def filter_accepted_files(files: DataFrame, output: str) -> DataFrame:
    """Drop files with a `fault` if photo validation is enabled for the store at `output`."""
    return (
        files.filter("fault IS NULL")
        if _is_photo_validation_enabled(files.sparkSession, output)
        else files
    )


def summarise_failed_links(spark: SparkSession, output: str) -> DataFrame:
    """Return each failed URL with its host and the number of runs it failed and was refused in."""
    history = failure_history(
        _read_stored_responses(spark, output).filter(~is_success()), ["image_url"]
    )
    host = url_host("image_url").alias("host")
    return history.select("image_url", host, "n_failures", "n_refusals")


def download_images(
    observations: DataFrame,
    output: str,
    limit: int | None = None,
    transport: Transport = HttpTransport(),
    run_name: str | None = None,
    max_refusals: int | None = None,
) -> DataFrame:
    """Download the photos of the first `limit` rows with a URL, skipping stored file names.

    Each file name keeps its first successful download in line order, and a run requests a URL at
    most once. The store is append-only and written in batches sized by the transport, so an
    interrupted run loses little work. Returns one row per line with a `status` of 'saved', 'skipped'
    or 'failed'. Failures and their causes are also written to `output`/failures/run=`run_name`.

    Previous failures are retried. With `max_refusals`, a URL that was refused in that many runs
    fails without a request, and its file name falls back to the next URL.
    """
    spark = observations.sparkSession
    candidates = _limit_download_candidates(observations, limit)
    name_bounds = sample_range_bounds(candidates, _BY_NAME)
    link_bounds = sample_range_bounds(candidates, _BY_LINK)
    run = _DownloadRun(spark, output, transport, link_bounds, uuid.uuid4().hex)

    dead_links = (
        None if max_refusals is None else _find_dead_links(spark, output, max_refusals)
    )
    eligible = (
        _salted_anti_join(candidates, dead_links, "image_url", link_bounds)
        if dead_links
        else candidates
    )
    pending = materialize(
        _get_pending_links(eligible, output, name_bounds), "pending-links"
    )
    run.save_first_links(pending)
    fallbacks = materialize(
        _exclude_stored_files(pending.filter("NOT is_first"), output, name_bounds),
        "fallbacks",
    )
    if not fallbacks.isEmpty():
        run.fetch_fallbacks(fallbacks)
        run.save_fallbacks(fallbacks)

    statuses = _build_status_report(
        candidates, read_store(spark, output), run.id, name_bounds
    )
    report = materialize(statuses, "line-statuses")
    failed = report.filter("status = 'failed'").select(*candidates.columns)
    causes = (
        run.failures().unionByName(dead_links, allowMissingColumns=True)
        if dead_links
        else run.failures()
    )
    failures = salted_join(failed, causes, ["image_url"], link_bounds)
    failures_path = join_path(output, "failures", f"run={run_name or run.id}")
    quarantine_rows(
        failures, failures_path, "Failed downloads", "image_url", "http_status", "error"
    )
    return report.drop("image_url")


def estimate_host_loads(
    observations: DataFrame,
    output: str,
    limit: int | None = None,
    transport: HttpTransport = HttpTransport(),
) -> DataFrame:
    """Estimate the per-host load of `download_images`, assuming no failures. Sends no requests."""
    candidates = _limit_download_candidates(observations, limit)
    pending = _exclude_stored_files(
        candidates, output, sample_range_bounds(candidates, _BY_NAME)
    )
    return transport.host_loads(
        _build_requests(earliest_rows(pending, ["file_name"], ["line_no"]))
    )


@dataclass(frozen=True)
class _DownloadRun:
    """A single run that writes to `output`. `cuts` holds the range bounds for salting skewed URLs.

    In addition to the files, `output`/answers records failed responses and caches the content of
    URLs that may be needed as fallbacks.
    """

    spark: SparkSession
    output: str
    transport: Transport
    cuts: RangeBounds
    id: str

    def save_first_links(self, pending: DataFrame) -> None:
        """Request each file name's primary URL and save the successful downloads in batches."""
        n_commits = self.transport.commits_needed(
            _build_requests(pending.filter("is_first"))
        )
        for batch in iter_stored_slices(pending, ["image_url"], n_commits):
            with scratch_scope(self.spark):
                primary_links, join_hint = batch.filter("is_first"), lookup_join_hint(
                    batch
                )
                # Materialize before use so that recomputation cannot send duplicate requests.
                responses = materialize(
                    self._ask(_build_requests(primary_links)), "photo-answers"
                )
                successes = responses.filter(is_success())
                fallback_urls = (
                    batch.filter("NOT is_first").select("image_url").distinct()
                )
                fallback_responses = successes.join(
                    fallback_urls.hint(join_hint), "image_url", "left_semi"
                )
                self._keep(
                    responses.filter(~is_success()).unionByName(fallback_responses)
                )
                self._save(primary_links, successes, join_hint)

    def fetch_fallbacks(self, fallbacks: DataFrame) -> None:
        """Request the fallback URLs that are not cached and have not failed in this run."""
        resolved = self._answers().filter(is_success() | (col("run_id") == self.id))
        pending_urls = (
            fallbacks.select("image_url")
            .distinct()
            .join(resolved, "image_url", "left_anti")
        )
        requests = materialize(pending_urls.toDF("url"), "fallback-requests")
        for batch in iter_stored_slices(
            requests, ["url"], self.transport.commits_needed(requests)
        ):
            self._keep(self._ask(batch))

    def save_fallbacks(self, fallbacks: DataFrame) -> None:
        """Save each file name's first cached fallback, reading only the required run partitions."""
        cached = self._answers().filter(is_success())
        run_per_url = cached.groupBy("image_url").agg(F.min("run_id").alias("run_id"))
        available = salted_join(fallbacks, run_per_url, ["image_url"], self.cuts)
        selected = materialize(
            earliest_rows(available, ["file_name"], ["line_no"]), "winning-links"
        )
        if run_ids := [
            row.run_id for row in selected.select("run_id").distinct().collect()
        ]:
            join_hint = lookup_join_hint(selected)
            response_keys = (
                selected.select("image_url", "run_id").distinct().hint(join_hint)
            )
            responses = cached.filter(col("run_id").isin(run_ids)).join(
                response_keys, response_keys.columns
            )
            self._save(selected, responses, join_hint)

    def failures(self) -> DataFrame:
        """Return the URLs that failed in this run, with their HTTP status and error."""
        run_failures = self._answers().filter(
            (col("run_id") == self.id) & ~is_success()
        )
        return run_failures.select("image_url", "http_status", "error")

    def _ask(self, requests: DataFrame) -> DataFrame:
        responses = self.transport(requests, PHOTO_TIMEOUT_S).withColumnRenamed(
            "url", "image_url"
        )
        return _apply_photo_validation(
            responses.withColumn("fault", when(is_success(), detect_photo_fault())),
            self.output,
        )

    def _answers(self) -> DataFrame:
        return _read_stored_responses(self.spark, self.output)

    def _keep(self, responses: DataFrame) -> None:
        column_updates = {
            "content": when(is_success(), col("content")),
            "run_id": lit(self.id),
        }
        append_parquet(
            responses.withColumns(column_updates),
            join_path(self.output, "answers"),
            ["run_id"],
        )

    def _save(self, links: DataFrame, successes: DataFrame, join_hint: str) -> None:
        content = coalesce("content", lit(b""))
        files = successes.select(
            "image_url",
            octet_length(content).cast("long").alias("size_bytes"),
            sha2(content, 256).alias("sha256"),
            "fault",
            content.alias("content"),
            lit(self.id).alias("run_id"),
        )
        targets = links.select(
            "file_name", col("id").cast("string"), "line_no", "image_url"
        )
        records = salted_join(
            targets, files, ["image_url"], self.cuts, facts_hint=join_hint
        )
        append_parquet(records, join_path(self.output, "files"))


def _is_photo_validation_enabled(spark: SparkSession, output: str) -> bool:
    return exists(spark, join_path(output, _PHOTO_VALIDATION_MARKER))


def _apply_photo_validation(responses: DataFrame, output: str) -> DataFrame:
    """Treat a response's `fault` as an `error` if photo validation is enabled."""
    if _is_photo_validation_enabled(responses.sparkSession, output):
        return responses.withColumn("error", coalesce("error", "fault"))
    return responses


def _read_stored_responses(spark: SparkSession, output: str) -> DataFrame:
    return _apply_photo_validation(
        read_if_present(spark, join_path(output, "answers"), _RESPONSE_SCHEMA), output
    )


def _find_dead_links(spark: SparkSession, output: str, max_refusals: int) -> DataFrame:
    """Snapshot the URLs that reached `max_refusals`, with an `error`, before the run adds more."""
    if max_refusals < 1:
        raise ValueError("A link cannot be given up before its first refusal")
    dead_links = summarise_failed_links(spark, output).filter(
        col("n_refusals") >= max_refusals
    )
    error = format_string("given up after %d refusal(s)", "n_refusals").alias("error")
    return materialize(dead_links.select("image_url", error), "dead-links")


def _limit_download_candidates(observations: DataFrame, limit: int | None) -> DataFrame:
    candidates = get_download_candidates(observations)
    return candidates if limit is None else first_rows(candidates, ["line_no"], limit)


def _get_pending_links(
    candidates: DataFrame, output: str, name_bounds: RangeBounds
) -> DataFrame:
    """Return the distinct URLs of each missing file, flagging the earliest with `is_first`."""
    links = _exclude_stored_files(
        earliest_rows(candidates, _LINK_KEYS, ["line_no"]), output, name_bounds
    )
    first_lines = candidates.groupBy("file_name").agg(
        F.min("line_no").alias("first_line")
    )
    joined = salted_join(links, first_lines, ["file_name"], name_bounds)
    return joined.selectExpr(*candidates.columns, "line_no = first_line AS is_first")


def _exclude_stored_files(
    links: DataFrame, output: str, name_bounds: RangeBounds
) -> DataFrame:
    return _salted_anti_join(
        links, read_store(links.sparkSession, output), "file_name", name_bounds
    )


def _salted_anti_join(
    left: DataFrame, right: DataFrame, join_key: str, bounds: RangeBounds
) -> DataFrame:
    joined = salted_join(
        left,
        right.select(join_key, lit(True).alias("found")),
        [join_key],
        bounds,
        "left",
    )
    return joined.filter("found IS NULL").drop("found")


def _build_requests(links: DataFrame) -> DataFrame:
    return links.select(col("image_url").alias("url")).distinct()


def _build_status_report(
    candidates: DataFrame, store: DataFrame, run_id: str, bounds: RangeBounds
) -> DataFrame:
    line_no = col("line_no")
    saved_by = col("saved_by")
    stored_files = store.select(
        "file_name", "run_id", "size_bytes", "sha256", line_no.alias("saved_by")
    )
    status = (
        when((col("run_id") != run_id) | (saved_by < line_no), "skipped")
        .when(saved_by == line_no, "saved")
        .otherwise("failed")
    )
    return salted_join(candidates, stored_files, ["file_name"], bounds, "left").select(
        *candidates.columns,
        status.alias("status"),
        *[
            when(status == "saved", col(name)).alias(name)
            for name in ("size_bytes", "sha256")
        ],
    )


def export_downloads(spark: SparkSession, output: str, folder: str) -> None:
    """Export each stored download to a separate file in `folder` for manual sorting."""
    write_tree(read_store(spark, output).withColumnRenamed("file_name", "path"), folder)
