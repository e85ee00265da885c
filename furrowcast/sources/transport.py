"""Transports that resolve a DataFrame of requests over HTTP or from recorded responses."""

import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    isnull,
    least,
    lit,
    lower,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from furrowcast.sources.host_policy import (
    RETRYABLE_STATUSES,
    HttpResult,
    HostThrottle,
    HostPolicy,
)
from furrowcast.sources.overlap import load_columns_concurrently
from furrowcast.sources.scratch import slice_id

MAX_RESPONSE_BYTES = 100 << 20

_RESPONSE_SCHEMA = pa.schema(
    {"http_status": pa.int32(), "content": pa.binary(), "error": pa.string()}
)
_READ_CHUNK_BYTES = 1 << 16
_HEADROOM = 1.1


class Transport(Protocol):
    """Adds `http_status`, `content` and `error` to a DataFrame of requests with a `url` column.

    If no response arrives within `timeout_s`, the status is null and `error` holds the reason.
    """

    def __call__(self, requests: DataFrame, timeout_s: float) -> DataFrame: ...

    def commits_needed(self, requests: DataFrame) -> int:
        """Return the number of slices to split these distinct requests into.

        Jobs assign slices with `slice_id` over all columns, and commit the responses for one slice
        before fetching the next.
        """


def url_host(url: Column | str = "url") -> Column:
    """Extract the lowercase host and port from a URL, or an empty string if it has no host."""
    return lower(regexp_extract(url, "://([^/?#]*)", 1))


def is_success() -> Column:
    """Return whether the status is below 400 and body validation has not set an `error`."""
    return coalesce(col("http_status") < 400, lit(False)) & isnull("error")


def is_permanent_failure() -> Column:
    """Return whether a failure is non-retryable: a rejected request or an invalid response body."""
    status = col("http_status")
    return coalesce((status < 500) & ~status.isin(*RETRYABLE_STATUSES), lit(False))


def http_get(
    url: str, timeout_s: float, max_bytes: int = MAX_RESPONSE_BYTES
) -> tuple[int, bytes]:
    """Send a GET request and return the status and body, timing out after `timeout_s`.

    The request fails if the body exceeds `max_bytes`. Otherwise a single huge file would run its
    task out of memory on every run, and the rest of that commit would never be written.
    """
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError("only http and https URLs are fetched")
    deadline = time.monotonic() + timeout_s
    encoded_url = quote(url.strip(), safe="%/:?#[]@!$&'()*+,;=")
    try:
        response = urllib.request.urlopen(encoded_url, timeout=timeout_s)
    except urllib.error.HTTPError as http_error:
        http_error.close()
        return http_error.code, b""
    with response:
        body = bytearray()
        while chunk := response.read1(_READ_CHUNK_BYTES):
            if time.monotonic() > deadline:
                raise TimeoutError(f"no complete answer within {timeout_s} seconds")
            body += chunk
            if len(body) + (response.length or 0) > max_bytes:
                raise ValueError(f"the answer has more than {max_bytes} bytes")
        if response.length:
            raise ConnectionError(f"the answer ended {response.length} bytes early")
        return response.status, bytes(body)


@dataclass(frozen=True)
class HttpTransport:
    """Fetches URLs on executors in `tasks` tasks (default: one per core) of `threads` threads each.

    To limit the load on a host, its requests are spread over at most `tasks_per_host` tasks.
    Commits are sized by the busiest task rather than by the cluster: each task makes at most
    `requests_per_task` requests per commit, which bounds the work repeated after a task failure.
    `requests_per_commit` also sets the average size of a whole commit, and `policy` controls
    per-host rate limiting and retries.
    """

    tasks: int | None = None
    threads: int = 4
    get: Callable[[str, float], tuple[int, bytes]] = http_get
    requests_per_commit: int | None = None
    tasks_per_host: int = 8
    requests_per_task: int = 2_500
    policy: HostPolicy = HostPolicy()

    def __post_init__(self) -> None:
        if min(self.threads, self.tasks_per_host, self.requests_per_task) < 1:
            raise ValueError(
                "Threads, tasks per host and requests per task must be at least 1"
            )

    def task_of(self, requests: DataFrame) -> Column:
        """Return the partition ID of the task assigned to each request."""
        salt = pmod(xxhash64(*requests.columns), lit(self._n_lanes(requests)))
        return pmod(F.hash(url_host()) + salt, lit(self._n_tasks(requests))).cast("int")

    def commits_needed(self, requests: DataFrame) -> int:
        """Return a slice count that keeps every task within `requests_per_task` in each slice.

        Hosts can share tasks and hash partitioning is uneven, so loads are counted, not estimated.
        """
        n_commits = 1
        if self.requests_per_commit:
            n_commits = max(1, math.ceil(requests.count() / self.requests_per_commit))
        while True:
            grouped = requests.groupBy(
                self.task_of(requests), slice_id(requests.columns, n_commits)
            )
            max_load = grouped.count().agg(F.max("count")).first()[0] or 0
            if max_load <= self.requests_per_task:
                return n_commits
            n_commits = math.ceil(
                _HEADROOM * n_commits * max_load / self.requests_per_task
            )

    def host_loads(self, requests: DataFrame) -> DataFrame:
        """Return each host's distinct request count, usable tasks (`n_lanes`) and minimum commits.

        The host with the most commits determines the run time, regardless of cluster size.
        """
        n_requests = count("*")
        n_host_tasks = self._n_lanes(requests)
        return requests.groupBy(url_host().alias("host")).agg(
            n_requests.alias("n_requests"),
            least(n_requests, lit(n_host_tasks)).alias("n_lanes"),
            ceil(n_requests / (n_host_tasks * self.requests_per_task)).alias(
                "min_commits"
            ),
        )

    def _n_tasks(self, requests: DataFrame) -> int:
        return self.tasks or requests.sparkSession.sparkContext.defaultParallelism

    def _n_lanes(self, requests: DataFrame) -> int:
        return min(self.tasks_per_host, self._n_tasks(requests))

    def __call__(self, requests: DataFrame, timeout_s: float) -> DataFrame:
        n_host_tasks = self._n_lanes(requests)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            throttle = HostThrottle(self.policy, n_host_tasks)

            def fetch_url(host: str, url: str) -> HttpResult:
                return throttle.answer(host, partial(self.get, url, timeout_s))

            for batch in batches:
                for responses in load_columns_concurrently(
                    batch, fetch_url, ["_host", "url"], _RESPONSE_SCHEMA, self.threads
                ):
                    yield responses.drop_columns("_host")

        schema = StructType([*requests.schema, *from_arrow_schema(_RESPONSE_SCHEMA)])
        partitioned = requests.repartitionById(
            self._n_tasks(requests), self.task_of(requests)
        )
        return partitioned.withColumn("_host", url_host()).mapInArrow(
            fetch_partition, schema
        )


@dataclass(frozen=True)
class RecordedTransport:
    """Replays responses from a table with one `http_status` and `content` per join key (`on`).

    The lookup is a join, so the recording can be any size. Unmatched requests are reported as
    timeouts. Each task holds only its requests in memory and streams the recorded bodies unsorted.
    """

    recording: DataFrame
    on: Sequence[str] = ("url",)

    def commits_needed(self, requests: DataFrame) -> int:
        """Return 1: retrying a join sends no requests, and each slice would rescan the recording."""
        return 1

    def __call__(self, requests: DataFrame, timeout_s: float) -> DataFrame:
        responses = self.recording.select(*self.on, "http_status", "content")
        timeout_error = when(
            col("http_status").isNull(), f"no answer within {timeout_s} seconds"
        )
        joined = requests.hint("shuffle_hash").join(responses, list(self.on), "left")
        return joined.withColumn("error", timeout_error)
