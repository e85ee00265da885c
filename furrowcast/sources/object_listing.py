"""Distributed, paginated listing of an object store prefix of any size and depth.

Object stores return keys in sorted order, one page at a time, starting after any given key. Each
task lists a bounded number of pages from one key range. If keys remain, it splits the rest of the
range at prefix boundaries, and the next round distributes those subranges. A large listing fans out
after a few rounds, a small one costs two requests, and a failed task refetches only its own pages.
"""

import logging
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from importlib import import_module
from itertools import islice, pairwise
from os.path import commonprefix
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from furrowcast.sources.scratch import materialize
from furrowcast.sources.tables import (
    to_struct_type,
    create_local_df,
    get_shuffle_task_count,
)

log = logging.getLogger(__name__)

LISTING_COLUMNS = ["path", "size_bytes", "stamp"]
PAGE_SIZE = 1000
PAGES_PER_RANGE = 100

_SPLITS_PER_RANGE = 100
_MAX_UNICODE_CHAR = "\U0010ffff"
# A row is either an object or a pending key range (`after`, `last`]; a null `last` is unbounded.
_ROW_SCHEMA = "path string, size_bytes long, stamp string, after string, last string"

Page = list[tuple[str, int, str]]


class ObjectPaginator(Protocol):
    """A callable that fetches a page of (relative key, size, stamp) for keys greater than `after`.

    A page holds at most `limit` objects in UTF-8 byte order and is empty only if none remain. The
    stamp is a version tag that changes whenever the object does. Called on the executors.
    """

    def __call__(self, after: str, limit: int) -> Page: ...


@dataclass(frozen=True)
class _BucketPrefix:
    """A key `prefix` within a `bucket`. Each task creates its own client by calling `connect`."""

    bucket: str
    prefix: str
    connect: Callable[[], Any]

    @cached_property
    def _client(self) -> Any:
        return self.connect()


class S3Paginator(_BucketPrefix):
    """Paginator for S3-compatible stores, using a boto3 client."""

    def __call__(self, after: str, limit: int) -> Page:
        request = {"Bucket": self.bucket, "Prefix": self.prefix, "MaxKeys": limit}
        response = self._client.list_objects_v2(
            **request, StartAfter=self.prefix + after
        )
        while not response.get("Contents") and response.get("IsTruncated"):
            token = response["NextContinuationToken"]
            response = self._client.list_objects_v2(**request, ContinuationToken=token)
        return [
            (entry["Key"].removeprefix(self.prefix), entry["Size"], entry["ETag"])
            for entry in response.get("Contents", [])
        ]


class GcsPaginator(_BucketPrefix):
    """Paginator for Google Cloud Storage, using a google-cloud-storage client."""

    def __call__(self, after: str, limit: int) -> Page:
        start_key = self.prefix + after
        # start_offset is inclusive, so request one extra object.
        blobs = self._client.list_blobs(
            self.bucket,
            prefix=self.prefix,
            start_offset=start_key,
            max_results=limit + 1,
        )
        page_blobs = islice((blob for blob in blobs if blob.name != start_key), limit)
        return [
            (blob.name.removeprefix(self.prefix), blob.size, blob.etag)
            for blob in page_blobs
        ]


def create_object_paginator(uri: str) -> ObjectPaginator | None:
    """Create a paginator for an s3:// or gs:// URI.

    Returns None for other schemes, or if the store's client library is not installed.
    """
    if not (uri_match := re.fullmatch(r"(?s)(s3[an]?|gs)://([^/]+)/*(.*?)/*", uri)):
        return None
    scheme, bucket, folder = uri_match.groups()
    package = "google.cloud.storage" if scheme == "gs" else "boto3"
    try:
        import_module(package)
    except ImportError:
        log.warning(
            "Without %s, each folder below %s is listed in one piece", package, uri
        )
        return None
    prefix = f"{folder}/" if folder else ""
    if scheme == "gs":
        return GcsPaginator(bucket, prefix, lambda: import_module(package).Client())
    return S3Paginator(bucket, prefix, lambda: import_module(package).client("s3"))


def list_objects(
    spark: SparkSession,
    paginator: ObjectPaginator,
    page_size: int = PAGE_SIZE,
    pages_per_range: int = PAGES_PER_RANGE,
) -> DataFrame:
    """List the `path`, `size_bytes` and `stamp` of every object from `paginator` exactly once."""
    if min(page_size, pages_per_range) < 1:
        raise ValueError(
            "A range needs at least one page, and a page at least one object"
        )
    schema = to_struct_type(_ROW_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def list_range(after: str, last: str | None) -> Iterator[list[dict]]:
        first_key = None
        for _ in range(pages_per_range):
            page = paginator(after, page_size)
            yield [
                dict(zip(LISTING_COLUMNS, obj))
                for obj in page
                if last is None or obj[0] <= last
            ]
            if not page or (last is not None and page[-1][0] >= last):
                return
            first_key, after = first_key or page[0][0], page[-1][0]
        splits = islice(
            _iter_split_points(paginator, first_key, after, last), _SPLITS_PER_RANGE
        )
        yield [
            {"after": low, "last": high}
            for low, high in pairwise([after, *splits, last])
        ]

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key_range in (row for batch in batches for row in batch.to_pylist()):
            for rows in list_range(key_range["after"], key_range["last"]):
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    round_dfs = []
    ranges_df = create_local_df(spark, [(None, None, None, "", None)], schema)
    while n_ranges := ranges_df.count():
        repartitioned_df = ranges_df.repartition(
            min(n_ranges, get_shuffle_task_count(spark))
        )
        round_dfs.append(
            materialize(
                repartitioned_df.mapInArrow(list_partition, schema), "object-pages"
            )
        )
        ranges_df = round_dfs[-1].where("path IS NULL")
    log.info("Listed the objects in %d round(s)", len(round_dfs))
    return (
        reduce(DataFrame.union, round_dfs)
        .where("path IS NOT NULL")
        .select(LISTING_COLUMNS)
    )


def _iter_split_points(
    paginator: ObjectPaginator, first_key: str, cursor: str, last: str | None
) -> Iterator[str]:
    """Yield ascending keys between `cursor` and `last`, each the first key of a new prefix.

    One task listed the keys from `first_key` to `cursor`, so splitting at the first character where
    they differ should give similarly sized ranges. Once that depth is exhausted, the search moves
    up to shorter prefixes.
    """
    depth = len(commonprefix([first_key, cursor]))
    while page := paginator(max(cursor, cursor[: depth + 1] + _MAX_UNICODE_CHAR), 1):
        key = page[0][0]
        if last is not None and key >= last:
            return
        depth = min(depth, len(commonprefix([cursor, key])))
        cursor = key
        yield key
