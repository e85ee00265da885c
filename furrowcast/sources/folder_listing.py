"""Recursively list files on stores that paginate per folder, such as HDFS or Azure.

Pages are linked by continuation tokens, so a folder cannot be split into key ranges. Instead, a
task traverses a folder and its subfolders up to a page limit and returns cursors for the remaining
work, which the next round redistributes. A small tree therefore takes one round regardless of
depth, a wide one fans out, and a failed task repeats only its own pages, even within a huge folder.
"""

import json
import logging
import posixpath
import re
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from importlib import import_module
from typing import Any, NamedTuple, Protocol
from urllib.parse import quote, urlencode

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from furrowcast.sources.object_listing import LISTING_COLUMNS, PAGE_SIZE, Page
from furrowcast.sources.scratch import materialize
from furrowcast.sources.tables import (
    to_struct_type,
    create_local_df,
    get_shuffle_task_count,
)
from furrowcast.sources.transport import http_get

log = logging.getLogger(__name__)

WEB_HDFS_SETTING = "spark.furrowcast.webHdfs"
MAX_PAGES_PER_ROUND = 100

_PAGE_TIMEOUT_S = 60
_AZURE_PACKAGES = ("azure.storage.blob", "azure.identity")
# Each row is either a file or a pending folder, whose listing resumes from `token` if set.
_ROW_SCHEMA = "path string, size_bytes long, stamp string, folder string, token string"


class FolderPage(NamedTuple):
    """One page of a folder listing: `files` with size and stamp, and `folders` by base name."""

    files: Page
    folders: list[str]
    next_token: str | None


class FolderPaginator(Protocol):
    """Fetch the page at `token`, or the first page, for a relative folder path. Runs on executors.

    Any page may be empty; a listing is complete only when there is no next token.
    """

    def __call__(self, folder: str, token: str | None) -> FolderPage: ...


@dataclass(frozen=True)
class WebHdfsPaginator:
    """Paginator for the HDFS folder `root`, using the NameNode's web `address`. Skips symlinks."""

    address: str
    root: str
    user: str
    get: Callable[[str, float], tuple[int, bytes]] = http_get

    def __call__(self, folder: str, token: str | None) -> FolderPage:
        path = posixpath.normpath(posixpath.join(self.root, folder))
        query = {"op": "LISTSTATUS_BATCH", "user.name": self.user}
        query |= {"startAfter": token} if token else {}
        url = f"{self.address}/webhdfs/v1{quote(path)}?{urlencode(query, quote_via=quote)}"
        status, body = self.get(url, _PAGE_TIMEOUT_S)
        if status != 200:
            raise OSError(
                f"{self.address} answered the listing of {path} with status {status}"
            )
        listing = json.loads(body)["DirectoryListing"]
        entries = listing["partialListing"]["FileStatuses"]["FileStatus"]
        files = [
            (
                entry["pathSuffix"],
                entry["length"],
                f"{entry['length']}@{entry['modificationTime']}",
            )
            for entry in entries
            if entry["type"] == "FILE"
        ]
        folders = [
            entry["pathSuffix"] for entry in entries if entry["type"] == "DIRECTORY"
        ]
        next_token = entries[-1]["pathSuffix"] if listing["remainingEntries"] else None
        return FolderPage(files, folders, next_token)


@dataclass(frozen=True)
class AzurePaginator:
    """Paginator for blobs under `prefix`. `connect` creates the azure-storage-blob client."""

    prefix: str
    connect: Callable[[], Any]
    page_size: int = PAGE_SIZE

    @cached_property
    def _container(self) -> Any:
        return self.connect()

    def __call__(self, folder: str, token: str | None) -> FolderPage:
        folder_prefix = self.prefix + folder
        listing = self._container.walk_blobs(
            folder_prefix, delimiter="/", results_per_page=self.page_size
        )
        pages = listing.by_page(token)
        entries = [
            (entry.name.removeprefix(folder_prefix), entry) for entry in next(pages, ())
        ]
        files = [
            (name, blob.size, blob.etag)
            for name, blob in entries
            if not name.endswith("/")
        ]
        folders = [name[:-1] for name, _ in entries if name.endswith("/")]
        return FolderPage(files, folders, pages.continuation_token or None)


def folder_pages_of(spark: SparkSession, uri: str) -> FolderPaginator | None:
    """Create a paginator for an hdfs:// or abfs:// folder.

    Return None for other schemes, or if a required setting or package is missing. HDFS requires its
    web address in the setting WEB_HDFS_SETTING.HOST, where HOST is the host of `uri`.
    """
    if hdfs_match := re.fullmatch(r"(?s)hdfs://([^/:]+)[^/]*/*(.*)", uri):
        requirement = f"{WEB_HDFS_SETTING}.{hdfs_match[1]}"
        if address := spark.conf.get(requirement, None):
            return WebHdfsPaginator(
                address.rstrip("/"), f"/{hdfs_match[2]}", spark.sparkContext.sparkUser()
            )
    elif azure_match := re.fullmatch(r"(?s)abfss?://([^/@]+)@([^/]+)/*(.*?)/*", uri):
        requirement = " and ".join(_AZURE_PACKAGES)
        if paginator := _create_azure_paginator(*azure_match.groups()):
            return paginator
    else:
        return None
    log.warning(
        "Without %s, each folder below %s is listed in one piece", requirement, uri
    )
    return None


def _create_azure_paginator(
    container: str, host: str, folder: str
) -> AzurePaginator | None:
    def connect() -> Any:
        blobs, identity = map(import_module, _AZURE_PACKAGES)
        account_url = f"https://{host.replace('.dfs.', '.blob.', 1)}"
        return blobs.ContainerClient(
            account_url, container, identity.DefaultAzureCredential()
        )

    try:
        for package in _AZURE_PACKAGES:
            import_module(package)
    except ImportError:
        return None
    return AzurePaginator(f"{folder}/" if folder else "", connect)


def list_folders(
    spark: SparkSession,
    paginator: FolderPaginator,
    pages_per_visit: int = MAX_PAGES_PER_ROUND,
) -> DataFrame:
    """Recursively list the `path`, `size_bytes` and `stamp` of every file, without duplicates.

    `paginator` is called with '' for the root, and with a slash-terminated path for other folders.
    """
    if pages_per_visit < 1:
        raise ValueError("A visit needs at least one page")
    schema = to_struct_type(_ROW_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def visit_folder(folder: str, token: str | None) -> Iterator[list[dict]]:
        pending = deque([(folder, token)])
        for _ in range(pages_per_visit):
            if not pending:
                return
            folder, token = pending.popleft()
            files, folders, token = paginator(folder, token)
            # Skip the empty, unnamed objects that some tools create as folder markers.
            yield [
                dict(zip(LISTING_COLUMNS, (folder + name, *metadata)))
                for name, *metadata in files
                if name
            ]
            pending.extend((f"{folder}{name}/", None) for name in folders)
            if token:
                # Prioritize this folder: its pages are sequential, but other tasks can list subfolders.
                pending.appendleft((folder, token))
        yield [{"folder": folder, "token": token} for folder, token in pending]

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cursor in (row for batch in batches for row in batch.to_pylist()):
            for rows in visit_folder(cursor["folder"], cursor["token"]):
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    round_dfs = []
    cursors_df = create_local_df(spark, [(None, None, None, "", None)], schema)
    while n_cursors := cursors_df.count():
        partitioned_df = cursors_df.repartition(
            min(n_cursors, get_shuffle_task_count(spark))
        )
        round_dfs.append(
            materialize(
                partitioned_df.mapInArrow(list_partition, schema), "folder-pages"
            )
        )
        cursors_df = round_dfs[-1].where("path IS NULL")
    log.info("Listed the folders in %d round(s)", len(round_dfs))
    return (
        reduce(DataFrame.union, round_dfs)
        .where("path IS NOT NULL")
        .select(LISTING_COLUMNS)
    )
