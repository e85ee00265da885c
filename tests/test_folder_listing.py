"""Tests for paginated folder listing, using a fake HDFS NameNode and Azure Blob container."""

import json
import sys
from bisect import bisect_right
from collections import defaultdict
from types import SimpleNamespace
from urllib.parse import parse_qsl, unquote, urlsplit

import pytest
from pyspark import TaskContext

from furrowcast.sources import file_tree
from furrowcast.sources.folder_listing import (
    WEB_HDFS_SETTING,
    AzurePaginator,
    WebHdfsPaginator,
    folder_pages_of,
    list_folders,
)
from tests.support import collect_sorted_rows

EDGE_CASE_NAMES = [
    "!",
    "_DSC 1 ñ.JPG",
    ".hidden/a",
    "a+b&c=d",
    "50%25/#?.png",
    "雨/🌧",
    "a/b/c/d/e/f",
]


def build_folder_listings(paths):
    """Map each folder to its sorted entries. Folder names end with a slash in keys and entries."""
    children = defaultdict(set)
    for path in paths:
        *folders, name = path.split("/")
        parent = ""
        for folder in folders:
            children[parent].add(f"{folder}/")
            parent += f"{folder}/"
        children[parent].add(name)
    return {
        key: sorted(names, key=lambda n: n.rstrip("/"))
        for key, names in children.items()
    }


def name_node(paths, page_size, log=None):
    """Return a paginator for /raw on a fake NameNode. Each file's size is its name length."""
    children = build_folder_listings(paths)

    def fake_get(url, timeout_s):
        parts = urlsplit(url)
        query = dict(parse_qsl(parts.query))
        assert (query["op"], query["user.name"]) == ("LISTSTATUS_BATCH", "farmer")
        if not (
            names := children.get(
                unquote(parts.path).removeprefix("/webhdfs/v1/") + "/"
            )
        ):
            return 404, b""
        start = bisect_right(
            names, query.get("startAfter", ""), key=lambda n: n.rstrip("/")
        )
        page = [
            {
                "pathSuffix": name.rstrip("/"),
                "type": "DIRECTORY" if name.endswith("/") else "FILE",
                "length": len(name),
                "modificationTime": 7,
            }
            for name in names[start : start + page_size]
        ]
        if log:
            task = TaskContext.get()
            with (log / f"{task.stageId()} {task.partitionId()}").open("a") as file:
                print(len(page), file=file)
        listing = {
            "partialListing": {"FileStatuses": {"FileStatus": page}},
            "remainingEntries": len(names) - start - len(page),
        }
        return 200, json.dumps({"DirectoryListing": listing}).encode()

    return WebHdfsPaginator("http://names.example:9870", "/raw", "farmer", fake_get)


def container(paths, page_size):
    """Return a paginator for raw/ in a fake Azure container. Each folder's first page is empty."""
    children = build_folder_listings(paths)

    class FakePageIterator:
        def __init__(self, prefix, size, token):
            names = children.get(prefix, [])
            offset = int(token or 0)
            page = names[offset : offset + size] if token else []
            self.blobs = [
                SimpleNamespace(name=prefix + n, size=len(n), etag="tag") for n in page
            ]
            self.following = (
                str(offset + len(page)) if offset + len(page) < len(names) else ""
            )

        def __next__(self):
            self.continuation_token = self.following
            return iter(self.blobs)

    def walk_blobs(name_starts_with, delimiter, results_per_page):
        return SimpleNamespace(
            by_page=lambda token: FakePageIterator(
                name_starts_with, results_per_page, token
            )
        )

    return AzurePaginator(
        "raw/", lambda: SimpleNamespace(walk_blobs=walk_blobs), page_size
    )


def count_pages_by_task(log):
    return {
        tuple(file.name.split()): len(file.read_text().split())
        for file in log.iterdir()
    }


@pytest.mark.parametrize("store", [name_node, container])
def test_lists_edge_case_names_once_and_excludes_sibling_folders(spark, store):
    paths = [f"raw/{name}" for name in EDGE_CASE_NAMES] + [
        "raw.txt",
        "raw0/a",
        "a/raw/b",
    ]
    listing_df = list_folders(spark, store(paths, page_size=1), pages_per_visit=5)
    expected = [
        (name, len(name.rpartition("/")[2])) for name in sorted(EDGE_CASE_NAMES)
    ]
    assert collect_sorted_rows(listing_df, "path", "size_bytes") == expected


def test_skips_folder_markers_and_allows_empty_folder_names(spark):
    listing_df = list_folders(
        spark, container(["raw/", "raw/a/", "raw/a/1", "raw/a//2"], 10)
    )
    assert collect_sorted_rows(listing_df, "path", "stamp") == [
        ("a//2", "tag"),
        ("a/1", "tag"),
    ]
    assert list_folders(spark, container([], 10)).isEmpty()


def test_large_folder_listing_is_materialized_in_page_batches(spark, tmp_path):
    names = [f"IMG_{n:05d}.jpg" for n in range(2000)]
    paginator = name_node([f"raw/{name}" for name in names], 50, tmp_path)
    assert collect_sorted_rows(list_folders(spark, paginator, 10)) == [
        (name, 13, "13@7") for name in names
    ]
    assert [*count_pages_by_task(tmp_path).values()] == [10] * 4


def test_wide_tree_is_listed_in_parallel_without_duplicate_requests(spark, tmp_path):
    names = sorted(f"site{n % 40}/{n}.png" for n in range(8000))
    paginator = name_node([f"raw/{name}" for name in names], 50, tmp_path)
    assert [
        path
        for (path,) in collect_sorted_rows(list_folders(spark, paginator, 10), "path")
    ] == names
    pages_by_task = count_pages_by_task(tmp_path)
    assert (
        sum(pages_by_task.values()) == 1 + 40 * 4 and max(pages_by_task.values()) < 60
    )
    assert len({stage for stage, _ in pages_by_task}) == 2


def test_small_tree_uses_one_task_regardless_of_depth(spark, tmp_path, monkeypatch):
    paginator = name_node(["raw/" + "down/" * 30 + "a.png"], 50, tmp_path)
    monkeypatch.setattr(file_tree, "folder_pages_of", lambda *_: paginator)
    assert file_tree.list_tree(spark, str(tmp_path)).count() == 1
    assert [*count_pages_by_task(tmp_path).values()] == [31]


def test_failed_page_request_raises_instead_of_returning_empty_listing():
    with pytest.raises(OSError, match="/raw/gone with status 404"):
        name_node(["raw/a"], 1)("gone/", None)


def test_paginator_selection_depends_on_config_and_installed_clients(
    spark, monkeypatch, request
):
    spark.conf.set(f"{WEB_HDFS_SETTING}.farm", "http://names.example:9870/")
    request.addfinalizer(lambda: spark.conf.unset(f"{WEB_HDFS_SETTING}.farm"))
    paginator = folder_pages_of(spark, "hdfs://farm:8020/photos/raw")
    assert (paginator.address, paginator.root) == (
        "http://names.example:9870",
        "/photos/raw",
    )
    assert (
        folder_pages_of(spark, "hdfs://other/raw")
        is folder_pages_of(spark, "file:/raw")
        is None
    )

    uri = "abfss://photos@farm.dfs.example/raw/"
    monkeypatch.setitem(sys.modules, "azure.identity", None)
    assert folder_pages_of(spark, uri) is None
    fake_sdk = SimpleNamespace(
        ContainerClient=lambda *args: args, DefaultAzureCredential=str
    )
    for package in ("azure.storage.blob", "azure.identity"):
        monkeypatch.setitem(sys.modules, package, fake_sdk)
    paginator = folder_pages_of(spark, uri)
    assert (paginator.prefix, paginator.connect()) == (
        "raw/",
        ("https://farm.blob.example", "photos", ""),
    )
