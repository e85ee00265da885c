"""Tests for paginated object listing, using fake S3 and GCS clients."""

import hashlib
import sys
from bisect import bisect_left, bisect_right
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from furrowcast.operators.photo_classes import class_images
from furrowcast.sources.file_tree import list_tree
from furrowcast.sources.object_listing import (
    GcsPaginator,
    S3Paginator,
    list_objects,
    create_object_paginator,
)
from tests.support import collect_sorted_rows

EDGE_CASE_NAMES = [
    "!",
    "_DSC 1 ñ.JPG",
    ".hidden/a",
    "a",
    "a/",
    "a/b",
    "a0",
    "雨/🌧",
    "\U0010ffff" * 2,
]


def s3_store(names, log=None):
    """Return a factory for a fake S3 client. Each object's size is its key length."""
    keys = sorted(names)

    def list_objects_v2(
        Bucket, Prefix, MaxKeys, StartAfter=None, ContinuationToken=None
    ):
        assert Bucket == "farm" and MaxKeys <= 1000
        if StartAfter is not None and len(StartAfter) % 2:
            return {"IsTruncated": True, "NextContinuationToken": StartAfter}
        start = bisect_right(keys, ContinuationToken or StartAfter)
        page = [key for key in keys[start : start + MaxKeys] if key.startswith(Prefix)]
        if log:
            task = TaskContext.get()
            with (log / f"{task.stageId()} {task.partitionId()}").open("a") as file:
                print(len(page), file=file)
        contents = [
            {"Key": key, "Size": len(key), "ETag": f"tag {key}"} for key in page
        ]
        return {"Contents": contents} if page else {}

    return lambda: SimpleNamespace(list_objects_v2=list_objects_v2)


def gcs_store(names):
    keys = sorted(names)

    def list_blobs(bucket, prefix, start_offset, max_results):
        page = keys[bisect_left(keys, start_offset) :][:max_results]
        matching_keys = (key for key in page if key.startswith(prefix))
        return (
            SimpleNamespace(name=key, size=len(key), etag=f"tag {key}")
            for key in matching_keys
        )

    return lambda: SimpleNamespace(list_blobs=list_blobs)


@pytest.mark.parametrize(
    "name_of",
    [
        lambda n: f"IMG_{n:07d}.jpg",
        lambda n: f"{n * 7}.jpg",
        lambda n: hashlib.md5(b"%d" % n).hexdigest(),
        lambda n: f"site{n % 7}/camera/uploads/{n % 30:02d}/{n}.png",
    ],
    ids=["counted", "unpadded", "hashed", "nested"],
)
def test_large_prefix_is_listed_in_bounded_batches_across_tasks(
    spark, tmp_path, name_of
):
    names = [*map(name_of, range(30_000))]
    paginator = S3Paginator(
        "farm", "raw/", s3_store([f"raw/{name}" for name in names], tmp_path)
    )
    listing_df = list_objects(spark, paginator, page_size=50, pages_per_range=10)
    assert collect_sorted_rows(listing_df) == sorted(
        (name, len(name) + 4, f"tag raw/{name}") for name in names
    )

    page_sizes_by_task = {
        file.name: [*map(int, file.read_text().split())] for file in tmp_path.iterdir()
    }
    assert max(map(max, page_sizes_by_task.values())) == 50
    assert max(map(sum, page_sizes_by_task.values())) < len(names) / 2
    # Listing sequentially would take 60 stages of ten pages each.
    assert len(Counter(task.split()[0] for task in page_sizes_by_task)) <= 5
    assert sum(map(sum, page_sizes_by_task.values())) < 1.5 * len(names)


@pytest.mark.parametrize(
    ("kind", "store"), [(S3Paginator, s3_store), (GcsPaginator, gcs_store)]
)
def test_lists_edge_case_names_once_and_excludes_sibling_prefixes(spark, kind, store):
    keys = [f"raw/{name}" for name in EDGE_CASE_NAMES] + [
        "raw",
        "raw/",
        "raw.txt",
        "raw0/a",
        "a/raw/b",
    ]
    listing_df = list_objects(
        spark, kind("farm", "raw/", store(keys)), page_size=1, pages_per_range=2
    )
    assert collect_sorted_rows(listing_df, "path", "stamp") == [
        (n, f"tag raw/{n}") for n in sorted(EDGE_CASE_NAMES)
    ]


def test_labels_bucket_images_by_class_folder(spark):
    keys = [
        "raw/Lucerne/",
        "raw/Lucerne/x/_1.JPG",
        "raw/chickpea/2.png",
        "raw/chickpea/notes.txt",
    ]
    listing_df = list_tree(
        spark, "s3://farm/raw", S3Paginator("farm", "raw/", s3_store(keys))
    )
    assert listing_df.count() == 3
    assert collect_sorted_rows(class_images(listing_df), "path", "class_name") == [
        ("Lucerne/x/_1.JPG", "alfalfa"),
        ("chickpea/2.png", "garbanzo"),
    ]
    with pytest.raises(FileNotFoundError, match="s3://farm/other"):
        list_tree(
            spark, "s3://farm/other", S3Paginator("farm", "other/", s3_store(keys))
        )


def test_paginator_selection_depends_on_uri_scheme_and_installed_clients(monkeypatch):
    monkeypatch.setitem(
        sys.modules, "boto3", SimpleNamespace(client=lambda service: service)
    )
    monkeypatch.setitem(sys.modules, "google.cloud.storage", None)
    paginator = create_object_paginator("s3a://farm/raw/2024/")
    assert (paginator.bucket, paginator.prefix, paginator.connect()) == (
        "farm",
        "raw/2024/",
        "s3",
    )
    assert create_object_paginator("s3://farm").prefix == ""
    assert (
        create_object_paginator("gs://farm/raw")
        is create_object_paginator("hdfs:///raw")
        is create_object_paginator("/raw")
        is None
    )
