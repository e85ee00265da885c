"""Tests for concurrent requests, reads and writes, using fake hosts and synthetic files."""

import random
import threading
import time
from functools import partial

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from furrowcast.sources.file_tree import (
    FILE_THREADS_SETTING,
    list_tree,
    with_content,
    write_tree,
)
from furrowcast.sources.overlap import run_concurrently, load_columns_concurrently
from furrowcast.sources.tables import create_local_df, get_shuffle_task_count
from furrowcast.sources.transport import HttpTransport
from tests.support import collect_sorted_rows

CONTENT_SCHEMA = pa.schema({"content": pa.binary()})


def test_slow_call_blocks_only_its_own_thread():
    others_done = threading.Event()
    calls = [partial(others_done.wait, 20), *[partial(str, n) for n in range(200)]]
    results = run_concurrently(calls, 2)
    assert [next(results) for _ in range(200)] == [*map(str, range(200))]
    others_done.set()
    assert [*results] == [True]


def test_slow_consumer_applies_backpressure():
    started = []
    results = run_concurrently((partial(started.append, n) for n in range(50)), 3)
    for n_consumed, _ in enumerate(results, 1):
        time.sleep(0.001)
        assert len(started) <= n_consumed + 3
    assert sorted(started) == [*range(50)]


def test_error_propagates_to_consumer_and_skips_remaining_calls():
    started = []
    calls = [partial(int, "no number"), partial(started.append, 1)]
    with pytest.raises(ValueError, match="no number"):
        list(run_concurrently(calls, 1))
    assert not started and not list(run_concurrently([], 4))


def test_splits_batches_by_byte_size_and_preserves_row_alignment():
    def load(number, size):
        time.sleep(number % 3 / 1000)
        return (bytes([number]) * size or None,)

    sizes = random.Random(0).choices([0, 1, 10, 400, 3000], k=200)
    input_batch = pa.record_batch({"number": range(200), "size": sizes})
    batches = [
        *load_columns_concurrently(
            input_batch, load, ["number", "size"], CONTENT_SCHEMA, 5, batch_bytes=1000
        )
    ]
    assert all(sum(batch["size"].to_pylist()[:-1]) < 1000 for batch in batches)
    assert all(sum(batch["size"].to_pylist()) >= 1000 for batch in batches[:-1])
    actual = sorted(
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    )
    assert actual == [
        (number, size, *load(number, size)) for number, size in enumerate(sizes)
    ]
    assert not list(
        load_columns_concurrently(
            input_batch[:0], load, ["number", "size"], CONTENT_SCHEMA, 5
        )
    )


def test_hanging_request_does_not_block_other_requests_in_task(spark, tmp_path):
    def fake_get(url, timeout_s):
        name = url.rsplit("/", 1)[1]
        deadline = time.monotonic() + timeout_s
        while name == "0" and len(list(tmp_path.iterdir())) < 99:
            if time.monotonic() > deadline:
                raise TimeoutError("the others waited for this one")
            time.sleep(0.01)
        (tmp_path / name).touch()
        return 200, name.encode()

    requests_df = spark.range(0, 100, 1, 1).selectExpr(
        "id", "'https://photos.example/' || id AS url"
    )
    responses_df = HttpTransport(1, threads=2, get=fake_get)(requests_df, 20)
    expected = [(n, 200, b"%d" % n) for n in range(100)]
    assert collect_sorted_rows(responses_df, "id", "http_status", "content") == expected


def test_read_partition_count_scales_with_total_file_size(spark, tmp_path):
    files = [
        (f"{n % 7}/é/{n}.jpg", random.Random(n).randbytes(n % 3 << 18))
        for n in range(120)
    ]
    write_tree(
        create_local_df(spark, files, "path string, content binary"), str(tmp_path)
    )
    listing_df = list_tree(spark, str(tmp_path))
    assert with_content(
        listing_df, str(tmp_path)
    ).rdd.getNumPartitions() == get_shuffle_task_count(spark)

    content_df = with_content(listing_df, str(tmp_path), bytes_per_task=5 << 20)
    assert collect_sorted_rows(content_df, "path", "content") == sorted(files)
    partition_sizes = (
        content_df.groupBy(spark_partition_id()).sum("size_bytes").collect()
    )
    # 30 MB of content plus 30 MB of file open cost. Hash partitioning so few files causes some skew.
    assert len(partition_sizes) == 60 / 5 and max(
        n_bytes for _, n_bytes in partition_sizes
    ) < 2 * (5 << 20)
    assert with_content(listing_df.select("path").limit(0), str(tmp_path)).isEmpty()


def test_with_content_raises_on_missing_file_or_invalid_thread_count(spark, tmp_path):
    listing_df = create_local_df(spark, [["gone.jpg"]], "path string")
    with pytest.raises(PythonException, match="gone.jpg"):
        with_content(listing_df, str(tmp_path)).collect()
    spark.conf.set(FILE_THREADS_SETTING, "0")
    try:
        with pytest.raises(ValueError, match="at least 1"):
            with_content(listing_df, str(tmp_path))
    finally:
        spark.conf.unset(FILE_THREADS_SETTING)
