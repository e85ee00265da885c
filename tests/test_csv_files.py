"""Tests for parallel CSV reads, using Python's csv module as the reference."""

import csv
import gzip
import io
import random

import pytest

from furrowcast.sources.csv_files import audit_line_breaks, read_csv
from furrowcast.sources.csv_pieces import get_chunk_origins
from furrowcast.sources.inputs import read_observations
from tests.support import collect_sorted_rows

HEADER = ["id", "description", "image_url"]
ONE_LINE_CELLS = ["plain", 'a "quoted", word', '"', '""', " ñ\\", ",", "x" * 300]


def csv_text(ids, cells, line_end="\n") -> str:
    buffer = io.StringIO()
    rows = [(n, cells[n % len(cells)], f"https://photos.example/{n}.png") for n in ids]
    csv.writer(buffer, lineterminator=line_end).writerows([HEADER, *rows])
    return buffer.getvalue()


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    ("cells", "line_end"),
    [
        (ONE_LINE_CELLS, "\n"),
        (ONE_LINE_CELLS, "\r\n"),
        ([*ONE_LINE_CELLS, 'two\n7,"lines",u\n'], "\n"),
    ],
)
def test_large_file_is_read_in_multiple_partitions(
    spark, tmp_path, small_splits, cells, line_end
):
    path = tmp_path / "list.csv"
    ids = [n * 7919 % 5000 for n in range(5000)]
    path.write_text("﻿" + csv_text(ids, cells, line_end), newline="")
    df = read_csv(spark, str(path))
    assert df.rdd.getNumPartitions() > 8 and df.columns == HEADER
    assert (len(df.inputFiles()) == 1) == (cells == ONE_LINE_CELLS)
    assert collect_sorted_rows(df) == sorted(
        map(tuple, [*csv.reader(path.open(newline=""))][1:])
    )
    numbered_rows = collect_sorted_rows(
        read_observations(spark, str(path)), "line_no", "id"
    )
    assert numbered_rows == [*enumerate(map(str, ids))]


def test_folder_read_numbers_rows_in_file_name_order_and_splits_eligible_files(
    spark, tmp_path, small_splits
):
    (folder := tmp_path / "my list.csv").mkdir()
    (folder / "part 1.csv").write_text(csv_text(range(5), ["a\nb"]))
    (folder / "part 2.csv").write_text(csv_text(range(5, 3000), ONE_LINE_CELLS))
    (folder / "part 3.csv").write_text(csv_text([], []))
    (folder / "part 10.csv.gz").write_bytes(
        gzip.compress(csv_text([3000], ["z"]).encode())
    )
    assert read_csv(spark, str(folder)).rdd.getNumPartitions() > 5
    numbered_rows = collect_sorted_rows(
        read_observations(spark, str(folder)), "line_no", "id"
    )
    assert numbered_rows == [(n, str(n)) for n in range(3001)]


def test_chunked_read_preserves_rows_and_order(spark, tmp_path, small_splits):
    rng = random.Random(5)
    cells = ["".join(rng.choices('""\n\n,é x', k=rng.randrange(60))) for _ in range(97)]
    contents = {
        "1 small": csv_text(range(10), cells),
        "2 cut 100%": csv_text(range(10, 1000), cells, "\r\n").rstrip(),
        "3 one line each": csv_text(range(1000, 2000), ONE_LINE_CELLS),
        "4 stray quote": csv_text(range(2000, 3000), cells) + '3000,5" pipe,u\n',
        "10 cut": csv_text(range(3001, 3004), ['7,"a",b\n' * 6000, "short", "short"]),
        "11 late header": "\n" + csv_text(range(3004, 4000), cells),
    }
    (folder := tmp_path / "my list.csv").mkdir()
    for name, text in contents.items():
        (folder / f"{name}.csv").write_text(text, newline="")
    df = read_csv(spark, str(folder))
    assert collect_sorted_rows(df) == collect_sorted_rows(
        read_csv(spark, str(folder), multiLine=True)
    )
    chunked_files = {
        file
        for file, offset in get_chunk_origins(spark, df.inputFiles()).values()
        if offset
    }
    assert len(chunked_files) == 2 and all(
        "cut" in file.rsplit("/", 1)[1] for file in chunked_files
    )
    numbered_rows = collect_sorted_rows(
        read_observations(spark, str(folder)), "line_no", "id"
    )
    assert numbered_rows == [(n, str(n)) for n in range(4000)]


def test_audit_counts_lines_with_incomplete_records(spark, tmp_path):
    complete_lines = ["", "a,b", '"a,b",""', '5" pipe,"x"']
    complete_lines += ['"' + 'say ""hi"" ' * 50_000 + '"', '"",' * 50_000]
    incomplete_lines = ['a,"b', '5" pipe,"x', '"a""', '"a"b,c']
    (tmp_path / "closed.csv").write_text("\n".join(complete_lines))
    (tmp_path / "open.csv").write_text("\n".join(incomplete_lines))
    audit_df = audit_line_breaks(spark, str(tmp_path))
    assert collect_sorted_rows(audit_df, "n_lines", "n_open_lines") == [(4, 4), (6, 0)]
