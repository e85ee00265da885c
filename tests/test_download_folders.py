"""Tests for syncing the download store with a user-editable folder, using fake hosts."""

import hashlib

import pytest

from furrowcast.jobs import download_folders
from furrowcast.jobs.download_folders import (
    import_existing_files,
    download_into_folder,
    export_missing_files,
)
from furrowcast.jobs.downloads import read_store
from furrowcast.sources.file_tree import with_content
from furrowcast.sources.transport import HttpTransport
from tests.hosts import logging_host, observations, count_logged_requests
from tests.pictures import write_files
from tests.support import collect_sorted_rows


def test_existing_files_are_not_downloaded_or_overwritten(spark, tmp_path):
    observations_df = observations(
        spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e"), (5, "gone")]
    )
    store_dir = str(tmp_path / "store")
    photos_dir = tmp_path / "photos"
    log_path = tmp_path / "log"
    write_files(
        photos_dir,
        {"1.png": b"mine", "2.png": b"", "notes.txt": b"?", "sorted/3.png": b"3"},
    )
    transport = HttpTransport(2, get=logging_host(log_path))
    result = download_into_folder(
        observations_df, store_dir, str(photos_dir), transport=transport
    )

    assert collect_sorted_rows(result.found) == [
        ("1.png", 4, "adopted"),
        ("2.png", 0, "adopted"),
        ("notes.txt", 1, "unlisted"),
        ("sorted/3.png", 1, "unlisted"),
    ]
    statuses = [
        status for _, status in collect_sorted_rows(result.lines, "line_no", "status")
    ]
    assert statuses == ["skipped"] * 3 + ["saved"] * 2 + ["failed"]
    assert count_logged_requests(log_path) == {
        f"https://photos.example/{n}.png": 1 for n in ("d", "e", "gone")
    }
    assert [row[-1] for row in collect_sorted_rows(result.files)] == [
        "kept",
        "kept",
        "written",
        "written",
    ]
    for name, sha256 in collect_sorted_rows(
        read_store(spark, store_dir), "file_name", "sha256"
    ):
        assert hashlib.sha256((photos_dir / name).read_bytes()).hexdigest() == sha256

    (photos_dir / "1.png").write_bytes(b"cropped by hand")
    (photos_dir / "3.png").rename(photos_dir / "sorted" / "3.png")
    original_mtime_ns = (photos_dir / "4.png").stat().st_mtime_ns
    actions = collect_sorted_rows(
        export_missing_files(spark, store_dir, str(photos_dir)), "file_name", "action"
    )
    assert [action for _, action in actions] == ["differs", "kept", "written", "kept"]
    assert (photos_dir / "1.png").read_bytes() == b"cropped by hand"
    assert (photos_dir / "3.png").read_bytes() == b"https://photos.example/d.png"
    assert (photos_dir / "4.png").stat().st_mtime_ns == original_mtime_ns


def test_interrupted_import_resumes_from_last_commit(spark, tmp_path, monkeypatch):
    contents = {f"{n}.png": b"%10d" % n for n in range(30)}
    write_files(tmp_path / "photos", contents)
    observations_df = observations(spark, [(n, "photo") for n in range(30)])
    store_dir = str(tmp_path / "store")
    photos_dir = str(tmp_path / "photos")
    batch_sizes = []

    def fail_on_second_commit(files, folder):
        batch_sizes.append(files.count())
        if len(batch_sizes) == 2:
            raise RuntimeError("the job is stopped")
        return with_content(files, folder)

    monkeypatch.setattr(download_folders, "with_content", fail_on_second_commit)
    with pytest.raises(RuntimeError, match="stopped"):
        import_existing_files(observations_df, store_dir, photos_dir, bytes_per_task=25)
    report_df = import_existing_files(observations_df, store_dir, photos_dir)
    n_committed, _, n_remaining = batch_sizes
    assert collect_sorted_rows(report_df.groupBy("status").count()) == [
        ("adopted", n_remaining),
        ("stored", n_committed),
    ]
    assert collect_sorted_rows(
        read_store(spark, store_dir), "file_name", "content"
    ) == sorted(contents.items())

    written_dfs = []
    monkeypatch.setattr(
        download_folders, "write_tree", lambda files, _: written_dfs.append(files)
    )
    export_missing_files(spark, store_dir, str(tmp_path / "new"))
    plan = written_dfs[0]._jdf.queryExecution().executedPlan().toString()
    assert written_dfs[0].count() == 30 and "Exchange" not in plan


def test_empty_store_and_missing_folder_return_empty_reports(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    photos_dir = str(tmp_path / "photos")
    assert import_existing_files(
        observations(spark, [(1, "a")]), store_dir, photos_dir
    ).isEmpty()
    assert export_missing_files(spark, store_dir, photos_dir).isEmpty()
