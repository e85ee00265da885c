"""Tests for scratch tables, keyed tables and file trees."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from furrowcast.session import session_setting
from furrowcast.sources.file_tree import write_tree
from furrowcast.sources.keyed_table import PERIOD_SETTING, KeyedTable
from furrowcast.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from furrowcast.sources.tables import (
    append_parquet,
    collect_bounded,
    create_local_df,
    write_csv,
)
from tests.support import (
    nth_day,
    collect_sorted_rows,
    find_operators_on_column,
    written_plans,
)


def amounts(spark, *rows):
    dated_rows = [
        (nth_day(day_offset), version, amount) for day_offset, version, amount in rows
    ]
    return create_local_df(spark, dated_rows, "date date, version int, amount double")


@pytest.fixture
def table(spark, tmp_path):
    initial_df = amounts(spark, (0, 5, 1.0), (1, 5, 2.0), (40, 5, 3.0))
    keyed_table = KeyedTable.by_date(spark, str(tmp_path), initial_df.schema, ["date"])
    assert collect_sorted_rows(keyed_table.read()) == []
    keyed_table.upsert(initial_df)
    return keyed_table


def test_upsert_keeps_latest_version_and_skips_unaffected_partitions(
    spark, table, tmp_path
):
    february_files = set(tmp_path.glob("rows/*2024-02-01/*"))
    table.upsert(
        amounts(spark, (0, 4, 9.0), (1, 6, None), (2, 1, 4.0)), newest=["version"]
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        amounts(spark, (0, 5, 1), (1, 6, None), (2, 1, 4), (40, 5, 3))
    )
    assert february_files and set(tmp_path.glob("rows/*2024-02-01/*")) == february_files
    assert not list(tmp_path.glob("merge-*"))


def test_upsert_rewrites_only_affected_bucket_and_remove_can_empty_buckets(
    spark, tmp_path, site_buckets
):
    df = create_local_df(
        spark, [(n, nth_day(0), 1) for n in range(30)], "site_id long, date date, x int"
    )
    keyed_table = KeyedTable.by_date(
        spark, str(tmp_path), df.schema, ["site_id", "date"]
    )
    keyed_table.upsert(df)
    files_before = set(tmp_path.glob("rows/*/*/*.parquet"))
    keyed_table.upsert(df.filter("site_id = 4"))
    assert (
        len(files_before) == 3
        and len(files_before & set(tmp_path.glob("rows/*/*/*.parquet"))) == 2
    )
    keyed_table.remove(df.filter("site_id != 4"))
    assert collect_sorted_rows(keyed_table.read(), "site_id") == [(4,)]


def test_unrelated_file_among_many_part_files_blocks_overwrite(spark, tmp_path):
    for name in [*(f"part-{i}" for i in range(1000)), "notes.txt"]:
        (tmp_path / name).touch()
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))


def test_insert_missing_does_not_overwrite_or_duplicate_rows(spark, table):
    for _ in range(2):
        table.insert_missing(amounts(spark, (0, 9, 9.0), (80, 9, 4.0)))
    table.upsert(amounts(spark))
    assert collect_sorted_rows(table.read(), "amount") == [(1,), (2,), (3,), (4,)]


def test_interrupted_merge_is_recovered_on_next_read(
    spark, table, tmp_path, monkeypatch
):
    original_finish_merge = KeyedTable._finish_merge

    def fail_after_deleting_january_files(self):
        if not list(tmp_path.glob("merge-*")):
            return original_finish_merge(self)
        for file in tmp_path.glob("rows/*2024-01-01/*.parquet"):
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(KeyedTable, "_finish_merge", fail_after_deleting_january_files)
        table.upsert(amounts(spark, (1, 6, 7.0)))
    assert collect_sorted_rows(table.read(), "amount") == [(1,), (3,), (7,)]


def test_reopened_table_keeps_original_partitioning(spark, tmp_path):
    df = amounts(spark, (0, 1, 1.0), (1, 1, 2.0))
    spark.conf.set(PERIOD_SETTING, "day")
    KeyedTable.by_date(spark, str(tmp_path), df.schema, ["date"]).upsert(df)
    spark.conf.unset(PERIOD_SETTING)
    reopened_table = KeyedTable.by_date(spark, str(tmp_path), df.schema, ["date"])
    reopened_table.upsert(amounts(spark, (1, 2, 3.0)))
    assert collect_sorted_rows(reopened_table.read(), "amount") == [(1,), (3,)]
    assert len(list(tmp_path.glob("rows/period=*"))) == 2


def test_append_does_not_commit_orphaned_task_output(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "_temporary" / "0" / "task_1_m_000000"))
    append_parquet(spark.range(3), str(tmp_path))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [(0,), (1,), (2,)]


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "weather.csv").write_text("kept by hand")
    for path in (tmp_path, tmp_path / "weather.csv"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "weather.csv").read_text() == "kept by hand"


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outside_df = materialize(spark.range(3), "outside")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch_scope(spark):
        materialize(spark.range(3), "inside")
        assert list(checkpoint_dir.glob("inside-*"))
    assert not list(checkpoint_dir.glob("inside-*"))
    assert outside_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_write_tree_rejects_path_traversal(spark, tmp_path):
    files_df = create_local_df(
        spark, [("../escaped", b"")], "path string, content binary"
    )
    with pytest.raises(Exception, match="leads out of the output folder"):
        write_tree(files_df, str(tmp_path / "inner"))
    assert not (tmp_path / "escaped").exists()


def test_upsert_shuffles_existing_rows_once(spark, table):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with written_plans(spark) as plans:
            table.upsert(amounts(spark, (1, 6, 7.0), (2, 1, 4.0)))
    assert find_operators_on_column(plans, "amount").count("Exchange") == 1
    assert collect_sorted_rows(table.read(), "amount") == [(1,), (3,), (4,), (7,)]
