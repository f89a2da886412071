"""Tests for stored tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from promptmill.sources import stored
from promptmill.sources.storage import new_checkpoint_path, get_checkpoint_dir
from promptmill.sources.stored import StoredTable
from tests.support.helpers import assert_rows_equal, list_files


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), "key int, level int, value string")


def test_supports_column_names_with_dots_and_backticks(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), key=["key"])
    columns = ["key", "a.b", "`c`"]
    for value in "ab":
        assert table.add(frame(spark, (1, 0, value)).toDF(*columns)).columns == columns
    assert_rows_equal(table.read(), [(1, 0, "b")])


def test_add_appends_when_table_has_no_key(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.add(frame(spark, (1, 0, "a")))
    table.add(frame(spark, (1, 0, "b")))
    assert_rows_equal(table.read(), [(1, 0, "a"), (1, 0, "b")])


def test_upsert_replaces_all_rows_with_matching_key(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), key=["key"])
    table.replace(frame(spark, (1, 0, "a"), (1, 1, "b"), (2, 0, "c")))
    table.add(frame(spark, (1, 0, "d"), (3, 0, "e")))
    table.add(frame(spark, (3, 0, "f"), (3, 1, "g")))
    assert_rows_equal(
        table.read(), [(1, 0, "d"), (2, 0, "c"), (3, 0, "f"), (3, 1, "g")]
    )


def test_merge_precedence_is_independent_of_write_order_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "_MIN_CHANGES_TO_COMPACT", 2)
    table = StoredTable(spark, str(tmp_path), key=["key"], prefer=["level DESC"])
    for level in (2, 1, 3, 0):
        table.add(frame(spark, (1, level, "rising"), (2, -level, "falling")))
    assert [Path(path).name for path in table.obsolete_paths()] == [
        f"commit_no={n}" for n in (1, 2, 3)
    ]
    assert_rows_equal(
        StoredTable(spark, str(tmp_path)).read(), [(1, 3, "rising"), (2, 0, "falling")]
    )
    with pytest.raises(ValueError, match="is merged by"):
        StoredTable(spark, str(tmp_path), key=["value"])


def test_uncommitted_writes_are_ignored_and_no_files_are_deleted(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(frame(spark, (1, 0, "kept")))
    for write in (table.add, table.replace):
        files_before = list_files(tmp_path)
        write(frame(spark, (2, 0, "half")))
        next(
            path
            for path in list_files(tmp_path) - files_before
            if path.name == "_SUCCESS"
        ).unlink()
    assert_rows_equal(StoredTable(spark, str(tmp_path)).read(), [(1, 0, "kept")])

    files_before = list_files(tmp_path)
    table.replace(table.read().withColumn("level", F.lit(9)))
    assert_rows_equal(table.read(), [(1, 9, "kept")])
    assert files_before < list_files(tmp_path)


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No table"):
        StoredTable(spark, str(tmp_path)).read()


def test_checkpoint_path_is_under_configured_directory(spark):
    assert Path(new_checkpoint_path(spark)).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
