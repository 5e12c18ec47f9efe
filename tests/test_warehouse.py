"""Commits are atomic, conflicts are detected, and a transaction only ever deletes its own files."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from eventweir.sources import files
from eventweir.sources.scratch import ScratchSpace
from eventweir.tables import Table
from tests.builders import values

NUMBERS = Table("numbers", "id bigint")
OTHERS = Table("others", "id bigint")


def test_rename_if_absent_never_overwrites_file_or_nests_in_existing_directory(
    spark, tmp_path
):
    for name in ("a", "b"):
        files.write_json(spark, f"{tmp_path}/{name}/document", name)
    for suffix in ("", "/document"):
        assert not files.rename_if_absent(
            spark, f"{tmp_path}/a{suffix}", f"{tmp_path}/b{suffix}"
        )
    assert [
        files.rename_if_absent(spark, f"{tmp_path}/a", f"{tmp_path}/{name}/a")
        for name in "cd"
    ] == [True, False]
    assert not files.rename_if_absent(
        spark, f"{tmp_path}/a/document", f"{tmp_path}/document"
    )
    assert [
        files.read_json(spark, f"{tmp_path}/{name}/document") for name in ("c/a", "b")
    ] == ["a", "b"]


def test_publish_json_fails_without_hard_link_support(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files.os, "link", Mock(side_effect=PermissionError))
    with pytest.raises(PermissionError):
        files.publish_json(spark, str(tmp_path / "document.json"), 1)
    assert not list(tmp_path.iterdir())


def test_publish_json_does_not_overwrite_on_hdfs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_scheme", lambda *_: "hdfs")
    assert [
        files.publish_json(spark, f"{tmp_path}/document", number) for number in (1, 2)
    ] == [True, False]
    assert files.read_json(spark, f"{tmp_path}/document") == 1


def test_scratch_tables_are_deleted_on_release_or_context_exit(spark):
    with ScratchSpace(spark) as scratch:
        scratch_dfs = [scratch.keep(spark.range(count)).rows for count in (1, 2)]
        scratch_dirs = [
            Path(df.inputFiles()[0].removeprefix("file:")).parent for df in scratch_dfs
        ]
        scratch.release(scratch_dfs[0])
        assert [directory.exists() for directory in scratch_dirs] == [False, True]
    assert not scratch_dirs[1].exists()


@pytest.mark.parametrize(
    "master, shared, expected",
    [
        ("yarn", "hdfs:/shared", "hdfs:/shared/rows-"),
        ("local[2]", "hdfs:/shared", "hdfs:/shared/rows-"),
        ("yarn", None, "hdfs:/warehouse/"),
        ("local-cluster[2,1,1024]", None, "hdfs:/warehouse/"),
        ("local[2]", None, "/disk1/"),
    ],
)
def test_scratch_dir_prefers_shared_dir_and_avoids_local_disk_on_clusters(
    master, shared, expected
):
    session = Mock(
        **{
            "sparkContext.master": master,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.conf = {
        files.SHARED_DIR_SETTING: shared,
        "spark.sql.warehouse.dir": "hdfs:/warehouse",
        "spark.local.dir": "/disk1,/disk2",
    }
    assert files.new_scratch_dir(session, "rows").startswith(expected)
