"""Tests for what an external reader sees when a job is interrupted at any step of file promotion."""

from collections import Counter
from pathlib import Path

import pytest
from catalogwatch.sources.filesystem import FileSystem
from tests.support import (
    read_parquet_rows,
    snapshot,
    collect_tuples,
)


def products(
    prefix: str, count: int, version: str, day_offset: float = 0
) -> list[dict]:
    return snapshot(
        day_offset,
        *({"product_id": str(i), "name": version} for i in range(count)),
        prefix=prefix,
    )


def read_history_as_parquet(store) -> Counter:
    return Counter(read_parquet_rows(store, "history", "prefix", "name"))


def test_backs_up_and_replaces_files_without_hard_link_support(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(FileSystem, "_is_local", lambda self: False)
    fs, (source_path, target_path, backup_path) = FileSystem(spark, str(tmp_path)), (
        f"{tmp_path}/{name}" for name in ("new", "x", "a/x")
    )
    fs.write_text(target_path, "old")
    fs.write_text(source_path, "new")
    with pytest.raises(OSError, match="would lose"):
        fs.replace(source_path, target_path, backup_path)
    fs.duplicate({target_path: backup_path})
    fs.replace(source_path, target_path, backup_path)
    assert [Path(path).read_text() for path in (target_path, backup_path)] == [
        "new",
        "old",
    ]
