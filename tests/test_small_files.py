"""Tests for heavily partitioned tables whose files are written directly by tasks. All data is synthetic."""

from dataclasses import replace
from pathlib import Path
from uuid import UUID

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from catalogwatch.jobs.backlog import RunOptions
from catalogwatch.jobs.search import run_search_catalog
from catalogwatch.sources.published import Table
from catalogwatch.sources.small_files import write_small_files
from tests.shop import shop
from tests.support import day, spark_settings, collect_tuples

PARTITION_COLUMNS = ("prefix", "month")
TEXTS = [
    None,
    "",
    " padded ",
    "#1",
    'a "b", c',
    "two\r\nlines\n",
    "../up",
    "100%",
    "".join(map(chr, range(1, 128))),
]


def make_edge_case_df(spark) -> DataFrame:
    rows = [
        (prefix, month, name, day(i), i * 1e9 or None, i, i > 2, name)
        for prefix in TEXTS[1:]
        for month in ("2025-01", None)
        for i, name in enumerate([*TEXTS, "añil 🙂"])
    ]
    data_schema = "name string, stamp timestamp_ntz, price double, pos int, highlight boolean, promo string"
    df = spark.createDataFrame(rows, f"prefix string, month string, {data_schema}")
    return df.repartition(3, "prefix").sortWithinPartitions(*PARTITION_COLUMNS, "pos")


def read_part_files(table_dir) -> list[tuple[Path, bytes]]:
    return sorted(
        (file.parent.relative_to(table_dir), file.read_bytes())
        for file in Path(table_dir).rglob("part-*")
    )


@pytest.mark.parametrize("as_csv", [False, True])
def test_partitions_and_rows_match_native_spark_writer(spark, store, as_csv):
    df = make_edge_case_df(spark)
    plain_table = Table("plain", partition_by=PARTITION_COLUMNS, as_csv=as_csv)
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        store.publish(
            {plain_table: df, replace(plain_table, name="small", small_files=True): df},
            "both",
        )
    expected, actual = (
        read_part_files(store.folder(name)) for name in ("plain", "small")
    )
    assert len(actual) == 16
    assert (
        actual == expected if as_csv else dict(actual).keys() == dict(expected).keys()
    )
    assert sorted(map(repr, store.read("small").collect())) == sorted(
        map(repr, store.read("plain").collect())
    )


def test_retried_tasks_overwrite_their_own_files(spark, tmp_path, monkeypatch):
    df = make_edge_case_df(spark)
    table_dir = tmp_path / "table"
    monkeypatch.setattr("uuid.uuid4", lambda: UUID(int=1))
    write_small_files(df, str(table_dir), PARTITION_COLUMNS, as_csv=True)
    initial_files = read_part_files(table_dir)
    write_small_files(df, str(table_dir), PARTITION_COLUMNS, as_csv=True)
    assert read_part_files(table_dir) == initial_files != []


def test_search_job_does_not_commit_listing_partitions_through_driver(
    spark, store, monkeypatch
):
    recorded_cols = []
    original_partition_by = DataFrameWriter.partitionBy
    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        lambda self, *cols: recorded_cols.extend(cols)
        or original_partition_by(self, *cols),
    )
    run_search_catalog(shop(spark, "search"), store)
    assert recorded_cols == []

    run_search_catalog(shop(spark, "search"), store, options=RunOptions(rebuild=True))
    columns = ("prefix", "stamp", "pos", "product_id", "sale_price")
    snapshot_rows, history_rows, csv_rows = (
        collect_tuples(store.read(name), *columns)
        for name in ("snapshot", "history", "history_csv")
    )
    assert snapshot_rows == history_rows == csv_rows != []
