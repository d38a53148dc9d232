"""Tests for table publishing and the shared directory for intermediate tables."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from catalogwatch.errors import Refused
from catalogwatch.sources.published import Table
from catalogwatch.sources.store import create_scratch_store
from catalogwatch.sources.tables import CrawlTables
from catalogwatch.sources.workspace import (
    materialize,
    get_shared_folder,
    repartition_small_input,
    temporary_tables,
)
from tests.support import SimulatedCrash, read_parquet_rows, collect_tuples

LOG = Table("log")
LATEST = Table("latest", key=("k",))
GROUPS = Table("groups", key=("k",), listed_in=LATEST.name, partition_by=("k",))
FULL_OVERWRITE = Table("whole", whole=True)
BUCKETS = Table("buckets", key=("k",), listed_in=LATEST.name, bucket_by=("k",))
CSV_TABLE = Table("sheet", key=("k",), as_csv=True)


@pytest.fixture
def filled(spark, store):
    def make_df(*pairs):
        return spark.createDataFrame(list(pairs), "k string, v int")

    first_df = make_df(("", 1), ("a/b", 1), ("c", 1))
    second_df = make_df(("a/b", 2), ("c", 2))
    loads = {
        "first": (first_df, first_df.union(first_df)),
        "second-try": (second_df, make_df(("a/b", 2))),
    }
    for label, (unique_df, grouped_df) in loads.items():
        tables = dict.fromkeys(
            [LOG, LATEST, FULL_OVERWRITE, CSV_TABLE], unique_df.coalesce(1)
        )
        store.publish(tables | dict.fromkeys([GROUPS, BUCKETS], grouped_df), label)
    return store


EXPECTED_ROWS = {
    "log": [("", 1), ("a/b", 1), ("a/b", 2), ("c", 1), ("c", 2)],
    "latest": [("", 1), ("a/b", 2), ("c", 2)],
    "groups": [("", 1), ("", 1), ("a/b", 2)],
    "buckets": [("", 1), ("", 1), ("a/b", 2)],
    "sheet": [("", 1), ("a/b", 2), ("c", 2)],
    "whole": [("a/b", 2), ("c", 2)],
}


def test_appends_upserts_and_overwrites_are_visible_to_all_readers(filled):
    [superseded_dir] = filled.superseded()
    assert {
        table_dir.name for table_dir in Path(superseded_dir).iterdir()
    } == EXPECTED_ROWS.keys() - {"log"}
    shutil.rmtree(superseded_dir)
    assert {
        name: collect_tuples(filled.read(name).fillna("")) for name in EXPECTED_ROWS
    } == EXPECTED_ROWS
    for name in EXPECTED_ROWS.keys() - {"sheet"}:
        assert read_parquet_rows(filled, name, "v") == sorted(
            (v,) for _, v in EXPECTED_ROWS[name]
        )
    assert filled.labels() == ["first", "second-try"]


def test_rejects_schema_mismatch(spark, store):
    store.publish({LOG: spark.range(1)}, "first")
    with pytest.raises(Refused, match="other columns"):
        store.publish({LOG: spark.range(1).toDF("other")}, "second")


def test_load_publishes_nothing_if_any_table_fails(spark, store):
    with pytest.raises(PySparkException):
        store.publish(
            {
                LOG: spark.range(3),
                FULL_OVERWRITE: spark.range(3).selectExpr(
                    "int(raise_error('full')) AS id"
                ),
            },
            "broken",
        )
    assert store.labels() == []
    assert list(Path(store.root).rglob("*.parquet")) == []
    with pytest.raises(Refused):
        store.read(LOG.name)


def test_does_not_overwrite_unmanaged_directory(spark, store):
    Path(store.root, "mine").mkdir(parents=True)
    with pytest.raises(Refused):
        store.publish({Table("mine", whole=True): spark.range(3)}, "first")
    assert store.labels() == []


def test_empty_partitioned_table_preserves_schema(spark, store):
    empty_df = spark.createDataFrame([], "k string, v int")
    for label in ("first", "second"):
        store.publish({GROUPS: empty_df, LATEST: empty_df}, label)
    assert store.read(GROUPS.name).dtypes == empty_df.dtypes
    assert store.read(GROUPS.name).isEmpty()


@given(
    st.lists(
        st.text(' ,"\\\r\n\t#0añ✨\ufeff', min_size=1, max_size=6),
        min_size=100,
        max_size=100,
    )
)
def test_csv_round_trip_is_lossless(spark, texts):
    store = create_scratch_store(spark, "csv")
    df = spark.createDataFrame(
        [(text, 0.1 + 0.2, None, text) for text in texts],
        "a string, x double, y double, b string",
    )
    store.publish({Table("sheet", as_csv=True): df}, "csv")
    assert collect_tuples(store.read("sheet")) == collect_tuples(df)


def test_intermediate_tables_are_written_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_temporary_tables_cleans_up_only_its_own_scope(spark):
    def write_intermediate_table() -> Path:
        return Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file:"))

    unscoped_file = write_intermediate_table()
    with temporary_tables():
        outer_file = write_intermediate_table()
        with pytest.raises(SimulatedCrash), temporary_tables():
            inner_file = write_intermediate_table()
            raise SimulatedCrash
        assert outer_file.exists() and not inner_file.exists()
    assert (
        unscoped_file.exists()
        and write_intermediate_table().exists()
        and not outer_file.exists()
    )


def test_small_input_is_repartitioned_to_default_parallelism(spark, tmp_path):
    spark.range(10, numPartitions=1).write.parquet(f"{tmp_path}/año 2025")
    repartitioned_df = repartition_small_input(
        spark.read.parquet(f"{tmp_path}/año 2025")
    )
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )


def test_rejects_cluster_without_shared_folder():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(Refused, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///x"}, sparkContext=cluster_context
    )
    assert get_shared_folder(configured_session) == "hdfs:///x"


def test_rejects_unknown_and_missing_tables(spark):
    with pytest.raises(Refused):
        CrawlTables(spark, listing=spark.range(1))
    with pytest.raises(Refused):
        CrawlTables(spark).read("listings")
