"""Helpers for building small tables and comparing results."""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from catalogwatch.sources import schemas
from catalogwatch.sources.filesystem import FileSystem
from catalogwatch.sources.store import Store

# This date is a Monday.
START = datetime(2025, 1, 6)


def day(number: float) -> datetime:
    return START + timedelta(days=number)


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with the named crawl table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schemas.TABLES[table_name]))


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), schemas.TABLES[table_name]
    )


def snapshot(
    number: float, *products: dict, prefix: str = "shop", **overrides
) -> list[dict]:
    """Build the rows of a snapshot on day ``number``, with one product per position."""
    base_row = {
        "prefix": prefix,
        "stamp": day(number),
        "page_idx": 0,
        "loaded_at": day(number),
        **overrides,
    }
    return [{**base_row, "pos": pos, **product} for pos, product in enumerate(products)]


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, selecting only ``columns`` if any are given."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_sort_key
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each crawl table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in schemas.TABLES:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def _sort_key(row: tuple) -> list:
    return [
        (
            (0,)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )
        for value in row
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for rounding error in floating-point sums."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} / {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    columns = [(field.name, field.type) for field in actual.schema]
    assert columns == [
        (field.name, field.type) for field in expected.schema
    ], f"{columns} / {expected.schema}"
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


def evaluate(
    spark: SparkSession,
    func: Callable[..., Column],
    cases: Sequence,
    data_type: str = "string",
) -> list:
    """Evaluate a column function on each case, given as a value or a tuple of values of type ``data_type``."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    columns = [f"c{i}" for i in range(len(rows[0]))]
    input_df = spark.createDataFrame(
        rows, ", ".join(f"{name} {data_type}" for name in columns)
    )
    return (
        input_df.select(func(*map(input_df.__getitem__, columns)))
        .toArrow()
        .column(0)
        .to_pylist()
    )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and return the total number of rows written by shuffles whose schema includes ``column``."""

    def sum_shuffle_records(node) -> int:
        node_name = node.nodeName()
        if node_name == "AdaptiveSparkPlan" or node_name.endswith("QueryStage"):
            return sum_shuffle_records(
                node.executedPlan() if node_name == "AdaptiveSparkPlan" else node.plan()
            )
        shuffles_column = (
            node_name == "Exchange" and column in node.schema().fieldNames()
        )
        n_rows = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        children = node.children()
        return n_rows + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def counting_scanned_rows() -> Iterator[list[int]]:
    """Yield a list that records the output row count of each Parquet scan, for all tables written in the context."""
    counts = []
    original_write = DataFrameWriter.parquet

    def record_scan_counts(node) -> None:
        node_name = node.nodeName()
        children = node.children()
        if node_name == "AdaptiveSparkPlan" or node_name.endswith("QueryStage"):
            record_scan_counts(
                node.executedPlan() if node_name == "AdaptiveSparkPlan" else node.plan()
            )
        elif node_name.startswith("Scan parquet"):
            counts.append(node.metrics().apply("numOutputRows").value())
        for i in range(children.size()):
            record_scan_counts(children.apply(i))

    def write_and_count(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        writer._df.collect()
        record_scan_counts(writer._df._jdf.queryExecution().executedPlan())

    with mock.patch.object(DataFrameWriter, "parquet", write_and_count):
        yield counts


def patch_small_block_sizes(monkeypatch) -> None:
    """Lower the size thresholds so that a few rows exercise the code paths for large groups."""
    for name, value in {
        "operators.ordering.PAGES_PER_BLOCK": 2,
        "operators.joins.ROWS_PER_BUCKET": 2,
        "operators.joins.BROADCAST_BYTES": 0,
        "operators.snapshots.MAX_BROADCAST_RUNS": 3,
        "operators.attempts.POSITIONS_PER_BLOCK": 7,
        "operators.watchlists.TERMS_TRIED_DIRECTLY": 2,
        "history.monthly.MAX_SHARED_ROWS": 12,
        "plans.pages.PAGES_PER_ROW": 2,
        "analytics.assortment.LISTINGS_PER_TASK": 2,
    }.items():
        monkeypatch.setattr(f"catalogwatch.{name}", value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_promotion(number: int = 1) -> Iterator[None]:
    """Simulate a crash after the store's load ``number`` (1-based) is staged but before it is promoted."""
    original_rename = FileSystem.rename

    def rename_or_crash(fs: FileSystem, source: str, target: str) -> None:
        root, _, name = target.rpartition("/")
        if (
            name == "_promoting"
            and len(fs.visible_below(f"{root}/_loads", 2)) + 1 == number
        ):
            raise SimulatedCrash
        original_rename(fs, source, target)

    with mock.patch.object(FileSystem, "rename", rename_or_crash):
        yield


@contextmanager
def stopping_after_moves(count: int) -> Iterator[None]:
    """Simulate a crash during promotion, after ``count`` files or directories have been moved."""
    move_counter = itertools.count()

    def inject_crash(move: Callable) -> Callable:
        def move_or_crash(fs: FileSystem, source: str, target: str, *args: str) -> None:
            if ("/_promoting" in source or "/_promoting/" in target) and next(
                move_counter
            ) >= count:
                raise SimulatedCrash
            move(fs, source, target, *args)

        return move_or_crash

    patches = {
        name: inject_crash(getattr(FileSystem, name)) for name in ("rename", "replace")
    }
    with mock.patch.multiple(FileSystem, **patches):
        yield


def read_parquet_rows(store: Store, table_name: str, *columns: str) -> list[tuple]:
    """Read a table's Parquet files directly, as an external reader that bypasses the store would."""
    rows = pq.read_table(store.folder(table_name)).select(columns).to_pylist()
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def get_file_versions(directory: str | Path) -> dict[Path, tuple[int, int]]:
    """Map each Parquet file under ``directory`` to its inode and modification time, to detect rewrites."""
    return {
        file: (file.stat().st_ino, file.stat().st_mtime_ns)
        for file in Path(directory).rglob("*.parquet")
    }


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite files with invalid bytes of the same length, so that any attempt to read them fails."""
    for file in files:
        file.write_bytes(b"?" * file.stat().st_size)


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
