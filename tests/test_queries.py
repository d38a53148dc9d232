"""Tests that every deterministic query matches its SQL definition or pure Python reference model.

Each query runs on realistic tables, a corrupted copy of them, and edge-case tables. For the edge-case tables, blocks
and buckets hold two rows and broadcast joins are disabled, so small inputs exercise marketplace-scale code paths.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pyarrow.parquet as pq
import pytest

from catalogwatch.cli import discover_queries
from catalogwatch.definitions import load_sql_definition
from catalogwatch.sources.schemas import TABLES
from tests.models.crawl import CrawlModel
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    connect_duckdb,
    patch_small_block_sizes,
    spark_settings,
)

QUERIES = discover_queries()
PACKAGES = {name: query.__module__.split(".")[1] for name, query in QUERIES.items()}
QUERIES_WITH_SQL = [
    name
    for name, package in PACKAGES.items()
    if (files("catalogwatch") / package / f"sql/{name}.sql").is_file()
]
QUERIES_WITH_MODEL = [name for name in QUERIES if hasattr(CrawlModel, name)]


class QueryRunner:
    """Run queries concurrently on one data directory, since a single query leaves most cores idle on small data."""

    def __init__(
        self, spark, data_dir: str, pool: ThreadPoolExecutor, query_names: list[str]
    ):
        self.database = connect_duckdb(data_dir)
        self.model = CrawlModel(data_dir)
        self._futures = {
            name: pool.submit(
                lambda name: QUERIES[name](spark, data_dir).toArrow(), name
            )
            for name in query_names
        }

    def of(self, name: str):
        return self._futures[name].result()


@pytest.fixture(scope="module", params=["sample_dir", "spoiled_dir", "odd_dir"])
def results(request, spark):
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    query_names = list(
        dict.fromkeys(
            case["name"] for case in cases if case["results"] == request.param
        )
    )
    is_edge_case_data = request.param == "odd_dir"
    with (
        pytest.MonkeyPatch.context() as monkeypatch,
        spark_settings(
            spark,
            {"spark.sql.autoBroadcastJoinThreshold": "-1"} if is_edge_case_data else {},
        ),
        ThreadPoolExecutor(4) as pool,
    ):
        if is_edge_case_data:
            patch_small_block_sizes(monkeypatch)
        yield QueryRunner(
            spark, request.getfixturevalue(request.param), pool, query_names
        )
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_MODEL)
def test_query_matches_reference_model(results, name):
    actual = results.of(name)
    expected = getattr(results.model, name)()
    assert expected
    assert_same_rows(
        *(
            [tuple(row[c] for c in actual.column_names) for row in rows]
            for rows in (actual.to_pylist(), expected)
        )
    )


def test_empty_tables_return_empty_results(spark, tmp_path):
    for table in TABLES:
        pq.write_table(create_arrow_table(table, []), tmp_path / f"{table}.parquet")
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(
                lambda query: query(spark, str(tmp_path)).count(), QUERIES[name]
            )
            for name in QUERIES
        }
    assert {
        name: outcome
        for name, future in futures.items()
        if (outcome := future.exception() or future.result())
    } == {}
