"""How much the jobs shuffle, and how much they hand to the driver or to a Python worker. All rows are made up."""

from collections import Counter
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from catalogwatch.analytics.quality import profile_columns
from catalogwatch.extraction.queries import extract_offset_tiles, extract_search_tiles
from catalogwatch.functions import markup
from catalogwatch.history.backfill import backfill_summaries
from catalogwatch.history.queries import diff_newest_snapshots
from catalogwatch.history.repair import repair_history
from catalogwatch.jobs.fetched import parse_attempts
from catalogwatch.jobs.queries import offset_page_yields
from catalogwatch.operators import diff, joins
from catalogwatch.sources import schemas, workspace
from catalogwatch.sources.tables import CrawlTables
from tests.shop import fetch
from tests.support import (
    create_arrow_table,
    counting_scanned_rows,
    day,
    count_shuffled_rows,
    spark_settings,
    collect_tuples,
)


def write_daily_files(folder, **columns) -> str:
    folder.mkdir()
    for number in range(3):
        rows = pa.table(
            columns
            or {"product_id": ["a"], "page_idx": [0], "sale_price": [number + 1.0]}
        )
        pq.write_table(
            rows, folder / f"shop_snapshot_{day(number):%Y%m%d_%H%M%S}.parquet"
        )
    return str(folder)


def make_weekly_history(
    spark, n_listings: int = 4, n_runs: int = 10, n_products: int = 25
) -> DataFrame:
    """Listings that show the same products every week; only the first one's price moves."""
    places = spark.range(n_listings * n_runs * n_products).selectExpr(
        f"md5(string(id DIV {n_products} % {n_listings})) AS prefix",
        f"int(id DIV {n_products * n_listings}) AS week",
        f"id % {n_products} AS pos",
    )
    rows = places.selectExpr(
        "*",
        f"TIMESTAMP_NTZ '{day(0)}' + make_dt_interval(7 * week) AS stamp",
        "0 AS page_idx",
        "pos AS product_id",
        "'name ' || pos AS name",
        "'Polo' AS brand",
        "'/p/' || pos AS enlace",
        "if(pos = 0, week, 0) + 1 AS sale_price",
    )
    return schemas.conform_to_schema(rows, schemas.SNAPSHOT_ROWS)


def assert_one_shuffle(spark, rule: diff.DiffRule) -> None:
    found = diff.diff_history(make_weekly_history(spark), rule, ["name"])
    assert (
        sum(
            count_shuffled_rows(found, column)
            for column in ("name", "name_old", "name_new")
        )
        == 1000 + 40
    )
    assert collect_tuples(found.groupBy("change_type").count()) == [
        ("CHANGED", 36),
        ("NEW", 100),
    ]


def test_the_search_rule_shuffles_each_row_and_run_once(spark):
    assert_one_shuffle(spark, diff.SEARCH_RULE)


@pytest.mark.parametrize("null_keys", diff.NULL_KEY_POLICIES)
def test_listings_in_shards_differ_as_they_do_in_a_salted_join(
    spark, monkeypatch, null_keys
):
    ids = F.expr(
        "if(pos % 5 = 0 OR prefix = md5('0') AND day(stamp) = 13, NULL, string(pos % 7 + day(stamp) % 2))"
    )
    rows = make_weekly_history(spark, 2, 3).withColumns(
        {"product_id": ids, "sku": F.col("name")}
    )
    monkeypatch.setattr(diff, "ROWS_PER_SHARD", 20)
    in_shards = collect_tuples(
        diff.diff_history(rows.union(rows), diff.SEARCH_RULE, null_keys=null_keys)
    )
    monkeypatch.setattr(joins, "ROWS_PER_BUCKET", 2)
    assert in_shards == collect_tuples(
        diff.diff_history(rows, diff.SEARCH_RULE, null_keys=null_keys)
    )


def test_the_dom_rule_shuffles_each_row_and_run_once(spark):
    assert_one_shuffle(spark, diff.DOM_RULE)


def write_large_pages(folder, runner: str) -> str:
    """Save 64 pages of a megabyte each."""
    pages = [
        fetch("shop", n, {}, fetch_id=n, runner=runner, html="x" * 1_000_000)
        for n in range(64)
    ]
    pq.write_table(
        create_arrow_table("page_fetches", pages), folder / "page_fetches.parquet"
    )
    pq.write_table(create_arrow_table("listings", []), folder / "listings.parquet")
    return str(folder)


def require_small_batches(source: str):
    """The column as it is, or an error if Python is handed more than a few megabytes of it at once."""

    def checked(pages: pa.Array) -> pa.Array:
        if pages.nbytes > 3_500_000:
            raise MemoryError(f"a batch of {pages.nbytes} bytes")
        return pages

    return F.arrow_udf(checked, "string")(source)


def test_the_jobs_parse_long_pages_whole_and_a_few_at_a_time(spark, tmp_path):
    def extract(pages: DataFrame, *keep: str) -> DataFrame:
        return pages.select(
            *keep, F.length(require_small_batches("html")).alias("length")
        )

    fetches = CrawlTables(spark, write_large_pages(tmp_path, "offset")).page_fetches
    assert (
        collect_tuples(parse_attempts(fetches, extract, "true"), "length")
        == [(1_000_000,)] * 64
    )


@pytest.fixture
def small_batches_only(monkeypatch):
    """Make the HTML parser fail on a large batch."""
    arrow_udf = F.arrow_udf

    def guarded(function, kind):
        udf = arrow_udf(function, kind)
        return (
            (lambda source: udf(require_small_batches(source)))
            if function.__name__ == "read_pages"
            else udf
        )

    monkeypatch.setattr(F, "arrow_udf", guarded)


def test_offset_tiles_are_extracted_from_a_few_pages_at_a_time(
    spark, tmp_path, small_batches_only
):
    assert (
        collect_tuples(
            extract_offset_tiles(spark, write_large_pages(tmp_path, "offset"))
        )
        == []
    )


@pytest.fixture
def count_shuffled(spark, monkeypatch):
    """Gives a list that gets, for each table written from then on, how many rows were shuffled with a column."""

    def start(column: str) -> list[int]:
        counts, write = [], DataFrameWriter.parquet

        def counting(writer: DataFrameWriter, path: str) -> None:
            counts.append(count_shuffled_rows(writer._df, column))
            write(writer, path)

        monkeypatch.setattr(DataFrameWriter, "parquet", counting)
        return counts

    return start


def test_older_snapshots_are_told_from_the_newest_without_a_shuffle(
    spark, tmp_path, count_shuffled
):
    make_weekly_history(spark, n_runs=20).write.parquet(
        f"{tmp_path}/snapshot_rows.parquet"
    )
    counts = count_shuffled("name")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            collect_tuples(diff_newest_snapshots(spark, str(tmp_path)), "change_type")
            == [("CHANGED",)] * 4
        )
    assert sum(counts) < 2.3 * 2000


def test_the_offset_rule_shuffles_each_row_and_run_once(spark):
    assert_one_shuffle(spark, diff.OFFSET_RULE)


def test_a_repair_shuffles_only_the_links_of_rows_that_lack_an_id(
    spark, store, count_shuffled
):
    rows = make_weekly_history(spark).withColumn(
        "product_id", F.expr("if(sale_price = 2, NULL, product_id)")
    )
    listings = rows.selectExpr("prefix", "prefix AS site").distinct()
    counts = count_shuffled("link")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        repaired = repair_history(
            CrawlTables(spark, snapshot_rows=rows, listings=listings), store
        )
    assert collect_tuples(repaired.groupBy("repairs").count()) == [
        ("", 996),
        ("product_id", 4),
    ]
    assert sum(counts) < 200


def test_a_repair_scans_sound_rows_at_most_four_times(spark, store, tmp_path):
    ids = F.expr("if(sale_price = 2, NULL, product_id)")
    names = F.expr("if(sale_price = 3, '', name)")
    rows = make_weekly_history(spark).withColumns({"product_id": ids, "name": names})
    rows.coalesce(1).write.parquet(f"{tmp_path}/snapshot_rows.parquet")
    tables = CrawlTables(
        spark,
        str(tmp_path),
        listings=rows.selectExpr("prefix", "prefix AS site").distinct(),
    )
    with counting_scanned_rows() as counts:
        repaired = repair_history(tables, store)
    assert collect_tuples(repaired.groupBy("repairs").count()) == [
        ("", 992),
        ("name", 4),
        ("product_id", 4),
    ]
    assert 1000 <= sum(counts) < 4 * 1000 + 200


def test_page_yields_are_counted_from_a_few_pages_at_a_time(
    spark, tmp_path, small_batches_only
):
    assert (
        offset_page_yields(spark, write_large_pages(tmp_path, "offset")).count() == 64
    )


def test_search_tiles_are_extracted_from_a_few_pages_at_a_time(
    spark, tmp_path, small_batches_only
):
    assert (
        collect_tuples(
            extract_search_tiles(spark, write_large_pages(tmp_path, "search"))
        )
        == []
    )


def test_a_profile_counts_a_repeated_value_before_shuffling_it(spark):
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert count_shuffled_rows(
            profile_columns(make_weekly_history(spark)), "value"
        ) == 4 * (3 * 25 + 7)


def test_one_old_baseline_does_not_make_a_backfill_shuffle_the_months_between(
    spark, store, count_shuffled
):
    rows = make_weekly_history(spark, n_runs=9).filter(
        "prefix != md5('0') OR dayofyear(stamp) IN (6, 62)"
    )
    runs = rows.selectExpr("prefix", "stamp", "'stored' AS run_state").distinct()
    listings = rows.selectExpr("prefix", "'offset' AS runner").distinct()
    counts = count_shuffled("pos")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        found = backfill_summaries(
            CrawlTables(spark, snapshot_rows=rows, crawl_runs=runs, listings=listings),
            store,
        )
    assert (
        collect_tuples(found.filter("month(stamp) = 3"), "n_products", "n_changed")
        == [(25, 1)] * 4
    )
    *_, in_march = filter(None, counts)
    assert 200 <= in_march <= 250


@pytest.fixture
def small_tasks(monkeypatch):
    """Make fifty rows as much as a task should hold."""
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 50, raising=False)


def test_a_longer_history_is_compared_in_more_tasks_rather_than_larger_ones(
    spark, small_tasks
):
    found = diff.diff_history(
        make_weekly_history(spark, 500, 2, 5), diff.DOM_RULE, ["enlace"]
    )
    rows = found.select(
        "prefix", "change_type", F.spark_partition_id().alias("task")
    ).collect()
    assert Counter(row.change_type for row in rows) == {"NEW": 2500, "CHANGED": 500}
    assert (
        max(Counter(row.task for row in rows if row.change_type == "CHANGED").values())
        <= 15
    )


def test_one_snapshot_without_ids_leaves_the_rest_of_a_large_listing_in_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(diff, "ROWS_PER_SHARD", 100)
    ids = F.expr(f"if(stamp = TIMESTAMP_NTZ '{day(70)}', NULL, product_id)")
    rows = make_weekly_history(spark, 1, 40).withColumns(
        {"product_id": ids, "sku": F.col("enlace")}
    )
    found = diff.diff_history(rows, diff.OFFSET_RULE, ["name"])
    # 39 snapshots and their pairs go to ten shards. Three lose their copies, and make the four sides of two joins.
    in_shards, salted = 39 * (25 + 10), (3 + 4) * 25
    assert (
        sum(
            count_shuffled_rows(found, column)
            for column in ("name", "name_old", "name_new")
        )
        == in_shards + salted
    )
    assert collect_tuples(found.groupBy("change_type").count()) == [
        ("CHANGED", 39),
        ("NEW", 25),
    ]
    assert collect_tuples(found.filter("diff_key = '/p/0'"), "stamp") == [
        (day(70),),
        (day(77),),
    ]


def test_the_parser_holds_about_a_megabyte_of_pages_however_many_it_is_handed(spark):
    held = markup.Field(
        lambda pages, elements: pa.array(
            [len(pages.roots)] * len(elements), pa.int64()
        ),
        pa.int64(),
    )
    page = "if(id = 5, NULL, '<p>' || repeat('x', if(id = 9, 3000000, 300000)) || id || '</p>')"
    found = markup.extract_elements(
        F.expr(page), "p", {"held": held, "text": markup.TEXT}
    )
    rows = spark.range(20, numPartitions=1).select("id", F.inline(found)).collect()
    expected = {
        n: "x" * (3_000_000 if n == 9 else 300_000) + str(n)
        for n in range(20)
        if n != 5
    }
    assert {row.id: row.text for row in rows} == expected
    assert max(row.held for row in rows) <= 5
