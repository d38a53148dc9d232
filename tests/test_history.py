"""Tests for the history and its derived tables under late-arriving data, reruns and crashes."""

from pathlib import Path

import pytest
from catalogwatch.history.backfill import backfill_summaries
from catalogwatch.history.catalog import upsert_catalog, read_catalog
from catalogwatch.history.export import export_latest
from catalogwatch.history.repair import repair_history
from catalogwatch.history.versions import merge_into_versions
from catalogwatch.operators.diff import OFFSET_RULE, diff_history
from catalogwatch.sources.tables import CrawlTables
from tests.support import (
    SimulatedCrash,
    day,
    get_file_versions,
    create_df,
    snapshot,
    stopping_before_promotion,
    collect_tuples,
)


def make_priced_snapshot(day_offset: float, **prices: float | None) -> list[dict]:
    return snapshot(
        day_offset,
        *(
            {"product_id": product_id, "sale_price": price}
            for product_id, price in prices.items()
        ),
    )


def stored(spark, rows: list[dict], *empty_days: float) -> CrawlTables:
    stamps = {row["stamp"] for row in rows} | set(map(day, empty_days))
    return CrawlTables(
        spark,
        snapshot_rows=create_df(spark, "snapshot_rows", rows),
        crawl_runs=create_df(
            spark,
            "crawl_runs",
            [
                {"prefix": "shop", "stamp": stamp, "run_state": "stored"}
                for stamp in stamps
            ],
        ),
        listings=create_df(spark, "listings", []),
    )


def test_export_writes_bom_and_overwrites_previous_export(spark, store):
    export_latest(
        create_df(spark, "snapshot_rows", make_priced_snapshot(0, a=1.0)), store
    )
    assert collect_tuples(
        export_latest(
            create_df(spark, "snapshot_rows", make_priced_snapshot(1, b=1.0)), store
        ),
        "product_id",
    ) == [("b",)]
    csv_contents = [
        file.read_bytes() for file in Path(store.root, "export").glob("*.csv")
    ]
    assert csv_contents and all(
        content.startswith(b"\xef\xbb\xbfprefix,stamp,") for content in csv_contents
    )


def test_late_batch_does_not_overwrite_newer_values(spark, store):
    newer_rows = make_priced_snapshot(5, a=None) + snapshot(6, {"product_id": "b"})
    older_rows = make_priced_snapshot(1, a=9.0, gone=3.0)
    for batch_idx, batch in enumerate([newer_rows, older_rows, older_rows]):
        upsert_catalog(
            create_df(spark, "snapshot_rows", batch), store, f"load-{batch_idx}"
        )
    assert collect_tuples(
        read_catalog(store),
        "product_id",
        "first_stamp",
        "last_stamp",
        "sale_price",
        "is_listed",
    ) == [
        ("a", day(1), day(5), None, False),
        ("b", day(6), day(6), None, True),
        ("gone", day(1), day(1), 3.0, False),
    ]


def test_late_snapshot_splits_and_extends_versions(spark, store):
    on_time_rows = make_priced_snapshot(
        0, split=1.0, kept=1.0, absent=1.0
    ) + make_priced_snapshot(2, split=1.0, kept=1.0, absent=1.0)
    late_rows = make_priced_snapshot(1, split=2.0, kept=1.0)
    for batch_idx, batch in enumerate([on_time_rows, late_rows, late_rows]):
        merge_into_versions(
            create_df(spark, "snapshot_rows", batch), store, f"load-{batch_idx}"
        )
    assert collect_tuples(
        store.read("versions"),
        "product_id",
        "valid_from",
        "valid_to",
        "sale_price",
        "n_snapshots",
    ) == [
        ("absent", day(0), day(1), 1.0, 1),
        ("absent", day(2), None, 1.0, 1),
        ("kept", day(0), None, 1.0, 3),
        ("split", day(0), day(1), 1.0, 1),
        ("split", day(1), day(2), 2.0, 1),
        ("split", day(2), None, 1.0, 1),
    ]


def test_incremental_merge_does_not_recompute_closed_versions(spark, store):
    merge_into_versions(
        create_df(
            spark,
            "snapshot_rows",
            make_priced_snapshot(0, a=1.0) + make_priced_snapshot(1, a=2.0),
        ),
        store,
        "first",
    )
    files_before = get_file_versions(store.folder("versions"))
    merge_into_versions(
        create_df(spark, "snapshot_rows", make_priced_snapshot(2, a=3.0)),
        store,
        "second",
    )
    new_paths = map(
        str, get_file_versions(store.folder("versions")).keys() - files_before.keys()
    )
    assert collect_tuples(spark.read.parquet(*new_paths), "sale_price") == [
        (2.0,),
        (3.0,),
    ]
    assert collect_tuples(store.read("versions"), "sale_price", "valid_to") == [
        (1.0, day(1)),
        (2.0, day(2)),
        (3.0, None),
    ]


def test_backfill_resumes_skips_empty_baselines_and_handles_late_snapshots(
    spark, store
):
    rows = make_priced_snapshot(0, a=1.0, b=1.0) + make_priced_snapshot(
        60, a=2.0, c=1.0
    )
    with stopping_before_promotion(2), pytest.raises(SimulatedCrash):
        backfill_summaries(stored(spark, rows, 30), store)
    columns = ("stamp", "prev_stamp", "n_products", "n_new", "n_changed", "n_removed")
    assert collect_tuples(
        backfill_summaries(stored(spark, rows, 30), store), *columns
    ) == [
        (day(0), None, 2, 2, 0, 0),
        (day(30), day(0), 0, 0, 0, 0),
        (day(60), day(0), 2, 1, 1, 1),
    ]
    assert len(store.labels()) == 3

    summaries_df = backfill_summaries(
        stored(spark, rows + make_priced_snapshot(30, a=2.0)), store
    )
    assert collect_tuples(summaries_df, *columns)[1:] == [
        (day(30), day(0), 1, 0, 1, 1),
        (day(60), day(30), 2, 1, 0, 0),
    ]
    assert len(store.labels()) == 5


def test_repair_records_every_correction_and_is_idempotent(spark, store):
    base_row = {
        "product_id": "1",
        "name": "Old",
        "enlace": "/p?a",
        "list_price": 200.0,
        "sale_price": 150.0,
    }
    rows = snapshot(
        0,
        base_row | {"discount_pct": 25.0},
        {"product_id": "2", "enlace": "/q"},
        {"enlace": "/q"},
    )
    rows += snapshot(
        1,
        base_row | {"product_id": "", "name": None, "enlace": "/p#b"},
        brand="Polo",
        discount_pct=24.0,
    )
    rows += snapshot(2, base_row | {"name": "New"}, {"product_id": "3", "enlace": "/q"})
    rows += snapshot(0, {"enlace": "/p"}, prefix="another site")
    tables = stored(spark, rows * 2)
    repaired_df = repair_history(tables, store)
    assert collect_tuples(
        store.read("corrections"), "stamp", "column_name", "old_value", "new_value"
    ) == [
        (day(0), "brand", None, "Polo"),
        (day(1), "discount_pct", "24.0", "25.0"),
        (day(1), "name", None, "Old"),
        (day(1), "product_id", "", "1"),
        (day(2), "brand", None, "Polo"),
        (day(2), "discount_pct", None, "25.0"),
    ]
    assert collect_tuples(
        diff_history(repaired_df, OFFSET_RULE).filter("diff_key = '1'"), "change_type"
    ) == [("NEW",)]

    rerun_df = repair_history(tables.replacing(snapshot_rows=repaired_df), store)
    assert (
        collect_tuples(rerun_df, "repairs") == [("",)] * len(rows)
        and store.read("corrections").isEmpty()
    )


def test_repair_deduplicates_rows_with_null_or_empty_values(spark, store):
    base_row = {"product_id": "1", "name": "Shirt", "brand": "Polo", "enlace": "/p"}
    discounted_row = base_row | {"list_price": 200.0, "sale_price": 150.0}
    rows = snapshot(
        0,
        base_row,
        base_row | {"sale_price": 1.0},
        discounted_row,
        discounted_row | {"name": ""},
        {},
    )
    rows += snapshot(0, discounted_row | {"name": None, "pos": None})
    repaired_df = repair_history(stored(spark, rows * 2), store)
    assert collect_tuples(repaired_df, "pos", "name", "discount_pct", "repairs") == [
        (None, None, 25.0, "discount_pct"),
        (0, "Shirt", None, ""),
        (1, "Shirt", None, ""),
        (2, "Shirt", 25.0, "discount_pct"),
        (3, "Shirt", 25.0, "name,discount_pct"),
        (4, None, None, ""),
    ]
    assert collect_tuples(store.read("corrections"), "pos", "column_name") == [
        (None, "discount_pct"),
        (2, "discount_pct"),
        (3, "discount_pct"),
        (3, "name"),
    ]
    assert (
        repair_history(stored(spark, []), store).isEmpty()
        and store.read("corrections").isEmpty()
    )
