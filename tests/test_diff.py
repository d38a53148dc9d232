"""Tests for change detection between consecutive snapshots."""

from collections import Counter

import pytest

from catalogwatch.errors import Refused
from catalogwatch.operators.diff import (
    DOM_RULE,
    OFFSET_RULE,
    SEARCH_RULE,
    STRICT_RULE,
    diff_history,
    audit_join_keys,
)
from catalogwatch.sources.tables import CrawlTables
from tests.support import day, create_df, snapshot, collect_tuples

# Each case holds the old and new (list price, sale price, discount, promo), then the rules that report a change.
CASES = {
    "cheaper": (
        (200.0, 150.0, 25.0, None),
        (200.0, 140.0, 30.0, None),
        "search offset dom strict",
    ),
    "sale price appears": (
        (None, None, None, None),
        (None, 150.0, None, None),
        "search offset strict",
    ),
    "list price appears": (
        (None, 150.0, None, None),
        (200.0, 150.0, 25.0, None),
        "search strict",
    ),
    "discount drifts": (
        (200.0, 150.0, 25.0, None),
        (200.0, 150.0, 25.005, None),
        "search strict",
    ),
    "one cent": ((None, 10.0, None, None), (None, 10.01, None, None), "strict"),
    "badge appears": ((None, 10.0, None, None), (None, 10.0, None, "2x1"), "strict"),
    "empty badge": ((None, 10.0, None, ""), (None, 10.0000001, None, None), ""),
}
RULES = {
    "search": SEARCH_RULE,
    "offset": OFFSET_RULE,
    "dom": DOM_RULE,
    "strict": STRICT_RULE,
}


def diff_second_run(
    spark, before: list[dict], after: list[dict], rule=OFFSET_RULE, **options
):
    df = create_df(
        spark, "snapshot_rows", snapshot(0, *before) + snapshot(1, *after) * 2
    )
    return diff_history(df, rule, **options).filter("prev_stamp IS NOT NULL")


@pytest.mark.parametrize("rule", RULES)
def test_each_rule_detects_expected_changes(spark, rule):
    columns = ("list_price", "sale_price", "discount_pct", "promo")
    before, after = (
        [
            {"product_id": name, **dict(zip(columns, case[side]))}
            for name, case in CASES.items()
        ]
        for side in (0, 1)
    )
    changes = dict(
        collect_tuples(
            diff_second_run(spark, before, after, RULES[rule]),
            "diff_key",
            "changed_fields",
        )
    )
    assert changes.keys() == {name for name, case in CASES.items() if rule in case[2]}
    assert changes["cheaper"] == "sale_price, discount_pct"


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        ("match", {"CHANGED": 6}),
        ("drop", {}),
        ("new_removed", {"NEW": 3, "REMOVED": 2}),
    ],
)
def test_null_key_policies(spark, policy, expected):
    before = [{"product_id": ""}, {"sale_price": 1.0}, {"sale_price": 2.0}]
    after = [
        {"product_id": ""},
        {"sale_price": 3.0},
        {"sale_price": 4.0},
        {"sale_price": 5.0},
    ]
    changes = collect_tuples(
        diff_second_run(spark, before, after, null_keys=policy), "change_type"
    )
    assert Counter(change_type for (change_type,) in changes) == expected


def test_rejects_unknown_null_key_policy(spark):
    with pytest.raises(Refused):
        diff_second_run(spark, [], [], null_keys="guess")


@pytest.mark.parametrize(
    ("rule", "old_id", "new_id", "expected"),
    [
        ("offset", None, "1", [("CHANGED", "sku")]),
        ("offset", "1", None, [("CHANGED", "sku")]),
        ("dom", "1", None, [("CHANGED", "link")]),
        ("dom", None, "1", [("NEW", "1"), ("REMOVED", None)]),
        ("strict", "1", None, [("NEW", None), ("REMOVED", "1")]),
    ],
)
def test_join_key_falls_back_when_snapshot_has_no_ids(
    spark, rule, old_id, new_id, expected
):
    product = {"sku": "sku", "enlace": "link"}
    before = product | {"product_id": old_id, "sale_price": 1.0}
    after = product | {"product_id": new_id, "sale_price": 2.0}
    assert (
        collect_tuples(
            diff_second_run(spark, [before], [after], RULES[rule]),
            "change_type",
            "diff_key",
        )
        == expected
    )


def test_product_missing_from_one_snapshot_is_removed_then_new(spark):
    rows = (
        snapshot(0, {"product_id": "a"})
        + snapshot(1, {"product_id": "b"})
        + snapshot(2, {"product_id": "a"})
    )
    diff_df = diff_history(create_df(spark, "snapshot_rows", rows), OFFSET_RULE).filter(
        "diff_key = 'a'"
    )
    assert collect_tuples(diff_df, "stamp", "change_type") == [
        (day(0), "NEW"),
        (day(1), "REMOVED"),
        (day(2), "NEW"),
    ]


def test_reversing_snapshot_order_swaps_new_and_removed(spark, odd_dir):
    history_df = CrawlTables(spark, odd_dir).snapshot_rows
    reversed_df = history_df.selectExpr(
        "* EXCEPT (stamp)",
        "TIMESTAMP_NTZ '2025-01-01' - (stamp - TIMESTAMP_NTZ '2025-01-01') AS stamp",
    )
    forward, backward = (
        collect_tuples(
            diff_history(df, OFFSET_RULE).filter("prev_stamp IS NOT NULL"),
            "change_type",
            "prefix",
            "diff_key",
        )
        for df in (history_df, reversed_df)
    )
    inverse_type = {"NEW": "REMOVED", "REMOVED": "NEW", "CHANGED": "CHANGED"}
    assert Counter(forward) == Counter(
        (inverse_type[change_type], *rest) for change_type, *rest in backward
    )


def test_join_key_audit_counts_billions_of_pairs_without_materializing_them(spark):
    df = spark.range(200_000).selectExpr(
        "'shop' AS prefix",
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(int(id % 2)) AS stamp",
        "0 AS page_idx",
        "int(id) AS pos",
        "string(NULL) AS product_id",
        "string(NULL) AS sku",
    )
    assert collect_tuples(
        audit_join_keys(df), "key_col", "n_key_pairs", "n_null_pairs"
    ) == [("sku", 0, 10**10)]
