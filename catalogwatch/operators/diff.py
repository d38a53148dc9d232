"""Snapshot diffing: detect new, changed and removed products.

Comparing all pairs of consecutive snapshots is equivalent to one full outer join on listing, run and product key.
Rows are shuffled once into *shards*, each holding a whole listing or a subset of a large listing's keys. Pairs that
cannot be sharded this way fall back to a salted join. The runners differ only in their :class:`DiffRule`.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogwatch.errors import Refused
from catalogwatch.functions.prices import moved, moved_or_toggled
from catalogwatch.functions.text import non_empty
from catalogwatch.functions.times import format_month, month_start
from catalogwatch.operators import joins
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.snapshots import (
    select_distinct_rows,
    get_first_row_per_key,
    get_observations_by_product_key,
)
from catalogwatch.sources.schemas import RUN_KEY
from catalogwatch.sources.workspace import (
    materialize,
    materialize_with_metrics,
    choose_task_count,
)

# How rows with a null join key are handled: they match each other, are dropped, or never match.
NULL_KEY_POLICIES = ("match", "drop", "new_removed")

# A listing with more rows than this is split into shards of roughly this size.
ROWS_PER_SHARD = 50_000

_JOIN_KEYS = ("key_text", "key_class", *RUN_KEY)


@dataclass(frozen=True)
class DiffRule:
    """Per-column change detection rules, and the join key to use when ``product_id`` is unavailable.

    ``fallback_key`` is used if the current snapshot has no product ids. With
    ``ids_on_both_sides``, it is also used if the previous snapshot has rows but no ids.
    """

    tests: Mapping[str, Callable[[Column, Column], Column]]
    fallback_key: str = "product_id"
    ids_on_both_sides: bool = True

    def changes(self) -> dict[str, Column]:
        """Map each compared column to a flag for whether it changed from ``<column>_old`` to ``<column>_new``."""
        return {
            name: predicate(F.col(f"{name}_old"), F.col(f"{name}_new"))
            for name, predicate in self.tests.items()
        }

    def is_changed(self) -> Column:
        return reduce(or_, self.changes().values())


def _discount_differs(old: Column, new: Column) -> Column:
    null_sentinel = F.lit(-1.0)
    return F.coalesce(old, null_sentinel) != F.coalesce(new, null_sentinel)


def _text_differs(old: Column, new: Column) -> Column:
    return ~non_empty(old).eqNullSafe(non_empty(new))


_number_differs = partial(moved_or_toggled, tolerance=1e-6)

# One-cent tolerance; a sale price going to or from null counts as a change.
OFFSET_RULE = DiffRule(
    {"list_price": moved, "sale_price": moved_or_toggled, "discount_pct": moved}, "sku"
)

# Same as OFFSET_RULE for prices, but any change in the discount counts.
SEARCH_RULE = DiffRule({**OFFSET_RULE.tests, "discount_pct": _discount_differs}, "sku")

# One-cent tolerance; a value becoming null does not count as a change.
DOM_RULE = DiffRule(
    {"list_price": moved, "sale_price": moved, "discount_pct": moved},
    "enlace",
    ids_on_both_sides=False,
)

# Any change in a price, the discount or the promotion badge counts.
STRICT_RULE = DiffRule(
    {
        "list_price": _number_differs,
        "sale_price": _number_differs,
        "discount_pct": _number_differs,
        "promo": _text_differs,
    }
)

# Prices only, for comparisons across runners that store discounts differently.
PRICE_RULE = DiffRule({"list_price": moved, "sale_price": moved_or_toggled})

RULES = {
    "offset": OFFSET_RULE,
    "search": SEARCH_RULE,
    "dom": DOM_RULE,
    "strict": STRICT_RULE,
    "price": PRICE_RULE,
}


def snapshot_sizes(rows: DataFrame) -> DataFrame:
    """Count rows (``n_rows``) and non-null product ids (``n_ids``) per snapshot, including duplicates."""
    return rows.groupBy(*RUN_KEY).agg(
        F.expr("count(*) AS n_rows"), F.expr("count(product_id) AS n_ids")
    )


def pair_with_previous(
    sizes: DataFrame, rule: DiffRule, skip_empty: bool = False
) -> DataFrame:
    """Pair each snapshot's counts with the previous snapshot's, skipping empty predecessors if ``skip_empty``.

    Adds the previous row as the struct ``previous``, along with ``prev_stamp``, ``prev_rows`` and ``key_col``,
    the name of the join key column.
    """
    preceding_window = (
        Window.partitionBy("prefix")
        .orderBy("stamp")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidate = F.when(
        F.expr("n_rows > 0" if skip_empty else "true"), F.struct(*sizes.columns)
    )
    lacks_ids = (
        "n_ids = 0 OR (previous.n_rows > 0 AND previous.n_ids = 0)"
        if rule.ids_on_both_sides
        else "n_ids = 0"
    )
    return sizes.withColumn(
        "previous", F.last(candidate, ignorenulls=True).over(preceding_window)
    ).selectExpr(
        "*",
        "previous.stamp AS prev_stamp",
        "nvl(previous.n_rows, 0) AS prev_rows",
        f"if({lacks_ids}, '{rule.fallback_key}', 'product_id') AS key_col",
    )


def pair_consecutive_snapshots(rows: DataFrame, rule: DiffRule) -> DataFrame:
    """Pair every snapshot with the previous one and materialize the result."""
    return materialize(
        pair_with_previous(snapshot_sizes(rows), rule).drop("previous"), "pairs"
    )


def get_old_and_new_rows(
    rows: DataFrame, pairs: DataFrame, *pair_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of each pair's previous and current snapshot, both keyed by the current ``stamp``."""
    pairs = pairs.select(*RUN_KEY, "prev_stamp", *pair_columns)
    old = lookup(
        rows.withColumnRenamed("stamp", "prev_stamp"), pairs, ["prefix", "prev_stamp"]
    )
    return old, lookup(rows, pairs, RUN_KEY)


def _join_key_expr(rule: DiffRule) -> str:
    return f"if(key_col = 'product_id', product_id, {rule.fallback_key})"


def _build_keyed_sides(
    rows: DataFrame,
    pairs: DataFrame,
    rule: DiffRule,
    columns: Sequence[str],
    null_keys: str,
) -> list[DataFrame]:
    """Return the old and new sides with suffixed ``columns`` and the join key encoded as two non-null columns."""
    key_expr, sides = _join_key_expr(rule), []
    for side_id, (suffix, side) in enumerate(
        zip(("old", "new"), get_old_and_new_rows(rows, pairs, "key_col")), start=1
    ):
        if null_keys == "drop":
            side = side.filter(f"{key_expr} IS NOT NULL")
        sides.append(
            side.selectExpr(
                *RUN_KEY,
                f"nvl({key_expr}, '') AS key_text",
                f"if({key_expr} IS NULL, {side_id if null_keys == 'new_removed' else 1}, 0) AS key_class",
                *(f"{column} AS {column}_{suffix}" for column in columns),
            )
        )
    return sides


def compare_snapshots(
    rows: DataFrame,
    pairs: DataFrame,
    rule: DiffRule,
    columns: Sequence[str] = (),
    null_keys: str = "match",
    has_copies: bool = True,
) -> DataFrame:
    """Diff the given snapshot pairs, returning one row per NEW row, REMOVED row and CHANGED pair of rows.

    ``pairs`` comes from :func:`pair_with_previous` and should be materialized. The result has
    ``prefix``, ``stamp``, ``prev_stamp``, ``change_type``, ``diff_key``, ``changed_fields``, and
    ``_old`` and ``_new`` versions of ``page_idx``, ``pos``, the compared columns and ``columns``.

    Duplicate keys produce a Cartesian product, as do null keys by default. Skewed keys are
    spread across tasks; use :func:`audit_join_keys` to check the join cardinality beforehand.
    """
    if null_keys not in NULL_KEY_POLICIES:
        raise Refused(f"null_keys must be one of {', '.join(NULL_KEY_POLICIES)}")
    value_columns = list(dict.fromkeys(["page_idx", "pos", *columns, *rule.tests]))

    pair_size = F.greatest("n_rows", "prev_rows")
    is_large = pair_size > joins.ROWS_PER_BUCKET
    n_rows, n_large = pairs.agg(F.sum(pair_size), F.count_if(is_large)).first()
    n_tasks = choose_task_count(rows.sparkSession, n_rows or 0)
    skewed_keys = None
    if n_large:
        # Spark estimates a filtered table at its full size, and would shuffle every row to join these few pairs.
        large_pairs = materialize(
            pairs.filter(is_large).hint("rebalance"), "large-pairs"
        )
        skewed_keys = joins.crowded_keys(
            *_build_keyed_sides(rows, large_pairs, rule, (), null_keys), _JOIN_KEYS
        )

    rows = rows.selectExpr(
        *dict.fromkeys([*RUN_KEY, "product_id", rule.fallback_key, *value_columns])
    )
    shard_plan, metrics = materialize_with_metrics(
        _plan_listing_shards(rows, pairs, skewed_keys),
        "cuts",
        salted="count_if(has_salted)",
    )

    def diff_by_shard(rows: DataFrame, pairs: DataFrame) -> DataFrame:
        sides = _shard_sides(rows, pairs, shard_plan, rule, has_copies, n_tasks)
        return classify_changes(
            _pair_within_shards(sides, rule, value_columns, null_keys),
            rule,
            RUN_KEY,
            value_columns,
        )

    if not metrics["salted"]:
        return diff_by_shard(rows, pairs)

    salted_pairs, salted_snapshots = _find_pairs_to_salt(pairs, shard_plan, skewed_keys)
    sharded_diff = diff_by_shard(
        lookup(rows, salted_snapshots.filter("is_only_salted"), RUN_KEY, "left_anti"),
        lookup(pairs, salted_pairs, RUN_KEY, "left_anti"),
    )
    rows = lookup(rows, salted_snapshots, RUN_KEY, "left_semi")
    old, new = _build_keyed_sides(
        rows.distinct() if has_copies else rows,
        salted_pairs,
        rule,
        ["prev_stamp", *value_columns],
        null_keys,
    )
    joined = joins.salted_join(old, new, _JOIN_KEYS, "full", skewed_keys)
    joined = joined.selectExpr("*", "if(key_class = 0, key_text, NULL) AS diff_key")
    return sharded_diff.unionByName(
        classify_changes(joined, rule, RUN_KEY, value_columns)
    )


def _plan_listing_shards(
    rows: DataFrame, pairs: DataFrame, skewed_keys: DataFrame | None
) -> DataFrame:
    """Return the few listings too large or skewed for one task, with their ``n_shards`` and shard key ``key_col``.

    The shard key is the join key used by most of the listing's pairs. ``has_salted`` is true if any pair uses a
    different join key or contains a skewed key.
    """
    listing_stats = [
        rows.groupBy("prefix").count(),
        pairs.selectExpr("prefix", "key_col", "false AS is_crowded"),
    ]
    if skewed_keys is not None:
        listing_stats.append(skewed_keys.selectExpr("prefix", "true AS is_crowded"))
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), listing_stats)
        .groupBy("prefix")
        .agg(
            F.expr(f"int(ceil(sum(count) / {ROWS_PER_SHARD})) AS n_shards"),
            F.expr("count_if(key_col = 'product_id') AS n_by_id"),
            F.expr("count_if(key_col != 'product_id') AS n_by_fallback"),
            F.expr("min(nullif(key_col, 'product_id')) AS fallback"),
            F.expr("bool_or(is_crowded) AS is_crowded"),
        )
        .filter("n_shards > 1 OR is_crowded")
        .selectExpr(
            "prefix",
            "n_shards",
            "if(n_by_id > n_by_fallback, 'product_id', fallback) AS key_col",
            "is_crowded OR least(n_by_id, n_by_fallback) > 0 AS has_salted",
        )
    )


def _find_pairs_to_salt(
    pairs: DataFrame, shard_plan: DataFrame, skewed_keys: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return pairs that need a salted join, and their snapshots, flagged ``is_only_salted`` if in no unsalted pair."""
    candidates = lookup(
        pairs,
        shard_plan.filter("has_salted").selectExpr("prefix", "key_col AS cut_by"),
        "prefix",
    )
    runs_to_salt = candidates.filter("key_col != cut_by").select(*RUN_KEY)
    if skewed_keys is not None:
        runs_to_salt = runs_to_salt.union(skewed_keys.select(*RUN_KEY))
    candidates = candidates.join(
        runs_to_salt.distinct().withColumn("is_salted", F.lit(True)),
        list(RUN_KEY),
        "left",
    )
    candidates = candidates.selectExpr(
        *RUN_KEY, "prev_stamp", "key_col", "is_salted IS TRUE AS is_salted"
    )
    candidates = materialize(candidates.hint("rebalance"), "salted-pairs")
    snapshots = (
        candidates.selectExpr(
            "prefix", "explode(array(stamp, prev_stamp)) AS stamp", "is_salted"
        )
        .groupBy(*RUN_KEY)
        .agg(
            F.bool_or("is_salted").alias("is_salted"),
            F.bool_and("is_salted").alias("is_only_salted"),
        )
    )
    return candidates.filter("is_salted"), materialize(
        snapshots.filter("is_salted"), "salted-snapshots"
    )


def _shard_sides(
    rows: DataFrame,
    pairs: DataFrame,
    shard_plan: DataFrame,
    rule: DiffRule,
    has_copies: bool,
    n_tasks: int,
) -> DataFrame:
    """Assign each row a ``shard`` and emit it once per pair it belongs to, with the pair's run key and ``is_new``.

    A snapshot's pair metadata is replicated to each shard as one extra row, which avoids shuffling the data by run.
    """
    role_expr = "struct(stamp, prev_stamp, key_col, {} AS is_new)".format
    roles = (
        pairs.filter("stamp IS NOT NULL")
        .selectExpr(
            "prefix",
            f"stack(2, stamp, {role_expr('true')}, prev_stamp, {role_expr('false')}) AS (stamp, role)",
        )
        .groupBy(*RUN_KEY)
        .agg(F.collect_list("role").alias("roles"))
    )

    def assign_shards(df: DataFrame, shard_expr: str) -> DataFrame:
        # A large listing with no shard key has no pairs, so it can be dropped.
        with_plan = lookup(
            df.dropna(subset=RUN_KEY), shard_plan, "prefix", "left"
        ).filter("n_shards IS NULL OR key_col IS NOT NULL")
        return with_plan.selectExpr(*df.columns, f"{shard_expr} AS shard")

    sharded = assign_shards(
        rows, f"nvl(pmod(hash({_join_key_expr(rule)}), n_shards), 0)"
    ).unionByName(
        assign_shards(roles, "explode(sequence(0, nvl(n_shards, 1) - 1))"),
        allowMissingColumns=True,
    )
    sharded = sharded.repartition(n_tasks, "prefix", "shard")
    snapshot_window = (
        Window.partitionBy(*RUN_KEY, "shard")
        .orderBy(F.isnull("roles"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        (sharded.distinct() if has_copies else sharded)
        .withColumn("own_roles", F.first("roles").over(snapshot_window))
        .filter("roles IS NULL")
        .select(
            "shard",
            *(column for column in rows.columns if column != "stamp"),
            F.inline("own_roles"),
        )
    )


def _pair_within_shards(
    sides: DataFrame, rule: DiffRule, value_columns: Sequence[str], null_keys: str
) -> DataFrame:
    """Emulate a full outer join of the old and new sides with a group-by, which avoids reshuffling the shards."""
    sides = sides.withColumn("diff_key", F.expr(_join_key_expr(rule)))
    if null_keys == "drop":
        sides = sides.filter("diff_key IS NOT NULL")
    null_key_group = F.expr(
        f"diff_key IS NULL AND is_new AND {null_keys == 'new_removed'}"
    ).alias("apart")
    row = F.struct("prev_stamp", *value_columns)
    is_new = F.col("is_new")
    select_exprs = (
        f"{side}.{name} AS {name}_{side}"
        for name in ("prev_stamp", *value_columns)
        for side in ("old", "new")
    )
    return (
        sides.groupBy("diff_key", "shard", *RUN_KEY, null_key_group)
        .agg(
            F.collect_list(F.when(~is_new, row)).alias("old"),
            F.collect_list(F.when(is_new, row)).alias("new"),
        )
        .withColumn("old", F.explode_outer("old"))
        .withColumn("new", F.explode_outer("new"))
        .selectExpr(*RUN_KEY, "diff_key", *select_exprs)
    )


def classify_changes(
    joined: DataFrame,
    rule: DiffRule,
    shared_columns: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Label the rows of a full outer join on ``diff_key`` as NEW, REMOVED or CHANGED, dropping unchanged rows."""
    changes = rule.changes()
    is_matched = F.expr("pos_old IS NOT NULL AND pos_new IS NOT NULL")
    changed_fields = F.concat_ws(
        ", ", *(F.when(changed, name) for name, changed in changes.items())
    )
    return (
        joined.filter(~is_matched | reduce(or_, changes.values()))
        .withColumn("changed_fields", F.when(is_matched, changed_fields))
        .selectExpr(
            *shared_columns,
            "coalesce(prev_stamp_new, prev_stamp_old) AS prev_stamp",
            "CASE WHEN pos_old IS NULL THEN 'NEW' WHEN pos_new IS NULL THEN 'REMOVED' ELSE 'CHANGED' END"
            " AS change_type",
            "diff_key",
            "changed_fields",
            *old_and_new_columns(*value_columns),
        )
    )


def diff_history(
    rows: DataFrame,
    rule: DiffRule,
    columns: Sequence[str] = (),
    null_keys: str = "match",
) -> DataFrame:
    """Diff every snapshot against the previous one; all rows of a listing's first snapshot are NEW."""
    return compare_snapshots(
        rows, pair_consecutive_snapshots(rows, rule), rule, columns, null_keys
    )


def old_and_new_columns(*columns: str) -> list[str]:
    """Return each column name with the ``_old`` and ``_new`` suffixes."""
    return [f"{column}_{suffix}" for column in columns for suffix in ("old", "new")]


def side_select_exprs(suffix: str, *columns: str) -> list[str]:
    """Return SQL expressions that select the ``old`` or ``new`` side of a diff under unsuffixed column names."""
    return [f"{column}_{suffix} AS {column}" for column in columns]


def compare_products(
    products: DataFrame, pairs: DataFrame, rule: DiffRule
) -> DataFrame:
    """Diff snapshots that are unique on ``product_key``, returning one row per pair and key, including ``SAME``."""
    value_columns = ["prev_stamp", *rule.tests]
    old, new = (
        side.selectExpr(
            *RUN_KEY,
            "product_key",
            f"true AS in_{suffix}",
            *(f"{c} AS {c}_{suffix}" for c in value_columns),
        )
        for suffix, side in zip(("old", "new"), get_old_and_new_rows(products, pairs))
    )
    change_type = (
        F.when(F.isnull("in_old"), "NEW")
        .when(F.isnull("in_new"), "REMOVED")
        .when(rule.is_changed(), "CHANGED")
        .otherwise("SAME")
    )
    return (
        old.join(new, ["product_key", *RUN_KEY], "full")
        .withColumns(
            {
                "change_type": change_type,
                "prev_stamp": F.coalesce(*old_and_new_columns("prev_stamp")),
            }
        )
        .drop(*old_and_new_columns("in", "prev_stamp"))
    )


def diff_month_ends(rows: DataFrame) -> DataFrame:
    """Diff each listing's last snapshot of a month against its previous month-end snapshot, regardless of age."""
    month_ends = (
        rows.groupBy("prefix", month_start("stamp"))
        .agg(F.max("stamp").alias("stamp"))
        .select(
            *RUN_KEY,
            F.lag("stamp")
            .over(Window.partitionBy("prefix").orderBy("stamp"))
            .alias("prev_stamp"),
        )
    )
    month_ends = materialize(month_ends, "month-ends")
    products = get_observations_by_product_key(
        lookup(rows, month_ends, RUN_KEY, "left_semi"), *PRICE_RULE.tests
    )
    return compare_products(
        products, month_ends.filter("prev_stamp IS NOT NULL"), PRICE_RULE
    ).select(
        "prefix",
        format_month("stamp").alias("snapshot_month"),
        "product_key",
        "change_type",
        *old_and_new_columns("sale_price"),
    )


def audit_join_keys(rows: DataFrame, rule: DiffRule = OFFSET_RULE) -> DataFrame:
    """Report the join key and join cardinality of each snapshot comparison.

    Cardinality is computed by multiplying row counts rather than running the join, so this is cheap
    even where null or duplicate keys would cause a row explosion in the diff itself.
    """
    pairs = pair_consecutive_snapshots(rows, rule).filter("prev_stamp IS NOT NULL")
    old, new = get_old_and_new_rows(
        select_distinct_rows(rows, "product_id", rule.fallback_key), pairs, "key_col"
    )
    group_columns = [*RUN_KEY, "prev_stamp", "key_col"]
    return (
        old.withColumn("is_new", F.lit(False))
        .unionByName(new.withColumn("is_new", F.lit(True)))
        .groupBy(
            *group_columns,
            F.expr(
                f"if(key_col = 'product_id', product_id, {rule.fallback_key}) AS key"
            ),
        )
        .agg(
            F.expr("count_if(NOT is_new) AS n_old"), F.expr("count_if(is_new) AS n_new")
        )
        .groupBy(*group_columns)
        .agg(
            F.expr("count(key) FILTER (WHERE n_old > 0 AND n_new > 0) AS n_shared"),
            F.expr("count(key) FILTER (WHERE n_old = 0) AS n_only_new"),
            F.expr("count(key) FILTER (WHERE n_new = 0) AS n_only_old"),
            F.expr("sum(if(key IS NULL, 0, n_old * n_new)) AS n_key_pairs"),
            F.expr("sum(if(key IS NULL, n_old * n_new, 0)) AS n_null_pairs"),
        )
    )


def with_previous_discount(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the rows of each pair's current snapshot with ``discount_pct_prev`` added.

    The value comes from the previous snapshot's first row with the same non-null join key. ``pairs``
    must have been built with a rule that falls back to ``sku``.
    """
    join_key = F.expr("if(key_col = 'product_id', product_id, sku)")
    old, new = (
        side.withColumn("lookup_key", join_key)
        for side in get_old_and_new_rows(rows, pairs, "key_col")
    )
    prev_discounts = get_first_row_per_key(
        old, "lookup_key", ["discount_pct"]
    ).withColumnRenamed("discount_pct", "discount_pct_prev")
    return lookup(new, prev_discounts, ["lookup_key", *RUN_KEY], "left").selectExpr(
        *rows.columns, "discount_pct_prev"
    )
