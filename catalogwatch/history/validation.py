"""Data quality checks that validate stored rows against the assumptions of snapshot diffs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogwatch.functions.products import product_key
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.snapshots import ROW_POSITION_EXPR
from catalogwatch.sources.published import Table
from catalogwatch.sources.schemas import ROW_KEY, PRICES, RUN_KEY, require_columns
from catalogwatch.sources.store import Store
from catalogwatch.sources.workspace import materialize, temporary_tables

CLEAN = Table("clean", whole=True)
QUARANTINE = Table("quarantine", whole=True)

REQUIRED_COLUMNS = (*ROW_KEY, "product_id", "enlace", *PRICES)

# Quarantine reasons and their conditions, in reporting order. A condition that evaluates to null is not a failure.
CHECKS = {
    "no_key": "product_key IS NULL",
    "repeated_key": f"{ROW_POSITION_EXPR} > first_place",
    "no_price": "list_price IS NULL AND sale_price IS NULL",
    "bad_price": "list_price <= 0 OR sale_price <= 0",
    "sale_above_list": "sale_price - list_price > 0.01D",
    "discount_mismatch": (
        "sale_price > 0 AND sale_price < list_price AND (discount_pct IS NULL"
        " OR abs(discount_pct - (1 - try_divide(sale_price, list_price)) * 100) > 0.011D)"
    ),
}


def with_failure_reasons(rows: DataFrame) -> DataFrame:
    """Add a ``reasons`` column with the comma-separated names of the failed checks, empty for a valid row."""
    require_columns(rows, REQUIRED_COLUMNS)
    keyed = rows.withColumn("product_key", product_key())
    duplicate_keys = (
        keyed.filter("product_key IS NOT NULL")
        .groupBy("product_key", *RUN_KEY)
        .agg(
            F.expr(f"min({ROW_POSITION_EXPR}) AS first_place"),
            F.expr(f"max({ROW_POSITION_EXPR}) AS last_place"),
        )
        .filter("first_place < last_place")
    )
    reason_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in CHECKS.items()
    )
    return lookup(
        keyed,
        materialize(duplicate_keys, "repeated-keys"),
        ["product_key", *RUN_KEY],
        "left",
    ).selectExpr(*rows.columns, f"concat_ws(',', {reason_exprs}) AS reasons")


@temporary_tables()
def validate_rows(rows: DataFrame, store: Store) -> DataFrame:
    """Publish each distinct row to either ``clean`` or ``quarantine``, and return the quarantined rows."""
    checked = with_failure_reasons(rows).distinct()
    tables = {
        CLEAN: checked.filter("reasons = ''").drop("reasons"),
        QUARANTINE: checked.filter("reasons != ''"),
    }
    store.publish(tables, "validation")
    return store.read(QUARANTINE.name)
