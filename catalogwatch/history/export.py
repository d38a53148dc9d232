"""CSV export of the latest snapshots for spreadsheet users."""

from pyspark.sql import DataFrame

from catalogwatch.functions.prices import HIGHLIGHT_DISCOUNT, is_highlighted
from catalogwatch.functions.text import non_empty
from catalogwatch.operators.snapshots import (
    select_distinct_rows,
    get_latest_snapshot_rows,
)
from catalogwatch.sources.published import Table
from catalogwatch.sources.schemas import ROW_KEY, PRICES
from catalogwatch.sources.store import Store
from catalogwatch.sources.workspace import temporary_tables

EXPORT = Table("export", whole=True, as_csv=True)


@temporary_tables()
def export_latest(
    rows: DataFrame,
    store: Store,
    highlight: float = HIGHLIGHT_DISCOUNT,
    runs: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the export with each listing's latest snapshot, then read it back and return it.

    Files are written to ``<store>/export``. Pass the non-empty runs as ``runs`` to avoid a full scan of ``rows``.
    """
    latest = select_distinct_rows(
        get_latest_snapshot_rows(rows, runs),
        "product_id",
        "name",
        "brand",
        *PRICES,
        "enlace"
    )
    text_columns = {
        column: non_empty(column)
        for column in ("product_id", "name", "brand", "enlace")
    }
    exported = latest.withColumns(
        text_columns | {"highlight": is_highlighted("discount_pct", highlight)}
    )
    store.publish({EXPORT: exported.sortWithinPartitions(*ROW_KEY)}, "export")
    # CSV does not distinguish empty strings from nulls. A prefix is never null, so restore the empty string.
    return store.read(EXPORT.name).fillna("", ["prefix"])
