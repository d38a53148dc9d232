"""Schemas for the crawl tables and for the snapshots that jobs write.

A *listing* (``prefix``) is a tracked category or search on a shop's site, and a *run* (``prefix``,
``stamp``) is one crawl of it. All timestamps are timezone-naive and in UTC.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from catalogwatch.errors import Refused

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_FLAG = BooleanType()
_TIME = TimestampNTZType()

RUN_KEY = ("prefix", "stamp")
PAGE_KEY = (*RUN_KEY, "page_idx")
ROW_KEY = (*PAGE_KEY, "pos")
PRICES = ("list_price", "sale_price", "discount_pct")


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LISTINGS = _struct(
    prefix=_TEXT,
    site=_TEXT,
    category=_TEXT,
    runner=_TEXT,
    base_url=_TEXT,
    first_page=_INT,
    page_size=_INT,
    page_step=_INT,
    max_pages=_INT,
    page_param=_TEXT,
    extra_params=_TEXT,
    forced_gender=_TEXT,
    house_brand=_TEXT,
    omit_image_url=_FLAG,
)

CRAWL_RUNS = _struct(prefix=_TEXT, stamp=_TIME, batch_id=_LONG, run_state=_TEXT)

_ROW_KEY_FIELDS = dict(prefix=_TEXT, stamp=_TIME, page_idx=_INT, pos=_INT)
_PRODUCT_FIELDS = dict(
    product_id=_TEXT,
    sku=_TEXT,
    name=_TEXT,
    brand=_TEXT,
    category=_TEXT,
    department=_TEXT,
    gender=_TEXT,
    price_currency=_TEXT,
    list_price=_DOUBLE,
    sale_price=_DOUBLE,
    discount_pct=_DOUBLE,
    promo=_TEXT,
    availability=_TEXT,
    image_url=_TEXT,
    enlace=_TEXT,
)
PRODUCT_COLUMNS = tuple(_PRODUCT_FIELDS)

SNAPSHOT_ROWS = _struct(
    **_ROW_KEY_FIELDS, **_PRODUCT_FIELDS, captured_at=_TEXT, loaded_at=_TIME
)

# Job output schema. It is a superset of SNAPSHOT_ROWS, so the history is valid input for every analysis.
HISTORY = StructType(
    [
        *SNAPSHOT_ROWS,
        *_struct(department_id=_TEXT, page_start=_LONG, page_num=_INT, page_url=_TEXT),
    ]
)

RAW_SNAPSHOT_ROWS = _struct(
    prefix=_TEXT,
    stamp=_TIME,
    row_no=_INT,
    title=_TEXT,
    price_raw=_TEXT,
    brand=_TEXT,
    url=_TEXT,
    pid=_TEXT,
    categoria=_TEXT,
)

SNAPSHOT_FILES = _struct(file_path=_TEXT, modified_at=_TIME, size_bytes=_LONG)

PAGE_FETCHES = _struct(
    fetch_id=_LONG,
    prefix=_TEXT,
    stamp=_TIME,
    runner=_TEXT,
    page_idx=_INT,
    attempt=_INT,
    page_size=_INT,
    url=_TEXT,
    status=_INT,
    elapsed_ms=_INT,
    fetched_at=_TIME,
    logged_at=_TIME,
    html=_TEXT,
)

BROWSER_TILES = _struct(
    **_ROW_KEY_FIELDS,
    fetch_id=_LONG,
    seen_at=_TIME,
    stale=_FLAG,
    data_pid=_TEXT,
    analytics=_TEXT,
    shown=_struct(brand=_TEXT, name=_TEXT, promo=_TEXT),
    links=ArrayType(_struct(kind=_TEXT, href=_TEXT)),
    images=ArrayType(_struct(src=_TEXT, data_src=_TEXT)),
    prices=ArrayType(_struct(kind=_TEXT, content_attr=_TEXT, caption=_TEXT)),
)

WATCHLISTS = _struct(watchlist_id=_LONG, prefix=_TEXT, terms=_TEXT, threshold=_DOUBLE)

HOME_PAGES = _struct(
    capture_id=_LONG, site=_TEXT, url=_TEXT, fetched_at=_TIME, html=_TEXT
)

CRAWL_REQUESTS = _struct(
    request_id=_LONG,
    site=_TEXT,
    requested_at=_TIME,
    urls_file=_TEXT,
    urls=_TEXT,
    presets=_TEXT,
    search_terms=_TEXT,
)

TABLES = {
    "listings": LISTINGS,
    "crawl_runs": CRAWL_RUNS,
    "snapshot_rows": SNAPSHOT_ROWS,
    "raw_snapshot_rows": RAW_SNAPSHOT_ROWS,
    "snapshot_files": SNAPSHOT_FILES,
    "page_fetches": PAGE_FETCHES,
    "browser_tiles": BROWSER_TILES,
    "watchlists": WATCHLISTS,
    "home_pages": HOME_PAGES,
    "crawl_requests": CRAWL_REQUESTS,
}


def conform_to_schema(
    df: DataFrame, schema: StructType, keep: Iterable[str] = ()
) -> DataFrame:
    """Select and cast the ``schema`` columns, passing ``keep`` through. Missing columns and failed casts are null."""
    input_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"try_cast({field.name if field.name in input_columns else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        ),
        *keep,
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise :class:`Refused` if ``df`` is missing any of ``columns``."""
    input_columns = set(df.columns)
    missing = [column for column in columns if column not in input_columns]
    if missing:
        raise Refused(f"input lacks required columns: {', '.join(missing)}")
