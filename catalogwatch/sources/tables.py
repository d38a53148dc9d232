"""Readers for the crawl tables that apply their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogwatch.errors import Refused
from catalogwatch.sources import schemas

# Maximum number of selected listings for which a prefix filter is pushed down to every scan.
MAX_PREFIXES_IN_FILTER = 1000


def _table_property(name: str) -> property:
    return property(lambda tables: tables.read(name), doc=f"The ``{name}`` table.")


class CrawlTables:
    """Input tables for every job, read from a directory of ``<table>.parquet`` files or directories.

    A DataFrame passed as a keyword argument overrides the table of the same name, so any table
    can come from a catalog, a :class:`~catalogwatch.sources.store.Store` or a test.
    """

    listings = _table_property("listings")
    crawl_runs = _table_property("crawl_runs")
    snapshot_rows = _table_property("snapshot_rows")
    raw_snapshot_rows = _table_property("raw_snapshot_rows")
    snapshot_files = _table_property("snapshot_files")
    page_fetches = _table_property("page_fetches")
    browser_tiles = _table_property("browser_tiles")
    watchlists = _table_property("watchlists")
    home_pages = _table_property("home_pages")
    crawl_requests = _table_property("crawl_requests")

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, **overrides: DataFrame
    ):
        unknown_tables = sorted(overrides.keys() - schemas.TABLES.keys())
        if unknown_tables:
            raise Refused(f"unknown tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self._data_dir = data_dir
        self._given = overrides
        self._frames = dict(overrides)
        self._prefixes: list[str] | None = None

    def path(self, name: str) -> str:
        if self._data_dir is None:
            raise Refused(
                f"table {name} was not given, and there is no folder to read it from"
            )
        return f"{self._data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.schema(schemas.TABLES[name]).parquet(
                self.path(name)
            )
        df = self._frames[name]
        if self._prefixes is not None and "prefix" in df.columns:
            return df.filter(F.col("prefix").isin(self._prefixes))
        return df

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with its actual schema, since the declared schema fills missing columns with nulls."""
        return (
            self._given[name]
            if name in self._given
            else self.spark.read.parquet(self.path(name))
        )

    def replacing(self, **overrides: DataFrame) -> "CrawlTables":
        return CrawlTables(self.spark, self._data_dir, **self._given | overrides)

    def narrowed_to(self, listings: DataFrame) -> "CrawlTables":
        """Return these tables restricted to a subset of listings.

        A small subset is pushed down to the scans as a filter, so other listings' pages are never
        parsed. For a large subset, jobs drop the other listings' rows in their joins.
        """
        filtered_tables = self.replacing(listings=listings)
        prefix_rows = listings.select("prefix").take(MAX_PREFIXES_IN_FILTER + 1)
        if len(prefix_rows) <= MAX_PREFIXES_IN_FILTER:
            filtered_tables._prefixes = [row.prefix for row in prefix_rows]
        return filtered_tables
