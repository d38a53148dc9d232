"""Ingestion of crawled pages saved as JSON Lines dumps or as one HTML file per page."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from catalogwatch.sources.filesystem import FileSystem
from catalogwatch.sources.folders import (
    list_files,
    literal_paths,
    read_in_passes,
    scanned_path,
)
from catalogwatch.sources.published import Table
from catalogwatch.sources.schemas import PAGE_FETCHES
from catalogwatch.sources.store import Store
from catalogwatch.sources.workspace import materialize, temporary_tables

PAGES = Table("pages", partition_by=("log_day",))
QUARANTINE = Table("quarantine")
INGESTED_FILES = Table("ingested_files")
SAVED_PAGES = Table("saved_pages", key=("capture_id",))

MAX_BROADCAST_LINES = 1_000_000

_TOTAL_COLUMNS = ("n_lines", "n_malformed", "n_accepted", "n_repeated", "html_chars")
_DATE_PATTERN = "([0-9]{4}-[0-9]{2}-[0-9]{2})"
_DUMP_SCHEMA = StructType([*PAGE_FETCHES, StructField("damaged_line", StringType())])
_DUMP_OPTIONS = {
    "columnNameOfCorruptRecord": "damaged_line",
    "allowSingleQuotes": "false",
}


def read_page_dumps(spark: SparkSession, files: Sequence[Row]) -> DataFrame:
    """Parse each line of ``files`` as a ``page_fetches`` row, adding ``source_file`` and ``log_day``.

    ``log_day`` is parsed from the name of the file's parent directory. For corrupt records and records without a
    ``fetch_id``, ``damaged_line`` holds the raw text.
    """
    lines_df = spark.range(0).selectExpr("'' AS value", "'' AS source_file")
    if files:
        lines_df = spark.read.text(
            literal_paths(file.file_path for file in files), lineSep="\n"
        )
        lines_df = lines_df.withColumn("source_file", scanned_path())
    lines_df = lines_df.withColumn(
        "fetch", F.from_json("value", _DUMP_SCHEMA, _DUMP_OPTIONS)
    )
    return lines_df.selectExpr(
        "source_file",
        f"try_cast(regexp_extract(source_file, '{_DATE_PATTERN}/[^/]*$') AS date) AS log_day",
        *(f"fetch.{column}" for column in PAGE_FETCHES.names),
        "if(fetch.damaged_line IS NOT NULL OR fetch.fetch_id IS NULL, value, NULL) AS damaged_line",
        "length(fetch.html) AS html_chars",
        "struct(xxhash64(source_file) AS file, monotonically_increasing_id() AS number) AS line_id",
    )


@temporary_tables()
def ingest_dumps(folder: str, store: Store) -> DataFrame:
    """Append deduplicated fetches from the dumps to ``pages``, and malformed lines to ``quarantine``.

    Previously ingested, hidden and empty files are skipped. Returns the daily ingestion report covering all
    loads so far.
    """
    store.finish_promotion()
    rel_path = F.substr(
        "file_path", F.lit(len(FileSystem(store.spark, folder).qualified(folder)) + 1)
    )
    files = (
        list_files(store.spark, folder)
        .filter(~rel_path.rlike("/[._]"))
        .filter("size_bytes > 0")
        .select("file_path")
    )
    if store.has(INGESTED_FILES.name):
        files = files.subtract(store.read(INGESTED_FILES.name).select("source_file"))
    lines_df = read_in_passes(files, read_page_dumps)
    pages_df = deduplicate_new_fetches(lines_df.filter("damaged_line IS NULL"), store)
    counts_df = lines_df.groupBy("source_file", "log_day").agg(
        F.expr("count(*) AS n_lines"), F.expr("count(damaged_line) AS n_malformed")
    )
    accepted_df = pages_df.groupBy("source_file").agg(
        F.expr("count(*) AS n_accepted"), F.expr("sum(html_chars) AS html_chars")
    )
    tables = {
        PAGES: pages_df.select(*PAGE_FETCHES.names, "log_day"),
        QUARANTINE: lines_df.filter("damaged_line IS NOT NULL").select(
            "log_day", "source_file", "damaged_line"
        ),
        INGESTED_FILES: counts_df.join(accepted_df, "source_file", "left").fillna(
            0, ["n_accepted", "html_chars"]
        ),
    }
    store.publish(tables, "page-dumps")
    return build_ingestion_report(store)


def deduplicate_new_fetches(lines_df: DataFrame, store: Store) -> DataFrame:
    """Return one line per ``fetch_id`` not yet in the store, taken from the earliest ``log_day``.

    Duplicates are identified using only narrow columns. If they are few enough to broadcast, no page body is shuffled.
    """
    earliest_df = lines_df.groupBy("fetch_id").agg(
        F.expr("min(struct(log_day, line_id)).line_id AS line_id")
    )
    if store.has(PAGES.name):
        earliest_df = earliest_df.join(
            store.near(PAGES.name, lines_df.select("fetch_id")), "fetch_id", "left_anti"
        )
    duplicates_df = materialize(
        lines_df.select("line_id").join(earliest_df, "line_id", "left_anti"),
        "repeated-lines",
    )
    if duplicates_df.count() <= MAX_BROADCAST_LINES:
        duplicates_df = F.broadcast(duplicates_df)
    return lines_df.join(duplicates_df, "line_id", "left_anti")


def build_ingestion_report(store: Store) -> DataFrame:
    """Return daily counts of total, malformed, accepted and duplicate lines, and of accepted HTML characters."""
    return (
        store.read(INGESTED_FILES.name)
        .withColumn("n_repeated", F.expr("n_lines - n_malformed - n_accepted"))
        .groupBy("log_day")
        .agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
    )


def read_html_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``<date>/<capture_id>.html`` under ``folder`` into one row, with its contents as UTF-8 text."""
    files = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter="*.html"
    )
    return files.selectExpr(
        "try_cast(regexp_extract(path, '([^/]*)[.]html$') AS bigint) AS capture_id",
        f"try_cast(regexp_extract(path, '{_DATE_PATTERN}/[^/]*$') AS date) AS fetch_day",
        "length AS size_bytes",
        "make_valid_utf8(string(content)) AS html",
        "path AS source_path",
    )


def ingest_html(folder: str, store: Store) -> DataFrame:
    """Upsert saved HTML files into ``saved_pages`` by ``capture_id`` and return the table.

    Files whose name is not a capture ID are skipped.
    """
    store.publish(
        {
            SAVED_PAGES: read_html_files(store.spark, folder).filter(
                "capture_id IS NOT NULL"
            )
        },
        "html-files",
    )
    return store.read(SAVED_PAGES.name)
