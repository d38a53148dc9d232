"""Document table conventions shared by all corpus operators.

A document is a distinct pair of ``doc_id`` and text, with null text treated as the empty string. Duplicate rows count
as one document, and each receives that document's result. Documents are ordered by ``doc_id``, nulls last;
different texts with the same id are ordered by their hash.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# Composite key that identifies and orders documents. Neither column is ever null.
DOC_KEY = ["doc_order", "doc_variant"]
DOC_KEY_SCHEMA = "doc_order long, doc_variant long"
_MAX_LONG = 2**63 - 1


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_LONG))
    return [order.alias("doc_order"), F.xxhash64(text_or_empty()).alias("doc_variant")]


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the :data:`DOC_KEY` columns and a non-null ``text``."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *key_columns(),
        text_or_empty().alias("text")
    )


def nest_with_key(docs: DataFrame) -> DataFrame:
    """Add :data:`DOC_KEY` and nest the input columns in a ``row`` struct to avoid clashes with temporary columns."""
    return docs.select(*key_columns(), F.struct("*").alias("row"))


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per :data:`DOC_KEY`, chosen deterministically. Duplicates are reduced before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY).orderBy(F.xxhash64(F.struct("*").cast("string")))
    )
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def in_fold(modulus: int, remainder: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string has the given remainder. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus
    ).eqNullSafe(remainder)
