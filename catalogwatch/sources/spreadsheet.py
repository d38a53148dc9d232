"""Spreadsheet-compatible CSV that round-trips through Spark without data loss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write UTF-8 CSV files, each with a byte-order mark (BOM) and a header, to a new directory.

    Without the BOM, spreadsheet programs garble accented characters. Spark has no option to write one, so it is
    prepended to the name of the first non-partition column.
    """
    first_column = next(column for column in df.columns if column not in partition_by)
    bom_df = df.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
    bom_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=0).partitionBy(
        *partition_by
    ).csv(path)


def csv_header(columns: Sequence[str]) -> str:
    """Return the header line that :func:`write_csv` writes. Column names must not require quoting."""
    return BYTE_ORDER_MARK + ",".join(columns) + _CSV_OPTIONS["lineSep"]


def csv_line(columns: Sequence[str]) -> Column:
    """Return a binary column that serializes ``columns`` to the same bytes :func:`write_csv` writes for a row."""
    return F.concat(
        F.to_csv(F.struct(*columns), _CSV_OPTIONS), F.lit(_CSV_OPTIONS["lineSep"])
    ).cast("binary")


def read_csv(reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
    """Read files written by :func:`write_csv`. ``reader`` must already have its schema set."""
    return reader.options(**_CSV_OPTIONS, multiLine="true").csv(list(paths))
