"""Definitions and pruned reads of published tables, which are plain directories of Parquet or CSV files.

A *bucketed* table assigns rows to files by a hash of the bucket columns, exactly as Spark's native bucketing does.
Files are sorted by those columns and have a Bloom filter on each. A lookup then opens only the files for its keys,
and a join on the bucket columns does not shuffle the table.
"""

import hashlib
import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catalogwatch.operators import pruning
from catalogwatch.operators.sieve import bloom_prefilter
from catalogwatch.sources.filesystem import FileSystem
from catalogwatch.sources.spreadsheet import read_csv

LAYOUT_FILE = "_layout.json"
# Metadata column holding the path of the file each row was read from.
PATH_COLUMN = "_path"


@dataclass(frozen=True)
class Table:
    """A table's storage layout and write mode.

    Loads append by default. With a ``key``, they upsert: a new row replaces the existing row with that key, or the
    two are combined by ``merge``, which reduces any set of the table's rows to one per key. With ``listed_in``, the
    key identifies a group of rows, and a load replaces every group it lists in that other table, even if it has no
    new rows for the group. ``whole`` overwrites the entire table. ``small_files`` is for tables with very many
    partitions; see :mod:`.small_files` for how the input must be partitioned and sorted.
    """

    name: str
    key: tuple[str, ...] = ()
    listed_in: str | None = None
    merge: Callable[[DataFrame], DataFrame] | None = None
    whole: bool = False
    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    as_csv: bool = False
    small_files: bool = False

    @property
    def has_one_file_per_bucket(self) -> bool:
        """Whether the key alone determines a row's file. Suits keys updated indefinitely, not for a limited time."""
        return (
            bool(self.bucket_by)
            and set(self.bucket_by) <= set(self.key)
            and not self.partition_by
        )

    def layout(self, schema: StructType, n_buckets: int) -> str:
        """Return the JSON for :data:`LAYOUT_FILE`, which provides the schema even if the table has no data files."""
        options = {
            "partition_by": self.partition_by,
            "bucket_by": self.bucket_by,
            "as_csv": self.as_csv,
        }
        return json.dumps(
            {
                "schema": schema.toNullable().jsonValue(),
                "n_buckets": n_buckets,
                **options,
            }
        )


def compute_bucket_id(columns: Iterable[str], n_buckets: int) -> Column:
    return F.pmod(F.hash(*columns), F.lit(n_buckets))


class PublishedTable:
    """Reader for the table stored in a directory. Scans also include :data:`PATH_COLUMN`."""

    def __init__(self, spark: SparkSession, table_dir: str):
        fs = FileSystem(spark, table_dir)
        layout = json.loads(fs.read_text(f"{table_dir}/{LAYOUT_FILE}"))
        self._spark = spark
        self._folder = fs.qualified(table_dir)
        self.schema = StructType.fromJson(layout["schema"])
        self.n_buckets = layout["n_buckets"]
        self._partition_by, self._bucket_by, self._as_csv = map(
            layout.get, ("partition_by", "bucket_by", "as_csv")
        )

    def scan(self, skip_damaged: bool = False) -> DataFrame:
        reader = self._spark.read.schema(self.schema).option(
            "ignoreCorruptFiles", skip_damaged
        )
        df = (
            read_csv(reader, [self._folder])
            if self._as_csv
            else reader.parquet(self._folder)
        )
        df = df.selectExpr(*self.schema.names, f"_metadata.file_path AS {PATH_COLUMN}")
        # Spark writes empty strings to the default (null) partition, so restore them on read.
        return df.fillna("", self._partition_by) if self._partition_by else df

    def with_stored_types(self, df: DataFrame) -> DataFrame:
        """Select the table columns present in ``df`` and cast them to their stored types.

        The types must match because the same number hashes differently at each width, such as int and bigint.
        """
        fields = [field for field in self.schema if field.name in df.columns]
        return df.selectExpr(
            *(f"cast({f.name} AS {f.dataType.simpleString()}) {f.name}" for f in fields)
        )

    def in_buckets(
        self, buckets: Iterable[int], skip_damaged: bool = False
    ) -> DataFrame:
        """Read only the given buckets. Spark applies the filter to the file listing, so other files are not opened."""
        ids = ", ".join(map(str, buckets)) or "NULL"
        return self.scan(skip_damaged).filter(
            f"int(regexp_extract({PATH_COLUMN}, '_([0-9]+)[.]parquet$')) IN ({ids})"
        )

    def near(self, keys_df: DataFrame, skip_damaged: bool = False) -> DataFrame:
        """Return a superset of the rows matching ``keys_df``, pruning as many files and row groups as possible.

        Bucket and min/max pruning skip files for any number of keys. Small key sets are also pushed down to the
        Parquet Bloom filters; for very large ones, rows are prefiltered with a Bloom filter built from the keys.
        """
        keys_df = self.with_stored_types(keys_df)
        agg_exprs = [
            F.count("*").alias("n_keys"),
            pruning.extremes(keys_df).alias("extremes"),
        ]
        is_bucketed = self._bucket_by and set(self._bucket_by) <= set(keys_df.columns)
        if is_bucketed:
            agg_exprs.append(
                F.collect_set(compute_bucket_id(self._bucket_by, self.n_buckets)).alias(
                    "buckets"
                )
            )
        key_stats = keys_df.agg(*agg_exprs).first()
        df = (
            self.in_buckets(key_stats.buckets, skip_damaged)
            if is_bucketed
            else self.scan(skip_damaged)
        )
        if is_bucketed and 0 < key_stats.n_keys <= pruning.MAX_VALUES_IN_FILTER:
            return pruning.filter_by_key_values(df, keys_df)
        return bloom_prefilter(
            pruning.filter_by_bounds(df, key_stats.extremes), keys_df, key_stats.n_keys
        )

    def through_catalog(self) -> DataFrame:
        """Read a bucketed table as an external table, since Spark only gets bucketing metadata from the catalog."""
        name = f"catalogwatch_{hashlib.sha256(f'{self._folder} {self.n_buckets}'.encode()).hexdigest()[:16]}"
        bucket_cols = ", ".join(self._bucket_by)
        partition_cols = ", ".join(self._partition_by)
        location = self._folder.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({self.schema.toDDL()}) USING parquet
            {f"PARTITIONED BY ({partition_cols})" if partition_cols else ""}
            CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {self.n_buckets} BUCKETS
            LOCATION '{location}'"""
        )
        if partition_cols:
            self._spark.catalog.recoverPartitions(name)
        self._spark.catalog.refreshTable(name)
        return self._spark.table(name)
