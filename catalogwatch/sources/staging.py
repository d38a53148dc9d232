"""Copy-on-write staging of a load: write its new rows, and rewrite affected files without the replaced rows."""

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogwatch.operators.joins import lookup
from catalogwatch.operators.sieve import anti_join_keys
from catalogwatch.sources.filesystem import FileSystem
from catalogwatch.sources.published import (
    PATH_COLUMN,
    PublishedTable,
    Table,
    compute_bucket_id,
)
from catalogwatch.sources.small_files import write_small_files
from catalogwatch.sources.spreadsheet import write_csv

_BUCKET_FILE = "%s_%05d.parquet"


def stage_rows(table: Table, df: DataFrame, output_dir: str, n_buckets: int) -> None:
    """Write ``df`` to ``output_dir`` using the table's format, partitioning and bucketing."""
    if table.small_files and FileSystem(df.sparkSession, output_dir).is_open_to_tasks(
        output_dir
    ):
        write_small_files(df, output_dir, table.partition_by, table.as_csv)
        return
    if not table.bucket_by:
        _write(table, df, output_dir, table.partition_by)
        return
    file_prefix = "bucket" if table.has_one_file_per_bucket else uuid.uuid4().hex
    file_name = F.format_string(
        _BUCKET_FILE, F.lit(file_prefix), compute_bucket_id(table.bucket_by, n_buckets)
    )
    _write_named_files(
        table,
        df.repartition(n_buckets, *table.bucket_by),
        file_name,
        table.bucket_by,
        output_dir,
    )


def stage_upsert(
    table: Table,
    df: DataFrame,
    keys_df: DataFrame,
    target: PublishedTable,
    output_dir: str,
) -> list[str]:
    """Stage ``df`` to replace the ``target`` rows matching ``keys_df``. Return the superseded files' relative paths.

    An affected file that retains some rows is rewritten under the same name. No other file is fully read or rewritten.
    """
    if table.has_one_file_per_bucket:
        affected_df = keys_df.union(df.select(keys_df.columns))
        bucket_id = compute_bucket_id(table.bucket_by, target.n_buckets)
        bucket_ids, n_affected = affected_df.agg(
            F.collect_set(bucket_id), F.count("*")
        ).first()
        existing_df = target.in_buckets(bucket_ids).drop(PATH_COLUMN)
        if table.merge:
            df = table.merge(
                existing_df.unionByName(df).repartition(
                    target.n_buckets, *table.bucket_by
                )
            )
        else:
            df = anti_join_keys(existing_df, keys_df, n_affected).unionByName(df)
        stage_rows(table, df.select(target.schema.names), output_dir, target.n_buckets)
        return [_BUCKET_FILE % ("bucket", bucket_id) for bucket_id in bucket_ids]

    matched_df = lookup(
        target.near(keys_df, skip_damaged=True), keys_df, table.key, "left_semi"
    )
    paths = [
        row[PATH_COLUMN] for row in matched_df.select(PATH_COLUMN).distinct().collect()
    ]
    existing_df = target.scan().filter(F.col(PATH_COLUMN).isin(paths))
    if paths and table.merge:
        df = table.merge(
            lookup(existing_df, keys_df, table.key, "left_semi")
            .drop(PATH_COLUMN)
            .unionByName(df)
        )
    stage_rows(table, df, output_dir, target.n_buckets)
    if paths:
        retained_df = lookup(
            existing_df.withColumn("_place", F.monotonically_increasing_id()),
            keys_df,
            table.key,
            "left_anti",
        )
        retained_df = retained_df.select(
            *target.schema.names, PATH_COLUMN, "_place"
        ).repartition(PATH_COLUMN)
        _write_named_files(
            table,
            retained_df,
            F.substring_index(PATH_COLUMN, "/", -1),
            (*table.bucket_by, "_place"),
            output_dir,
        )
    return [
        "/".join(unquote(path).split("/")[-1 - len(table.partition_by) :])
        for path in paths
    ]


def _write(
    table: Table, df: DataFrame, output_dir: str, partition_by: tuple[str, ...]
) -> None:
    if table.as_csv:
        write_csv(df, output_dir, partition_by)
        return
    bloom_options = {
        f"parquet.bloom.filter.enabled#{column}": True for column in table.bucket_by
    }
    writer = df.write.options(
        maxRecordsPerFile=0,
        **bloom_options,
        **{"parquet.bloom.filter.adaptive.enabled": True},
    )
    writer.partitionBy(*partition_by).parquet(output_dir)


def _write_named_files(
    table: Table,
    df: DataFrame,
    file_name: Column,
    sort_by: tuple[str, ...],
    output_dir: str,
) -> None:
    """Write each row to the file given by ``file_name``. All rows of a file must be in the same Spark partition.

    Spark can only control directory names, so the output is partitioned by file name and then renamed.
    """
    fs = FileSystem(df.sparkSession, output_dir)
    temp_dir = f"{output_dir}-{uuid.uuid4().hex}"
    partition_by = (*table.partition_by, "named")
    sorted_df = df.withColumn("named", file_name).sortWithinPartitions(
        *partition_by, *sort_by
    )
    _write(table, sorted_df.drop(PATH_COLUMN, "_place"), temp_dir, partition_by)
    for path in fs.visible_below(temp_dir, len(partition_by) + 1):
        *partition_dirs, name_dir, _ = path.split("/")
        fs.rename(
            f"{temp_dir}/{path}",
            "/".join([output_dir, *partition_dirs, name_dir.removeprefix("named=")]),
        )
