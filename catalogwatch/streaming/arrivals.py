"""Read crawl tables as streams, either live from a directory or replayed from stored data."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from catalogwatch.functions.times import epoch_micros
from catalogwatch.session import derive_session
from catalogwatch.sources import schemas
from catalogwatch.sources.filesystem import FileSystem
from catalogwatch.sources.workspace import new_scratch_path, temporary_tables

REPLAY_BATCHES = 3

_MEGABYTE = 1024 * 1024
# Input bytes per state partition: the minimum that justifies another core, and the overall maximum.
_LEAST_BYTES = _MEGABYTE
_MOST_BYTES = 256 * _MEGABYTE


def read_table_stream(
    spark: SparkSession, input_dir: str, table_name: str, max_files: int | None = None
) -> DataFrame:
    """Stream a crawl table's Parquet files as they appear under ``input_dir``."""
    reader = spark.readStream.schema(schemas.TABLES[table_name]).option(
        "recursiveFileLookup", "true"
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(input_dir)


def refresh_file_listing(df: DataFrame) -> DataFrame:
    """Return the DataFrame with a refreshed file listing, which Spark otherwise caches at creation time."""
    catalog = df.sparkSession.catalog
    view_name = f"static_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    catalog.refreshTable(view_name)
    catalog.dropTempView(view_name)
    return df.select("*")


@dataclass(frozen=True)
class ReplaySource:
    """Stored ``rows`` to replay, with ``arrived_at`` naming their arrival timestamp column."""

    rows: DataFrame
    arrived_at: str


@temporary_tables()
def replay(
    job: Callable[..., DataStreamWriter],
    *recordings: ReplaySource,
    batches: int = REPLAY_BATCHES,
) -> None:
    """Run a streaming job to completion over stored rows, delivered in arrival order.

    ``job`` receives one stream per source in ``recordings``. Use this to backfill a job's tables, or to see
    what it would have produced from historical data.
    """
    spark = recordings[0].rows.sparkSession
    root = new_scratch_path(spark, "replay")
    fs = FileSystem(spark, root)
    for source_idx, source in enumerate(recordings):
        _write_replay_batches(source, batches, f"{root}/waiting/{source_idx}")
        fs.make_folder(f"{root}/arrived/{source_idx}")

    session = _create_stream_session(spark, fs.size_of(root))
    streams = [
        session.readStream.schema(source.rows.schema).parquet(
            f"{root}/arrived/{source_idx}", recursiveFileLookup=True
        )
        for source_idx, source in enumerate(recordings)
    ]
    query = job(*streams).start()
    try:
        for batch_idx in range(batches):
            for source_idx in range(len(recordings)):
                if fs.exists(f"{root}/waiting/{source_idx}/batch={batch_idx}"):
                    fs.rename(
                        f"{root}/waiting/{source_idx}/batch={batch_idx}",
                        f"{root}/arrived/{source_idx}/{batch_idx}",
                    )
            query.processAllAvailable()
    finally:
        query.stop()


def _write_replay_batches(source: ReplaySource, batches: int, output_dir: str) -> None:
    """Split the rows by arrival time into ``batch=<n>`` partitions of roughly equal size."""
    timestamped_df = source.rows.withColumn("batch", epoch_micros(source.arrived_at))
    quantiles = timestamped_df.approxQuantile(
        "batch", [(i + 1) / batches for i in range(batches)], 0.01
    )
    if not quantiles:
        source.rows.write.parquet(f"{output_dir}/batch=0")
        return
    batch_idx = sum(
        ((F.col("batch") > quantile).cast("int") for quantile in quantiles[:-1]),
        F.lit(0),
    )
    timestamped_df.withColumn("batch", batch_idx).write.partitionBy("batch").parquet(
        output_dir
    )


def _create_stream_session(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Derive a session from ``spark`` with shuffle partitions sized to the input.

    A stream's partition count is fixed once it starts, and every partition writes files in each micro-batch.
    """
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = max(
        min(input_bytes // _LEAST_BYTES + 2, n_cores), input_bytes // _MOST_BYTES
    )
    return derive_session(spark, {"spark.sql.shuffle.partitions": str(n_partitions)})
