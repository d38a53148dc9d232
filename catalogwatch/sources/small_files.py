"""Writer for tables with very many partitions of a few rows each.

Spark's writer has a high per-file overhead: Hadoop initializes a writer and, without its native library, spawns a
process to set the permissions of each file and directory. The driver then commits the files one at a time. Here each
task writes its own files with Arrow, using the same naming scheme and content as Spark.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

from catalogwatch.sources.filesystem import FileSystem, task_file_system
from catalogwatch.sources.spreadsheet import csv_header, csv_line

# Match Spark's encoding of partition values in directory names.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_small_files(
    df: DataFrame, folder: str, partition_by: Sequence[str], as_csv: bool
) -> None:
    """Write Parquet or CSV files to a new staging directory, partitioned by the string columns ``partition_by``.

    ``df`` must be hash-partitioned and sorted by these columns within each Spark partition, so that a retried task
    overwrites its own files. In-progress files are written to a sibling directory, never inside ``folder``.
    """
    fs = FileSystem(df.sparkSession, folder)
    data_columns = [name for name in df.columns if name not in partition_by]
    folder = fs.qualified(folder)
    write_id = uuid.uuid4().hex
    for directory in (folder, f"{folder}-{write_id}"):
        fs.make_folder(directory)
    if as_csv:
        df = df.select(*partition_by, csv_line(data_columns).alias("line"))
    suffix, save = (
        ("csv", partial(_save_csv, csv_header(data_columns)))
        if as_csv
        else ("snappy.parquet", _save_parquet)
    )
    counts_df = df.mapInArrow(
        partial(_write_files, folder, write_id, partition_by, suffix, save),
        "n_files long",
    )
    counts_df.write.format("noop").mode("append").save()


def _write_files(
    folder: str,
    series: str,
    partition_by: Sequence[str],
    suffix: str,
    save: Callable[[pa.NativeFile, Iterator[pa.RecordBatch]], None],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    (fs, root), task_context, n_files = task_file_system(folder), TaskContext.get(), 0
    temp_path = f"{root}-{series}/{task_context.taskAttemptId()}"
    for n_files, (partition_dir, slices) in enumerate(
        groupby(_pieces(batches, partition_by), itemgetter(0)), start=1
    ):
        with fs.open_output_stream(temp_path) as file:
            save(file, map(itemgetter(1), slices))
        fs.create_dir(f"{root}/{partition_dir}")
        fs.move(
            temp_path,
            f"{root}/{partition_dir}/part-{task_context.partitionId():05d}-{series}-{n_files}.{suffix}",
        )
    yield pa.record_batch({"n_files": [n_files]})


def _pieces(
    batches: Iterator[pa.RecordBatch], partition_by: Sequence[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches at partition boundaries, yielding each partition path and slice without the partition columns."""
    for batch in batches:
        keys, data = list(
            zip(*(batch[name].to_pylist() for name in partition_by))
        ), batch.drop_columns(partition_by)
        offsets = [i for i, key in enumerate(keys) if not i or key != keys[i - 1]]
        for start, end in pairwise([*offsets, len(keys)]):
            yield "/".join(
                map(_partition_dir_name, partition_by, keys[start])
            ), data.slice(start, end - start)


def _partition_dir_name(column: str, value: str | None) -> str:
    return f"{column}=" + _ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value or _DEFAULT_PARTITION
    )


def _save_parquet(file: pa.NativeFile, pieces: Iterator[pa.RecordBatch]) -> None:
    first_batch = next(pieces)
    with pq.ParquetWriter(
        file, first_batch.schema, store_schema=False, write_page_checksum=True
    ) as writer:
        for batch in chain([first_batch], pieces):
            writer.write_batch(batch)


def _save_csv(
    header: str, file: pa.NativeFile, pieces: Iterator[pa.RecordBatch]
) -> None:
    file.write(header.encode())
    for batch in pieces:
        file.write(b"".join(batch["line"].to_pylist()))
