"""Materialize intermediate results in the cluster's shared checkpoint directory.

Data written here survives executor loss. Each application has its own directory,
``<spark.checkpoint.dir>/catalogwatch-<application id>``. Jobs that publish their results delete their
intermediate tables on exit. Tables backing a DataFrame returned to the caller must be kept, and
are left to the cluster's retention policy.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from catalogwatch.errors import Refused
from catalogwatch.session import derive_session
from catalogwatch.sources.filesystem import FileSystem

# Bytes of HTML per Arrow batch sent to a Python worker. Parsing uses many times this much memory.
PAGE_BATCH_BYTES = 2 * 1024 * 1024

# Number of product rows a task can sort and aggregate in memory without spilling.
ROWS_PER_TASK = 150_000

# Spark does not split input smaller than this across tasks (``spark.sql.files.openCostInBytes``).
_MIN_BYTES_PER_TASK = 4 * 1024 * 1024
_SMALL_INPUT_MAX_FILES = 32

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session, whose tasks all run on one machine, may do without one. No setting is changed.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise Refused(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, deleted when the enclosing :func:`temporary_tables` exits."""
    app_dir = f"catalogwatch-{spark.sparkContext.applicationId}"
    path = (
        f"{get_shared_folder(spark).rstrip('/')}/{app_dir}/{purpose}-{uuid.uuid4().hex}"
    )
    cleanup = _cleanup.get()
    if cleanup is not None:
        cleanup.callback(FileSystem(spark, path).remove, path)
    return path


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the scratch directories created within a block or decorated function when it exits."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


@contextmanager
def tables_owned_by(cleanup: ExitStack) -> Iterator[None]:
    """Keep the scratch directories created within a block until ``cleanup`` is closed."""
    token = _cleanup.set(cleanup)
    try:
        yield
    finally:
        _cleanup.reset(token)


def materialize(
    df: DataFrame, purpose: str = "table", read_session: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back, so it is computed only once.

    This truncates lineage like ``checkpoint()``, but downstream steps benefit from column pruning, and
    Spark has accurate size statistics when deciding whether to broadcast. The result is bound to
    ``read_session`` if given, otherwise to the DataFrame's own session.
    """
    spark = read_session or df.sparkSession
    path = new_scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, purpose: str, **metrics: str
) -> tuple[DataFrame, dict]:
    """:func:`materialize` a DataFrame and return it with SQL aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(F.expr(expr).alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df, purpose), observation.get


def materialize_parsed(df: DataFrame, purpose: str) -> DataFrame:
    """:func:`materialize` a DataFrame that parses pages, limiting Arrow batches to :data:`PAGE_BATCH_BYTES`.

    Spark's default batch size suits small rows. It is a session-level setting, so the DataFrame is computed in
    a separate session. A page that exceeds the limit is still sent to Python whole.
    """
    spark = df.sparkSession
    view_name = f"catalogwatch_{uuid.uuid4().hex}"
    session = derive_session(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(PAGE_BATCH_BYTES)}
    )
    df.createGlobalTempView(view_name)
    try:
        return materialize(
            session.table(
                f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            ),
            purpose,
            spark,
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def choose_task_count(spark: SparkSession, n_rows: int = 0) -> int:
    """Return a task count for stages that Spark would coalesce because data size understates their cost.

    Spark never adds tasks as a table grows. Given ``n_rows``, there is at least one task per :data:`ROWS_PER_TASK`.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        shuffle_partitions,
        ceil(n_rows / ROWS_PER_TASK),
    )


def is_small_input(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the DataFrame is read from a few files totaling less than ``max_bytes``."""
    # DataFrame.inputFiles would fetch every path of a huge table from the JVM just to count them.
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not 0 < len(files) <= _SMALL_INPUT_MAX_FILES:
        return False
    return (
        sum(FileSystem(spark, path).size_of(path) for path in map(unquote, files))
        < max_bytes
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if its files are too small for Spark to split into that many tasks.

    Pages compress about 10x, so even a few megabytes take seconds to parse. Larger inputs are
    returned unchanged to avoid shuffling HTML in bulk.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if is_small_input(df, n_cores * _MIN_BYTES_PER_TASK)
        else df
    )
