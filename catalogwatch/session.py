"""SparkSession factories with default settings tuned for the library's jobs."""

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # With the UI disabled, the verbose description Spark generates on every plan update is never used.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # A full job generates more classes than the default codegen cache holds, and streams rerun it every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "500",
    # Streaming jobs keep state for every key ever seen, so store it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to ``spark-submit`` is used.

    Job results do not depend on these settings, so any other session also works.
    """
    builder = SparkSession.builder.appName("catalogwatch").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def derive_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Return a new session with the config of ``spark`` overridden by ``settings``, leaving ``spark`` unchanged."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A builder can add application-level configs to a session, but they cannot be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session
