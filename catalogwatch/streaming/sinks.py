"""Sinks that write a stream to a store with exactly-once semantics."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from catalogwatch.sources.published import Table
from catalogwatch.sources.store import Store
from catalogwatch.sources.workspace import materialize, temporary_tables


def for_each_batch_once(
    stream_df: DataFrame,
    store: Store,
    load_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Call ``load_batch(batch_df, label)`` for each micro-batch not yet loaded; it must publish under that label."""

    @temporary_tables()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.finish_promotion()
        if store.has_loaded(f"batch-{batch_id}"):
            # The query stopped between our load and Spark's commit. Its state only advances if the batch is executed.
            batch_df.write.format("noop").mode("append").save()
        else:
            load_batch(batch_df, f"batch-{batch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{store.root}/_checkpoint"
    )
    return writer.foreachBatch(process_batch)


def publish_batches(
    stream_df: DataFrame,
    store: Store,
    build_tables: Callable[[DataFrame], Mapping[Table, DataFrame]],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Publish the tables that ``build_tables`` returns for each micro-batch."""
    return for_each_batch_once(
        stream_df,
        store,
        lambda batch_df, label: store.publish(build_tables(batch_df), label),
        output_mode,
    )


def upsert_updates(
    aggregated_df: DataFrame, store: Store, table: Table
) -> DataStreamWriter:
    """Keep a table in sync with a streaming aggregation by upserting only the rows each micro-batch updates."""
    return publish_batches(
        aggregated_df, store, lambda updated_df: {table: updated_df}, "update"
    )


def merge_batches(
    stream_df: DataFrame,
    store: Store,
    table: Table,
    build_rows: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Merge the rows that ``build_rows`` returns for each micro-batch into a table.

    Unlike a stream-static join, ``build_rows`` can re-read other tables for every batch. It runs in the store's
    session, which has adaptive query execution (AQE), unlike the streaming session.
    """
    return publish_batches(
        stream_df,
        store,
        lambda batch_df: {
            table: build_rows(materialize(batch_df, "batch", store.spark))
        },
    )
