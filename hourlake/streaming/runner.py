"""Helpers for reading the raw stream and starting checkpointed streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hourlake.schema import RAW_SCHEMA
from hourlake.session import (
    SHUFFLE_PARTITIONS_SETTING,
    session_settings,
    get_shuffle_partitions,
)
from hourlake.sources.warehouse import Warehouse

# Use RocksDB because state (e.g. all seen event IDs) outgrows the heap. Changelog checkpointing uploads only changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for metrics would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_raw_stream(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream raw rows from a directory of Parquet files, processing each file once regardless of age."""
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(RAW_SCHEMA).options(**options).parquet(path)


@contextmanager
def resumable(
    rows: DataFrame, warehouse: Warehouse, name: str, every: str | None
) -> Iterator[DataStreamWriter]:
    """Yield a stream writer that checkpoints under `name`. Start the query inside the `with` block.

    If `every` is a trigger interval such as "5 minutes", the query runs until stopped. Otherwise it
    processes the available data and stops, which suits scheduled jobs.
    """
    spark = rows.sparkSession
    writer = rows.writeStream.option(
        "checkpointLocation", warehouse.stream_progress(name)
    )
    with session_settings(
        spark,
        {
            **_STATE_SETTINGS,
            SHUFFLE_PARTITIONS_SETTING: str(get_shuffle_partitions(spark)),
        },
    ):
        yield (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )


def start_update_stream(
    rows: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch's updated rows to `process_batch`.

    On restart, Spark replays the last micro-batch from the preceding state and produces the same rows.
    They hold updated totals rather than increments, so upserting them is idempotent.
    """
    with resumable(rows, warehouse, name, every) as writer:
        return (
            writer.outputMode("update")
            .foreachBatch(lambda updates_df, _: process_batch(updates_df))
            .start()
        )
