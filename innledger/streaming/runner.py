"""Structured Streaming helpers for reading bronze tables and writing to the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from innledger.sources.schemas import SCHEMAS
from innledger.sources.warehouse import Warehouse

# Streams never drop late rows, so store state on disk in RocksDB unless the session overrides these settings.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 10000
) -> DataFrame:
    """Read `<table_name>.parquet`, a file or landing directory, as a stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source only accepts a directory or a glob, so use a glob to support single files too.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def start_stream(
    warehouse: Warehouse,
    stream_name: str,
    updates_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch of new or updated rows, resuming from the last checkpoint.

    With a `trigger_interval` such as '5 minutes', the query keeps running; otherwise it stops once all available
    data is processed. Spark can replay the last batch on restart, so `process_batch` must be idempotent.
    """
    conf = updates_df.sparkSession.conf
    for key, value in _STATE_SETTINGS.items():
        conf.set(key, conf.get(key, value))
    return (
        updates_df.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, _batch_id: process_batch(batch_df))
        .option(
            "checkpointLocation", f"{warehouse.root}/streams/checkpoints/{stream_name}"
        )
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )
