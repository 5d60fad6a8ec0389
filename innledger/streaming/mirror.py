"""Streaming replication of tax rows to the mirror table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from innledger.operators.grouping import newest
from innledger.operators.joins import skew_join
from innledger.scratch import materialize
from innledger.sources.warehouse import Warehouse
from innledger.streaming.runner import read_stream, start_stream

_FOLDERS_PER_BUCKET = 16


def follow_tax_mirror(
    warehouse: Warehouse, tax_raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends one row per record hash not already in the mirror.

    Deduplicating against the mirror itself covers rows written before the stream started or by batch jobs,
    and makes a replayed batch a no-op. Each batch reads only the buckets that its hashes map to.
    """
    mirror = warehouse.tax_mirror

    def append_new_records(batch_df: DataFrame) -> None:
        incoming_df = materialize(
            newest(batch_df, ["record_hash"], ["ingested_at", "period_quarter"])
        )
        existing_df = mirror.read(buckets=mirror.buckets_of(incoming_df)).select(
            "record_hash"
        )
        # Semi-join on the batch's hashes first, so a small batch never shuffles the mirror's buckets.
        matched_df = skew_join(
            existing_df, incoming_df.select("record_hash"), ["record_hash"], "left_semi"
        ).distinct()
        mirror.append(incoming_df.join(matched_df, "record_hash", "left_anti"))
        mirror.merge_appends(_FOLDERS_PER_BUCKET)

    return start_stream(warehouse, "tax_mirror", tax_raw, append_new_records, every)


def stream_tax_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze tax rows into a copy of the mirror, deduplicated by hash, and return the appended rows."""
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt(data_dir, "tax_mirror")
    base_version = warehouse.tax_mirror.version()
    follow_tax_mirror(
        warehouse, read_stream(spark, data_dir, "tax_raw")
    ).awaitTermination()
    return warehouse.tax_mirror.added_since(base_version).selectExpr(
        "record_hash", "* EXCEPT (record_hash)"
    )
