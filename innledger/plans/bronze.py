"""Maintenance of the two bronze tables: compaction and payload repair."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.payload import content_hash, parse_json_object, nan_to_null
from innledger.functions.periods import month_start
from innledger.functions.sql import literal
from innledger.operators.grouping import newest, union_all
from innledger.parallelism import run_in_parallel, spread
from innledger.sources.schemas import FEEDS, Feed
from innledger.sources.warehouse import Warehouse, read_input


def union_feeds(read_feed: Callable[[Feed], DataFrame]) -> DataFrame:
    """Union both feeds, adding a `source` column and renaming their period columns to `period`."""
    return union_all(
        read_feed(feed)
        .selectExpr(f"{literal(feed.name)} AS source", "*")
        .withColumnRenamed(feed.period, "period")
        for feed in FEEDS
    )


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both bronze tables as one DataFrame, partitioned for payload processing. See `union_feeds`."""
    return union_feeds(lambda feed: spread(read_input(spark, data_dir, feed.table)))


def deduplicate_bronze(feed: Feed, bronze_df: DataFrame) -> DataFrame:
    """Keep the most recently ingested row per calendar month and content hash."""
    with_month_df = bronze_df.selectExpr(
        "*", f"{month_start(feed.period)} AS load_month"
    )
    return newest(
        with_month_df, ["record_hash", "load_month"], ["ingested_at", feed.period]
    ).drop("load_month")


def compact_bronze(
    warehouse: Warehouse, read_feed: Callable[[Feed], DataFrame] | None = None
) -> None:
    """Deduplicate and rewrite both bronze tables; the old version stays current until the write completes.

    Rows are read with `read_feed` if provided, otherwise from the tables themselves.
    """

    def compact_feed(feed: Feed) -> None:
        table = warehouse.bronze(feed)
        table.replace(
            deduplicate_bronze(feed, read_feed(feed) if read_feed else table.read())
        )

    run_in_parallel(warehouse.spark, *(partial(compact_feed, feed) for feed in FEEDS))


def repair_payloads(bronze_df: DataFrame) -> DataFrame:
    """Replace unquoted NaN with null and recompute the hash; outputs are null if the result is not a JSON object."""
    is_valid = f"{parse_json_object('raw_json', keys=())} IS NOT NULL"
    return (
        bronze_df.selectExpr("*", f"{nan_to_null('raw_json')} AS repaired")
        .selectExpr("*", f"if({is_valid}, repaired, NULL) AS clean_json")
        .selectExpr(
            "source",
            "period",
            "record_hash",
            "clean_json",
            f"{content_hash('clean_json')} AS clean_hash",
            # Each replacement makes the text one byte longer.
            "octet_length(clean_json) - octet_length(raw_json) AS nan_cnt",
        )
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both bronze tables without the duplicates caused by retries, and return the remaining rows."""
    warehouse = Warehouse.scratch(spark)
    compact_bronze(warehouse, lambda feed: read_input(spark, data_dir, feed.table))
    return union_feeds(lambda feed: warehouse.bronze(feed).read()).selectExpr(
        "source",
        "period",
        "record_hash",
        "which",
        "source_url",
        "source_file",
        "raw_json",
        "ingested_at",
    )


def bronze_payload_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bronze payload as strict JSON, for tools that reject unquoted NaN."""
    return repair_payloads(read_payloads(spark, data_dir))
