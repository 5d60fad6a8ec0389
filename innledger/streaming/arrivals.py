"""Sessionize bronze arrivals to distinguish initial deliveries from retries and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from innledger.operators.grouping import aggregate, sum_exprs
from innledger.plans.bronze import union_feeds
from innledger.sources.keyed import KeyedTable
from innledger.sources.schemas import HOUSING, TAX
from innledger.sources.warehouse import Warehouse
from innledger.streaming.runner import read_stream, start_stream

# An inactivity gap longer than this ends a session.
SESSION_GAP_SECONDS = 30 * 60


def arrival_slots(warehouse: Warehouse) -> KeyedTable:
    """Return the table of arrival metrics per source, period and 30-minute slot."""
    schema = (
        "source STRING, period DATE, slot_no BIGINT, "
        "first_at TIMESTAMP, last_at TIMESTAMP, row_cnt BIGINT, payload_bytes BIGINT"
    )
    return KeyedTable(
        warehouse, "streams/arrival_slots", schema, ["slot_no", "source", "period"]
    )


def follow_arrivals(
    warehouse: Warehouse,
    housing_raw: DataFrame,
    tax_raw: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that aggregates both feeds into tumbling windows (slots) the length of the session gap.

    A session window would sort all of a period's rows in one task. A session gap cannot fit inside a slot,
    so slots preserve session boundaries while allowing partial aggregation before the shuffle.
    """
    slots_df = aggregate(
        union_feeds({HOUSING: housing_raw, TAX: tax_raw}.get),
        [
            "source",
            "period",
            f"floor(unix_seconds(ingested_at) / {SESSION_GAP_SECONDS}) AS slot_no",
        ],
        "min(ingested_at) AS first_at",
        "max(ingested_at) AS last_at",
        "count(*) AS row_cnt",
        "sum(octet_length(raw_json)) AS payload_bytes",
    )
    return start_stream(
        warehouse, "arrival_slots", slots_df, arrival_slots(warehouse).upsert, every
    )


def sessionize_loads(slots_df: DataFrame) -> DataFrame:
    """Group slots into sessions. A late row that bridges the gap between two sessions merges them."""
    window_spec = "OVER (PARTITION BY source, period ORDER BY slot_no)"
    gap_expr = f"unix_micros(first_at) - unix_micros(lag(last_at) {window_spec})"
    flagged_df = slots_df.selectExpr(
        "*", f"{gap_expr} > {SESSION_GAP_SECONDS * 1_000_000} AS after_gap"
    )
    sessionized_df = flagged_df.selectExpr(
        "*", f"count_if(after_gap) {window_spec} AS session_no"
    )
    return aggregate(
        sessionized_df,
        ["source", "period", "session_no"],
        "min(first_at) AS first_at",
        "max(last_at) AS last_at",
        *sum_exprs("row_cnt", "payload_bytes"),
    ).drop("session_no")


def stream_load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both bronze tables and return the load sessions for each period."""
    warehouse = Warehouse.scratch(spark)
    housing_raw, tax_raw = (
        read_stream(spark, data_dir, feed.table) for feed in (HOUSING, TAX)
    )
    follow_arrivals(warehouse, housing_raw, tax_raw).awaitTermination()
    return sessionize_loads(arrival_slots(warehouse).read())
