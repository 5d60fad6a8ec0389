"""Streaming views of the register: capacity per region and the current state of each accommodation."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from innledger.functions.keys import accommodation_key
from innledger.functions.payload import content_hash
from innledger.functions.text import place
from innledger.operators.grouping import aggregate, newest, sum_exprs
from innledger.operators.unpacking import register_module_by_value
from innledger.plans.facts import FACT_CAPACITIES
from innledger.plans.latest import LISTING_ORDER
from innledger.plans.listings import parse_listings
from innledger.sources.keyed import KeyedTable
from innledger.sources.warehouse import Warehouse
from innledger.streaming.runner import read_stream, start_stream

register_module_by_value(__name__)

_DEDUP_KEYS = ["period_date", "digest"]
_STATE_COLUMNS = ("type", "stars", "beds_total")
_STATE_SCHEMA = "type STRING, stars INT, beds_total INT"


def regional_capacity(warehouse: Warehouse) -> KeyedTable:
    """Return the table of capacity totals per load period and region."""
    total_fields = ", ".join(
        f"{name} BIGINT" for name in ("listings_cnt", *FACT_CAPACITIES)
    )
    schema = f"period_date DATE, region STRING, {total_fields}"
    return KeyedTable(
        warehouse, "streams/regional_capacity", schema, ["period_date", "region"]
    )


def follow_regional_capacity(
    warehouse: Warehouse, housing_raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts into `regional_capacity`, deduplicating payloads within each load period.

    Payloads are parsed first, so only their digest and a few numeric columns are shuffled and kept in state.
    """
    listings_df = parse_listings(
        housing_raw, "period_date", "raw_json", "region", *FACT_CAPACITIES
    ).selectExpr(
        "period_date",
        f"unhex({content_hash('raw_json')}) AS digest",
        f"{place('region')} AS region",
        *(f"greatest({name}, 0) AS {name}" for name in FACT_CAPACITIES),
    )
    deduped_df = listings_df.mapInArrow(
        _deduplicate_batches, listings_df.schema
    ).dropDuplicates(_DEDUP_KEYS)
    totals_df = aggregate(
        deduped_df,
        ["period_date", "region"],
        "count(*) AS listings_cnt",
        *sum_exprs(*FACT_CAPACITIES),
    )
    return start_stream(
        warehouse,
        "regional_capacity",
        totals_df,
        regional_capacity(warehouse).upsert,
        every,
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch, since streaming `dropDuplicates` does no map-side combine before its shuffle."""
    for batch in batches:
        yield batch.filter(
            ~batch.select(_DEDUP_KEYS)
            .to_pandas(date_as_object=False)
            .duplicated()
            .to_numpy()
        )


def accommodation_states(warehouse: Warehouse) -> KeyedTable:
    """Return the table that holds the current state of each accommodation."""
    schema = (
        "accommodation_bk STRING, first_period DATE, last_period DATE, periods_cnt INT, "
        f"{_STATE_SCHEMA}, changes_cnt INT"
    )
    return KeyedTable(
        warehouse, "streams/accommodation_states", schema, ["accommodation_bk"]
    )


def summarise_months(monthly_states_df: DataFrame) -> DataFrame:
    """Aggregate monthly states into each accommodation's latest state and its count of type or star rating changes."""
    window_spec = "OVER (PARTITION BY accommodation_bk ORDER BY period_date)"
    changed_expr = f"struct(type, stars) <> lag(struct(type, stars)) {window_spec}"
    return aggregate(
        monthly_states_df.selectExpr("*", f"{changed_expr} AS changed"),
        ["accommodation_bk"],
        "min(period_date) AS first_period",
        "max(period_date) AS last_period",
        "int(count(*)) AS periods_cnt",
        *(f"max_by({name}, period_date) AS {name}" for name in _STATE_COLUMNS),
        "int(count_if(changed)) AS changes_cnt",
    )


def follow_accommodation_states(
    warehouse: Warehouse, housing_raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts into `accommodation_states`, handling out-of-order loads.

    A late-arriving month can fall between two existing months and alter the change count. The state of
    every month is therefore stored, and summaries are recomputed for the accommodations each batch affects.
    """
    key_columns = ["accommodation_bk", "period_date"]
    schema = f"accommodation_bk STRING, period_date DATE, {_STATE_SCHEMA}"
    monthly_states = KeyedTable(
        warehouse, "streams/accommodation_months", schema, key_columns
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        monthly_states.upsert(batch_df)
        accommodation_states(warehouse).upsert(
            summarise_months(monthly_states.touched_groups("accommodation_bk"))
        )

    listings_df = parse_listings(
        housing_raw, "property_bk", "name", *LISTING_ORDER, *_STATE_COLUMNS
    ).where("property_bk IS NOT NULL")
    keyed_df = listings_df.selectExpr(
        f"{accommodation_key()} AS accommodation_bk", *LISTING_ORDER, *_STATE_COLUMNS
    )
    latest_df = newest(keyed_df, key_columns, ["ingested_at", "record_hash"])
    return start_stream(
        warehouse, "accommodation_states", latest_df, upsert_batch, every
    )


def stream_housing_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the register and return the capacity of each region in each monthly load."""
    warehouse = Warehouse.scratch(spark)
    follow_regional_capacity(
        warehouse, read_stream(spark, data_dir, "housing_raw")
    ).awaitTermination()
    return regional_capacity(warehouse).read()


def stream_accommodation_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the register and return each accommodation's current type, star rating and change count."""
    warehouse = Warehouse.scratch(spark)
    follow_accommodation_states(
        warehouse, read_stream(spark, data_dir, "housing_raw")
    ).awaitTermination()
    return accommodation_states(warehouse).read()
