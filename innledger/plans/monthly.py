"""Derive accommodation history, openings and closures from the sequence of full monthly loads.

Window functions run over one row per key and load, so window partition size is bounded by the number of loads.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.functions.keys import accommodation_key
from innledger.operators.grouping import newest
from innledger.plans.listings import read_listings
from innledger.plans.snapshots import (
    ACCOMMODATION_SNAPSHOT,
    TRACKED_INPUTS,
    select_tracked_columns,
)
from innledger.scratch import materialize
from innledger.sources.warehouse import Warehouse

_LOAD_WINDOW = "OVER (PARTITION BY accommodation_bk ORDER BY period_date)"


def get_latest_per_load(keyed_df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Return the latest ingested row per key and load, with `previous_load` and `next_load` dates.

    Rows with a null key contribute their load date and are then dropped. The load dates are safe to
    broadcast because there is at most one per calendar day.
    """
    projected_df = keyed_df.select(
        "accommodation_bk", "period_date", "ingested_at", *value_columns
    )
    latest_df = materialize(
        newest(
            projected_df,
            ["accommodation_bk", "period_date"],
            ["ingested_at", *value_columns],
        )
    )
    load_dates_df = latest_df.selectExpr(
        "sort_array(collect_set(period_date)) AS dates"
    ).selectExpr(
        """inline(transform(dates, (day, place) -> struct(
            day AS period_date, get(dates, place - 1) AS previous_load, get(dates, place + 1) AS next_load)))"""
    )
    return latest_df.where("accommodation_bk IS NOT NULL").join(
        F.broadcast(load_dates_df), "period_date"
    )


def reconstruct_history(listings_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one version per key and sequence of consecutive loads with equal tracked values."""
    tracked_columns = ACCOMMODATION_SNAPSHOT.tracked
    state_expr = f"struct({', '.join(tracked_columns)})"
    flagged_df = get_latest_per_load(
        select_tracked_columns(listings_df), tracked_columns
    ).selectExpr(
        "*",
        f"(lag(period_date) {_LOAD_WINDOW} = previous_load AND lag({state_expr}) {_LOAD_WINDOW} = {state_expr}) IS NOT TRUE AS begins",
        f"(lead(period_date) {_LOAD_WINDOW} = next_load) IS TRUE AS in_next_load",
    )
    versioned_df = flagged_df.selectExpr(
        "*",
        f"int(count_if(begins) {_LOAD_WINDOW}) AS version_no",
        f"max(if(begins, period_date, NULL)) {_LOAD_WINDOW} AS valid_from",
        f"lead(begins, 1, true) {_LOAD_WINDOW} AS ends",
    )
    return versioned_df.where("ends").selectExpr(
        "accommodation_bk",
        "version_no",
        *tracked_columns,
        "valid_from",
        "next_load AS valid_to",
        "CASE WHEN in_next_load THEN 'changed' WHEN next_load IS NOT NULL THEN 'removed' END AS end_reason",
    )


def detect_monthly_changes(listings_df: DataFrame) -> DataFrame:
    """Compare consecutive loads and return the keys that were 'added', 'removed' or 'resized' (bed count changed)."""
    latest_df = get_latest_per_load(
        listings_df.selectExpr(f"{accommodation_key()} AS accommodation_bk", "*"),
        ["beds_total"],
    )
    comparison_df = latest_df.selectExpr(
        "*",
        f"if(lag(period_date) {_LOAD_WINDOW} = previous_load, lag(beds_total) {_LOAD_WINDOW}, NULL) AS beds_before",
        f"(lead(period_date) {_LOAD_WINDOW} = next_load) IS TRUE AS in_next_load",
    )
    # A row can emit two events: 'added' or 'resized' in this load, and 'removed' in the next.
    events_df = comparison_df.selectExpr(
        "accommodation_bk",
        """stack(2,
            period_date, previous_load,
            CASE WHEN beds_before IS NULL THEN 'added' WHEN beds_before <> beds_total THEN 'resized' END,
            beds_before, beds_total,
            next_load, period_date, if(in_next_load, NULL, 'removed'), beds_total, int(NULL)
        ) AS (period_date, previous_period, kind, old_beds, new_beds)""",
    )
    return events_df.where(
        "kind IS NOT NULL AND period_date IS NOT NULL AND previous_period IS NOT NULL"
    )


def backfill_history(warehouse: Warehouse, listings_df: DataFrame) -> DataFrame:
    """Write the history reconstructed from `listings_df` separately from the merged history, and read it back."""
    return warehouse.table("history/accommodation_backfill").rebuilt(
        reconstruct_history(listings_df)
    )


def accommodation_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild accommodation history from bronze in one pass, as if the loads had been merged sequentially."""
    return backfill_history(
        Warehouse.scratch(spark), read_listings(spark, data_dir, *TRACKED_INPUTS)
    )


def housing_monthly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive openings, closures and bed count changes, which the register does not report explicitly."""
    columns = ("property_bk", "name", "period_date", "ingested_at", "beds_total")
    return detect_monthly_changes(read_listings(spark, data_dir, *columns))
