"""SCD Type 2 snapshots of companies and accommodations, updated once per gold build."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from innledger.errors import OutOfOrderError
from innledger.functions.keys import listing_key
from innledger.functions.sql import as_utc, literal, projection
from innledger.operators.grouping import newest
from innledger.operators.history import merge_scd2_history
from innledger.operators.running import RunningAggregate, with_running_aggregates
from innledger.parallelism import run_in_parallel
from innledger.plans.listings import read_listings
from innledger.plans.silver import read_latest_companies
from innledger.sources.warehouse import Warehouse, read_input

# Run timestamp for queries that read from a data directory. Fixed to keep their results reproducible.
DEFAULT_RUN_AT = datetime(2026, 3, 1, tzinfo=UTC)

# Buckets a key's versions by hour, for running aggregates over a long history.
VALID_FROM_HOUR = "floor(unix_seconds(valid_from) / 3600)"


@dataclass(frozen=True)
class Snapshot:
    """An SCD2 history table, its business key, and the tracked columns whose changes create a new version."""

    table: str
    key: str
    tracked: tuple[str, ...]

    def merged(
        self,
        history_df: DataFrame,
        source_df: DataFrame,
        run_at: datetime = DEFAULT_RUN_AT,
    ) -> DataFrame:
        """Return the result of an SCD2 merge of `source_df` into `history_df`."""
        return merge_scd2_history(history_df, source_df, self.key, self.tracked, run_at)

    def advance(
        self, warehouse: Warehouse, source_df: DataFrame, run_at: datetime
    ) -> DataFrame:
        """Merge `source_df` into the history table, creating it on the first run, and return the updated table.

        The table is replaced atomically and the merge is idempotent, so a restart
        neither loses nor duplicates versions.
        """
        table = warehouse.base_tables[self.table]
        run_at = as_utc(run_at)
        current_version = table.version()
        last_run_at = current_version.notes.get("run_at")
        if last_run_at and run_at < datetime.fromisoformat(last_run_at):
            raise OutOfOrderError(
                f"{self.table} was already merged at {last_run_at}, which is after {run_at}"
            )
        return table.read(
            table.replace(
                self.merged(table.read(current_version), source_df, run_at),
                run_at=run_at.isoformat(),
            )
        )


COMPANY_SNAPSHOT = Snapshot(
    "company_snapshot",
    "registry_code",
    (
        "name",
        "activity",
        "website",
        "email",
        "phone",
        "address",
        "municipality",
        "county",
    ),
)
ACCOMMODATION_SNAPSHOT = Snapshot(
    "accommodation_snapshot",
    "accommodation_bk",
    (
        "name",
        "category",
        "type",
        "stars",
        "booking_link",
        "facebook",
        "instagram",
        "tiktok",
        "seasonal_flag",
    ),
)

_STAGED_COLUMN_NAMES = {"seasonal_flag": "seasonal_flag_raw"}

# Listing columns required by `select_tracked_columns` and `build_accommodation_source`.
TRACKED_INPUTS = (
    "property_bk",
    "period_date",
    "ingested_at",
    *(
        _STAGED_COLUMN_NAMES.get(column, column)
        for column in ACCOMMODATION_SNAPSHOT.tracked
    ),
)


def build_company_source(latest_companies_df: DataFrame) -> DataFrame:
    """Return the current state of every company with a non-null registry code."""
    return latest_companies_df.where("registry_code IS NOT NULL")


def select_tracked_columns(listings_df: DataFrame) -> DataFrame:
    """Select the snapshot's business key (null if `property_bk` is null) and tracked columns from listings."""
    return listings_df.selectExpr(
        f"{listing_key()} AS accommodation_bk",
        "property_bk",
        "period_date",
        "ingested_at",
        *projection(ACCOMMODATION_SNAPSHOT.tracked, _STAGED_COLUMN_NAMES),
    )


def build_accommodation_source(listings_df: DataFrame) -> DataFrame:
    """Return the latest listing for each accommodation ever listed with a non-null `property_bk`."""
    tracked_df = select_tracked_columns(listings_df.where("property_bk IS NOT NULL"))
    return newest(
        tracked_df,
        ["accommodation_bk"],
        ["period_date", "ingested_at", *ACCOMMODATION_SNAPSHOT.tracked],
    )


def has_mismatched_keys(history_df: DataFrame) -> bool:
    """Return whether any open accommodation version's key differs from the one derived from its code and name.

    Only such a version can keep a listed accommodation out of the dimension, by falsely matching it in a merge.
    """
    mismatch_condition = f"accommodation_bk IS NOT NULL AND accommodation_bk IS DISTINCT FROM {listing_key()}"
    return not history_df.where(f"valid_to IS NULL AND {mismatch_condition}").isEmpty()


def build_change_log(snapshot: Snapshot, history_df: DataFrame) -> DataFrame:
    """Return one row per tracked value changed since the key's previous version, with both values as strings."""
    key = snapshot.key
    tracked_columns = snapshot.tracked
    versions_df = newest(
        history_df.where(f"{key} IS NOT NULL").drop("valid_to"),
        [key, "valid_from"],
        tracked_columns,
    )
    previous_version = RunningAggregate(
        "max", f"struct(valid_from, {', '.join(tracked_columns)})"
    )
    stack_args = ", ".join(
        f"{literal(column)}, string(previous.{column}), string({column})"
        for column in tracked_columns
    )
    return (
        with_running_aggregates(
            versions_df, [key], "valid_from", VALID_FROM_HOUR, previous=previous_version
        )
        .where("previous IS NOT NULL")
        .selectExpr(
            key,
            "valid_from AS changed_at",
            f"stack({len(tracked_columns)}, {stack_args}) AS (attribute, old_value, new_value)",
        )
        .where("old_value IS DISTINCT FROM new_value")
    )


def repair_history(snapshot: Snapshot, history_df: DataFrame) -> DataFrame:
    """Remove duplicates and overlaps so that each key has at most one version at any point in time.

    Drops rows with a null key or an empty validity interval. Keeps the longest of the versions that share
    a `valid_from`, and caps `valid_to` at the start of the next version. Gaps are not filled.
    """
    key = snapshot.key
    valid_df = history_df.where(
        f"{key} IS NOT NULL AND (valid_to <= valid_from) IS NOT TRUE"
    )
    flagged_df = valid_df.selectExpr("*", "valid_to IS NULL AS is_open")
    deduplicated_df = newest(
        flagged_df, [key, "valid_from"], ["is_open", "valid_to", *snapshot.tracked]
    )
    next_start = RunningAggregate("min", "valid_from", "after")
    with_next_start_df = with_running_aggregates(
        deduplicated_df, [key], "valid_from", VALID_FROM_HOUR, next_start=next_start
    )
    return with_next_start_df.selectExpr(
        *projection(history_df.columns, {"valid_to": "least(valid_to, next_start)"})
    )


def company_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current bronze data into a copy of the company history and return all versions."""
    return _merge_into_copy(
        spark,
        data_dir,
        COMPANY_SNAPSHOT,
        lambda: build_company_source(read_latest_companies(spark, data_dir)),
    )


def accommodation_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current bronze data into a copy of the accommodation history and return all versions."""
    return _merge_into_copy(
        spark,
        data_dir,
        ACCOMMODATION_SNAPSHOT,
        lambda: build_accommodation_source(
            read_listings(spark, data_dir, *TRACKED_INPUTS)
        ),
    )


def company_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute-level change log of the stored company history."""
    return build_change_log(
        COMPANY_SNAPSHOT, read_input(spark, data_dir, COMPANY_SNAPSHOT.table)
    )


def company_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored company history without the duplicates and overlaps that cause join fan-out."""
    return repair_history(
        COMPANY_SNAPSHOT, read_input(spark, data_dir, COMPANY_SNAPSHOT.table)
    )


def _merge_into_copy(
    spark: SparkSession, data_dir: str, snapshot: Snapshot, build_source: Callable
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    source_df, _ = run_in_parallel(
        spark, build_source, lambda: warehouse.adopt(data_dir, snapshot.table)
    )
    return snapshot.advance(warehouse, source_df, DEFAULT_RUN_AT)
