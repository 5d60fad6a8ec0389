"""Integrity audit of the SCD Type 2 history tables."""

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.sql import literal
from innledger.operators.grouping import aggregate, sum_exprs, union_all
from innledger.operators.running import RunningAggregate, with_running_aggregates
from innledger.plans.snapshots import (
    ACCOMMODATION_SNAPSHOT,
    COMPANY_SNAPSHOT,
    VALID_FROM_HOUR,
)
from innledger.scratch import materialize
from innledger.sources.warehouse import read_input

_KEY_COLUMNS = ("table_name", "business_key")
_OPEN_END_SENTINEL = f"{2**63 - 1}L"


def find_invalid_scd_keys(versions: DataFrame) -> DataFrame:
    """Find keys that are null, have multiple open versions, or have empty or overlapping validity intervals.

    Overlaps are detected without pairwise comparison. A version overlaps if another has the same start,
    an earlier one ends after it starts, or the next one starts before it ends.
    """
    is_non_empty = "(valid_to <= valid_from) IS NOT TRUE"
    versions_by_start = aggregate(
        versions,
        [*_KEY_COLUMNS, "valid_from"],
        "count(*) AS versions_cnt",
        "count_if(valid_to IS NULL) AS open_cnt",
        f"count_if({is_non_empty}) AS lasting_cnt",
        f"max(coalesce(unix_micros(valid_to), {_OPEN_END_SENTINEL})) FILTER (WHERE {is_non_empty}) AS reach",
    )
    with_bounds = with_running_aggregates(
        materialize(versions_by_start),
        _KEY_COLUMNS,
        "valid_from",
        VALID_FROM_HOUR,
        earlier_reach=RunningAggregate("max", "reach"),
        next_start=RunningAggregate(
            "min", "if(lasting_cnt > 0, unix_micros(valid_from), NULL)", "after"
        ),
    )
    has_overlap = "lasting_cnt > 1 OR earlier_reach > unix_micros(valid_from) OR next_start < reach"
    key_stats = aggregate(
        with_bounds,
        _KEY_COLUMNS,
        *sum_exprs("versions_cnt", "open_cnt"),
        "sum(versions_cnt - lasting_cnt) AS empty_cnt",
        f"sum(if({has_overlap}, lasting_cnt, 0)) AS overlap_cnt",
    )
    return key_stats.where(
        "business_key IS NULL OR open_cnt > 1 OR empty_cnt > 0 OR overlap_cnt > 0"
    )


def snapshot_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies and accommodations whose SCD history is invalid for point-in-time lookups."""
    return find_invalid_scd_keys(
        union_all(
            read_input(spark, data_dir, snapshot.table).selectExpr(
                f"{literal(snapshot.table)} AS table_name",
                f"{snapshot.key} AS business_key",
                "valid_from",
                "valid_to",
            )
            for snapshot in (COMPANY_SNAPSHOT, ACCOMMODATION_SNAPSHOT)
        )
    )
