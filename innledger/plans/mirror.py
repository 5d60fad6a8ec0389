"""Append-only mirror of the bronze tax table, which retains rows that later loads overwrite."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.sql import is_in, literal
from innledger.operators.grouping import aggregate, union_all
from innledger.operators.joins import skew_join
from innledger.scratch import materialize_to_parquet
from innledger.sources.tables import Table
from innledger.sources.warehouse import Warehouse, read_input


def find_new_hashes(tax_raw_df: DataFrame, mirror_df: DataFrame) -> DataFrame:
    """Return the record hashes missing from the mirror, each with the earliest quarter it appears in."""
    combined_df = union_all(
        [
            tax_raw_df.select("record_hash", "period_quarter"),
            mirror_df.selectExpr("record_hash", "true AS held"),
        ]
    )
    hashes_df = aggregate(
        combined_df,
        ["record_hash"],
        "min(period_quarter) AS period_quarter",
        "max(held) AS held",
    )
    return hashes_df.where("held IS NULL").drop("held")


def append_new_records(mirror: Table, tax_raw_df: DataFrame) -> int:
    """Append the rows whose hash is missing from the mirror and return the number of rows appended.

    Equivalent to copying quarters in chronological order: a new hash is appended only for its earliest
    quarter, including any duplicates in that quarter. The append is a single commit and is idempotent.
    """
    base_version = mirror.create()
    new_hashes_df = materialize_to_parquet(
        find_new_hashes(tax_raw_df, mirror.read(base_version))
    )
    quarters = [
        row.period_quarter
        for row in new_hashes_df.select("period_quarter").distinct().collect()
    ]
    if not quarters:
        return 0
    # Usually only one quarter is new, so filter first to avoid reading the other quarters' payloads.
    candidates_df = tax_raw_df.where(is_in("period_quarter", quarters))
    mirror.append(
        skew_join(
            candidates_df, new_hashes_df, ["record_hash", "period_quarter"], "left_semi"
        )
    )
    return mirror.added_since(base_version).count()


def mirror_quarter(warehouse: Warehouse, period_quarter: date) -> int:
    """Copy one quarter of bronze to the mirror and return the number of rows appended."""
    partition_df = warehouse.tax_raw.read(months=[period_quarter.replace(day=1)])
    return append_new_records(
        warehouse.tax_mirror,
        partition_df.where(f"period_quarter = {literal(period_quarter)}"),
    )


def mirror_all_quarters(warehouse: Warehouse) -> int:
    """Sync all bronze quarters to the mirror and return the number of rows appended."""
    return append_new_records(warehouse.tax_mirror, warehouse.tax_raw.read())


def tax_mirror_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync bronze to a copy of the mirror and return all rows of the updated copy."""
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt(data_dir, "tax_mirror")
    append_new_records(warehouse.tax_mirror, read_input(spark, data_dir, "tax_raw"))
    return warehouse.tax_mirror.read()
