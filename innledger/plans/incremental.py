"""Incremental updates to the financial fact between gold builds, parsing only changed bronze partitions.

Subtotals per company, quarter and bronze period are stored alongside the fact table. Each load
overwrites the subtotals for its period, and the affected fact rows are recomputed. Values are never
subtracted, so the fact table cannot drift from a full rebuild.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.keys import surrogate_key
from innledger.operators.grouping import aggregate, sum_exprs, union_all
from innledger.operators.joins import skew_join
from innledger.parallelism import run_in_parallel
from innledger.plans.facts import aggregate_financials, with_fact_keys
from innledger.plans.filings import MEASURES, explode_quarters, parse_filings
from innledger.plans.loads import load_runs, prepare_tax
from innledger.scratch import materialize
from innledger.sources.keyed import KeyedTable
from innledger.sources.schemas import TAX
from innledger.sources.tables import Table, Version
from innledger.sources.warehouse import Warehouse, read_input

# Monetary changes of at most half a cent are applied but not reported as updates.
MONEY_TOLERANCE = 0.005

_KEYS = ("company_id", "quarter_sk")
_FACT_SCHEMA = (
    "company_id STRING, quarter_sk INT, "
    "turnover_eur DOUBLE, state_taxes_eur DOUBLE, labour_taxes_eur DOUBLE, employees_cnt BIGINT"
)


def get_financial_fact_table(warehouse: Warehouse) -> KeyedTable:
    """Return the fact table maintained by `update_financial_fact`."""
    return KeyedTable(
        warehouse,
        "incremental/fact_company_quarter",
        f"company_sk BIGINT, {_FACT_SCHEMA}",
        _KEYS,
    )


def update_financial_fact(warehouse: Warehouse) -> DataFrame:
    """Sync the fact table with bronze and return the resulting inserts, updates and deletes.

    The subtotals and fact tables each record their source version in the same commit as their data.
    A restarted job therefore resumes where it stopped, and a load is never applied twice.
    """
    subtotals_table = warehouse.table(
        "incremental/subtotals",
        f"period_quarter DATE, {_FACT_SCHEMA}",
        month_of="period_quarter",
    )
    fact_table = get_financial_fact_table(warehouse)
    current_version = _update_subtotals(warehouse.tax_raw, subtotals_table)
    applied_version = subtotals_table.version(
        fact_table.log.version().notes.get("subtotals", 0)
    )
    changed_months = current_version.months_changed_since(applied_version)
    if not applied_version.number:
        fact_table.upsert(
            aggregate_financials(subtotals_table.read(current_version)),
            subtotals=current_version.number,
        )
        return fact_table.read().selectExpr(
            *_KEYS, "'insert' AS action", *MEASURES, "double(NULL) AS old_turnover_eur"
        )

    affected_keys_df = union_all(
        subtotals_table.read(version, changed_months).select(*_KEYS)
        for version in (applied_version, current_version)
    )
    subtotals_df = skew_join(
        subtotals_table.read(current_version),
        affected_keys_df.distinct(),
        _KEYS,
        "left_semi",
        match_nulls=True,
    )
    changes_df = _diff_against_subtotals(
        fact_table.read(among=affected_keys_df), subtotals_df
    )
    if changed_months:
        changes_df = materialize(changes_df)
        fact_table.upsert(
            changes_df, delete_if="action = 'delete'", subtotals=current_version.number
        )
    return changes_df.where("is_notable").selectExpr(
        *_KEYS, "action", *MEASURES, "old_turnover_eur"
    )


def fact_company_quarter_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the financial fact, load the pending tax runs, update the fact incrementally and return the changes."""
    warehouse = Warehouse.scratch(spark)

    def build_initial_fact() -> None:
        warehouse.adopt(data_dir, TAX.table)
        update_financial_fact(warehouse)

    read_table = partial(read_input, spark, data_dir)
    records, _ = run_in_parallel(
        spark,
        lambda: prepare_tax(read_table("tax_pages"), read_table("tax_files")),
        build_initial_fact,
    )
    load_runs(warehouse, TAX, records)
    return update_financial_fact(warehouse)


def _update_subtotals(tax_raw_table: Table, subtotals_table: Table) -> Version:
    bronze_version = tax_raw_table.version()
    current_version = subtotals_table.version()
    changed_months = bronze_version.months_changed_since(
        tax_raw_table.version(current_version.notes.get("tax_raw", 0))
    )
    if not changed_months:
        return current_version
    filings_df = parse_filings(
        tax_raw_table.read(bronze_version, changed_months),
        "period_quarter",
        "registry_code",
        "year",
        *MEASURES,
    )
    subtotals_df = aggregate(
        with_fact_keys(explode_quarters(filings_df)),
        ["period_quarter", *_KEYS],
        *sum_exprs(*MEASURES),
    )
    return subtotals_table.replace_months(
        subtotals_df, changed_months, tax_raw=bronze_version.number
    )


def _diff_against_subtotals(fact_df: DataFrame, subtotals_df: DataFrame) -> DataFrame:
    """Compare stored fact rows with their summed subtotals and return every key that differs, even within tolerance."""
    old_df = fact_df.selectExpr(
        *_KEYS, *(f"{measure} AS old_{measure}" for measure in MEASURES)
    )
    new_df = subtotals_df.selectExpr(
        *_KEYS, *(f"coalesce({measure}, 0) AS {measure}" for measure in MEASURES)
    )
    comparison_df = aggregate(
        union_all([new_df, old_df]),
        _KEYS,
        *sum_exprs(*MEASURES, *(f"old_{measure}" for measure in MEASURES)),
    )
    exceeds_tolerance = " OR ".join(
        f"abs({measure} - old_{measure}) > {MONEY_TOLERANCE}D" for measure in MEASURES
    )
    return comparison_df.where(
        " OR ".join(f"{measure} IS DISTINCT FROM old_{measure}" for measure in MEASURES)
    ).selectExpr(
        "*",
        f"{surrogate_key('company_id')} AS company_sk",
        """CASE WHEN old_turnover_eur IS NULL THEN 'insert'
            WHEN turnover_eur IS NULL THEN 'delete' ELSE 'update' END AS action""",
        f"coalesce({exceeds_tolerance}, true) AS is_notable",
    )
