"""Gold layer job: update both history tables, rebuild the star schema from silver, and run data quality checks."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from innledger.errors import GoldTestError
from innledger.functions.sql import as_utc, literal
from innledger.operators.checks import (
    Check,
    no_negatives,
    not_null,
    relationships,
    run_checks,
    unique,
)
from innledger.operators.grouping import union_all
from innledger.parallelism import run_in_parallel
from innledger.plans.dimensions import (
    accommodation_dimension,
    calendar_dimension,
    company_dimension,
    feature_bridge,
    feature_dimension,
    geography_dimension,
)
from innledger.plans.facts import FACT_CAPACITIES, capacity_fact, financial_fact
from innledger.plans.silver import build_silver_from
from innledger.plans.snapshots import (
    ACCOMMODATION_SNAPSHOT,
    COMPANY_SNAPSHOT,
    DEFAULT_RUN_AT,
    build_accommodation_source,
    build_company_source,
)
from innledger.plans.star import open_star
from innledger.sources.warehouse import Release, Warehouse

log = logging.getLogger(__name__)

GOLD_CHECKS = (
    not_null("dim_company", "company_sk"),
    not_null("dim_accommodation", "accommodation_sk"),
    not_null("dim_geography", "geo_sk"),
    not_null("dim_calendar_quarter", "quarter_sk"),
    unique("dim_calendar_quarter", "quarter_sk"),
    relationships(
        "fact_accommodation_snapshot", "quarter_sk", parent="dim_calendar_quarter"
    ),
    relationships("fact_accommodation_snapshot", "geo_sk", parent="dim_geography"),
    no_negatives("fact_accommodation_snapshot", FACT_CAPACITIES),
)

# Per-table settings for `summarise_gold`: the current-row predicate and the measure to sum.
_CURRENT_ROW_FILTERS = {
    "company_snapshot": "valid_to IS NULL",
    "accommodation_snapshot": "valid_to IS NULL",
    "dim_company": "is_current = 1",
    "dim_accommodation": "is_current = 1",
}
_TOTAL_COLUMNS = {
    "fact_company_quarter": "turnover_eur",
    "fact_accommodation_snapshot": "beds_total",
}


def build_gold(
    warehouse: Warehouse,
    run_at: datetime,
    checks: Sequence[Check] = GOLD_CHECKS,
    force: bool = False,
) -> Release:
    """Build gold from the latest silver release, unless already built for that release and `run_at`.

    Readers see the previous release until every table is written and validated. Failed checks
    are logged; only those with severity 'error' block the release.
    """
    silver_release = warehouse.silver.ready()
    inputs = {"silver": silver_release.number, "run_at": as_utc(run_at).isoformat()}
    if warehouse.gold.is_built_from(inputs) and not force:
        return warehouse.gold.ready()

    silver_tables = warehouse.silver.read(silver_release)
    listings_df = silver_tables["stg_housing_accommodation"]
    features_df = silver_tables["stg_housing_features"]
    company_history_df, accommodation_history_df = run_in_parallel(
        warehouse.spark,
        lambda: COMPANY_SNAPSHOT.advance(
            warehouse, build_company_source(silver_tables["stg_company_latest"]), run_at
        ),
        lambda: ACCOMMODATION_SNAPSHOT.advance(
            warehouse, build_accommodation_source(listings_df), run_at
        ),
    )
    tables = warehouse.gold.store(
        dim_company=partial(company_dimension, company_history_df),
        dim_accommodation=partial(accommodation_dimension, accommodation_history_df),
        dim_feature=partial(feature_dimension, features_df),
        dim_geography=partial(geography_dimension, listings_df),
        dim_calendar_quarter=partial(calendar_dimension, warehouse.spark),
    )
    tables |= warehouse.gold.store(
        bridge_accommodation_feature=partial(
            feature_bridge, tables["dim_accommodation"], features_df
        ),
        fact_company_quarter=partial(
            financial_fact, silver_tables["stg_tax_company_quarter"]
        ),
        fact_accommodation_snapshot=partial(
            capacity_fact,
            listings_df,
            tables["dim_accommodation"],
            tables["dim_company"],
        ),
    )
    enforce_checks(checks, tables)
    return warehouse.gold.release(list(tables), inputs)


def build_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build silver and gold from the bronze and history tables in `data_dir`, without modifying the inputs."""
    warehouse = Warehouse.scratch(spark)
    run_in_parallel(
        spark,
        partial(build_silver_from, warehouse, data_dir),
        partial(
            warehouse.adopt,
            data_dir,
            COMPANY_SNAPSHOT.table,
            ACCOMMODATION_SNAPSHOT.table,
        ),
    )
    build_gold(warehouse, DEFAULT_RUN_AT)
    return warehouse


def summarise_gold(warehouse: Warehouse) -> DataFrame:
    """Return row counts, current-row counts and fact totals for the history tables and released gold tables."""
    history_tables = {
        name: warehouse.base_tables[name].read()
        for name in (COMPANY_SNAPSHOT.table, ACCOMMODATION_SNAPSHOT.table)
    }
    summaries = []
    for name, df in (history_tables | warehouse.gold.read()).items():
        current_count_expr = (
            f"count_if({_CURRENT_ROW_FILTERS[name]})"
            if name in _CURRENT_ROW_FILTERS
            else "NULL"
        )
        total_expr = (
            f"coalesce(sum({_TOTAL_COLUMNS[name]}), 0)"
            if name in _TOTAL_COLUMNS
            else "NULL"
        )
        summaries.append(
            df.selectExpr(
                f"{literal(name)} AS table_name",
                "count(*) AS row_cnt",
                f"bigint({current_count_expr}) AS current_cnt",
                f"double({total_expr}) AS total",
            )
        )
    return union_all(summaries)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write silver, both history tables and the star schema, then summarise the stored tables."""
    return summarise_gold(build_scratch_warehouse(spark, data_dir))


def gold_quality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `GOLD_CHECKS` on the star schema and return every result, whether it passed or failed."""
    table_names = dict.fromkeys(check.table for check in GOLD_CHECKS)
    return run_checks(
        GOLD_CHECKS, open_star(spark, data_dir, *table_names, reread=True)
    )


def enforce_checks(checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> None:
    """Log every check result and raise `GoldTestError` if a check with severity 'error' fails."""
    errors = []
    for result in run_checks(checks, tables).collect() if checks else ():
        message = f"{result.check_name} on {result.table_name}.{result.column_name}: {result.failures} failures"
        log.log(
            logging.INFO if result.status == "pass" else logging.WARNING,
            "gold test %s, %s",
            result.status,
            message,
        )
        if result.status == "error":
            errors.append(message)
    if errors:
        raise GoldTestError("; ".join(errors))
