"""Audits of the star schema: key integrity, grain, and reconciliation of totals against silver."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.numbers import safe_divide
from innledger.functions.periods import quarter_key
from innledger.functions.sql import literal
from innledger.operators.grouping import aggregate, union_all
from innledger.operators.joins import skew_join
from innledger.plans.filings import IDENTITY_INPUTS, explode_quarters, parse_filings
from innledger.plans.latest import (
    QUARTER_INPUTS,
    accommodation_quarters,
    company_quarters,
)
from innledger.plans.listings import parse_listings
from innledger.plans.star import (
    DerivedStar,
    open_star,
    read_released_bronze,
    read_released_tables,
)

_CAPACITY_FACT = "fact_accommodation_snapshot"
_FINANCIAL_FACT = "fact_company_quarter"
_VERSIONED_KEYS = {"dim_company": "company_id", "dim_accommodation": "accommodation_bk"}
_TOTAL_COLUMNS = (
    "silver_total",
    "dropped_total",
    "fact_total",
    "unlinked_total",
    "latest_total",
)


def find_integrity_violations(star: Mapping[str, DataFrame]) -> DataFrame:
    """List keys with multiple current versions, fact grain violations, and orphaned fact rows."""

    def count_by_key(
        check: str,
        table: str,
        df: DataFrame,
        key: str = "string(NULL)",
        quarter: str = "quarter_sk",
    ):
        counts = aggregate(
            df,
            [f"{key} AS business_key", f"{quarter} AS quarter_sk"],
            "count(*) AS rows_cnt",
        )
        return counts.selectExpr(
            f"{literal(check)} AS check_name", f"{literal(table)} AS table_name", "*"
        )

    key_counts = [
        count_by_key(
            "several_current",
            table,
            star[table].where("is_current = 1"),
            key,
            quarter="int(NULL)",
        )
        for table, key in _VERSIONED_KEYS.items()
    ]
    keyed_facts = star[_CAPACITY_FACT].where("accommodation_bk IS NOT NULL")
    key_counts.append(
        count_by_key("grain", _CAPACITY_FACT, keyed_facts, "accommodation_bk")
    )
    violations = [union_all(key_counts).where("rows_cnt > 1")]

    company_keys = star["dim_company"].select("company_sk").distinct()
    for fact in (_FINANCIAL_FACT, _CAPACITY_FACT):
        violations.append(
            count_by_key(
                "no_company",
                fact,
                skew_join(star[fact], company_keys, ["company_sk"], "left_anti"),
            )
        )
        quarter_counts = count_by_key("no_quarter", fact, star[fact])
        violations.append(
            quarter_counts.join(star["dim_calendar_quarter"], "quarter_sk", "left_anti")
        )
    return union_all(violations)


def reconcile(
    measure: str, column: str, silver: DataFrame, fact: DataFrame, latest: DataFrame
) -> DataFrame:
    """Compare a column's quarterly totals across silver, the fact table and the latest loads.

    `silver` must include the company `code` column.
    """
    amounts = union_all(
        [
            silver.selectExpr(
                "quarter_sk",
                f"{column} AS silver_total",
                f"if(code IS NULL, {column}, 0) AS dropped_total",
            ),
            fact.selectExpr(
                "quarter_sk",
                f"{column} AS fact_total",
                f"if(company_sk IS NULL, {column}, 0) AS unlinked_total",
            ),
            latest.selectExpr("quarter_sk", f"{column} AS latest_total"),
        ]
    )
    totals = aggregate(
        amounts,
        ["quarter_sk"],
        *(f"double(coalesce(sum({name}), 0)) AS {name}" for name in _TOTAL_COLUMNS),
    )
    inflation = safe_divide("fact_total", "latest_total")
    return totals.selectExpr(
        f"{literal(measure)} AS measure", "*", f"{inflation} AS inflation"
    )


def star_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that would cause star schema joins to drop or duplicate rows."""
    tables = (*_VERSIONED_KEYS, "dim_calendar_quarter", _FINANCIAL_FACT, _CAPACITY_FACT)
    return find_integrity_violations(open_star(spark, data_dir, *tables, reread=True))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gold bed and turnover totals with silver, and measure overcounting from summing all loads."""
    facts = [_CAPACITY_FACT, _FINANCIAL_FACT]
    if star := read_released_tables(
        spark, data_dir, *facts, "stg_housing_accommodation", "stg_tax_company_quarter"
    ):
        staged_listings = star["stg_housing_accommodation"]
        tax_quarters = star["stg_tax_company_quarter"]
        housing_raw, tax_raw = read_released_bronze(spark, data_dir)
        listings = parse_listings(housing_raw, *QUARTER_INPUTS, "beds_total")
        filings = parse_filings(tax_raw, *IDENTITY_INPUTS, "turnover_eur")
    else:
        star = DerivedStar(
            spark,
            data_dir,
            facts,
            more_listed=[QUARTER_INPUTS],
            more_filed=[IDENTITY_INPUTS],
        )
        staged_listings = star.listed
        tax_quarters = explode_quarters(star.filed)
        listings, filings = star.listed, star.filed
    latest_beds = accommodation_quarters(listings, "beds_total")
    latest_turnover = company_quarters(filings, "turnover_eur")

    beds = staged_listings.selectExpr(
        "*", "reporting_quarter_sk AS quarter_sk", "property_bk AS code"
    )
    turnover = tax_quarters.selectExpr(
        "*", f"{quarter_key('year', 'quarter')} AS quarter_sk", "registry_code AS code"
    )
    return union_all(
        [
            reconcile("beds", "beds_total", beds, star[_CAPACITY_FACT], latest_beds),
            reconcile(
                "turnover",
                "turnover_eur",
                turnover,
                star[_FINANCIAL_FACT],
                latest_turnover,
            ),
        ]
    )
