"""The five standard business queries on the star schema.

Taxes are filed per company. These queries join a company's total turnover or headcount to each of its
capacity rows, so it is counted once per row. The `allocation` module apportions turnover instead.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.functions.numbers import safe_divide
from innledger.functions.sql import is_in
from innledger.operators.grouping import aggregate, sum_exprs
from innledger.operators.joins import skew_join
from innledger.plans.dimensions import get_current_owners, join_owner_features
from innledger.plans.star import open_star

StarSchema = Mapping[str, DataFrame]

_FACT_TABLES = ("fact_accommodation_snapshot", "fact_company_quarter")


def join_capacity_to_financials(star: StarSchema) -> DataFrame:
    """Join each capacity row to its company's financials for the same quarter."""
    financials = star["fact_company_quarter"].selectExpr(
        "company_sk", "quarter_sk", "turnover_eur", "employees_cnt"
    )
    return skew_join(
        star["fact_accommodation_snapshot"], financials, ["company_sk", "quarter_sk"]
    )


def measure_per_bed_by_type(
    star: StarSchema, measure: str, output_col: str
) -> DataFrame:
    """Compute `measure` per bed by current accommodation type and quarter, as `output_col`.

    Each joined row counts once per current version of its accommodation. The version count is applied
    as a weight, so duplicates in the dimension history cannot cause join fan-out.
    """
    current_versions = star["dim_accommodation"].where("is_current = 1")
    version_counts = aggregate(
        current_versions, ["accommodation_sk", "type"], "count(*) AS versions"
    )
    with_types = skew_join(
        join_capacity_to_financials(star), version_counts, ["accommodation_sk"]
    )
    return _sort_desc_within_quarter(
        _aggregate_per_bed(
            with_types, ["type"], measure, output_col, weight="versions"
        ),
        output_col,
    )


def by_feature(star: StarSchema) -> DataFrame:
    """Compute turnover per bed by feature and quarter. Each joined row counts in full towards each of its features.

    The bridge table assigns the same features to all of an owner's accommodations, so rows are aggregated
    per owner before joining to features. This avoids fan-out at the accommodation level.
    """
    owners = get_current_owners(star["dim_accommodation"])
    with_owners = skew_join(
        join_capacity_to_financials(star),
        owners.select("accommodation_sk", "codes"),
        ["accommodation_sk"],
    )
    owner_totals = aggregate(
        with_owners, ["codes", "quarter_sk"], *sum_exprs("turnover_eur", "beds_total")
    )
    with_features = skew_join(
        join_owner_features(owners, star["stg_housing_features"]),
        owner_totals,
        ["codes"],
    )
    return _sort_desc_within_quarter(
        _aggregate_per_bed(
            with_features, ["feature"], "turnover_eur", "turnover_per_bed"
        ),
        "turnover_per_bed",
    )


def by_geography(star: StarSchema) -> DataFrame:
    """Compute turnover per bed by region, island and quarter, using the `geo_sk` names denormalized onto the fact table."""
    geo_totals = _aggregate_per_bed(
        join_capacity_to_financials(star),
        ["region", "island"],
        "turnover_eur",
        "turnover_per_bed",
    )
    return geo_totals.orderBy("region", "island", "quarter_sk")


def turnover_per_bed_by_company(
    star: StarSchema, company_ids: Collection[str] | None = None
) -> DataFrame:
    """Compute quarterly turnover, beds and turnover per bed for the given companies (all by default).

    Capacity rows and current versions are pre-aggregated per company, since both can have many rows per join key.
    """

    def filter_by_company(table_name: str) -> DataFrame:
        return (
            star[table_name]
            if company_ids is None
            else star[table_name].where(is_in("company_id", company_ids))
        )

    keys = ["company_id", "quarter_sk"]
    capacity = aggregate(
        filter_by_company("fact_accommodation_snapshot"),
        keys,
        "count(*) AS capacity_rows",
        *sum_exprs("beds_total"),
    )
    version_counts = aggregate(
        filter_by_company("dim_company").where("is_current = 1"),
        ["company_id"],
        "count(*) AS versions",
    )
    totals = capacity.join(filter_by_company("fact_company_quarter"), keys).join(
        version_counts, "company_id"
    )
    return totals.selectExpr(
        *keys,
        "turnover_eur * capacity_rows * versions AS turnover_eur",
        "beds_total * versions AS beds_total",
        f"{safe_divide('turnover_eur * capacity_rows', 'beds_total')} AS turnover_per_bed",
    ).orderBy("quarter_sk", "company_id")


def turnover_per_bed_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnover per bed by accommodation type, sorted descending within each quarter."""
    return measure_per_bed_by_type(
        open_star(spark, data_dir, *_FACT_TABLES, "dim_accommodation"),
        "turnover_eur",
        "turnover_per_bed",
    )


def turnover_per_bed_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnover per bed by feature, sorted descending within each quarter."""
    return by_feature(
        open_star(
            spark, data_dir, *_FACT_TABLES, "dim_accommodation", "stg_housing_features"
        )
    )


def company_performance(
    spark: SparkSession, data_dir: str, company_ids: Collection[str] | None = None
) -> DataFrame:
    """Return turnover per bed by company and quarter."""
    return turnover_per_bed_by_company(
        open_star(
            spark, data_dir, *_FACT_TABLES, "dim_company", company_ids=company_ids
        ),
        company_ids,
    )


def turnover_per_bed_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnover per bed by region, island and quarter."""
    return by_geography(open_star(spark, data_dir, *_FACT_TABLES))


def employees_per_100_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees per 100 beds by accommodation type and quarter."""
    star = open_star(spark, data_dir, *_FACT_TABLES, "dim_accommodation")
    return measure_per_bed_by_type(
        star, "100D * employees_cnt", "employees_per_100_beds"
    )


def _aggregate_per_bed(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    output_col: str,
    weight: str = "1",
) -> DataFrame:
    beds_expr = f"sum(beds_total * {weight})"
    per_bed_expr = safe_divide(f"sum(({measure}) * {weight})", beds_expr)
    return aggregate(
        df,
        [*group_cols, "quarter_sk"],
        f"{per_bed_expr} AS {output_col}",
        f"{beds_expr} AS beds_total",
    )


def _sort_desc_within_quarter(df: DataFrame, column: str) -> DataFrame:
    return df.orderBy("quarter_sk", F.desc_nulls_last(column))
