"""Group companies by shared contact details, and accommodation keys by shared address or booking link."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.keys import accommodation_key
from innledger.functions.text import extract_digits, null_if_empty
from innledger.operators.components import group_linked_nodes
from innledger.operators.grouping import aggregate
from innledger.operators.joins import skew_join
from innledger.plans.listings import read_listings
from innledger.scratch import materialize

# Shorter numbers are placeholders or extensions, which unrelated companies share.
MIN_PHONE_DIGITS = 7


def assign_company_groups(listings: DataFrame) -> DataFrame:
    """Group companies by shared email or phone, and label each with its group's minimum company ID and size."""
    phone_expr = extract_digits("company_phone")
    contacts_expr = f"""array(
        if(contains(company_email, '@'), lower(trim(company_email)), NULL),
        if(length({phone_expr}) >= {MIN_PHONE_DIGITS}, {phone_expr}, NULL))"""
    valid_listings = listings.where("registry_code IS NOT NULL")
    links = materialize(
        valid_listings.selectExpr(
            "registry_code AS node", f"explode({contacts_expr}) AS link"
        ).distinct()
    )
    groups = _with_group_aggregates(
        links.select("node").distinct(),
        links,
        ["min(node) AS group_id", "count(*) AS group_size"],
    )
    return groups.withColumnRenamed("node", "company_id")


def resolve_key_lineage(listings: DataFrame) -> DataFrame:
    """Map each accommodation key to the earliest and latest keys of the same physical property."""
    link_exprs = ", ".join(
        f"concat('{name}:', {null_if_empty(f'lower(trim({name}))')})"
        for name in ("address", "booking_link")
    )
    period_links = listings.where(
        "property_bk IS NOT NULL AND name IS NOT NULL"
    ).selectExpr(
        f"{accommodation_key()} AS node",
        "period_date",
        f"explode(array({link_exprs})) AS link",
    )
    links = materialize(
        aggregate(
            period_links,
            ["node", "link"],
            "min(period_date) AS first_period",
            "max(period_date) AS last_period",
        )
    )
    keys = aggregate(
        links,
        ["node"],
        "min(first_period) AS first_period",
        "max(last_period) AS last_period",
    )
    agg_exprs = [
        "min(struct(first_period, node)).node AS origin_bk",
        "min(struct(-unix_date(last_period) AS recency, node)).node AS latest_bk",
        "count(*) AS keys_cnt",
    ]
    return _with_group_aggregates(keys, links, agg_exprs).withColumnRenamed(
        "node", "accommodation_bk"
    )


def operator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify operators with multiple registry codes by following shared contact details transitively."""
    return assign_company_groups(
        read_listings(
            spark, data_dir, "registry_code", "company_email", "company_phone"
        )
    )


def accommodation_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each physical property across key changes caused by renames and changes of ownership."""
    return resolve_key_lineage(
        read_listings(
            spark,
            data_dir,
            "property_bk",
            "name",
            "period_date",
            "address",
            "booking_link",
        )
    )


def _with_group_aggregates(
    nodes: DataFrame, links: DataFrame, agg_exprs: Sequence[str]
) -> DataFrame:
    """Add `agg_exprs`, computed per connected component, to each node. An unlinked node is its own component."""
    grouped = nodes.join(group_linked_nodes(links), "node", "left")
    members = materialize(
        grouped.selectExpr(*nodes.columns, "coalesce(component, node) AS component")
    )
    return skew_join(
        members, aggregate(members, ["component"], *agg_exprs), ["component"]
    ).drop("component")
