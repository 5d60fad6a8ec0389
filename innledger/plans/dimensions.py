"""The star schema's five dimension tables and its bridge table."""

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.keys import accommodation_key, surrogate_key
from innledger.functions.periods import (
    FIRST_YEAR,
    LAST_YEAR,
    quarter_key_from_index,
    quarter_start,
    utc_midnight,
)
from innledger.functions.text import extract_digits, label, place
from innledger.operators.grouping import aggregate
from innledger.operators.joins import salted_join, skew_join
from innledger.plans.snapshots import COMPANY_SNAPSHOT

# Open-ended versions get the sentinel end date 9999-12-31; any version ending in 9999 is current.
_EFFECTIVE_TO = "coalesce(valid_to, TIMESTAMP '9999-12-31 23:59:59Z')"
_VALIDITY_EXPRS = (
    "valid_from AS effective_from",
    f"{_EFFECTIVE_TO} AS effective_to",
    f"int({_EFFECTIVE_TO} >= TIMESTAMP '9999-01-01 00:00:00Z') AS is_current",
)


def company_dimension(history: DataFrame) -> DataFrame:
    """Build `dim_company` with one row per version; all versions of a company share its `company_sk`."""
    company_id = extract_digits("registry_code")
    return history.where("registry_code IS NOT NULL").selectExpr(
        f"{surrogate_key(company_id)} AS company_sk",
        f"{company_id} AS company_id",
        *COMPANY_SNAPSHOT.tracked,
        *_VALIDITY_EXPRS,
    )


def accommodation_dimension(history: DataFrame) -> DataFrame:
    """Build `dim_accommodation` with one row per version; names that differ only in case share a key."""
    return history.where("property_bk IS NOT NULL").selectExpr(
        f"{surrogate_key(accommodation_key())} AS accommodation_sk",
        f"{accommodation_key()} AS accommodation_bk",
        "lower(property_bk) AS property_bk_norm",
        f"{label('type')} AS type",
        f"{label('category')} AS category",
        "coalesce(stars, 0) AS stars",
        *_VALIDITY_EXPRS,
    )


def feature_dimension(features: DataFrame) -> DataFrame:
    """Build `dim_feature` from staged features, ignoring case."""
    names_df = features.selectExpr("lower(feature_name) AS name").distinct()
    return names_df.selectExpr(f"{surrogate_key('name')} AS feature_sk", "name")


def geography_dimension(listed: DataFrame) -> DataFrame:
    """Build `dim_geography` from distinct (region, island) pairs, using '' for missing values."""
    locations_df = listed.selectExpr(
        f"{place('region')} AS region", f"{place('island')} AS island"
    ).distinct()
    return locations_df.selectExpr(
        f"{surrogate_key('region', 'island')} AS geo_sk", "region", "island"
    )


def calendar_dimension(spark: SparkSession) -> DataFrame:
    """Build `dim_calendar_quarter` with one row per quarter in the warehouse's year range."""
    first_day = quarter_start("int(id DIV 4)", "int(id % 4 + 1)")
    return spark.range(FIRST_YEAR * 4, (LAST_YEAR + 1) * 4, numPartitions=1).selectExpr(
        f"{quarter_key_from_index('id')} AS quarter_sk",
        f"{utc_midnight(first_day)} AS quarter_start",
    )


def get_current_owners(dim_accommodation: DataFrame) -> DataFrame:
    """Collect each current accommodation's owner `codes`: usually one, but a key with multiple '|' can have several."""
    current_df = dim_accommodation.where("is_current = 1")
    codes_expr = "sort_array(collect_set(property_bk_norm)) AS codes"
    return aggregate(current_df, ["accommodation_sk", "accommodation_bk"], codes_expr)


def join_owner_features(owners_df: DataFrame, features: DataFrame) -> DataFrame:
    """Join `get_current_owners` output to staged features on any code, returning distinct (`codes`, `feature`) pairs."""
    exploded_codes_df = (
        owners_df.select("codes")
        .distinct()
        .selectExpr("codes", "explode(codes) AS code")
    )
    code_features_df = features.selectExpr(
        "lower(property_bk) AS code", "lower(feature_name) AS feature"
    )
    return (
        skew_join(code_features_df, exploded_codes_df, ["code"])
        .select("codes", "feature")
        .distinct()
    )


def feature_bridge(dim_accommodation: DataFrame, features: DataFrame) -> DataFrame:
    """Build `bridge_accommodation_feature`, linking each current accommodation to all of its company's features.

    Both sides are deduplicated before the join, so the output needs no further shuffle. The join is
    salted for large companies, since each of their accommodations fans out to all of their features.
    """
    owners_df = get_current_owners(dim_accommodation)
    owner_features_df = join_owner_features(owners_df, features).selectExpr(
        "*", f"{surrogate_key('feature')} AS feature_sk"
    )
    bridge_df = salted_join(owners_df, owner_features_df, ["codes"])
    return bridge_df.select(
        "accommodation_sk", "feature_sk", "accommodation_bk", "feature"
    )
