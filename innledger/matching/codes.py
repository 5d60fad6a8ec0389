"""Match listings that have no usable registry code to a company."""

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.keys import company_key
from innledger.functions.sql import literal
from innledger.functions.text import extract_digits
from innledger.operators.grouping import aggregate, newest, union_all
from innledger.operators.joins import skew_join
from innledger.plans.filings import read_filings
from innledger.plans.latest import LISTING_ORDER
from innledger.plans.listings import read_listings
from innledger.scratch import materialize

# Match attribute -> SQL expression that normalises it.
_MATCH_ATTRIBUTES = {
    f"company_{field}": f"lower(trim(company_{field}))"
    for field in ("name", "email", "website", "address")
}
_MATCH_ATTRIBUTES["company_phone"] = extract_digits("company_phone")


def recover_missing_codes(listings: DataFrame, filings: DataFrame) -> DataFrame:
    """Match listings without a code to the company with the most uniquely matching attributes; ties are ambiguous."""
    company_attrs = union_all(
        [
            _unpivot_match_attributes(
                listings, "registry_code AS company_id", *_MATCH_ATTRIBUTES
            ),
            _unpivot_match_attributes(
                filings, f"{company_key('registry_code')} AS company_id", "company_name"
            ),
        ]
    )
    lookup = aggregate(
        company_attrs,
        ["kind", "clue"],
        "min(company_id) AS company_id",
        "max(company_id) AS last_id",
    )
    missing_codes = newest(listings.where("registry_code IS NULL"), LISTING_ORDER, [])
    listing_attrs = _unpivot_match_attributes(
        missing_codes,
        f"struct({', '.join(LISTING_ORDER)}) AS row_key",
        *_MATCH_ATTRIBUTES,
    )
    votes = skew_join(
        listing_attrs, lookup.where("company_id = last_id"), ["kind", "clue"]
    )
    vote_counts = aggregate(votes, ["row_key", "company_id"], "int(count(*)) AS votes")
    ranked = aggregate(
        vote_counts,
        ["row_key"],
        "sort_array(collect_list(struct(votes, company_id)), false) AS ranking",
    )
    joined = skew_join(
        missing_codes,
        ranked.select("row_key.*", "ranking"),
        LISTING_ORDER,
        "left",
        match_nulls=True,
    )
    return joined.selectExpr(
        *("period_date", "record_hash", "ingested_at", "name", "beds_total"),
        "coalesce(array_size(ranking), 0) AS candidates_cnt",
        "coalesce(ranking[0].votes, 0) AS votes_cnt",
        """CASE WHEN votes_cnt = 0 THEN 'unmatched'
            WHEN get(ranking, 1).votes = votes_cnt THEN 'ambiguous' ELSE 'matched' END AS status""",
        "if(status = 'matched', ranking[0].company_id, NULL) AS company_id",
    )


def listing_code_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a company for listings without a code, by name and contact details, so their beds can be attributed."""
    listings = read_listings(
        spark,
        data_dir,
        *LISTING_ORDER,
        "registry_code",
        "name",
        "beds_total",
        *_MATCH_ATTRIBUTES,
    )
    return recover_missing_codes(
        materialize(listings),
        read_filings(spark, data_dir, "registry_code", "company_name"),
    )


def _unpivot_match_attributes(
    df: DataFrame, key_expr: str, *attributes: str
) -> DataFrame:
    stack_args = ", ".join(
        f"{literal(attribute)}, {_MATCH_ATTRIBUTES[attribute]}"
        for attribute in attributes
    )
    return df.selectExpr(
        key_expr, f"stack({len(attributes)}, {stack_args}) AS (kind, clue)"
    ).where("clue <> ''")
