"""Streaming tables of each company's latest quarterly tax figures and turnover per bed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from innledger.functions.keys import accommodation_key
from innledger.functions.numbers import safe_divide
from innledger.functions.periods import quarter_key
from innledger.functions.text import extract_digits
from innledger.operators.grouping import aggregate, newest, sum_exprs, union_all
from innledger.plans.filings import (
    IDENTITY_INPUTS,
    filter_company_filings,
    parse_filings,
)
from innledger.plans.latest import (
    COMPANY_QUARTER_VALUES,
    QUARTER_INPUTS,
    explode_filing_quarters,
    get_latest_filings,
)
from innledger.plans.listings import parse_listings
from innledger.sources.keyed import KeyedTable
from innledger.sources.warehouse import Warehouse
from innledger.streaming.runner import read_stream, start_stream

_KEYS = ["company_id", "quarter_sk"]
_KEY_SCHEMA = "company_id STRING, quarter_sk INT"


def company_figures(warehouse: Warehouse) -> KeyedTable:
    """Return the table of latest figures, keyed by company and quarter."""
    schema = (
        f"{_KEY_SCHEMA}, turnover_eur DOUBLE, state_taxes_eur DOUBLE, labour_taxes_eur DOUBLE, employees_cnt INT, "
        "activity STRING, county STRING, period_quarter DATE"
    )
    return KeyedTable(warehouse, "streams/company_figures", schema, _KEYS)


def follow_company_figures(
    warehouse: Warehouse, tax_raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest filing per company and year into `company_figures`, deleting unreported quarters.

    The state store retains the latest filing even if it is empty, so a late-arriving older filing
    cannot restore a deleted quarter.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        company_figures(warehouse).upsert(
            explode_filing_quarters(batch_df, *COMPANY_QUARTER_VALUES),
            delete_if="NOT reported",
        )

    latest_df = get_latest_filings(
        parse_filings(tax_raw, *IDENTITY_INPUTS, *COMPANY_QUARTER_VALUES),
        *COMPANY_QUARTER_VALUES,
    )
    return start_stream(warehouse, "company_figures", latest_df, upsert_batch, every)


def turnover_per_bed(warehouse: Warehouse) -> KeyedTable:
    """Return the turnover-per-bed table, keyed by company and quarter."""
    schema = f"{_KEY_SCHEMA}, accommodations_cnt BIGINT, beds_total BIGINT, turnover_eur DOUBLE, turnover_per_bed DOUBLE"
    return KeyedTable(warehouse, "streams/turnover_per_bed", schema, _KEYS)


def follow_turnover_per_bed(
    warehouse: Warehouse,
    housing_raw: DataFrame,
    tax_raw: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update `turnover_per_bed` from both feeds, regardless of the lag between them.

    A stream-stream join cannot retract superseded rows. Instead, both feeds upsert bed counts and
    turnover into one intermediate table, and totals are recomputed for the company quarters
    affected by each micro-batch.
    """
    schema = f"{_KEY_SCHEMA}, part STRING, beds_total INT, turnover_eur DOUBLE"
    contributions = KeyedTable(
        warehouse, "streams/turnover_parts", schema, [*_KEYS, "part"]
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        contributions.upsert(
            _explode_contributions(batch_df),
            delete_if="beds_total IS NULL AND turnover_eur IS NULL",
        )
        totals_df = aggregate(
            contributions.touched_groups(*_KEYS),
            _KEYS,
            "count(beds_total) AS accommodations_cnt",
            *sum_exprs("beds_total", "turnover_eur"),
            f"{safe_divide('sum(turnover_eur)', 'sum(beds_total)')} AS turnover_per_bed",
        )
        turnover_per_bed(warehouse).upsert(
            totals_df, delete_if="accommodations_cnt = 0 OR turnover_eur IS NULL"
        )

    return start_stream(
        warehouse,
        "turnover_per_bed",
        _get_latest_across_feeds(housing_raw, tax_raw),
        upsert_batch,
        every,
    )


def stream_company_quarter_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tax feed and return each company's latest published quarterly figures."""
    warehouse = Warehouse.scratch(spark)
    follow_company_figures(
        warehouse, read_stream(spark, data_dir, "tax_raw")
    ).awaitTermination()
    return company_figures(warehouse).read()


def stream_turnover_per_bed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the housing and tax feeds and return turnover per bed for each company quarter present in both."""
    warehouse = Warehouse.scratch(spark)
    housing_raw, tax_raw = (
        read_stream(spark, data_dir, name) for name in ("housing_raw", "tax_raw")
    )
    follow_turnover_per_bed(warehouse, housing_raw, tax_raw).awaitTermination()
    return turnover_per_bed(warehouse).read()


def _get_latest_across_feeds(housing_raw: DataFrame, tax_raw: DataFrame) -> DataFrame:
    """Return the latest row per (`subject`, `span`): either (accommodation, quarter) or (company, year)."""
    listings_df = parse_listings(housing_raw, *QUARTER_INPUTS, "beds_total").where(
        "property_bk IS NOT NULL"
    )
    filings_df = filter_company_filings(
        parse_filings(tax_raw, *IDENTITY_INPUTS, "turnover_eur")
    )
    tiebreak_cols = ("ingested_at", "record_hash")
    feed_dfs = [
        listings_df.selectExpr(
            f"{accommodation_key()} AS subject",
            "reporting_quarter_sk AS span",
            "period_date AS period",
            *tiebreak_cols,
            "registry_code AS owner",
            "greatest(beds_total, 0) AS beds_total",
        ),
        filings_df.selectExpr(
            "company_id AS subject",
            "year AS span",
            "period_quarter AS period",
            *tiebreak_cols,
            "turnover_eur",
        ),
    ]
    return newest(union_all(feed_dfs), ["subject", "span"], ["period", *tiebreak_cols])


def _explode_contributions(latest_df: DataFrame) -> DataFrame:
    """Explode filings into four quarterly rows and listings into bed counts; rows without values are tombstones.

    A key with multiple '|' delimiters has an ambiguous registry code, so its owner can change between
    listing versions. Emit a tombstone for every other candidate owner to retract any earlier version.
    """
    owners_expr = f"""array_remove(array_distinct(transform(
        sequence(1, regexp_count(subject, '[|]')), bars -> {extract_digits("substring_index(subject, '|', bars)")})), '')"""
    beds_expr = f"""transform({owners_expr}, candidate -> struct(
        candidate AS company_id, span AS quarter_sk, subject AS part,
        if(candidate = owner, beds_total, NULL) AS beds_total, double(NULL) AS turnover_eur))"""
    turnover_expr = f"""transform(turnover_eur, (amount, place) -> struct(
        subject AS company_id, {quarter_key("span", "place + 1")} AS quarter_sk, '' AS part,
        int(NULL) AS beds_total, amount AS turnover_eur))"""
    return latest_df.selectExpr(
        f"inline(if(turnover_eur IS NULL, {beds_expr}, {turnover_expr}))"
    )
