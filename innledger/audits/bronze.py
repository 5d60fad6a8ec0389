"""Audits of the bronze layer and its mirror. `bronze` arguments are both feeds combined by `union_feeds`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.functions.keys import company_key
from innledger.functions.payload import content_hash, parse_json_object
from innledger.functions.periods import is_calendar_year
from innledger.functions.sql import literal
from innledger.operators.grouping import aggregate, sum_exprs, union_all
from innledger.plans.bronze import union_feeds, read_payloads
from innledger.plans.filings import parse_filings
from innledger.plans.listings import parse_listings
from innledger.scratch import materialize
from innledger.sources.schemas import FEEDS, HOUSING, TAX
from innledger.sources.warehouse import read_input

# HyperLogLog sketches use 2^14 registers, for a standard error of 0.8%.
SKETCH_PRECISION = 14

_PERIOD_WINDOW = "OVER (PARTITION BY source ORDER BY period)"


def audit_loads(bronze: DataFrame) -> DataFrame:
    """Count rows and duplicate hashes per period, reporting missing periods between loads as empty."""
    hash_counts = aggregate(
        bronze, ["record_hash", "source", "period"], "count(*) AS copies"
    )
    load_counts = aggregate(
        hash_counts,
        ["source", "period"],
        "sum(copies) AS row_cnt",
        "count(*) AS hash_cnt",
    )
    unit = f"CASE source {' '.join(f'WHEN {literal(feed.name)} THEN {literal(feed.unit)}' for feed in FEEDS)} END"
    missing_periods = f"""filter(
        sequence(trunc(loaded, 'month'), coalesce(next_loaded, loaded), INTERVAL 1 MONTH),
        day -> day > loaded AND day < next_loaded AND day = trunc(day, {unit}))"""
    return (
        load_counts.selectExpr(
            "* EXCEPT (period)",
            "period AS loaded",
            f"lead(period) {_PERIOD_WINDOW} AS next_loaded",
        )
        .selectExpr("*", f"explode(array_prepend({missing_periods}, loaded)) AS period")
        .selectExpr(
            "source",
            "period",
            *(f"if(period = loaded, {c}, 0) AS {c}" for c in ("row_cnt", "hash_cnt")),
        )
        .selectExpr(
            "*",
            "row_cnt - hash_cnt AS duplicate_cnt",
            "CASE WHEN row_cnt = 0 THEN 'empty' WHEN row_cnt > hash_cnt THEN 'duplicates' ELSE 'ok' END AS status",
        )
    )


def count_payload_shapes(bronze: DataFrame) -> DataFrame:
    """Count parsable payloads per period, grouped by top-level keys (`keys`) and value types (`kinds`)."""
    # The single-element transform binds the value's type to a variable, so it is evaluated only once.
    kind_expr = """transform(array(schema_of_variant(value)), type -> CASE
        WHEN type = 'STRING' THEN if(string(value) = '', 'missing', 'text')
        WHEN type = 'DOUBLE' THEN if(isnan(double(value)), 'missing', 'number')
        WHEN type = 'BIGINT' OR startswith(type, 'DECIMAL') THEN 'number'
        WHEN type = 'VOID' THEN 'missing' END)[0]"""
    shape_expr = f"""inline(transform(array({parse_json_object("raw_json")}), fields -> struct(
        map_keys(fields) AS keys, transform(map_values(fields), value -> {kind_expr}) AS kinds)))"""
    shapes = bronze.selectExpr("source", "period", shape_expr).where("keys IS NOT NULL")
    return aggregate(shapes, shapes.columns, "count(*) AS payloads_cnt")


def profile_schema_drift(bronze: DataFrame) -> DataFrame:
    """Count the occurrences and value types of each top-level JSON key per period.

    There are few distinct payload shapes, so keys are exploded per shape rather than per payload.
    """
    shapes = materialize(count_payload_shapes(bronze))
    kinds = ("missing", "text", "number")
    # A parsed map retains duplicate keys. Keep the last occurrence, as the staging tables do.
    entries = (
        shapes.selectExpr(
            "*", "size(array_distinct(keys)) < size(keys) AS repeats_keys"
        )
        .selectExpr("*", "posexplode(keys) AS (place, json_key)")
        .where(
            "NOT (repeats_keys AND array_contains(slice(keys, place + 2, size(keys)), json_key))"
        )
    )
    profile = aggregate(
        entries,
        ["source", "period", "json_key"],
        "sum(payloads_cnt) AS rows_cnt",
        *(
            f"sum(if(kinds[place] = '{kind}', payloads_cnt, 0)) AS {kind}_cnt"
            for kind in kinds
        ),
    )
    load_counts = aggregate(shapes, ["source", "period"], *sum_exprs("payloads_cnt"))
    load_counts = load_counts.selectExpr(
        "*", f"lag(period) {_PERIOD_WINDOW} AS previous_period"
    )
    last_seen = "lag(period) OVER (PARTITION BY source, json_key ORDER BY period)"
    # Safe to broadcast: there is one row per load, so the size is bounded by the number of calendar days.
    return profile.join(F.broadcast(load_counts), ["source", "period"]).selectExpr(
        "source",
        "period",
        "json_key",
        "rows_cnt",
        "payloads_cnt - rows_cnt AS absent_cnt",
        *(f"{kind}_cnt" for kind in kinds),
        f"{last_seen} IS DISTINCT FROM previous_period AS is_new",
    )


def union_with_company_codes(housing_raw: DataFrame, tax_raw: DataFrame) -> DataFrame:
    """Union both bronze feeds, adding `parsable`, the company `code` and, for tax rows, the `year`."""
    common_columns = ("record_hash", "raw_json", "ingested_at", "parsable")
    housing = parse_listings(
        housing_raw, HOUSING.period, *common_columns, "property_bk", keep_anonymous=True
    )
    tax = parse_filings(tax_raw, TAX.period, *common_columns, "registry_code", "year")
    dfs_by_feed = {
        HOUSING: housing.withColumnRenamed("property_bk", "code"),
        TAX: tax.withColumnRenamed("registry_code", "code"),
    }
    return union_feeds(dfs_by_feed.get)


def find_invalid_rows(parsed_bronze: DataFrame) -> DataFrame:
    """Return rows with no valid company code or calendar year, labelled with the first matching reason.

    Expects the output of `union_with_company_codes`.
    """
    reason = f"""CASE
        WHEN NOT parsable THEN 'unparsable'
        WHEN code IS NULL THEN 'no_code'
        WHEN code NOT RLIKE '[0-9]' THEN 'no_digits'
        WHEN source = {literal(TAX.name)} AND {is_calendar_year("year")} IS NOT TRUE THEN 'bad_year' END"""
    flagged = parsed_bronze.selectExpr(
        "source",
        "period",
        "record_hash",
        "raw_json",
        "ingested_at",
        f"{reason} AS reason",
    )
    return flagged.where("reason IS NOT NULL")


def estimate_distinct_counts(parsed_bronze: DataFrame) -> DataFrame:
    """Estimate per-load and cumulative distinct counts of companies and payloads with HyperLogLog sketches."""
    # Sketches ignore empty strings, so add a prefix to make an empty hash count as a value.
    value_exprs = {
        "companies": company_key("code"),
        "payloads": "concat('#', record_hash)",
    }
    sketches = aggregate(
        parsed_bronze,
        ["source", "period"],
        "count(*) AS row_cnt",
        *(
            f"hll_sketch_agg({expr}, {SKETCH_PRECISION}) AS {name}"
            for name, expr in value_exprs.items()
        ),
    )
    return sketches.selectExpr(
        "source",
        "period",
        "row_cnt",
        *(f"hll_sketch_estimate({name}) AS {name}_est" for name in value_exprs),
        *(
            f"hll_sketch_estimate(hll_union_agg({name}) {_PERIOD_WINDOW}) AS {name}_so_far_est"
            for name in value_exprs
        ),
    )


def reconcile_mirror(tax_raw: DataFrame, mirror: DataFrame) -> DataFrame:
    """Report the mirror's coverage of bronze hashes per quarter, with stale, duplicate and corrupt counts.

    Both tables are aggregated to one row per hash and quarter, so each hash's window partition stays small.
    """
    is_corrupt = f"(record_hash = {content_hash('raw_json')}) IS NOT TRUE"
    combined = union_all(
        [
            tax_raw.selectExpr("record_hash", "period_quarter", "true AS in_bronze"),
            mirror.selectExpr(
                "record_hash",
                "period_quarter",
                "false AS in_bronze",
                f"{is_corrupt} AS damaged",
            ),
        ]
    )
    hash_stats = aggregate(
        combined,
        ["record_hash", "period_quarter"],
        "any(in_bronze) AS in_bronze",
        "count_if(NOT in_bronze) AS copies",
        "count_if(damaged) AS damaged",
    ).selectExpr(
        "*",
        "any(in_bronze) OVER (PARTITION BY record_hash) AS anywhere_in_bronze",
        "any(copies > 0) OVER (PARTITION BY record_hash) AS anywhere_in_mirror",
    )
    return aggregate(
        hash_stats,
        ["period_quarter"],
        "count_if(in_bronze) AS bronze_cnt",
        "count_if(in_bronze AND copies > 0) AS mirrored_cnt",
        "count_if(in_bronze AND copies = 0 AND anywhere_in_mirror) AS elsewhere_cnt",
        "count_if(in_bronze AND NOT anywhere_in_mirror) AS missing_cnt",
        "count_if(record_hash IS NOT NULL AND NOT anywhere_in_bronze) AS stale_cnt",
        "sum(if(record_hash IS NULL, 0, greatest(copies - 1, 0))) AS duplicate_cnt",
        "sum(damaged) AS damaged_cnt",
    )


def bronze_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check bronze for missing periods and for duplicate content hashes within a period."""
    return audit_loads(
        union_feeds(lambda feed: read_input(spark, data_dir, feed.table))
    )


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new keys, spelling variants and type changes, which silver would silently read as missing."""
    return profile_schema_drift(read_payloads(spark, data_dir))


def bronze_unusable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bronze rows that cannot be mapped to a company and quarter, for reporting to the publisher."""
    read = partial(read_input, spark, data_dir)
    return find_invalid_rows(
        union_with_company_codes(read("housing_raw"), read("tax_raw"))
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-load and cumulative distinct counts of companies and payloads in a single pass."""
    read = partial(read_input, spark, data_dir)
    return estimate_distinct_counts(
        union_with_company_codes(read("housing_raw"), read("tax_raw"))
    )


def mirror_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far the mirror lags behind bronze and check the integrity of its rows."""
    read = partial(read_input, spark, data_dir)
    return reconcile_mirror(read("tax_raw"), read("tax_mirror"))
