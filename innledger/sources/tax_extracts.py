"""Resolve download links on tax office pages and read the linked CSV extracts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.numbers import number, to_exact_int
from innledger.functions.sql import is_in, literal
from innledger.operators.grouping import aggregate, union_all
from innledger.operators.joins import salted_join, skew_join
from innledger.operators.unpacking import unpack
from innledger.parallelism import spread
from innledger.scratch import materialize_to_parquet
from innledger.sources.csv_files import read_csv_chunks
from innledger.sources.decoders import extract_chunks, page_links
from innledger.sources.records import CHUNK_FIELDS, cell, build_json_records
from innledger.sources.vocabulary import (
    COMPANY_TYPE_KEY,
    DATA_DATE_KEY,
    EXTRACT_TITLES,
    MEASURE_KEYS,
    QUARTER_NUMERALS,
    TAX_TEXT_KEYS,
    YEAR_KEY,
)
from innledger.sources.warehouse import read_input

LOAD_MODES = (*EXTRACT_TITLES, "both")

_NUMERIC_KEYS = (YEAR_KEY, *MEASURE_KEYS.values())
_ALL_KEYS = (DATA_DATE_KEY, COMPANY_TYPE_KEY, *TAX_TEXT_KEYS.values(), *_NUMERIC_KEYS)


def resolve_extract_links(pages_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return one row per page and extract, with the `href` of the first link matching the extract's title.

    `needed` flags extracts required by the page's load mode; `file_found` flags those that were fetched.
    """
    title_entries = ", ".join(
        f"{literal(name)}, {literal(title)}" for name, title in EXTRACT_TITLES.items()
    )
    page_columns = [column for column in pages_df.columns if column != "html"]
    links_df = (
        unpack(
            spread(pages_df),
            "html",
            page_links,
            "links ARRAY<STRUCT<title: STRING, href: STRING>>",
        )
        .selectExpr("*", f"explode(map({title_entries})) AS (extract_name, sought)")
        .selectExpr(
            *page_columns,
            "extract_name",
            "get(filter(links, link -> link.title = sought), 0).href AS href",
            f"which = extract_name OR NOT {is_in('which', EXTRACT_TITLES)} AS needed",
        )
    )
    fetched_df = files_df.selectExpr("file_url AS href", "true AS fetched")
    return skew_join(links_df, fetched_df, ["href"], "left").selectExpr(
        *links_df.columns, "fetched IS NOT NULL AS file_found"
    )


def read_extract_records(pages_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Read the extracts required by each page, mapping cells to keys by header. Duplicates are kept."""
    links_df = resolve_extract_links(
        pages_df.select("page_id", "which", "html"), files_df
    )
    required_df = materialize_to_parquet(
        links_df.where("needed AND file_found").select(
            "page_id", "extract_name", "href"
        )
    )
    records_df = _build_records(
        salted_join(
            required_df, _decode_linked_extracts(required_df, files_df), ["href"]
        ),
        ["page_id", "extract_name"],
    )
    turnover_exprs = ", ".join(
        cell(MEASURE_KEYS["turnover_eur", quarter]) for quarter in QUARTER_NUMERALS
    )
    return records_df.selectExpr(
        "*", f"{number(cell(YEAR_KEY))} AS year_number"
    ).selectExpr(
        "page_id",
        "extract_name",
        "raw_json",
        f"{cell(TAX_TEXT_KEYS['registry_code'])} AS registry_code",
        f"{cell(TAX_TEXT_KEYS['company_name'])} AS name",
        f"{cell(COMPANY_TYPE_KEY)} AS company_type",
        f"{to_exact_int('year_number')} AS year",
        f"aggregate(array({turnover_exprs}), 0D, (total, text) -> total + coalesce({number('text')}, 0)) AS turnover_eur",
    )


def build_tax_deliveries(pages_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Build delivery rows for a load from the linked extracts: one per page and one per record.

    An extract linked from multiple pages in a run is read once but counted once per page.
    """
    links_df = materialize_to_parquet(
        resolve_extract_links(pages_df, files_df).where("needed")
    )
    missing_file_expr = "bigint(any(NOT file_found))"
    inputs_df = aggregate(
        links_df,
        ["run_at", "page_id"],
        "1L AS inputs_cnt",
        f"{missing_file_expr} AS bad_inputs_cnt",
    )
    origin_expr = "min(struct(page_url AS source_url, which))"
    required_df = aggregate(
        links_df,
        ["run_at", "href"],
        f"{origin_expr} AS origin",
        "count(*) AS rows_read",
    )
    records_df = _build_records(
        skew_join(_decode_linked_extracts(links_df, files_df), required_df, ["href"]),
        required_df.columns,
    )
    return union_all(
        [
            records_df.selectExpr("run_at", "origin.*", "raw_json", "rows_read"),
            inputs_df.drop("page_id"),
        ]
    )


def read_file_deliveries(
    spark: SparkSession,
    paths: Sequence[str],
    run_at: datetime,
    load_mode: str,
    source_urls_df: DataFrame | None = None,
) -> DataFrame:
    """Read extracts stored as plain CSV files into delivery rows for a single run.

    `source_url` defaults to the file's URI, unless `source_urls_df` overrides it for that `path`.
    """
    chunks_df = read_csv_chunks(spark, paths)
    if source_urls_df is not None:
        chunks_df = skew_join(chunks_df, source_urls_df, ["path"], "left")
    chunks_with_url_df = chunks_df.selectExpr(
        f"{'path' if source_urls_df is None else 'coalesce(source_url, path)'} AS source_url",
        "header",
        "first_record",
        "records",
    )
    return _build_records(chunks_with_url_df, ["source_url"]).selectExpr(
        f"{literal(run_at)} AS run_at",
        "source_url",
        f"{literal(load_mode)} AS which",
        "raw_json",
        "bigint(record IS NOT NULL) AS rows_read",
        "0L AS inputs_cnt",
        "0L AS bad_inputs_cnt",
    )


def tax_link_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report both extract links for every fetched page, and whether each file is required and available."""
    pages_df = read_input(spark, data_dir, "tax_pages").select(
        "page_id", "which", "html"
    )
    links_df = resolve_extract_links(pages_df, read_input(spark, data_dir, "tax_files"))
    return links_df.select("page_id", "extract_name", "href", "file_found", "needed")


def tax_extract_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and historical records linked from the fetched pages, unioned by column name."""
    return read_extract_records(
        read_input(spark, data_dir, "tax_pages"),
        read_input(spark, data_dir, "tax_files"),
    )


def _decode_linked_extracts(links_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Decode each linked extract once."""
    extracts_df = files_df.selectExpr("file_url AS href", "binary(csv_text) AS content")
    linked_extracts_df = spread(extracts_df).join(
        links_df.select("href").distinct(), "href", "left_semi"
    )
    return unpack(linked_extracts_df, "content", extract_chunks, CHUNK_FIELDS)


def _build_records(chunks_df: DataFrame, context_columns: Sequence[str]) -> DataFrame:
    return build_json_records(
        chunks_df, context_columns, _NUMERIC_KEYS, number, required_keys=_ALL_KEYS
    )
