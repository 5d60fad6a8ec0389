"""Read accommodation register downloads: workbooks, or CSV files encoded as UTF-8 or Latin-1."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.functions.numbers import number
from innledger.functions.payload import content_hash
from innledger.functions.sql import is_in, literal, string_array
from innledger.operators.unpacking import unpack
from innledger.parallelism import spread
from innledger.sources.decoders import register_file_chunks, register_file_layout
from innledger.sources.records import CHUNK_FIELDS, cell, build_json_records
from innledger.sources.vocabulary import (
    CAPACITY_KEYS,
    CODE_HEADERS,
    CODE_KEY,
    HOUSING_TEXT_KEYS,
)
from innledger.sources.warehouse import read_input

_FILE_FIELDS = f"file_format STRING, encoding STRING, raw_header ARRAY<STRING>, records_cnt BIGINT, {CHUNK_FIELDS}"
_BEDS_KEY = CAPACITY_KEYS["beds_total"]


def read_download_folder(spark: SparkSession, path: str, run_at: datetime) -> DataFrame:
    """Read the files in a folder as a single delivery with the `housing_files` schema."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr(
            "xxhash64(path) AS file_id",
            f"{literal(run_at)} AS run_at",
            "path AS source_url",
            "content",
        )
    )


def detect_file_formats(files_df: DataFrame) -> DataFrame:
    """Detect each file's format and encoding from its content, and count columns and records if it is readable."""
    return _decode_files(
        files_df.select("file_id", "content"), register_file_layout
    ).selectExpr(
        "file_id",
        "file_format",
        "encoding",
        "header IS NOT NULL AS readable",
        "array_size(header) AS columns_cnt",
        "records_cnt",
    )


def build_header_mapping(files_df: DataFrame) -> DataFrame:
    """Map each raw header in the readable files to the normalized name used in records."""
    return (
        _decode_files(files_df.select("file_id", "content"), register_file_layout)
        .selectExpr(
            "file_id", "posexplode(arrays_zip(raw_header, header)) AS (place, pair)"
        )
        .selectExpr(
            "file_id",
            "place + 1 AS column_no",
            "pair.*",
            "pair.header <> pair.raw_header AS changed",
        )
    )


def decode_file_records(files_df: DataFrame) -> DataFrame:
    """Decode the readable files into cleaned records; `clamped_cnt` counts the capacities clamped to 0."""
    capacity_exprs = ", ".join(map(cell, CAPACITY_KEYS.values()))
    present_cnt = f"size(array_intersect(map_keys(places), {string_array(CAPACITY_KEYS.values())}))"
    valid_cnt = f"size(filter(array({capacity_exprs}), text -> {number('text')} >= 0))"
    chunks_df = _decode_files(
        files_df.select("file_id", "content"), register_file_chunks
    ).where("records IS NOT NULL")
    return _build_records(chunks_df, ["file_id"]).selectExpr(
        "file_id",
        "record_no",
        "raw_json",
        f"{content_hash('raw_json')} AS record_hash",
        f"{cell(CODE_KEY)} AS registry_code",
        f"{cell(HOUSING_TEXT_KEYS['name'])} AS name",
        f"{cell(HOUSING_TEXT_KEYS['amenities'])} AS features",
        f"if(map_contains_key(places, {literal(_BEDS_KEY)}), {_capacity_expr(cell(_BEDS_KEY))}, NULL) AS beds",
        f"{present_cnt} - {valid_cnt} AS clamped_cnt",
    )


def build_register_deliveries(files_df: DataFrame) -> DataFrame:
    """Decode files in a single pass into delivery rows for a load: one per file and one per record."""
    chunks_df = _decode_files(files_df, register_file_chunks).selectExpr(
        "*", "header IS NULL AS unreadable"
    )
    return _build_records(
        chunks_df, ["file_id", "run_at", "source_url", "unreadable"]
    ).selectExpr(
        "run_at",
        "source_url",
        "raw_json",
        "bigint(record_no IS NOT NULL) AS rows_read",
        "bigint(record_no IS NULL) AS inputs_cnt",
        "bigint(unreadable) AS bad_inputs_cnt",
    )


def housing_file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the format and readability of pending register files, to catch bad files before a load."""
    return detect_file_formats(read_input(spark, data_dir, "housing_files"))


def housing_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header drift in pending register files as a mapping from raw to normalized names."""
    return build_header_mapping(read_input(spark, data_dir, "housing_files"))


def housing_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the records a load would store from pending register files, including JSON payload and hash."""
    return decode_file_records(read_input(spark, data_dir, "housing_files"))


def _decode_files(files_df: DataFrame, decoder: Callable) -> DataFrame:
    """Decode files and normalize the registry code header to its canonical spelling."""
    header_expr = f"transform(header, name -> if({is_in('lower(name)', CODE_HEADERS)}, {literal(CODE_KEY)}, name))"
    return unpack(spread(files_df), "content", decoder, _FILE_FIELDS).withColumn(
        "header", F.expr(header_expr)
    )


def _build_records(chunks_df: DataFrame, context_columns: Sequence[str]) -> DataFrame:
    return build_json_records(
        chunks_df, context_columns, CAPACITY_KEYS.values(), _capacity_expr
    )


def _capacity_expr(text: str) -> str:
    """Return SQL that parses a capacity, clamping missing, negative or non-numeric values to 0."""
    return f"greatest(0D, {number(text)})"
