"""Parallel reader for plain CSV files of any size, each with its own header.

Spark's CSV reader uses one task per multiline file and applies a single header to all files. This module
reads files as text lines, which are splittable. For each block of lines, a regex determines whether it
ends inside a quoted field, for both possible starting states (inside or outside quotes). Propagating that
state through a file identifies the blocks that start a record; the rest are appended to the preceding block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from innledger.operators.grouping import aggregate
from innledger.operators.joins import skew_join
from innledger.operators.unpacking import unpack
from innledger.parallelism import spread, get_partition_count
from innledger.scratch import materialize_to_parquet
from innledger.sources.decoders import csv_records

# Matches complete records only: every field that starts with a quote also has a closing quote.
_CLOSED_QUOTES_PATTERN = r"""r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+[,\n])*+\z'"""


def read_csv_chunks(
    spark: SparkSession, paths: Sequence[str], piece_lines: int = 1000
) -> DataFrame:
    """Read UTF-8 CSV files or directories as chunks of records, each with its file's `path` and `header`.

    Supports LF and CRLF line endings. Blank lines and fields beyond the header width are dropped.
    """
    raw_lines_df = spark.read.text(
        list(paths), lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        r"value || '\n' AS text",
    )
    # Coalesce to avoid many tiny tasks: Spark's file open cost counts even the smallest file as megabytes.
    lines_df = raw_lines_df.coalesce(get_partition_count(spark)).selectExpr(
        "*", "monotonically_increasing_id() AS line_no"
    )
    position_expr = f"struct(split, line_no DIV {piece_lines} AS piece) AS place"
    blocks_df = materialize_to_parquet(
        aggregate(lines_df, ["path", position_expr], _concat_text_expr("line_no"))
    )
    merged_df = aggregate(
        blocks_df.join(_find_record_starts(blocks_df), ["path", "place"]),
        ["path", "start"],
        _concat_text_expr("place"),
    )
    content_df = materialize_to_parquet(
        merged_df.selectExpr("path", "start", "binary(text) AS content")
    )
    chunks_df = materialize_to_parquet(
        unpack(
            spread(content_df), "content", csv_records, "records ARRAY<ARRAY<STRING>>"
        )
    )
    headers_df = aggregate(
        chunks_df, ["path"], "min(struct(start, records[0] AS header)) AS first"
    )
    data_records_expr = "slice(records, 1 + int(start = first.start), size(records))"
    return skew_join(chunks_df, headers_df, ["path"]).selectExpr(
        "path",
        "first.header",
        "int(start.piece % 1000000) AS first_record",
        f"transform({data_records_expr}, cells -> slice(cells, 1, size(first.header))) AS records",
    )


def _concat_text_expr(order_by: str) -> str:
    return f"array_join(sort_array(collect_list(struct({order_by}, text))).text, '') AS text"


def _find_record_starts(blocks_df: DataFrame) -> DataFrame:
    """Map each block to the position of the nearest block at or before it that starts outside quotes.

    A block whose end state is independent of its start state resets the quote state. Any other block preserves
    or toggles it, so the state after a block is the parity of the `opens` flags since the last reset.
    The window functions process only a few flags per block, not its text.
    """
    running_window = "OVER (PARTITION BY path ORDER BY place ROWS UNBOUNDED PRECEDING)"
    quote_flags_df = blocks_df.selectExpr(
        "path",
        "place",
        f"text NOT RLIKE {_CLOSED_QUOTES_PATTERN} AS opens",
        f"""'"' || text NOT RLIKE {_CLOSED_QUOTES_PATTERN} AS stays_open""",
    )
    opening_counts_df = quote_flags_df.selectExpr(
        "*", f"count_if(opens) {running_window} AS openings"
    )
    openings_before_reset = f"coalesce(max(if(opens = stays_open, openings - int(opens), NULL)) {running_window}, 0)"
    return (
        opening_counts_df.selectExpr(
            "path",
            "place",
            f"(openings - {openings_before_reset}) % 2 = 1 AS ends_open",
        )
        .selectExpr(
            "*",
            "lag(ends_open, 1, false) OVER (PARTITION BY path ORDER BY place) AS begins_open",
        )
        .selectExpr(
            "path",
            "place",
            f"max(if(begins_open, NULL, place)) {running_window} AS start",
        )
    )
