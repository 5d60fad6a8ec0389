"""Document keys and helpers for joining operator results back to their input rows.

A document is keyed by `id` (its doc_id) and `variant` (a hash of its text). Duplicate rows therefore share
a key and get the same results, while different texts with the same doc_id are handled separately. A row with
a null doc_id gets a text-derived id near the BIGINT maximum, so it sorts after other documents.
"""

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innledger.llm.arrays import to_binary_array, merge_spans, sizes_to_offsets

KEY_COLUMNS = ["id", "variant"]
SPANS_TYPE = "ARRAY<STRUCT<begin: INT, end: INT>>"

TEXT_BYTES_EXPR = "CAST(coalesce(CAST(text AS STRING), '') AS BINARY)"
ID_EXPR = f"coalesce(CAST(doc_id AS BIGINT), {2**63 - 1} - shiftrightunsigned(xxhash64({TEXT_BYTES_EXPR}), 24))"
VARIANT_EXPR = f"hash({TEXT_BYTES_EXPR})"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set a small Arrow batch size on the session of `df`, unless one is already configured.

    A task holds several off-heap copies of each batch, so Spark's default of 64 MB is costly.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, _BATCH_BYTES))
    return df


def keyed(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select `id`, `variant`, `text` as non-null bytes, and any `extra_exprs`."""
    return limit_arrow_batch_size(docs).selectExpr(
        f"{ID_EXPR} AS id",
        f"{VARIANT_EXPR} AS variant",
        f"{TEXT_BYTES_EXPR} AS text",
        *extra_exprs,
    )


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"c{uuid.uuid4().hex}"


def with_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `findings` and add the columns from `build_columns`, replacing columns with the same names.

    `findings` must have at most one row per document; `build_columns` receives it as a struct, null if unmatched.
    """
    struct_col = temp_column_name()
    finding_structs = findings.select(F.struct("*").alias(struct_col))
    joined = docs.join(
        finding_structs,
        F.expr(
            f"{ID_EXPR} = {struct_col}.id AND {VARIANT_EXPR} = {struct_col}.variant"
        ),
        "left",
    )
    return joined.withColumns(build_columns(F.col(struct_col))).drop(struct_col)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the rows whose document key appears in `excluded`, using an anti join."""
    struct_col = temp_column_name()
    excluded_keys = excluded.select(F.struct(*KEY_COLUMNS).alias(struct_col))
    return docs.join(
        excluded_keys,
        F.expr(
            f"{ID_EXPR} = {struct_col}.id AND {VARIANT_EXPR} = {struct_col}.variant"
        ),
        "left_anti",
    )


def fields(struct: Column, *names: str) -> dict[str, Column]:
    """Return the given struct fields as columns, keyed by field name."""
    return {name: struct[name] for name in names}


def collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's distinct (`begin`, `end`) pairs into a `spans` array, bounded in size by its length."""
    return spans.groupBy(KEY_COLUMNS).agg(
        F.collect_set(F.struct("begin", "end")).alias("spans")
    )


def merge_span_column(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the spans in a `SPANS_TYPE` column and return the row index, begin and end of each merged span."""
    flat_spans = spans.flatten()
    row_indices = np.repeat(
        np.arange(len(spans)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    return merge_spans(
        row_indices,
        flat_spans.field("begin").to_numpy(),
        flat_spans.field("end").to_numpy(),
    )


def build_span_column(
    num_rows: int, row_indices: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Build a `SPANS_TYPE` column from flat arrays, as returned by `merge_span_column`."""
    offsets = sizes_to_offsets(np.bincount(row_indices, minlength=num_rows)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([begins, ends], ["begin", "end"])
    )


def remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint byte ranges from a buffer of concatenated texts and return the resulting texts."""
    boundaries = np.concatenate(
        [[0], np.column_stack([begins, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_before = sizes_to_offsets(ends - begins)[np.searchsorted(begins, offsets)]
    return to_binary_array(data[keep_mask], np.diff(offsets - removed_before))
