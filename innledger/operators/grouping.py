"""Aggregation helpers. All use partial aggregation, so a hot key shuffles only one row per task."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by `keys` and compute `agg_exprs`; both are SQL expressions and may include aliases."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def sum_exprs(*columns: str) -> list[str]:
    """Build a sum expression for each column, aliased to the column name."""
    return [f"sum({column}) AS {column}" for column in columns]


def last_non_null(column: str, order_by: Sequence[str]) -> str:
    """Build an aggregate expression for the last non-null value by `order_by`, taking the greatest on ties."""
    return f"(max(struct({', '.join(order_by)}, {column})) FILTER (WHERE {column} IS NOT NULL)).{column}"


def newest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order_by` values (nulls sort lowest).

    The remaining columns break ties, so the result is deterministic. Also supports streaming DataFrames.
    """
    sort_cols = [
        *order_by,
        *(column for column in df.columns if column not in (*keys, *order_by)),
    ]
    latest = aggregate(df, keys, f"max(struct({', '.join(sort_cols)})) AS winner")
    return latest.selectExpr(
        *(name if name in keys else f"winner.{name}" for name in df.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
