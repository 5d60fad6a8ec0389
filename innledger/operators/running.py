"""Running aggregates and ranks over ordered groups too large for one task."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from innledger.operators.grouping import aggregate
from innledger.operators.joins import skew_join

_WINDOW_FRAMES = {
    "before": "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    "after": "DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
}
_MERGE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "max": "greatest({}, {})",
    "min": "least({}, {})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over a group's preceding or following rows, excluding the current row."""

    function: Literal["sum", "max", "min"]
    value: str
    side: Literal["before", "after"] = "before"

    def over(self, value: str, partition_by: Sequence[str], order_by: str) -> str:
        """Build the SQL window expression that applies this aggregate to `value`."""
        window = f"PARTITION BY {', '.join(partition_by)} ORDER BY {order_by} {_WINDOW_FRAMES[self.side]}"
        return f"{self.function}({value}) OVER ({window})"


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block_expr: str,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group of `keys`. The `order_by` column must be unique within each group.

    A plain window sorts an entire group in one task. Instead, `block_expr`, which must be non-decreasing
    in `order_by`, splits each group into blocks. One window runs within each block, another over the
    block totals, and the results are combined.
    """
    block_keys = [*keys, "block"]
    with_blocks = df.selectExpr("*", f"{block_expr} AS block")
    totals = aggregate(
        with_blocks,
        block_keys,
        *(f"{agg.function}({agg.value}) AS {name}" for name, agg in aggs.items()),
    )
    across_blocks = totals.selectExpr(
        *block_keys,
        *(
            f"{agg.over(name, keys, 'block')} AS {name}_outside"
            for name, agg in aggs.items()
        ),
    )
    within_block = with_blocks.selectExpr(
        "*",
        *(
            f"{agg.over(agg.value, block_keys, order_by)} AS {name}_inside"
            for name, agg in aggs.items()
        ),
    )
    merge_exprs = [
        f"{_MERGE_TEMPLATES[agg.function].format(f'{name}_inside', f'{name}_outside')} AS {name}"
        for name, agg in aggs.items()
    ]
    return skew_join(
        within_block, across_blocks, block_keys, match_nulls=True
    ).selectExpr(*df.columns, *merge_exprs)


def compute_average_ranks(
    df: DataFrame, keys: Sequence[str], column: str, block_expr: str
) -> DataFrame:
    """Rank the distinct values of `column` within each group, assigning tied rows their average rank.

    Returns the keys, the value and `<column>_rank`. See `with_running_aggregates` for `block_expr`.
    """
    value_counts = aggregate(df, [*keys, column], "count(*) AS tied")
    cumulative = with_running_aggregates(
        value_counts, keys, column, block_expr, below=RunningAggregate("sum", "tied")
    )
    return cumulative.selectExpr(
        *keys, column, f"below + (tied + 1) / 2 AS {column}_rank"
    )
