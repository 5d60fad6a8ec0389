"""Ridge regression on numeric columns and any number of indicator terms, using preconditioned conjugate gradients.

Coefficients, residuals and search directions are stored in a DataFrame with one row per term, and each iteration
takes two joins with the training examples. The preconditioner solves the block of the most frequent terms exactly
and applies diagonal (Jacobi) scaling to the rest. It affects only the number of iterations, not the solution.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.errors import NotConvergedError
from innledger.functions.sql import literal
from innledger.operators.grouping import aggregate
from innledger.operators.joins import skew_join
from innledger.operators.unpacking import register_module_by_value
from innledger.scratch import materialize_to_parquet

register_module_by_value(__name__)

INTERCEPT = "intercept"
_ROWS_PER_BLOCK = 2048


def fit_ridge(
    examples: DataFrame,
    numeric_cols: Sequence[str],
    penalty: float,
    tolerance: float = 1e-3,
    max_steps: int = 200,
    preconditioned_terms: int = 512,
) -> DataFrame:
    """Minimise the mean squared error of `target` plus `penalty` times the sum of squared coefficients.

    The features are `numeric_cols` and one indicator per distinct value in the `terms` array column.
    Features are not scaled, and the intercept is not penalised. Returns `term`, `examples_cnt` and a
    `coefficient` guaranteed to be within `tolerance` of the exact solution, or no rows if `examples` is empty.
    """
    input_cols = ("target", "terms", *numeric_cols)
    indexed = materialize_to_parquet(
        examples.selectExpr("monotonically_increasing_id() AS example", *input_cols)
    )
    num_examples = indexed.count()
    design = _build_design_matrix(indexed, numeric_cols, "example", "target")
    if not num_examples:
        return design.selectExpr("term", "0L AS examples_cnt", "0D AS coefficient")
    state = _init_solver_state(design, num_examples, penalty, preconditioned_terms)
    block = _build_preconditioner_block(design, state, num_examples)
    mean_norm = state.selectExpr("sqrt(sum(mean * mean))").first()[0]
    # With the intercept eliminated, every eigenvalue is at least the penalty, so the residual bounds the error.
    error_bound_factor = 1 + (1 + mean_norm) ** 2 / penalty

    prev_rho = np.inf
    for _ in range(max_steps):
        agg_exprs = (
            "sum(residual) AS own",
            "sum(residual * residual / weight) AS scaled",
            "sum(residual * residual)",
        )
        slot_sums = {
            slot: values
            for slot, *values in aggregate(state, ["slot"], *agg_exprs).collect()
        }
        if (
            error_bound_factor
            * sum(squares for _, _, squares in slot_sums.values()) ** 0.5
            <= tolerance
        ):
            return state.select("term", "examples_cnt", "coefficient")
        block_residual = np.array([slot_sums[slot][0] for slot in range(len(block))])
        block_solution = np.linalg.solve(block, block_residual)
        rho = float(block_residual @ block_solution) + slot_sums.get(None, (0, 0))[1]
        preconditioned_expr = f"coalesce(array({', '.join(map(literal, block_solution.tolist()))})[slot], residual / weight)"
        direction_expr = (
            f"{preconditioned_expr} + {literal(rho / prev_rho)} * direction"
        )
        state = materialize_to_parquet(
            _with_matrix_vector_product(
                state.withColumn("direction", F.expr(direction_expr)),
                design,
                num_examples,
            )
        )
        step_size = rho / state.selectExpr("sum(direction * product)").first()[0]
        updates = {
            "coefficient": F.col("coefficient") + step_size * F.col("direction"),
            "residual": F.col("residual") - step_size * F.col("product"),
        }
        state, prev_rho = state.withColumns(updates).drop("product"), rho
    raise NotConvergedError(
        f"the regression is not within {tolerance} of its minimum after {max_steps} steps"
    )


def predict_ridge(
    df: DataFrame,
    keys: Sequence[str],
    numeric_cols: Sequence[str],
    coefficients: DataFrame,
) -> DataFrame:
    """Return the unique `keys` of each row and its `prediction`, which is null if there are no coefficients."""
    joined = skew_join(
        _build_design_matrix(df, numeric_cols, *keys), coefficients, ["term"], "left"
    )
    return aggregate(joined, keys, "sum(value * coefficient) AS prediction")


def _build_design_matrix(
    df: DataFrame, numeric_cols: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Return the design matrix in long format, with one (`term`, `value`) row per entry."""
    value_exprs = {
        INTERCEPT: "1D",
        **{name: f"double({name})" for name in numeric_cols},
    }
    dense_exprs = ", ".join(
        f"struct({literal(name)} AS term, {value} AS value)"
        for name, value in value_exprs.items()
    )
    indicators_expr = "transform(terms, one -> struct(one AS term, 1D AS value))"
    return df.selectExpr(
        *passthrough_cols, f"inline(array({dense_exprs}) || {indicators_expr})"
    )


def _init_solver_state(
    design: DataFrame, num_examples: int, penalty: float, max_block_size: int
) -> DataFrame:
    """Initialise coefficients to 0 and assign the most frequent terms a `slot` in the preconditioner block."""
    term_stats = aggregate(
        design,
        ["term"],
        "count(*) AS examples_cnt",
        f"sum(value) / {num_examples} AS mean",
        f"sum(value * value) / {num_examples} + {literal(penalty)} AS weight",
        f"sum(value * target) / {num_examples} AS residual",
    )
    order_by = f"term <> {literal(INTERCEPT)}, -examples_cnt, term"
    top_terms = term_stats.orderBy(*map(F.expr, order_by.split(", "))).limit(
        max_block_size
    )
    slots = top_terms.selectExpr(
        "term", f"row_number() OVER (ORDER BY {order_by}) - 1 AS slot"
    )
    penalty_expr = f"if(term = {literal(INTERCEPT)}, 0, {literal(penalty)}) AS penalty"
    state = term_stats.join(F.broadcast(slots), "term", "left")
    return materialize_to_parquet(
        state.selectExpr("*", penalty_expr, "0D AS coefficient", "0D AS direction")
    )


def _build_preconditioner_block(
    design: DataFrame, state: DataFrame, num_examples: int
) -> np.ndarray:
    """Return the regularised Gram matrix of the terms that have a slot. The intercept's slot is 0."""
    slots = state.where("slot IS NOT NULL")
    width, penalty = slots.selectExpr("count(*)", "max(penalty)").first()
    block_entries = design.join(F.broadcast(slots.select("term", "slot")), "term")
    sparse_rows = aggregate(
        block_entries, ["example"], "collect_list(struct(slot, value)) AS cells"
    )
    partial_grams = sparse_rows.mapInArrow(
        partial(_compute_partial_gram, width=width), "cell BIGINT, total DOUBLE"
    )
    totals = aggregate(partial_grams, ["cell"], "sum(total) AS total").toArrow()
    gram = np.bincount(
        totals["cell"].to_numpy(), totals["total"].to_numpy(), width**2
    ).reshape(width, width)
    return gram / num_examples + penalty * np.diag(np.arange(width) > 0)


def _compute_partial_gram(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((width, width))
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BLOCK):
            rows = batch["cells"].slice(start, _ROWS_PER_BLOCK)
            entries = rows.flatten()
            design = np.zeros((len(rows), width))
            row_indices = np.repeat(
                np.arange(len(rows)), pc.list_value_length(rows).to_numpy()
            )
            design[row_indices, entries.field("slot").to_numpy()] = entries.field(
                "value"
            ).to_numpy()
            gram += design.T @ design
    nonzero_indices = np.flatnonzero(gram)
    yield pa.record_batch(
        {"cell": nonzero_indices, "total": gram.ravel()[nonzero_indices]}
    )


def _with_matrix_vector_product(
    state: DataFrame, design: DataFrame, num_examples: int
) -> DataFrame:
    """Add a `product` column: the regularised Gram matrix multiplied by `direction`."""
    joined = skew_join(design, state.select("term", "direction"), ["term"])
    contributions = joined.selectExpr(
        "term", "value * sum(value * direction) OVER (PARTITION BY example) AS share"
    )
    with_product = state.join(
        aggregate(contributions, ["term"], f"sum(share) / {num_examples} AS product"),
        "term",
    )
    return with_product.withColumn("product", F.expr("product + penalty * direction"))
