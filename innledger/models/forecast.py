"""Forecast next quarter's turnover with a seasonal autoregression pooled over all companies."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from innledger.functions.periods import quarter_index, quarter_key_from_index
from innledger.functions.sql import literal
from innledger.operators.grouping import aggregate
from innledger.plans.latest import read_company_quarters
from innledger.scratch import materialize

# Clip log ratios at about 4x so that a data entry error, such as a value 100x too large,
# does not distort the model or a forecast.
_MAX_LOG_GROWTH = 1.4
# Prior strength, as a number of examples. With little data, forecasts stay close to the same quarter last year.
_PRIOR_WEIGHT = 5.0


def _log_growth_expr(amount_col: str) -> str:
    return f"least(greatest(ln({amount_col}) - ln(year_ago), -{_MAX_LOG_GROWTH}), {_MAX_LOG_GROWTH})"


_FEATURE_EXPRS = (
    "1D",
    _log_growth_expr("last"),
    _log_growth_expr("second_last"),
    _log_growth_expr("third_last"),
)


def forecast_turnover(companies: DataFrame) -> DataFrame:
    """Forecast turnover for the latest published quarter (as a backtest) and the following quarter.

    A company needs positive turnover in the four quarters before the target quarter. Year-over-year growth
    is predicted from the log ratios of the last three quarters to the year-ago quarter. Each target quarter
    has its own coefficients, fitted only on the same season of earlier years.
    """
    positive_turnover = companies.where("turnover_eur > 0").selectExpr(
        "*", f"{quarter_index('quarter_sk')} AS quarter_no"
    )
    window = "OVER (PARTITION BY company_id ORDER BY quarter_no)"
    examples = materialize(
        positive_turnover.selectExpr(
            "company_id",
            "quarter_no + 1 AS target_no",
            f"lag(quarter_no, 3) {window} = quarter_no - 3 AS complete",
            "turnover_eur AS last",
            f"lag(turnover_eur, 1) {window} AS second_last",
            f"lag(turnover_eur, 2) {window} AS third_last",
            f"lag(turnover_eur, 3) {window} AS year_ago",
            f"if(lead(quarter_no) {window} = quarter_no + 1, lead(turnover_eur) {window}, NULL) AS actual_eur",
        )
    )
    moments = _normal_equations_by_quarter(examples)
    next_quarter = max(moments, default=0)
    growth_cases = " ".join(
        f"WHEN {target} THEN {_fitted_growth_expr(moments, target)}"
        for target in (next_quarter - 1, next_quarter)
    )
    return examples.where(f"complete AND target_no >= {next_quarter - 1}").selectExpr(
        "company_id",
        f"{quarter_key_from_index('target_no')} AS quarter_sk",
        "actual_eur",
        f"year_ago * exp(CASE target_no {growth_cases} END) AS forecast_eur",
    )


def turnover_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast turnover ahead of the next tax data release, with a backtest to assess accuracy."""
    return forecast_turnover(read_company_quarters(spark, data_dir, "turnover_eur"))


def _normal_equations_by_quarter(examples: DataFrame) -> dict[int, np.ndarray]:
    """Aggregate the normal equations [X'X | X'y] in Spark and collect one small matrix per calendar quarter."""
    train_filter = "FILTER (WHERE complete AND actual_eur IS NOT NULL)"
    sum_exprs = [
        f"coalesce(sum({x} * {y}) {train_filter}, 0)"
        for x in _FEATURE_EXPRS
        for y in (*_FEATURE_EXPRS, _log_growth_expr("actual_eur"))
    ]
    quarter_sums = aggregate(
        examples, ["target_no"], f"array({', '.join(sum_exprs)})"
    ).collect()
    return {
        target: np.reshape(sums, (len(_FEATURE_EXPRS), -1))
        for target, sums in quarter_sums
    }


def _fitted_growth_expr(moments: dict[int, np.ndarray], target: int) -> str:
    prior = _PRIOR_WEIGHT * np.eye(len(_FEATURE_EXPRS), len(_FEATURE_EXPRS) + 1)
    system = sum(
        (
            sums
            for quarter, sums in moments.items()
            if quarter < target and (target - quarter) % 4 == 0
        ),
        prior,
    )
    # Round to nine decimals to remove noise from floating-point summation order.
    weights = np.linalg.solve(system[:, :-1], system[:, -1]).round(9).tolist()
    return " + ".join(
        f"{literal(weight)} * {term}"
        for weight, term in zip(weights, _FEATURE_EXPRS, strict=True)
    )
