-- The figures of closed quarters that differ from the publication before.
WITH figures AS (
    SELECT
        company_id, quarter_sk, period_quarter, measure,
        lag(period_quarter) OVER in_time AS previous_period,
        lag(new_value) OVER in_time AS old_value,
        new_value
    FROM published_quarters
    UNPIVOT INCLUDE NULLS (new_value FOR measure IN (turnover_eur, state_taxes_eur, labour_taxes_eur, employees_cnt))
    WINDOW in_time AS (PARTITION BY company_id, quarter_sk, measure ORDER BY period_quarter)
)
SELECT *, CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'withdrawn' ELSE 'revised' END AS kind
FROM figures
WHERE old_value IS DISTINCT FROM new_value AND quarter_sk < year(previous_period) * 10 + quarter(previous_period)
