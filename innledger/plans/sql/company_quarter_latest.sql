-- Each company quarter from the newest publication, if that has any figure for it.
SELECT *
FROM published_quarters
QUALIFY period_quarter = max(period_quarter) OVER (PARTITION BY company_id, quarter_sk)
    AND coalesce(turnover_eur, state_taxes_eur, labour_taxes_eur, employees_cnt) IS NOT NULL
