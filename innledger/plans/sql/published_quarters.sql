-- Each company quarter as each publication last gave it.
SELECT
    company_id, quarter_sk,
    turnover_eur, state_taxes_eur, labour_taxes_eur, employees_cnt, activity, county, period_quarter
FROM tax_rows
WHERE company_id <> '' AND year BETWEEN 2000 AND 2035
QUALIFY 1 = row_number() OVER (
    PARTITION BY company_id, quarter_sk, period_quarter ORDER BY ingested_at DESC, record_hash DESC
)
