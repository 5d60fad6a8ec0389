-- All staged figures that have a code, added up per company and quarter.
SELECT
    company_sk,
    known.company_id,
    quarter_sk,
    coalesce(sum(turnover_eur), 0) AS turnover_eur,
    coalesce(sum(state_taxes_eur), 0) AS state_taxes_eur,
    coalesce(sum(labour_taxes_eur), 0) AS labour_taxes_eur,
    coalesce(sum(employees_cnt), 0)::BIGINT AS employees_cnt
FROM tax_rows
LEFT JOIN calendar_quarters USING (quarter_sk)
LEFT JOIN (SELECT DISTINCT company_sk, company_id FROM dim_company) AS known
    ON known.company_id = CASE WHEN quarter_end IS NOT NULL THEN tax_rows.company_id END
WHERE registry_code IS NOT NULL
GROUP BY ALL
