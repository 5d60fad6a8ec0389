-- Four rows for each tax row, with missing figures as 0.
SELECT
    registry_code,
    year,
    quarter,
    CASE WHEN year BETWEEN 1 AND 9999 THEN make_date(year, quarter * 3 - 2, 1) END AS quarter_start,
    coalesce(turnover_eur, 0) AS turnover_eur,
    coalesce(state_taxes_eur, 0) AS state_taxes_eur,
    coalesce(labour_taxes_eur, 0) AS labour_taxes_eur,
    coalesce(employees_cnt, 0) AS employees_cnt,
    company_name,
    activity,
    county,
    municipality,
    ingested_at
FROM tax_rows
