-- The newest figures added up by county, activity and quarter.
SELECT
    county,
    activity,
    quarter_sk,
    count(*) AS companies_cnt,
    sum(turnover) AS turnover_eur,
    coalesce(sum(state_taxes_eur), 0) AS state_taxes_eur,
    coalesce(sum(labour_taxes_eur), 0) AS labour_taxes_eur,
    coalesce(sum(employees_cnt), 0)::BIGINT AS employees_cnt,
    count(*) FILTER (is_operator) AS operators_cnt,
    coalesce(sum(turnover) FILTER (is_operator), 0) / nullif(sum(turnover), 0) AS operator_share
FROM (
    SELECT
        *,
        coalesce(turnover_eur, 0) AS turnover,
        company_id IN (SELECT company_id FROM accommodation_quarter_latest) AS is_operator
    FROM company_quarter_latest
)
GROUP BY ALL
