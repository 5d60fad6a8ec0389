-- Beds and turnover per quarter in silver, in the facts, and from the newest loads only.
WITH amounts (measure, layer, quarter_sk, amount, lacks_key) AS (
    SELECT 'beds', 'silver', reporting_quarter_sk, beds_total, property_bk IS NULL FROM stg_housing_accommodation
    UNION ALL SELECT 'beds', 'fact', quarter_sk, beds_total, company_sk IS NULL FROM fact_accommodation_snapshot
    UNION ALL SELECT 'beds', 'latest', quarter_sk, beds_total, false FROM accommodation_quarter_latest
    UNION ALL SELECT 'turnover', 'silver', quarter_sk, turnover_eur, registry_code IS NULL FROM tax_rows
    UNION ALL SELECT 'turnover', 'fact', quarter_sk, turnover_eur, company_sk IS NULL FROM fact_company_quarter
    UNION ALL SELECT 'turnover', 'latest', quarter_sk, turnover_eur, false FROM company_quarter_latest
)
SELECT
    measure,
    quarter_sk,
    coalesce(sum(amount) FILTER (layer = 'silver'), 0) AS silver_total,
    coalesce(sum(amount) FILTER (layer = 'silver' AND lacks_key), 0) AS dropped_total,
    coalesce(sum(amount) FILTER (layer = 'fact'), 0) AS fact_total,
    coalesce(sum(amount) FILTER (layer = 'fact' AND lacks_key), 0) AS unlinked_total,
    coalesce(sum(amount) FILTER (layer = 'latest'), 0) AS latest_total,
    fact_total / nullif(latest_total, 0) AS inflation
FROM amounts
GROUP BY measure, quarter_sk
HAVING bool_or(layer = 'silver')
