-- The size of each silver table.
WITH staged (table_name, code, amount) AS (
    SELECT 'stg_tax_company_quarter', registry_code, turnover_eur FROM stg_tax_company_quarter
    UNION ALL SELECT 'stg_housing_accommodation', property_bk, beds_total FROM stg_housing_accommodation
    UNION ALL SELECT 'stg_housing_features', property_bk, NULL FROM stg_housing_features
    UNION ALL SELECT 'stg_company_latest', registry_code, NULL FROM stg_company_latest
)
SELECT
    table_name,
    count(staged.table_name) AS row_cnt,
    count(DISTINCT code) AS code_cnt,
    row_cnt - count(code) AS null_code_cnt,
    coalesce(sum(amount), empty_total) AS total
FROM (
    VALUES ('stg_tax_company_quarter', 0), ('stg_housing_accommodation', 0),
        ('stg_housing_features', NULL), ('stg_company_latest', NULL)
) AS listed (table_name, empty_total)
LEFT JOIN staged USING (table_name)
GROUP BY table_name, empty_total
