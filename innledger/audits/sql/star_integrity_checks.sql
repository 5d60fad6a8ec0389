-- The keys that break the star schema's primary keys, grain or join paths.
WITH facts AS (
    SELECT 'fact_company_quarter' AS table_name, company_sk, quarter_sk FROM fact_company_quarter
    UNION ALL
    SELECT 'fact_accommodation_snapshot', company_sk, quarter_sk FROM fact_accommodation_snapshot
),
suspects (check_name, table_name, business_key, quarter_sk, allowed) AS (
    SELECT 'several_current', 'dim_company', company_id, NULL::INTEGER, 1 FROM dim_company WHERE is_current = 1
    UNION ALL
    SELECT 'several_current', 'dim_accommodation', accommodation_bk, NULL, 1 FROM dim_accommodation WHERE is_current = 1
    UNION ALL
    SELECT 'grain', 'fact_accommodation_snapshot', accommodation_bk, quarter_sk, 1
    FROM fact_accommodation_snapshot
    WHERE accommodation_bk IS NOT NULL
    UNION ALL
    SELECT 'no_company', table_name, NULL, quarter_sk, 0 FROM facts ANTI JOIN dim_company USING (company_sk)
    UNION ALL
    SELECT 'no_quarter', table_name, NULL, quarter_sk, 0 FROM facts ANTI JOIN calendar_quarters USING (quarter_sk)
)
SELECT check_name, table_name, business_key, quarter_sk, count(*) AS rows_cnt
FROM suspects
GROUP BY ALL
HAVING count(*) > max(allowed)
