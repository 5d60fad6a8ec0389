-- The size of both histories and of each gold table.
SELECT 'company_snapshot' AS table_name, count(*) AS row_cnt, count(*) - count(valid_to) AS current_cnt, NULL AS total
FROM company_snapshot_merge
UNION ALL SELECT 'accommodation_snapshot', count(*), count(*) - count(valid_to), NULL FROM accommodation_snapshot_merge
UNION ALL SELECT 'dim_company', count(*), count(*) FILTER (is_current = 1), NULL FROM dim_company
UNION ALL SELECT 'dim_accommodation', count(*), count(*) FILTER (is_current = 1), NULL FROM dim_accommodation
UNION ALL SELECT 'dim_feature', count(*), NULL, NULL FROM dim_feature
UNION ALL SELECT 'dim_geography', count(*), NULL, NULL FROM dim_geography
UNION ALL SELECT 'dim_calendar_quarter', count(*), NULL, NULL FROM calendar_quarters
UNION ALL SELECT 'bridge_accommodation_feature', count(*), NULL, NULL FROM bridge_accommodation_feature
UNION ALL SELECT 'fact_company_quarter', count(*), NULL, coalesce(sum(turnover_eur), 0) FROM fact_company_quarter
UNION ALL SELECT 'fact_accommodation_snapshot', count(*), NULL, coalesce(sum(beds_total), 0)
FROM fact_accommodation_snapshot
