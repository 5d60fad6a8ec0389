-- The failures of each declared test.
WITH tests (check_name, table_name, column_name, failures) AS (
    SELECT 'not_null', 'dim_company', 'company_sk', count(*) - count(company_sk) FROM dim_company
    UNION ALL
    SELECT 'not_null', 'dim_accommodation', 'accommodation_sk', count(*) - count(accommodation_sk)
    FROM dim_accommodation
    UNION ALL
    SELECT 'not_null', 'dim_geography', 'geo_sk', count(*) - count(geo_sk) FROM dim_geography
    UNION ALL
    SELECT 'not_null', 'dim_calendar_quarter', 'quarter_sk', count(*) - count(quarter_sk) FROM calendar_quarters
    UNION ALL
    SELECT 'unique', 'dim_calendar_quarter', 'quarter_sk', count(*)
    FROM (SELECT quarter_sk FROM calendar_quarters GROUP BY quarter_sk HAVING count(quarter_sk) > 1)
    UNION ALL
    SELECT 'relationships', 'fact_accommodation_snapshot', 'quarter_sk', count(quarter_sk)
    FROM fact_accommodation_snapshot ANTI JOIN calendar_quarters USING (quarter_sk)
    UNION ALL
    SELECT 'relationships', 'fact_accommodation_snapshot', 'geo_sk', count(geo_sk)
    FROM fact_accommodation_snapshot ANTI JOIN dim_geography USING (geo_sk)
    UNION ALL
    SELECT 'no_negatives', 'fact_accommodation_snapshot', '*', count(*)
    FROM fact_accommodation_snapshot WHERE least(rooms_cnt, beds_total, caravan_spots, tent_spots) < 0
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status FROM tests
