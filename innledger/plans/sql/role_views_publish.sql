-- What each role may read.
WITH objects (object_name, row_cnt) AS (
    SELECT table_name, row_cnt FROM gold_build WHERE table_name NOT IN ('company_snapshot', 'accommodation_snapshot')
    UNION ALL
    SELECT 'v_' || table_name || '_full', row_cnt
    FROM gold_build
    WHERE table_name IN ('dim_company', 'dim_accommodation', 'fact_company_quarter', 'fact_accommodation_snapshot')
    UNION ALL
    SELECT unnest(['dim_company_limited', 'v_dim_company_limited']), row_cnt
    FROM gold_build
    WHERE table_name = 'dim_company'
),
grants AS (
    SELECT 'analyst_full' AS role_name, * FROM objects
    UNION ALL
    SELECT 'dashboard', * FROM objects WHERE object_name <> 'dim_company_limited'
    UNION ALL
    SELECT 'analyst_limited', *
    FROM objects
    WHERE object_name NOT LIKE '%_full' AND object_name NOT IN ('dim_company', 'dim_accommodation')
)
SELECT *, object_name IN ('dim_company', 'v_dim_company_full') AS shows_contacts FROM grants
