-- The company version in force at each reported quarter's end, or else the earliest.
SELECT
    company_id,
    quarter_sk,
    quarter_end,
    if(effective_from <= quarter_end AND quarter_end < effective_to, 'valid', 'earliest') AS match_kind,
    effective_from,
    name,
    activity,
    county
FROM fact_company_quarter
JOIN calendar_quarters USING (quarter_sk)
JOIN dim_company USING (company_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY company_id, quarter_sk
    ORDER BY CASE WHEN match_kind = 'valid' THEN effective_from END DESC, effective_from,
        name DESC, activity DESC, county DESC
)
