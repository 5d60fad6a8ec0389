-- Allocated turnover by the type on record at the quarter's end, or else the earliest.
WITH dated AS (
    SELECT
        dim_accommodation.type, quarter_sk, beds_total AS beds, allocated_eur,
        coalesce(effective_from <= quarter_end AND quarter_end < effective_to, false) AS in_force
    FROM turnover_allocation
    JOIN calendar_quarters USING (quarter_sk)
    LEFT JOIN dim_accommodation USING (accommodation_bk)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY accommodation_bk, quarter_sk
        ORDER BY CASE WHEN in_force THEN effective_from END DESC, effective_from, dim_accommodation.type DESC
    )
)
SELECT
    type,
    quarter_sk,
    count(*) AS accommodations_cnt,
    count(*) FILTER (NOT in_force) AS fallback_cnt,
    sum(beds)::BIGINT AS beds_total,
    sum(allocated_eur) AS turnover_eur,
    turnover_eur / nullif(beds_total, 0) AS turnover_per_bed
FROM dated
GROUP BY type, quarter_sk
