-- Capacity and allocated turnover per quarter for every subset of type, region and stars.
WITH listed AS (
    SELECT latest.*, allocated.beds_total AS allocated_beds, allocated_eur
    FROM accommodation_quarter_latest AS latest
    LEFT JOIN turnover_allocation AS allocated USING (accommodation_bk, quarter_sk)
)
SELECT
    quarter_sk,
    grouping(type, region, stars)::INTEGER AS rolled_up,
    type,
    region,
    stars,
    count(*) AS accommodations_cnt,
    count(DISTINCT company_id) AS companies_cnt,
    sum(beds_total)::BIGINT AS beds_total,
    coalesce(sum(allocated_beds), 0)::BIGINT AS covered_beds,
    coalesce(sum(allocated_eur), 0) AS turnover_eur,
    turnover_eur / nullif(covered_beds, 0) AS turnover_per_bed
FROM listed
GROUP BY quarter_sk, CUBE (type, region, stars)
