-- Staff over beds by current type, with one pairing for each current version.
SELECT
    type,
    quarter_sk,
    100 * sum(employees_cnt) / nullif(sum(beds_total), 0) AS employees_per_100_beds,
    sum(beds_total)::BIGINT AS beds_total
FROM fact_pairings
JOIN dim_accommodation USING (accommodation_sk)
WHERE is_current = 1
GROUP BY ALL
