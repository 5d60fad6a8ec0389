-- Turnover over beds by place.
SELECT
    dim_geography.region,
    dim_geography.island,
    quarter_sk,
    sum(turnover_eur) / nullif(sum(beds_total), 0) AS turnover_per_bed,
    sum(beds_total)::BIGINT AS beds_total
FROM fact_pairings
JOIN dim_geography USING (geo_sk)
GROUP BY ALL
