-- Turnover over beds by feature, through the bridge.
SELECT
    feature,
    quarter_sk,
    sum(turnover_eur) / nullif(sum(beds_total), 0) AS turnover_per_bed,
    sum(beds_total)::BIGINT AS beds_total
FROM fact_pairings
JOIN bridge_accommodation_feature USING (accommodation_sk)
GROUP BY ALL
