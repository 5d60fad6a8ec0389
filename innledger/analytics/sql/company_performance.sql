-- Turnover over beds by company, with one pairing for each current version.
SELECT *, turnover_eur / nullif(beds_total, 0) AS turnover_per_bed
FROM (
    SELECT company_id, quarter_sk, sum(turnover_eur) AS turnover_eur, sum(beds_total)::BIGINT AS beds_total
    FROM fact_pairings
    JOIN dim_company USING (company_sk, company_id)
    WHERE is_current = 1
    GROUP BY ALL
)
