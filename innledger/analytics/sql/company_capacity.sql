-- Each company quarter that has both accommodations and a turnover.
SELECT company_id, quarter_sk, count(*) AS accommodations_cnt, sum(beds_total)::BIGINT AS beds_total, turnover_eur
FROM accommodation_quarter_latest
JOIN company_quarter_latest USING (company_id, quarter_sk)
WHERE turnover_eur IS NOT NULL
GROUP BY ALL
