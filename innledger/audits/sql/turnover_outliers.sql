-- Turnover that is negative or more than ten times off the company's median positive one.
WITH usual AS (
    SELECT company_id, median(turnover_eur) AS median_eur, count(*) AS positive_cnt
    FROM company_quarter_latest
    WHERE turnover_eur > 0
    GROUP BY company_id
)
SELECT
    company_id, quarter_sk, turnover_eur, median_eur, positive_cnt,
    CASE WHEN turnover_eur < 0 THEN 'negative'
        WHEN turnover_eur > 10 * median_eur THEN 'high'
        WHEN 10 * turnover_eur < median_eur THEN 'low' END AS kind
FROM company_quarter_latest
JOIN usual USING (company_id)
WHERE positive_cnt >= 5 AND kind IS NOT NULL
