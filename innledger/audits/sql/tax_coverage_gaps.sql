-- The company quarters that have accommodations but no turnover.
WITH operators AS (
    SELECT company_id, quarter_sk, count(*) AS accommodations_cnt, sum(beds_total)::BIGINT AS beds_total
    FROM accommodation_quarter_latest
    GROUP BY ALL
)
SELECT
    operators.*,
    CASE WHEN operators.company_id IS NULL THEN 'no_code'
        WHEN count(filed_sk) = 0 THEN 'unknown_company'
        WHEN NOT bool_or(filed_sk = quarter_sk) THEN 'no_quarter'
        ELSE 'no_turnover' END AS reason,
    max(filed_sk) FILTER (filed_sk < quarter_sk AND turnover_eur IS NOT NULL) AS last_reported_sk
FROM operators
LEFT JOIN (SELECT company_id, quarter_sk AS filed_sk, turnover_eur FROM company_quarter_latest) USING (company_id)
GROUP BY operators.company_id, quarter_sk, accommodations_cnt, beds_total
HAVING count(turnover_eur) FILTER (filed_sk = quarter_sk) = 0
