-- Each quarter's turnover against the company's quarters of the year before it.
WITH reported AS (
    SELECT company_id, quarter_sk, turnover_eur, quarter_sk // 10 * 4 + quarter_sk % 10 AS quarter_no
    FROM company_quarter_latest
    WHERE turnover_eur IS NOT NULL
),
paired AS (
    SELECT this.*, this.quarter_no - other.quarter_no AS back, other.turnover_eur AS earlier
    FROM reported AS this
    JOIN reported AS other USING (company_id)
)
SELECT
    company_id,
    quarter_sk,
    turnover_eur,
    turnover_eur / max(earlier) FILTER (back = 1 AND earlier > 0) AS quarter_ratio,
    turnover_eur / max(earlier) FILTER (back = 4 AND earlier > 0) AS year_ratio,
    sum(earlier) FILTER (back BETWEEN 0 AND 3) AS trailing_eur,
    (count(*) FILTER (back BETWEEN 0 AND 3))::INTEGER AS trailing_cnt
FROM paired
GROUP BY company_id, quarter_sk, turnover_eur
