-- How beds and turnover relate across the companies of each quarter.
WITH ranked AS (
    SELECT
        quarter_sk,
        ln(beds_total) AS x,
        ln(turnover_eur) AS y,
        rank() OVER (PARTITION BY quarter_sk ORDER BY x)
            + (count(*) OVER (PARTITION BY quarter_sk, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY quarter_sk ORDER BY y)
            + (count(*) OVER (PARTITION BY quarter_sk, y) - 1) / 2 AS y_rank,
        count(DISTINCT x) OVER (PARTITION BY quarter_sk) > 1 AND count(DISTINCT y) OVER (PARTITION BY quarter_sk) > 1
            AS varied
    FROM company_capacity
    WHERE beds_total > 0 AND turnover_eur > 0
)
SELECT
    quarter_sk,
    count(*) AS companies_cnt,
    corr(x, y) FILTER (varied) AS pearson,
    corr(x_rank, y_rank) FILTER (varied) AS spearman,
    regr_slope(y, x) FILTER (varied) AS elasticity
FROM ranked
GROUP BY quarter_sk
