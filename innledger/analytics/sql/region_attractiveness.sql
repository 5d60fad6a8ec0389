-- Each region's allocated turnover against its beds priced at their types' overall rates.
WITH priced AS (
    SELECT *, beds_total * sum(allocated_eur) OVER same_type / sum(beds_total) OVER same_type AS expected
    FROM turnover_allocation
    WHERE beds_total > 0
    WINDOW same_type AS (PARTITION BY type, quarter_sk)
)
SELECT
    region,
    quarter_sk,
    sum(beds_total)::BIGINT AS beds_total,
    sum(allocated_eur) AS turnover_eur,
    sum(expected) AS expected_eur,
    CASE WHEN expected_eur > 0 THEN turnover_eur / expected_eur END AS location_index
FROM priced
GROUP BY region, quarter_sk
