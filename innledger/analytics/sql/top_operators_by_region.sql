-- The ten companies with the most beds in each region and quarter.
WITH shares AS (
    SELECT
        region, quarter_sk, company_id,
        count(*) AS accommodations_cnt,
        sum(beds_total)::BIGINT AS beds,
        beds / sum(beds) OVER (PARTITION BY region, quarter_sk) AS market_share
    FROM accommodation_quarter_latest
    WHERE company_id IS NOT NULL AND beds_total > 0
    GROUP BY region, quarter_sk, company_id
)
SELECT
    region,
    quarter_sk,
    row_number() OVER (PARTITION BY region, quarter_sk ORDER BY beds DESC, company_id)::INTEGER AS rank_no,
    company_id,
    accommodations_cnt,
    beds AS beds_total,
    market_share,
    sum(market_share * market_share) OVER (PARTITION BY region, quarter_sk) AS concentration
FROM shares
QUALIFY rank_no <= 10
