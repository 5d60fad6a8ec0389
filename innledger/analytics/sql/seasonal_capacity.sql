-- Capacity by place and quarter, the seasons counted only where they are reported.
SELECT *, beds_low_season / nullif(beds_high_season, 0) AS low_to_high
FROM (
    SELECT
        region,
        island,
        quarter_sk,
        count(*) AS accommodations_cnt,
        sum(COLUMNS(['rooms_cnt', 'beds_total', 'caravan_spots', 'tent_spots']))::BIGINT,
        count(*) FILTER (reports) AS reporting_cnt,
        count(*) FILTER (reports AND beds_low_season = 0) AS closed_low_cnt,
        coalesce(sum(beds_high_season) FILTER (reports), 0)::BIGINT AS beds_high_season,
        coalesce(sum(beds_low_season) FILTER (reports), 0)::BIGINT AS beds_low_season
    FROM (SELECT *, beds_high_season > 0 AS reports FROM accommodation_quarter_latest)
    GROUP BY ALL
)
