-- Capacity per load and region, each distinct payload of a load counted once.
SELECT
    period_date,
    lower(regexp_replace(coalesce(region, ''), '^[\t-\r ]+|[\t-\r ]+$', '', 'g')) AS region,
    count(*) AS listings_cnt,
    sum(greatest(COLUMNS(['rooms_cnt', 'beds_total', 'caravan_spots', 'tent_spots']), 0))::BIGINT
FROM (SELECT DISTINCT ON (period_date, raw_json) * FROM housing_rows)
WHERE name IS NOT NULL OR code IS NOT NULL
GROUP BY ALL
