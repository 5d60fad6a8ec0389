-- Each accommodation's last state, and how often its type or stars changed from one load to its next.
WITH months AS (
    SELECT *
    FROM keyed_listings
    QUALIFY 1 = row_number() OVER (
        PARTITION BY accommodation_bk, period_date ORDER BY ingested_at DESC, record_hash DESC
    )
),
compared AS (
    SELECT *, row_number() OVER in_time > 1
        AND (type IS DISTINCT FROM lag(type) OVER in_time OR stars IS DISTINCT FROM lag(stars) OVER in_time) AS changed
    FROM months
    WINDOW in_time AS (PARTITION BY accommodation_bk ORDER BY period_date)
)
SELECT
    accommodation_bk,
    min(period_date) AS first_period,
    max(period_date) AS last_period,
    count(*)::INTEGER AS periods_cnt,
    last(type ORDER BY period_date) AS type,
    last(stars ORDER BY period_date) AS stars,
    last(beds_total ORDER BY period_date) AS beds_total,
    (count(*) FILTER (changed))::INTEGER AS changes_cnt
FROM compared
GROUP BY accommodation_bk
