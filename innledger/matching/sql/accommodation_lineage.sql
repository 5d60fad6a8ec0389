-- Each accommodation key with all those that it reaches through a shared address or booking link.
WITH RECURSIVE named AS (
    SELECT * FROM keyed_listings WHERE name IS NOT NULL
),
spans AS (
    SELECT accommodation_bk, min(period_date) AS first_period, max(period_date) AS last_period FROM named GROUP BY ALL
),
traces AS (
    SELECT DISTINCT accommodation_bk, kind, nullif(lower(trim(text, ' ')), '') AS trace
    FROM named
    UNPIVOT (text FOR kind IN (address, booking_link))
),
reached (accommodation_bk, other) AS (
    SELECT accommodation_bk, accommodation_bk FROM spans
    UNION
    SELECT reached.accommodation_bk, beyond.accommodation_bk
    FROM reached
    JOIN traces ON traces.accommodation_bk = reached.other
    JOIN traces AS beyond ON beyond.kind = traces.kind AND beyond.trace = traces.trace
)
SELECT
    own.*,
    first(other ORDER BY kin.first_period, other) AS origin_bk,
    first(other ORDER BY kin.last_period DESC, other) AS latest_bk,
    count(*) AS keys_cnt
FROM spans AS own
JOIN reached USING (accommodation_bk)
JOIN spans AS kin ON kin.accommodation_bk = other
GROUP BY ALL
