-- The keys that differ between each load and the one before it.
WITH beds AS (
    SELECT accommodation_bk, load_no, first(beds_total ORDER BY ingested_at DESC, beds_total DESC) AS beds_total
    FROM keyed_listings
    JOIN register_loads USING (period_date)
    GROUP BY ALL
)
SELECT
    accommodation_bk,
    period_date,
    previous_period,
    CASE WHEN old_beds IS NULL THEN 'added' WHEN new_beds IS NULL THEN 'removed' ELSE 'resized' END AS kind,
    old_beds,
    new_beds
FROM (SELECT accommodation_bk, load_no + 1 AS load_no, beds_total AS old_beds FROM beds)
FULL JOIN (SELECT accommodation_bk, load_no, beds_total AS new_beds FROM beds) USING (accommodation_bk, load_no)
JOIN register_loads USING (load_no)
JOIN (SELECT load_no + 1 AS load_no, period_date AS previous_period FROM register_loads) USING (load_no)
WHERE old_beds IS DISTINCT FROM new_beds
