-- The accommodation history after a merge at the default run time.
WITH source AS (
    SELECT * EXCLUDE (period_date)
    FROM accommodation_load_states
    QUALIFY period_date = max(period_date) OVER (PARTITION BY accommodation_bk)
),
judged AS (
    SELECT old.* REPLACE (
        CASE WHEN old.valid_to IS NULL AND source.accommodation_bk IS NULL
            THEN TIMESTAMPTZ '2026-03-01 00:00:00+00' ELSE old.valid_to END AS valid_to
    )
    FROM accommodation_snapshot AS old
    LEFT JOIN source ON old.accommodation_bk = source.accommodation_bk
        AND source.state IS NOT DISTINCT FROM (
            old.name, old.category, old.type, old.stars, old.booking_link,
            old.facebook, old.instagram, old.tiktok, old.seasonal_flag
        )
)
SELECT * FROM judged
UNION ALL BY NAME
SELECT * EXCLUDE (state), TIMESTAMPTZ '2026-03-01 00:00:00+00' AS valid_from
FROM source
ANTI JOIN (SELECT * FROM judged WHERE valid_to IS NULL) USING (accommodation_bk)
