-- The tracked values of each accommodation in each load.
SELECT
    cased_bk AS accommodation_bk, property_bk, period_date,
    name, category, type, stars, booking_link, facebook, instagram, tiktok, seasonal_flag,
    (name, category, type, stars, booking_link, facebook, instagram, tiktok, seasonal_flag) AS state
FROM keyed_listings
QUALIFY 1 = row_number() OVER (
    PARTITION BY cased_bk, period_date
    ORDER BY ingested_at DESC, name DESC, category DESC, type DESC, stars DESC, booking_link DESC,
        facebook DESC, instagram DESC, tiktok DESC, seasonal_flag DESC
)
