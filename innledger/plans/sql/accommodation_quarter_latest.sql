-- Each accommodation quarter from its newest register row.
SELECT
    accommodation_bk,
    reporting_quarter_sk AS quarter_sk,
    registry_code AS company_id,
    nullif(regexp_replace(type, '^[\t-\r ]+|[\t-\r ]+$', '', 'g'), '') AS type,
    stars,
    region_name AS region,
    island_name AS island,
    greatest(COLUMNS('^(rooms_cnt|beds_.*|.*_spots)$'), 0),
    period_date
FROM keyed_listings
QUALIFY 1 = row_number() OVER (
    PARTITION BY accommodation_bk, reporting_quarter_sk ORDER BY period_date DESC, ingested_at DESC, record_hash DESC
)
