-- All staged capacities that have a code, added up per accommodation, company, quarter and place.
SELECT
    accommodation_sk,
    company_sk,
    geo_sk,
    known.accommodation_bk,
    company_id,
    reporting_quarter_sk AS quarter_sk,
    dim_geography.region,
    dim_geography.island,
    sum(COLUMNS(['rooms_cnt', 'beds_total', 'caravan_spots', 'tent_spots']))::BIGINT
FROM keyed_listings
JOIN dim_geography ON dim_geography.region = region_name AND dim_geography.island = island_name
LEFT JOIN calendar_quarters ON calendar_quarters.quarter_sk = reporting_quarter_sk
LEFT JOIN (SELECT DISTINCT accommodation_sk, accommodation_bk FROM dim_accommodation) AS known
    ON known.accommodation_bk = CASE WHEN quarter_end IS NOT NULL THEN keyed_listings.accommodation_bk END
LEFT JOIN (SELECT DISTINCT company_sk, company_id FROM dim_company)
    ON company_id = CASE WHEN quarter_end IS NOT NULL THEN registry_code END
GROUP BY ALL
