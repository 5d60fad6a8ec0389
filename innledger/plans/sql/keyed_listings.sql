-- The register rows that have a code, with their key in both cases and their normalised place.
SELECT
    *,
    property_bk || '|' || coalesce(name, '') AS cased_bk,
    lower(cased_bk) AS accommodation_bk,
    seasonal_flag_raw AS seasonal_flag,
    lower(regexp_replace(coalesce(region, ''), '^[\t-\r ]+|[\t-\r ]+$', '', 'g')) AS region_name,
    lower(regexp_replace(coalesce(island, ''), '^[\t-\r ]+|[\t-\r ]+$', '', 'g')) AS island_name
FROM housing_rows
WHERE property_bk IS NOT NULL
