-- The distinct places, also of accommodations without a code.
SELECT unhex(left(md5(concat(length(region), '|', region, island)), 16))::BIT::BIGINT AS geo_sk, region, island
FROM (
    SELECT DISTINCT
        lower(regexp_replace(coalesce(region, ''), '^[\t-\r ]+|[\t-\r ]+$', '', 'g')) AS region,
        lower(regexp_replace(coalesce(island, ''), '^[\t-\r ]+|[\t-\r ]+$', '', 'g')) AS island
    FROM stg_housing_accommodation
)
