-- Every accommodation version that has a code.
SELECT
    unhex(left(md5(folded_bk), 16))::BIT::BIGINT AS accommodation_sk,
    folded_bk AS accommodation_bk,
    lower(property_bk) AS property_bk_norm,
    nullif(regexp_replace(type, '^[\t-\r ]+|[\t-\r ]+$', '', 'g'), '') AS type,
    nullif(regexp_replace(category, '^[\t-\r ]+|[\t-\r ]+$', '', 'g'), '') AS category,
    coalesce(stars, 0) AS stars,
    valid_from AS effective_from,
    coalesce(valid_to, TIMESTAMPTZ '9999-12-31 23:59:59+00') AS effective_to,
    (effective_to >= TIMESTAMPTZ '9999-01-01 00:00:00+00')::INTEGER AS is_current
FROM (SELECT *, lower(property_bk || '|' || coalesce(name, '')) AS folded_bk FROM accommodation_snapshot_merge)
WHERE folded_bk IS NOT NULL
